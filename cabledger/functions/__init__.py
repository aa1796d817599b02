"""Column expressions shared by all operators. None of them run Python on executors."""
