"""Data sources and sinks: topics, the lake, CSV folders, tables and databases."""
