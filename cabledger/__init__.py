"""Utilization, earnings and profitability of a taxi fleet, computed with Apache Spark."""

__version__ = "0.1.0"
