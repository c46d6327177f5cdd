"""Marketplace seller profitability and data-control jobs on Spark."""
