"""Recurring-revenue marts, KPIs and data quality checks on Apache Spark."""
