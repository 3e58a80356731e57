"""Collector health and data quality reports."""
