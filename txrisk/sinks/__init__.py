"""Sinks for landing tables, databases, the data lake, reports and per-batch outputs."""
