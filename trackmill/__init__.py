"""Spark jobs that turn a ticket tracker's raw tables into reports, models and maintained tables."""
