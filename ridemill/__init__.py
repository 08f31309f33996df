"""Taxi and for-hire trip analytics on Apache Spark: ingestion, modelling, validation, reporting."""
