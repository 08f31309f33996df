"""Batch jobs that ingest delivered files into the lake, the warehouse and a database."""
