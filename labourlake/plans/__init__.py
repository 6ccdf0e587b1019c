"""Whole flows built from the operators: batch ingest, incremental merge, migration."""
