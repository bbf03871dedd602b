"""Batch jobs that read stored input and write tables and reports to a new directory."""
