"""Batch jobs that write tables and files, plus the end-to-end pipeline."""
