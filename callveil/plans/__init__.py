"""Batch jobs that chain operators and write the resulting tables and files. Every job is safe to rerun."""
