"""Batch jobs for the data lake. Each reads its input, persists its output and reports row counts."""
