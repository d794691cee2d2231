"""Batch jobs that validate their input and write tables. All are safe to rerun."""
