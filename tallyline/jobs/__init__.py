"""Batch jobs that read inputs from and write results to the given paths."""
