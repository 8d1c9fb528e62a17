"""Batch jobs that read their inputs, apply the operators and write the results. All are safe to rerun."""
