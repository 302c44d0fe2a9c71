"""Batch jobs that write the output of the plans. Each is safe to rerun after a failure."""
