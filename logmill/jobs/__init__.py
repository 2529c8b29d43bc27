"""Batch jobs that execute plans and write the results. All are safe to rerun."""
