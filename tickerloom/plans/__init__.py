"""Batch jobs that compose operators and commit the results to a store."""
