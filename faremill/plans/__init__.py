"""Batch jobs that run the operators, write their output and log the results."""
