"""Batch jobs that combine operators and publish the results to a warehouse."""
