"""Batch jobs. Each takes table locations, stages its batch, publishes a table and returns a ``JobResult``."""
