"""Structured Streaming pipelines.

Each takes a streaming DataFrame, table locations and a ``StreamRunner``, and returns the started query. None uses a
watermark: late data is never dropped, so the final tables do not depend on arrival order, micro-batch
boundaries or restarts.
"""
