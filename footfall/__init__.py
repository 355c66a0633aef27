"""footfall: door traffic analytics on Spark.

Door sensors publish one JSON message per passage (door id, direction, event
time). This package decodes and validates those messages, counts traffic per
door in event-time panes, picks the busiest and quietest doors and periods, and
publishes the results as keyed JSON. Every operator is a DataFrame
transformation built from Spark built-ins, so the same code runs over batch
tables and Structured Streaming.
"""

__all__ = ["schemas"]
