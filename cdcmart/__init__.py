"""cdcmart: change-data-capture analytics on Spark.

Change records of a grocery-order database are decoded into an append-only bronze log,
folded into a silver state per key with ordered upserts and soft deletes, and aggregated
into gold marts; the same transformations serve batch and Structured Streaming input.
"""

__version__ = "0.1.0"
