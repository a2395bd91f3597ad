"""logweave: keyed event-log analytics on Spark.

Keyed event logs (Kafka-style records with partition, offset and record
time) are decoded, filtered, routed, joined, folded per key, kept as
latest-value tables, queried continuously or by key, and copied to
relational tables or search indexes -- all as Spark DataFrame jobs.
"""

__all__ = ["session"]
