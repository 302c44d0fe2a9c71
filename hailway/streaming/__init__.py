"""Structured Streaming jobs that incrementally update tables as files land.

Files can arrive days late, and meters with unset clocks produce timestamps years in the future, so no job uses a
watermark: it would drop rows. Each job instead keeps its state in its target table, where a micro-batch rewrites
only the affected partitions. Spark's state store holds only aggregates per calendar hour.
"""
