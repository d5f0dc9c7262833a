"""Cold-chain telemetry analytics on Spark.

Refrigerators and freezers in health facilities publish temperature readings to a
message topic.  This package turns those messages into validated, deduplicated,
enriched readings, detects temperature breaches, keeps each device's latest state and
builds daily compliance and audit reports.  It also analyses the runs of the stream
job itself: per-batch counts, latency, consumer lag, metric alerts and run reports.

Every operator is a function from DataFrames to a DataFrame, shared by batch jobs and
Structured Streaming.  ``coldtrail.plans`` wires the operators to tables on disk.
"""

__version__ = "0.1.0"
