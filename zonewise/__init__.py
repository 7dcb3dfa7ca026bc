"""Rider speed-zone telemetry on Spark.

Sensor readings arrive as CSV uploads and as JSON envelopes on a sharded
event stream. This package cleans and types them, joins each reading to its
rider's speed threshold, labels it ``Red zone`` or ``Safe zone``, derives
ride metrics, and keeps a restart-safe keyed store of zoned readings, in
batch and in Structured Streaming.

Layout:

* ``sources``   -- readers for the telemetry tables and file landing folders
* ``functions`` -- column expressions (lenient casts, CSV cells, names, time)
* ``operators`` -- DataFrame to DataFrame transforms
* ``plans``     -- whole jobs over a folder of tables, one per report
* ``streaming`` -- Structured Streaming jobs with checkpoints and sinks
"""

__version__ = "0.1.0"
