"""thermoflow: batch and streaming ingest of HVAC thermostat telemetry on Spark.

The library turns raw telemetry lines (a CSV history export, per-device split
files, or records of a message topic) into typed, located readings kept in a
keyed table.  Every operator is a plain function over DataFrames or Columns, so
the same code runs in batch jobs and inside Structured Streaming micro-batches.
"""

__version__ = "0.1.0"
