"""DataFrame operators of the telemetry ingest."""
