"""Sources and sinks: history CSV, per-device part files, the message topic, the keyed table."""
