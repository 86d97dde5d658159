"""Sources and sinks: explicit schemas, drifted-layout readers, writers."""
