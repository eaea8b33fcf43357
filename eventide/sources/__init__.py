"""Sources and sinks: declared-schema table readers, text, JDBC, Kafka and lookup snapshots."""
