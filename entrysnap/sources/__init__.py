"""Sources and sinks: the topic, the raw message log, the binary cell log,
gateway requests, Avro archives, text audit logs and catalog tables."""
