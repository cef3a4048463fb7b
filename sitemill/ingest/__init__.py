"""Jobs that ingest raw data, including duplicate and late-arriving records, into typed tables."""
