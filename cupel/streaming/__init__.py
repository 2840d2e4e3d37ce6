"""Update tables from Structured Streaming sources with exactly-once semantics."""
