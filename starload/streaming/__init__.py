"""Structured Streaming versions of the load steps and their exactly-once sinks."""
