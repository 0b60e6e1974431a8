"""The sales star and its jobs: reports, audits, loads, scheduled runs and landing ingestion."""
