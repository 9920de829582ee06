"""Ingest deliveries into tables. Every job is idempotent and safe to interrupt and rerun."""
