"""Output sinks: human-readable CSV reports and incrementally updated Parquet tables."""
