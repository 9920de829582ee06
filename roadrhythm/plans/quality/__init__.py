"""Data quality checks for the sensor feeds and lookup tables that the plans depend on."""
