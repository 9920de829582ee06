"""Generic DataFrame operators with no traffic-specific logic. Each processes all groups at once."""
