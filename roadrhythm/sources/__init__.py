"""Input sources: typed tables, delivered CSV files and roadside-reader workbooks."""
