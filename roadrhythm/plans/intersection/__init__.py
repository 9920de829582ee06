"""Time-of-day signal plans for single intersections, from five-minute camera counts."""
