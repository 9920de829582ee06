"""Demand and travel time models.

Models have per-sensor parameters, so they are trained by aggregation, stored as tables and applied
with joins. Each is evaluated on held-out data against a simple baseline.
"""
