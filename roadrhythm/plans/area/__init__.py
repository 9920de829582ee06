"""Shared hourly signal plans for areas, which are groups of coordinated intersections."""
