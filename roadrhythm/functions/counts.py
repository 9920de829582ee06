"""Traffic volumes for the two signal movements at each camera, summed from its 18 counters."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadrhythm.schemas import VEHICLE_CLASSES

CHANNEL_MOVEMENTS = ("GO", "LEFT")


def _sum_movement_counts(*movements: str) -> Column:
    terms = (
        f"coalesce({movement}_{cls}, 0)"
        for movement in movements
        for cls in VEHICLE_CLASSES
    )
    return F.expr(" + ".join(terms))


def go_volume() -> Column:
    """Sum the through and right-turn counts, which share a green phase. Nulls count as 0."""
    return _sum_movement_counts("go", "right")


def left_volume() -> Column:
    """Sum the left-turn counts. Nulls count as 0."""
    return _sum_movement_counts("left")
