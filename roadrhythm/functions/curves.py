"""Column expressions for curves: arrays with one value per hour for each of the three day types."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from roadrhythm.functions.clock import DAY_TYPES

CURVE_SLOTS = len(DAY_TYPES) * 24


def curve_slot() -> Column:
    """Compute a row's curve index from its ``day_type`` and ``hour``."""
    return F.col("day_type") * 24 + F.col("hour")


def day_type_and_hour(slot_col: str = "slot") -> list[Column]:
    """Convert a curve index to ``day_type`` and ``hour`` columns."""
    return [
        F.floor(F.col(slot_col) / 24).cast("int").alias("day_type"),
        (F.col(slot_col) % 24).alias("hour"),
    ]


def collect_curve_array(
    slot: Column,
    value: Column,
    fill_value: float | None = None,
    size: int = CURVE_SLOTS,
) -> Column:
    """Aggregate values into an array indexed by slot, using ``fill_value`` for missing slots.

    Each slot must have at most one value.
    """
    values_by_slot = F.map_from_entries(F.collect_list(F.struct(slot, value)))
    all_slots = F.sequence(F.lit(0), F.lit(size - 1))

    def to_dense_array(values: Column) -> Column:
        return F.transform(
            all_slots, lambda index: F.coalesce(values[index], F.lit(fill_value))
        )

    # Passing the map in as a lambda argument builds it once, not once per slot.
    return F.transform(F.array(values_by_slot), to_dense_array)[0]


def collect_sorted(value: Column, *order_by: Column | str) -> Column:
    """Aggregate the group's values into an array sorted by ``order_by``."""
    return F.sort_array(F.collect_list(F.struct(*order_by, value.alias("item"))))[
        "item"
    ]
