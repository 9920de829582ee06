"""Column expressions for wall-clock timestamps.

Sensors record local time without a time zone. All expressions use ``timestamp_ntz``, so results
do not depend on the session time zone or its daylight-saving gaps.
"""

from collections.abc import Collection
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_TYPES = (0, 1, 2)
SLOT_MINUTES = 30


def day_type(moment: Column | str, holidays: Collection[date] = ()) -> Column:
    """Return 0 for Monday to Friday, 1 for Saturday, and 2 for Sunday or a date in ``holidays``."""
    base_day_type = F.greatest(F.weekday(moment) - 4, F.lit(0))
    if not holidays:
        return base_day_type
    return F.when(F.to_date(moment).isin(list(holidays)), DAY_TYPES[-1]).otherwise(
        base_day_type
    )


def slot_start(moment: Column | str, minutes: int = SLOT_MINUTES) -> Column:
    """Return the start of the tumbling window containing ``moment``.

    Selecting this column drops rows with a null timestamp.
    """
    return F.window(moment, f"{minutes} minutes").start


def minute_of_day(moment: Column | str) -> Column:
    """Return the number of whole minutes since midnight."""
    return F.hour(moment) * 60 + F.minute(moment)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the number of whole wall-clock seconds from ``start`` to ``end``."""
    return (end - start).cast("bigint")


def parse_timestamp(text: Column, allow_slashes: bool = False) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss``, optionally with slashes in the date; null if invalid."""
    separator = "[-/]" if allow_slashes else "-"
    pattern = (
        rf"\A(?!0000)\d{{4}}({separator})\d\d\1\d\d ([01]\d|2[0-3]):[0-5]\d:[0-5]\d\z"
    )
    normalized = F.replace(text, F.lit("/"), F.lit("-"))
    return F.when(text.rlike(pattern), normalized.try_cast("timestamp_ntz"))


def parse_compact_stamp(text: Column) -> Column:
    """Parse a 14-digit ``yyyyMMddHHmmss`` timestamp, returning null if invalid.

    This runs on every passage record, so fields are extracted arithmetically, which is several
    times faster than regexes or substrings. A 14-character string that casts to at least 10^13
    can only contain digits.
    """
    number = text.try_cast("bigint")
    matches_pattern = text.rlike(r"\A(?!0000)\d{14}\z")
    is_well_formed = (F.octet_length(text) == 14) & (
        (number >= 10**13) | matches_pattern
    )
    year, *rest = (
        F.call_function("div", number, F.lit(100**power)) for power in range(5, -1, -1)
    )
    parts = [year, *(digits % 100 for digits in rest)]
    # Spark would read second 60 as the start of the next minute.
    is_valid_second = parts[-1] < 60
    timestamp = F.try_make_timestamp_ntz(*(part.cast("int") for part in parts))
    return F.when(is_well_formed & is_valid_second, timestamp)
