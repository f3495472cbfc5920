"""Column expressions that type the feed's text fields.

All of these are built-in Spark expressions, so they run inside whole-stage
codegen on the executors; nothing here is a Python UDF.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

PITCH_LENGTH = 120.0
PITCH_WIDTH = 80.0

# The end-point columns of the feed, in the order they are tried.
END_LOCATION_COLUMNS = ("carry_end_location", "pass_end_location", "shot_end_location")


def to_int(c: Column) -> Column:
    """Integer text to int; anything that is not an integer gives null."""
    return F.when(c.rlike(r"^\s*[+-]?[0-9]+\s*$"), F.trim(c).try_cast("int"))


def to_long(c: Column) -> Column:
    return F.when(c.rlike(r"^\s*[+-]?[0-9]+\s*$"), F.trim(c).try_cast("bigint"))


def to_double(c: Column) -> Column:
    return F.trim(c).try_cast("double")


def is_finite(x: Column) -> Column:
    return x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def numbers(text: Column) -> Column:
    """``"[x, y, ...]"`` as an array."""
    return F.from_json(text, "array<double>")


def parse_point(text: Column) -> tuple[Column, Column]:
    """``"[x, y, ...]"`` to (x, y); both null unless the first two are finite numbers."""
    return point(numbers(text))


def point(arr: Column) -> tuple[Column, Column]:
    """The first two numbers of an array; both null unless they are finite."""
    x = F.get(arr, 0)
    y = F.get(arr, 1)
    ok = is_finite(x) & is_finite(y)
    return F.when(ok, x), F.when(ok, y)


def end_point(carry: Column, pass_: Column, shot: Column) -> tuple[Column, Column]:
    """First parseable end point among carry, pass and shot end locations."""
    return first_point([numbers(c) for c in (carry, pass_, shot)])


def first_point(arrays: list[Column]) -> tuple[Column, Column]:
    pts = [point(a) for a in arrays]
    return F.coalesce(*[p[0] for p in pts]), F.coalesce(*[p[1] for p in pts])


def clock_ms(minute: Column, second: Column, timestamp: Column) -> Column:
    """Match clock in milliseconds.

    minute and second are already integers; the milliseconds are the digits
    after the first dot of ``timestamp`` read as an integer (no dot: 0). The
    hours and minutes of ``timestamp`` are ignored.
    """
    digits = F.regexp_extract(timestamp, r"^[^.]*\.([0-9]+)", 1)
    ms = F.when(digits == "", F.lit(0).cast("bigint")).otherwise(digits.try_cast("bigint"))
    return F.when(
        timestamp.isNotNull(),
        minute.cast("bigint") * 60000 + second.cast("bigint") * 1000 + ms,
    )


def mirror_x(x: Column) -> Column:
    return F.lit(PITCH_LENGTH) - x


def mirror_y(y: Column) -> Column:
    return F.lit(PITCH_WIDTH) - y


def same(a: Column, b: Column) -> Column:
    """Equality where a null on either side counts as not equal (never null)."""
    return F.coalesce(a == b, F.lit(False))
