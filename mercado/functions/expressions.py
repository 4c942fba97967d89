"""Column expressions shared by every report.

These encode the semantic rules once:

* days between two times are floored, so one hour early is -1 and 23 hours
  late is 0;
* a comparison with a null is false (an unknown delay is "not late");
* "first" means the first non-null value in input order, per column;
* a sum over only nulls is 0, while means and maxima stay null;
* rounding is half-even on the double value (0.125 -> 0.12);
* a rate is the mean of a 0/1 flag.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from mercado.sources.schemas import ORDINAL

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_MINUTE = 60_000_000


def col_(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def floored_days(later: Column | str, earlier: Column | str) -> Column:
    """Whole days from ``earlier`` to ``later``, rounded down; null if either is null."""
    micros = F.timestamp_diff("MICROSECOND", col_(earlier), col_(later))
    return F.floor(micros / F.lit(MICROS_PER_DAY)).cast("bigint")


def minutes_between(later: Column | str, earlier: Column | str) -> Column:
    """Fractional minutes from ``earlier`` to ``later`` (negative if earlier is later)."""
    micros = F.timestamp_diff("MICROSECOND", col_(earlier), col_(later))
    return micros / F.lit(MICROS_PER_MINUTE)


def known_true(cond: Column) -> Column:
    """A condition where null (unknown) counts as false."""
    return F.coalesce(cond, F.lit(False))


def rate(flag: Column | str) -> Column:
    """Share of true values among the non-null values of a boolean column."""
    return F.try_divide(F.sum(col_(flag).cast("int")), F.count(col_(flag)))


def share(cond: Column) -> Column:
    """Share of rows where ``cond`` holds, unknown counting as false."""
    return F.try_divide(F.sum(known_true(cond).cast("int")), F.count(F.lit(1)))


def first_in_order(c: Column | str, ordinal: Column | str = ORDINAL) -> Column:
    """First non-null value of ``c`` in input order (an aggregate).

    Rows where the value is null get no ordering key, so ``min_by`` skips them
    and the result is null only when every value is null. Unlike ``first``, the
    answer does not depend on how rows were shuffled.
    """
    c = col_(c)
    return F.min_by(c, F.when(c.isNotNull(), col_(ordinal)))


def sum_or_zero(c: Column | str) -> Column:
    """Sum where an all-null (or empty) group gives 0."""
    return F.coalesce(F.sum(col_(c)), F.lit(0))


def money(c: Column | str) -> Column:
    """A decimal money value as a double for reporting."""
    return col_(c).cast("double")


def round_half_even(x: Column | str, places: int) -> Column:
    """Round a double half-to-even on its binary value: 0.125 -> 0.12, 1.015 -> 1.01."""
    scale = float(10 ** places)
    return F.rint(col_(x) * F.lit(scale)) / F.lit(scale)


def month_key(ts: Column | str) -> Column:
    """Calendar month of a wall-clock time as ``yyyy-MM``."""
    return F.date_format(col_(ts), "yyyy-MM")


def weekday_number(ts: Column | str) -> Column:
    """Day of week of a wall-clock time, 0 = Monday to 6 = Sunday."""
    return F.weekday(col_(ts)).cast("int")


def short_label(c: Column | str, width: int = 8) -> Column:
    """The first ``width`` characters of an id, for chart labels."""
    return F.substring(col_(c), 1, width)
