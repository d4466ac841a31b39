"""Column-level helpers. All are built-in Spark expressions, so they stay inside
whole-stage code generation; none is a Python UDF."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

# The platform keeps this share of every order's gross price.
PLATFORM_FEE_RATE = Decimal("0.1")
# The watermark an empty log stands for: everything is newer than it.
WATERMARK_FLOOR = dt.datetime(1900, 1, 1)
MONTH_FORMAT = "yyyy-MM"


def col_of(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def days_between(end, start) -> Column:
    """Whole days from ``start`` to ``end``; NULL if either is NULL, may be negative."""
    return F.datediff(col_of(end), col_of(start))


def month_label(date) -> Column:
    """'YYYY-MM' of a date (upper-case MM: lower-case is minutes)."""
    return F.date_format(col_of(date), MONTH_FORMAT)


def apply_rate(amount, rate: Decimal = PLATFORM_FEE_RATE) -> Column:
    """Exact decimal multiplication; a Python float here would turn the result into a double."""
    return col_of(amount) * F.lit(Decimal(rate))


def to_money(amount, precision: int = 15) -> Column:
    """Round half up to cents with overflow checking (ANSI cast)."""
    return col_of(amount).cast(f"decimal({precision},2)")


def case_flag(condition: Column) -> Column:
    """1 when the condition is true, else 0; an unknown condition gives 0."""
    return F.when(condition, F.lit(1)).otherwise(F.lit(0))


def coalesce_default(value, default) -> Column:
    return F.coalesce(col_of(value), default if isinstance(default, Column) else F.lit(default))


def greatest_stamp(*stamps) -> Column:
    """Row-wise maximum that skips NULLs."""
    return F.greatest(*[col_of(s) for s in stamps])


def stamp_literal(value) -> Column:
    """A zone-less timestamp literal, comparable with ``load_dttm`` columns."""
    if isinstance(value, Column):
        return value.cast("timestamp_ntz")
    if isinstance(value, dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    return F.lit(str(value)).cast("timestamp_ntz")


def date_literal(value) -> Column:
    if isinstance(value, (dt.date, dt.datetime)):
        value = value.strftime("%Y-%m-%d")
    return F.lit(str(value)).cast("date")


def differs(a, b) -> Column:
    """NULL-safe inequality: NULL and NULL are equal, NULL and a value differ."""
    return ~col_of(a).eqNullSafe(col_of(b))


def any_differs(pairs) -> Column:
    out = F.lit(False)
    for a, b in pairs:
        out = out | differs(a, b)
    return out


def all_not_null(columns) -> Column:
    out = F.lit(True)
    for c in columns:
        out = out & col_of(c).isNotNull()
    return out


def any_null(columns) -> Column:
    return ~all_not_null(columns)


def status_is(status_col, value: str) -> Column:
    """Exact, case-sensitive status match; NULL matches nothing."""
    return col_of(status_col) == F.lit(value)


def status_not_done(status_col, done: str = "done") -> Column:
    """A non-NULL status other than done; unknown values count, NULL does not."""
    return col_of(status_col) != F.lit(done)


def count_where(condition: Column) -> Column:
    """Number of rows where ``condition`` is true, 0 (never NULL) when none."""
    return F.count_if(condition)


def months_between_periods(later_period, earlier_period) -> Column:
    """Whole months between two 'YYYY-MM' labels."""
    later = F.to_date(F.concat(col_of(later_period), F.lit("-01")))
    earlier = F.to_date(F.concat(col_of(earlier_period), F.lit("-01")))
    return F.months_between(later, earlier).cast("int")
