"""Column expressions used across the jobs.

They stay inside Spark's built-in functions so that every stage keeps whole
stage code generation; none of them calls Python per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3_600 * MICROS_PER_SECOND
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio_half_up(numerator: Column | str, denominator: Column | str, digits: int = 2) -> Column:
    """``numerator / denominator`` rounded half up to ``digits`` decimals, as a double.

    The rounding is done on the exact quotient in integer arithmetic,
    ``floor((2*10^d*n + m) / (2*m)) / 10^d``, so 23/40 gives 0.58 whatever the
    binary value of 0.575 is. A zero or NULL denominator gives NULL. Both
    inputs are non-negative counts.
    """
    n = _col(numerator).cast("long")
    m = _col(denominator).cast("long")
    scale = 10**digits
    num = n * F.lit(2 * scale) + m
    den = F.when(m != 0, m * F.lit(2))
    # num - pmod(num, den) is an exact multiple of den, so the division is exact.
    scaled = ((num - F.pmod(num, den)) / den).cast("long")
    return (scaled / F.lit(scale)).cast("double")


def one_decimal_label(value: Column | str) -> Column:
    """``value`` written with one decimal, NULL unless it is greater than 0.

    ``format_number`` with a pattern rounds the double's binary value with ties
    to even, as C's and Python's ``%.1f`` do: 0.25 gives '0.2', 0.35 gives
    '0.3' and 2.0 gives '2.0'. The pattern has no grouping separator.
    """
    v = _col(value)
    return F.when(v > 0, F.call_function("format_number", v, F.lit("0.0")))


def missing_reason(required: list[str]) -> Column:
    """Comma-joined names of the ``required`` columns that are NULL, in order.

    Empty when none is NULL.
    """
    return F.concat_ws(",", *[F.when(F.col(c).isNull(), F.lit(c)) for c in required])


def utc_date(ts: Column | str) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    micros = F.unix_micros(_col(ts))
    day = F.lit(MICROS_PER_DAY)
    return F.date_from_unix_date(((micros - F.pmod(micros, day)) / day).cast("int"))


def utc_hour_start(ts: Column | str) -> Column:
    """Timestamp truncated to the start of its UTC hour."""
    micros = F.unix_micros(_col(ts))
    return F.timestamp_micros(micros - F.pmod(micros, F.lit(MICROS_PER_HOUR)))


def whole_seconds_between(start: Column | str, end: Column | str) -> Column:
    """``end - start`` in whole seconds, rounded down."""
    diff = F.unix_micros(_col(end)) - F.unix_micros(_col(start))
    sec = F.lit(MICROS_PER_SECOND)
    return ((diff - F.pmod(diff, sec)) / sec).cast("long")


def cols_equal_null_safe(pairs: list[tuple[Column, Column]]) -> Column:
    """True when every pair is equal, two NULLs counting as equal."""
    cond = F.lit(True)
    for left, right in pairs:
        cond = cond & left.eqNullSafe(right)
    return cond


def accurate_mean(value: Column | str) -> Column:
    """Aggregate: the mean of a group's non-NULL values, independent of their order.

    ``avg`` adds values in whatever order the rows arrive, so a mean that lies
    next to a rounding boundary (a label of 8.55 printed with one decimal)
    can change with the partitioning. Here the group's values are collected,
    sorted by magnitude and summed with Neumaier's compensated summation, all
    with built-in functions, which gives the same, nearly exactly rounded
    mean on every run. Meant for small groups: the values of one group are
    held together.
    """
    v = _col(value)
    ordered = F.array_sort(
        F.collect_list(v),
        lambda a, b: F.when(F.abs(a) < F.abs(b), -1).when(F.abs(a) > F.abs(b), 1).otherwise(0),
    )

    def add(acc: Column, x: Column) -> Column:
        s, c = acc["s"], acc["c"]
        t = s + x
        lost = F.when(F.abs(s) >= F.abs(x), (s - t) + x).otherwise((x - t) + s)
        return F.struct(t.alias("s"), (c + lost).alias("c"))

    start = F.struct(F.lit(0.0).alias("s"), F.lit(0.0).alias("c"))
    total = F.aggregate(ordered, start, add, lambda acc: acc["s"] + acc["c"])
    n = F.size(ordered)
    return F.when(n > 0, total / n)
