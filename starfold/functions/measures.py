"""Shared column expressions: exact means, exact rounding, time windows and per-key ordering."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# The snapshot's export time; the default "now" of every time-windowed figure.
AS_OF = dt.datetime(2024, 4, 1, 0, 0, 0)


def ts_ntz(value: dt.datetime | str) -> Column:
    """A TIMESTAMP_NTZ literal."""
    if isinstance(value, dt.datetime):
        value = value.isoformat(sep=" ")
    return F.lit(value).cast("timestamp_ntz")


def window_start(as_of: dt.datetime, days: int) -> Column:
    """``as_of - days``: the inclusive lower bound of a "last N days" figure (no upper bound)."""
    if int(days) != days or days < 0:
        raise ValueError("days must be a non-negative integer")
    return ts_ntz(as_of - dt.timedelta(days=int(days)))


def in_last_days(ts: Column | str, as_of: dt.datetime, days: int) -> Column:
    """``ts >= as_of - days``. A null timestamp gives null, which a filter, ``when`` or
    ``count_if`` treats as outside; the plain comparison is kept so filters reach the scan."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return ts >= window_start(as_of, days)


def ratio(num: Column | str, den: Column | str) -> Column:
    """``num / den`` as a double, null when ``den`` is 0 or null."""
    return F.try_divide(F.col(num) if isinstance(num, str) else num,
                        F.col(den) if isinstance(den, str) else den).cast("double")


def mean_or(total: Column | str, count: Column | str, default: float | None) -> Column:
    """Exact mean ``sum / count`` with ``default`` when there is nothing to average."""
    m = ratio(total, count)
    return m if default is None else F.coalesce(m, F.lit(float(default)))


def fraction_order(num: Column, den: Column) -> Column:
    """A value that orders fractions of 0 to 1 exactly, for whole numbers below 2^31: two digits of the
    quotient to the base 2^31. Doubles would make close fractions of large numbers equal."""
    base = F.lit(1 << 31)
    digit, rest = F.floor((num * base - F.pmod(num * base, den)) / den), F.pmod(num * base, den)
    return F.struct(digit.alias("high"), F.floor((rest * base - F.pmod(rest * base, den)) / den).alias("low"))


def _dec(c: Column) -> Column:
    return c.cast("decimal(20,0)")


def round_ratio(num: Column, den: Column, places: int = 0) -> Column:
    """``num / den`` rounded half away from zero to ``places`` decimals, on the exact fraction.

    Works in integer decimal arithmetic, so 23/20 gives 1.2 (not the binary double's 1.1)
    and 23 of 40 as a percentage gives 58. Null when ``den`` is 0 or null.
    """
    scale = 10**places
    n = _dec(num) * F.lit(scale).cast("decimal(20,0)")
    d = _dec(den)
    a = F.abs(n) * 2 + d
    b = d * 2
    q = (a - F.pmod(a, b)) / b
    signed = F.when(n < 0, -q).otherwise(q)
    out = (signed / F.lit(scale)).cast("double")
    return F.when(d != 0, out)


def newest_first(ts: str = "created_at", key: str = "id") -> list[Column]:
    """Newest first with null timestamps first, ties by ascending id."""
    return [F.col(ts).desc_nulls_first(), F.col(key).asc()]


def top_k_per_key(
    df: DataFrame, keys: list[str], order: list[Column], k: int | None, rank_col: str = "rank"
) -> DataFrame:
    """Rank rows within each key by ``order`` and keep ranks 1..k (all ranks when k is None).

    ``row_number`` with a ``<= k`` filter lets Spark insert a partial group limit before the
    shuffle, so a hot key ships at most k rows per map task.
    """
    w = Window.partitionBy(*keys).orderBy(*order)
    ranked = df.withColumn(rank_col, F.row_number().over(w))
    if k is not None:
        if k < 1:
            raise ValueError("k must be at least 1")
        ranked = ranked.filter(F.col(rank_col) <= k)
    return ranked


def count_if(cond: Column) -> Column:
    """Number of rows where ``cond`` holds (0, never null)."""
    return F.count(F.when(cond, F.lit(1)))


def with_one_row(df: DataFrame, *one_row: DataFrame) -> DataFrame:
    """Attach the columns of frames that hold exactly one row (global aggregates) to every row
    of ``df``. Each is broadcast: its size is one row by construction, so the join never
    becomes a Cartesian product of shuffled sides."""
    for other in one_row:
        df = df.crossJoin(F.broadcast(other))
    return df
