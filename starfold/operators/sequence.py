"""Gap-free row numbers in a total order without a single-partition window.

``Window.orderBy`` with no partition moves every row into one task. Instead the rows are
range-partitioned and sorted by a normal distributed sort, tagged with their partition and
offset inside it (``monotonically_increasing_id``), and checkpointed so the tags are fixed.
A table with one count per partition (bounded by the partition count, so it is broadcast
safely) gives each partition's starting number. Numbers within a key are the global number
minus the key's first number, which needs only a partially aggregated ``min`` per key; a key
holding a third of all rows is spread over many range partitions like any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starfold.session import checkpoint_dir, materialize

_LOW_BITS = (1 << 33) - 1


def number_rows(
    df: DataFrame,
    order: list[Column],
    column: str = "position",
    start: int = 1,
    keys: list[str] | None = None,
) -> DataFrame:
    """Add ``column``: start, start+1, ... in ``order`` (within each of ``keys`` if given).

    ``order`` must be a total order (end it with a unique column) for the numbers to be
    deterministic. The result is materialised in the checkpoint folder, which also cuts
    the lineage of whatever computed ``df``.
    """
    checkpoint_dir(df.sparkSession)
    keys = list(keys or [])
    full_order = [F.col(k).asc() for k in keys] + list(order)
    tagged = df.orderBy(*full_order).withColumn("_mid", F.monotonically_increasing_id())
    tagged = materialize(tagged, "numbered")
    part = F.shiftright("_mid", 33)
    counts = tagged.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select(
        "_part",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    numbered = tagged.join(F.broadcast(offsets), part == F.col("_part")).withColumn(
        "_global", F.col("_offset") + F.col("_mid").bitwiseAND(F.lit(_LOW_BITS))
    )
    if keys:
        firsts = numbered.groupBy(*keys).agg(F.min("_global").alias("_first"))
        firsts = firsts.select(
            *[F.col(k).alias(f"_k{i}") for i, k in enumerate(keys)], "_first"
        )
        cond = [numbered[k].eqNullSafe(firsts[f"_k{i}"]) for i, k in enumerate(keys)]
        numbered = numbered.join(firsts, cond).drop(*[f"_k{i}" for i in range(len(keys))])
        value = F.col("_global") - F.col("_first")
    else:
        value = F.col("_global")
    return numbered.withColumn(column, (value + F.lit(start)).cast("bigint")).drop(
        "_mid", "_part", "_offset", "_global", "_first"
    )
