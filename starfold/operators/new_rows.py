"""Rating requests that name the id of a rating made earlier in the same feed.

Ids are given in the order of the inserts, so whether such a request applies depends on every insert
before it, and a delete that applies turns a later re-rating into another insert. Only the people who
send such requests are replayed, one request after the other; the inserts of all others are counted
beforehand. Replays repeat until the inserts stay the same, which takes one round more than such people
depend on each other, however many requests one of them chains.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starfold.operators.sequence import number_rows
from starfold.session import materialize

_COLUMNS = ("seq bigint, ts timestamp_ntz, user_id bigint, store_id bigint, kind string, rating_id bigint, "
            "orig_id bigint, new_ref boolean, inserts boolean, changed boolean, applies boolean")


def _replay(last_id: int):
    """Apply requests that come sorted by person and time. ``before`` counts all inserts before a
    submission as of the last round, in which ``inserts`` tells the person's own."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        user, rows, stores, own = None, {}, {}, 0
        for batch in batches:
            found: list[tuple[int | None, bool, bool]] = []
            for r in batch.to_pylist():
                if r["user_id"] != user:
                    # The row of each store, the store of each new row, and how many more inserts the
                    # person has made so far than in the last round.
                    user, rows, stores, own = r["user_id"], {}, {}, 0
                kind, store, inserts, applies = r["kind"], r["store_id"], False, False
                if r["new_ref"]:
                    store = stores.get(r["rating_id"])
                    applies = store is not None
                else:
                    row = rows.setdefault(store, r["orig_id"])
                    inserts = kind == "S" and row is None
                    applies = kind == "S" or row is not None and (kind == "D" or row == r["rating_id"])
                if inserts:
                    rows[store] = last_id + r["before"] + own + 1
                    stores[rows[store]] = store
                elif applies and kind in "DX":
                    stores.pop(rows[store], None)
                    rows[store] = None
                own += inserts - r["inserts"]
                found.append((store, inserts, applies))
            store, inserts, applies = zip(*found) if found else ((), (), ())
            columns = {n: batch.column(i) for i, n in enumerate(batch.schema.names) if n != "before"}
            old = columns["inserts"].to_pylist()
            columns |= {"store_id": pa.array(store, pa.int64()), "inserts": pa.array(inserts, pa.bool_()),
                        "changed": pa.array([a != b for a, b in zip(old, inserts)], pa.bool_()),
                        "applies": pa.array(applies, pa.bool_())}
            yield pa.record_batch(list(columns.values()), names=list(columns))
    return run


def find_targets(judged: DataFrame, refs: DataFrame, last_id: int, others: DataFrame | None = None
                 ) -> DataFrame | None:
    """``seq`` and ``store_id`` of the requests ``refs`` that apply, or None if none does.

    ``judged`` holds all other requests with their outcome as if ``refs`` did not exist. New rows are
    numbered from ``last_id`` + 1. ``others`` are inserts (``ts``, ``seq``) made outside ``judged``.
    """
    made = judged.filter("is_insert").select("ts", "seq", "user_id")
    if others is not None:
        made = made.unionByName(others, allowMissingColumns=True)
    # Every submission may become an insert; ids beyond their number are never given.
    most = last_id + judged.filter("kind = 'S'").count() + (others.count() if others is not None else 0)
    asked = refs.filter((F.col("rating_id") > last_id) & (F.col("rating_id") <= most))
    # Stored, they are known to be few, and all other requests stay where they are.
    people = materialize(asked.select("user_id").distinct(), "asking-people")
    linked = judged.join(people, "user_id", "left_semi").withColumn("inserts", F.col("is_insert")).unionByName(
        asked.withColumn("inserts", F.lit(False)), allowMissingColumns=True).select(
            "seq", "ts", "user_id", "store_id", "kind", "rating_id", "orig_id", "new_ref", "inserts")
    linked = materialize(linked, "linked-requests")
    if linked.filter("new_ref").isEmpty():
        return None
    order = [F.col("ts"), F.col("seq")]
    settled = materialize(made.join(people, "user_id", "left_anti").select("ts", "seq"), "settled-inserts")
    submitted = linked.filter("kind = 'S'").select("ts", "seq")
    ranked = number_rows(submitted, order, "rank").select("seq", "rank")
    while True:
        inserted = settled.unionByName(linked.filter("inserts").select("ts", "seq"))
        places = number_rows(submitted.withColumn("insert", F.lit(0)).unionByName(
            inserted.withColumn("insert", F.lit(1))), [*order, F.col("insert")], "place")
        before = places.filter("insert = 0").join(ranked, "seq").select(
            "seq", (F.col("place") - F.col("rank")).alias("before"))
        replayed = linked.join(before, "seq", "left").repartition("user_id").sortWithinPartitions(
            "user_id", "ts", "seq").mapInArrow(_replay(last_id), _COLUMNS)
        replayed = materialize(replayed, "replayed-requests")
        if replayed.filter("changed").isEmpty():
            found = replayed.filter("new_ref and applies").select("seq", "store_id")
            return None if found.isEmpty() else found
        # A request on a new row looks for its store again in the next round.
        linked = replayed.drop("changed", "applies")
