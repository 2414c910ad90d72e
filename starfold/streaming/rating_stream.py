"""Structured Streaming over the rating request feed.

Requests arrive in delivery order, which is not ``(ts, seq)`` order: a late request can change
the outcome of requests already seen (a late delete turns a later re-rating into an insert).
Each micro-batch therefore recomputes only the (user, store) pairs its requests touch, from the
snapshot row and the pair's whole request history, with the same merge as the batch job. People who
named the id of a rating made in the feed are recomputed each time, as every late insert shifts those
ids. The result is the batch fold of everything received so far, whatever the arrival order or batch
boundaries.

State lives in a folder (shared storage on a cluster). A batch writes what it touched and nothing else;
the latest row of each key counts:

* ``log``: the distinct new requests, with the pair each one targets;
* ``pairs``: the row of each recomputed pair after the batch, null where it has none;
* ``inserts``: when each recomputed pair's rows were inserted, the index behind the ids of new rows;
* ``verdicts``: the reason of each recomputed request that is refused, null for accepted ones;
* ``totals``: number and sum of ratings of each store the batch changed, worked out from the rows that
  went and came, and whether an accepted request touched it (the emitted figures);
* ``commits/<batch>``: written last, holding the largest id issued. A batch whose marker exists is
  skipped when replayed, and an unfinished one is rewritten, so replays change nothing.

New rows are stored with ids above every id ever issued, so ids are never reused. Requests name new rows
by the ids that the batch job gives them.

Comments decide nothing. A stream that is run for the stores' figures alone can leave their text out of its
state (``comments=False``), which is then of no use for the ratings table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starfold.functions.measures import mean_or
from starfold.operators import changes as ch
from starfold.operators.validation import distinct_requests
from starfold.schemas import SCHEMAS
from starfold.session import materialize
from starfold.sources.tables import Tables, empty_frame, load_tables, stream_table

class _Files:
    """Small Hadoop FileSystem helper (works for local and shared storage alike)."""

    def __init__(self, spark: SparkSession, root: str):
        jvm = spark.sparkContext._jvm
        self._path = jvm.org.apache.hadoop.fs.Path
        self.root = root.rstrip("/")
        self.fs = self._path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    def exists(self, rel: str) -> bool:
        return self.fs.exists(self._path(f"{self.root}/{rel}"))

    def write_text(self, rel: str, text: str) -> None:
        out = self.fs.create(self._path(f"{self.root}/{rel}"), True)
        out.write(bytearray(text.encode("utf-8")))
        out.close()

    def read_text(self, rel: str) -> str:
        stream = self.fs.open(self._path(f"{self.root}/{rel}"))
        data = []
        while True:
            b = stream.read()
            if b < 0:
                break
            data.append(b)
        stream.close()
        return bytes(data).decode("utf-8")

    def committed(self) -> list[int]:
        path = self._path(f"{self.root}/commits")
        if not self.fs.exists(path):
            return []
        return sorted(int(found.getPath().getName()) for found in self.fs.listStatus(path)
                      if found.getPath().getName().isdigit())


PAIR = ["user_id", "store_id"]
_STATE = {
    "log": f"{SCHEMAS['rating_changes']}, pair_store BIGINT",
    "pairs": SCHEMAS["ratings"],
    "inserts": "user_id BIGINT, store_id BIGINT, ts TIMESTAMP_NTZ, seq BIGINT",
    "verdicts": "seq BIGINT, reason STRING",
    "totals": "store_id BIGINT, added BIGINT, stars BIGINT, touched BOOLEAN",
}
# The batch number of what the snapshot itself gives.
_SNAPSHOT = -1


class RatingFeedState:
    """Applies micro-batches of rating requests on top of a snapshot (see module docstring)."""

    def __init__(self, spark: SparkSession, snapshot_root: str, state_root: str, comments: bool = True):
        self.spark = spark
        self.comments = comments
        self.snapshot_root = snapshot_root
        self.state_root = state_root.rstrip("/")
        self.files = _Files(spark, self.state_root)

    def snapshot(self) -> Tables:
        t = load_tables(self.spark, self.snapshot_root)
        return t.replace(ratings=self._kept(t.ratings))

    def _kept(self, rows: DataFrame) -> DataFrame:
        return rows if self.comments else rows.withColumn("comment", F.lit(None).cast("string"))

    def latest(self) -> int | None:
        committed = self.files.committed()
        return committed[-1] if committed else None

    def _read(self, name: str, upto: int | None) -> DataFrame:
        """All rows of a state table up to a batch, with their ``batch``."""
        schema = StructType.fromDDL(f"{_STATE[name]}, batch BIGINT")
        if upto is None or not self.files.exists(name):
            return empty_frame(self.spark, schema)
        return self.spark.read.schema(schema).parquet(f"{self.state_root}/{name}").filter(
            F.col("batch") <= F.lit(upto))

    def _current(self, name: str, keys: list[str], upto: int | None) -> DataFrame:
        """The latest row of each key."""
        rows = self._read(name, upto)
        rest = F.struct(*[c for c in rows.columns if c not in keys])
        return rows.groupBy(*keys).agg(F.max_by(rest, "batch").alias("row")).select(*keys, "row.*")

    def _write(self, df: DataFrame, name: str, batch: int) -> DataFrame:
        """Write a batch's part of a state table and read it back."""
        path, schema = f"{self.state_root}/{name}/batch={batch}", StructType.fromDDL(_STATE[name])
        df.select(*[F.col(f.name).cast(f.dataType) for f in schema]).write.mode("overwrite").parquet(path)
        return self.spark.read.schema(schema).parquet(path)

    def current_ratings(self, version: int | None = None) -> DataFrame:
        """The ratings table after a batch, by default the last one."""
        if not self.comments:
            raise ValueError("this stream keeps no comments, so it cannot give the ratings table")
        changed = self._current("pairs", PAIR, self.latest() if version is None else version)
        kept = self.snapshot().ratings.join(changed, PAIR, "left_anti")
        return kept.unionByName(changed.filter("id is not null").select(*kept.columns))

    def current_rejects(self) -> DataFrame:
        return self._current("verdicts", ["seq"], self.latest()).filter("reason is not null").select(
            "seq", "reason")

    def emitted_stats(self) -> DataFrame:
        """Every store figure emitted so far, with the batch that emitted it."""
        return self._read("totals", self.latest()).filter("touched").select(
            "store_id", mean_or("stars", "added", 0.0).alias("average_rating"),
            F.col("added").alias("total_ratings"), "batch")

    def process(self, batch: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch (idempotent for a replayed ``batch_id``)."""
        if self.files.exists(f"commits/{batch_id}"):
            return
        prev, snap = self.latest(), self.snapshot()
        last_id = int(snap.ratings.agg(F.max("id")).first()[0] or 0)
        issued = last_id if prev is None else int(self.files.read_text(f"commits/{prev}"))
        if prev is None:
            self._write(ch.store_totals(snap.ratings).withColumn("touched", F.lit(False)), "totals", _SNAPSHOT)

        rows = snap.ratings.select(F.col("id").alias("rating_id"), F.col("user_id").alias("_ru"),
                                   F.col("store_id").alias("_rs"))
        by_id = F.col("action").isin("edit", "delete")
        fresh = distinct_requests(self._kept(batch)).join(self._read("log", prev).select("seq"), "seq", "left_anti")
        # Only requests that name a rating look for it.
        named = fresh.filter(by_id).join(rows, "rating_id", "left").withColumn(
            "pair_store", F.when(F.col("_ru") == F.col("user_id"), F.col("_rs"))).drop("_ru", "_rs")
        others = fresh.filter(~F.coalesce(by_id, F.lit(False))).withColumn("pair_store", F.col("store_id"))
        new = self._write(named.unionByName(others), "log", batch_id)

        log = self._read("log", prev).drop("batch").unionByName(new)
        naming = by_id & (F.col("rating_id") > last_id)
        people = log.filter(naming).select("user_id").distinct()
        targets = new.unionByName(log.join(people, "user_id", "left_semi")).filter("pair_store is not null")
        affected = materialize(targets.select("user_id", F.col("pair_store").alias("store_id")).distinct(),
                               "affected-pairs")
        # The pairs of new requests are affected; only earlier requests have to be looked up.
        history = self._read("log", prev).drop("batch").join(
            affected.withColumnRenamed("store_id", "pair_store"), ["user_id", "pair_store"], "left_semi").unionByName(
                new.filter("user_id is not null and pair_store is not null"))
        unpaired = new.filter(F.col("pair_store").isNull() & ~F.coalesce(naming, F.lit(False)))
        requests = history.unionByName(unpaired).unionByName(log.filter(naming)).drop("pair_store")

        before = snap.ratings.join(affected, PAIR, "left_semi")
        latest = self._current("pairs", PAIR, prev)
        elsewhere = self._read("inserts", prev).join(latest.select(*PAIR, "batch"), [*PAIR, "batch"], "left_semi").join(
            affected, PAIR, "left_anti").select("ts", "seq")
        merged = ch.merge_rating_changes(snap.replace(ratings=before), requests, id_base=issued,
                                         last_id=last_id, others=elsewhere)
        after = self._write(affected.join(merged.table, PAIR, "left"), "pairs", batch_id)
        inserts = self._write(merged.inserts.withColumnRenamed("created_at", "ts"), "inserts", batch_id)
        self._write(requests.select("seq").distinct().join(merged.rejected, "seq", "left"), "verdicts", batch_id)

        # What the pairs held before goes, what they hold now comes.
        known = latest.join(affected, PAIR, "left_semi")
        gone = before.join(known, PAIR, "left_anti").select("store_id", "rating").unionByName(
            known.filter("id is not null").select("store_id", "rating"))
        moved = gone.select("store_id", F.lit(-1).alias("added"), (-F.col("rating")).alias("stars")).unionByName(
            after.filter("id is not null").select("store_id", F.lit(1).alias("added"), F.col("rating").alias("stars")))
        moved = moved.withColumn("touched", F.lit(False)).unionByName(merged.touched.select(
            "store_id", F.lit(0).alias("added"), F.lit(0).alias("stars"), F.lit(True).alias("touched")))
        changed = moved.groupBy("store_id").agg(
            F.sum("added").alias("more"), F.sum("stars").alias("more_stars"), F.max("touched").alias("touched"))
        former = self._current("totals", ["store_id"], _SNAPSHOT if prev is None else prev).drop("touched", "batch")
        self._write(changed.join(former, "store_id", "left").select(
            "store_id", (F.coalesce("added", F.lit(0)) + F.col("more")).alias("added"),
            (F.coalesce("stars", F.lit(0)) + F.col("more_stars")).alias("stars"), "touched"), "totals", batch_id)
        merged.release()
        self.files.write_text(f"commits/{batch_id}", str(issued + inserts.count()))


def start_rating_stream(spark: SparkSession, source_root: str, snapshot_root: str,
                        state_root: str, checkpoint: str, max_files_per_trigger: int | None = None,
                        available_now: bool = True, comments: bool = True):
    """Start the stream over ``{source_root}/rating_changes.parquet`` (a folder of files that
    grows as requests are delivered). Returns ``(StreamingQuery, RatingFeedState)``."""
    state = RatingFeedState(spark, snapshot_root, state_root, comments)
    options = {"maxFilesPerTrigger": str(max_files_per_trigger)} if max_files_per_trigger else {}
    stream = stream_table(spark, source_root, "rating_changes", **options)
    writer = (stream.writeStream.foreachBatch(state.process)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute")
    return writer.start(), state


def final_store_stats(state: RatingFeedState) -> DataFrame:
    """The last emitted figures of every store (the stream's current per-store answer)."""
    emitted = state.emitted_stats()
    latest = emitted.groupBy("store_id").agg(
        F.max_by(F.struct("average_rating", "total_ratings"), F.col("batch")).alias("s"))
    return latest.select("store_id", "s.average_rating", "s.total_ratings")
