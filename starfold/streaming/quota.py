"""Request quota: hits per client in clock-aligned 15-minute windows, and how many the
service's limit of 100 per window would refuse. Batch and Structured Streaming share the same
window logic; the stream bounds its state with a watermark."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starfold.sources.tables import stream_table

# The service's rate limit: requests per client and window.
WINDOW = "15 minutes"
LIMIT = 100


def _quota_columns(window: str, limit: int):
    return [
        "client",
        F.col("window.start").cast("timestamp_ntz").alias("window_start"),
        F.col("hits"),
        F.greatest(F.col("hits") - F.lit(limit), F.lit(0)).cast("bigint").alias("rejected"),
    ]


def request_quota(requests: DataFrame, key: str = "client", window: str = WINDOW,
                  limit: int = LIMIT) -> DataFrame:
    """Per ``key`` and window with requests: hits and rejected = max(0, hits - limit)."""
    reqs = requests.dropDuplicates(["request_id"])
    counted = reqs.groupBy(F.col(key).alias("client"), F.window("ts", window)).agg(
        F.count(F.lit(1)).alias("hits"))
    return counted.select(*_quota_columns(window, limit))


REQUEST_QUOTA_SQL = """
WITH r AS (SELECT DISTINCT request_id, client, ts FROM request_log),
w AS (SELECT client, date_trunc('day', ts)
             + to_minutes(CAST(floor((hour(ts) * 60 + minute(ts)) / 15) * 15 AS BIGINT)) AS window_start
      FROM r)
SELECT client, window_start, count(*) AS hits, greatest(count(*) - 100, 0) AS rejected
FROM w GROUP BY 1, 2
"""


def stream_request_quota(spark: SparkSession, source_root: str, sink: str, checkpoint: str,
                         watermark: str = "7 days", window: str = WINDOW, limit: int = LIMIT,
                         available_now: bool = True):
    """Start a stream over the request log files that keeps the counts of all windows current.

    Each micro-batch writes the windows it changed, open ones included, to a folder of its own
    under ``sink``; a repeated batch replaces its folder. ``current_quota`` reads the latest
    counts. The watermark bounds the state and is how late a request may still arrive. Returns
    the running ``StreamingQuery``."""
    stream = stream_table(spark, source_root, "request_log").withColumn(
        "event_time", F.col("ts").cast("timestamp"))
    counted = (stream.withWatermark("event_time", watermark)
               .dropDuplicatesWithinWatermark(["request_id"])
               .groupBy(F.col("client"), F.window("event_time", window))
               .agg(F.count(F.lit(1)).alias("hits"))
               .select(*_quota_columns(window, limit)))

    def publish(batch: DataFrame, number: int) -> None:
        batch.write.mode("overwrite").parquet(f"{sink}/batch={number}")

    writer = (counted.writeStream.outputMode("update").foreachBatch(publish)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(
        processingTime="1 minute")
    return writer.start()


def current_quota(spark: SparkSession, sink: str) -> DataFrame:
    """The latest count of every window that the stream has written to ``sink``."""
    written = spark.read.schema("client STRING, window_start TIMESTAMP_NTZ, hits BIGINT, "
                                "rejected BIGINT, batch INT").parquet(sink)
    # Counts only grow, so the largest is the latest.
    return written.groupBy("client", "window_start").agg(
        F.max("hits").alias("hits"), F.max("rejected").alias("rejected"))
