"""Getting the service's tables in and out: typed snapshot ingest, partitioned JDBC reads and
JSON export."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starfold.schemas import struct_type
from starfold.sources.sinks import export_json, read_json, write_table
from starfold.sources.tables import SNAPSHOT_TABLES, Tables, load_tables


def ingest_snapshot(spark: SparkSession, source_root: str, target_root: str,
                    fmt: str = "parquet") -> tuple[Tables, DataFrame]:
    """Read users, stores and ratings with their declared schemas (a missing table is empty),
    write them as typed tables under ``target_root``, register them as SQL views, and report
    ``(table_name, rows)``. Values are kept exactly as stored."""
    source = load_tables(spark, source_root, fmt)
    for name in SNAPSHOT_TABLES:
        write_table(getattr(source, name), target_root, name)
    written = load_tables(spark, target_root, register=True)
    counts = reduce(DataFrame.unionByName, [
        getattr(written, name).agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), "rows")
        for name in SNAPSHOT_TABLES
    ])
    return written, counts


def read_jdbc(spark: SparkSession, url: str, table: str, partitions: int,
              column: str = "id", **options: str) -> DataFrame:
    """Copy ``table`` out of a relational database with ``partitions`` parallel range reads on
    ``column``.

    The id range is asked of the database first (one tiny query), then Spark issues one
    ``WHERE column >= a AND column < b`` read per partition. Rows are cast to the declared
    schema when ``table`` is one of the service's tables.
    """
    bounds = (spark.read.format("jdbc").option("url", url).options(**options)
              .option("query", f"SELECT MIN({column}) AS lo, MAX({column}) AS hi FROM {table}")
              .load().first())
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table).options(**options)
    if bounds is None or bounds[0] is None:
        df = reader.load()
    else:
        df = (reader.option("partitionColumn", column)
              .option("lowerBound", int(bounds[0])).option("upperBound", int(bounds[1]) + 1)
              .option("numPartitions", max(1, partitions)).load())
    try:
        schema = struct_type(table)
    except KeyError:
        return df
    cols = {c.lower(): c for c in df.columns}
    return df.select(*[F.col(cols[f.name.lower()]).cast(f.dataType).alias(f.name)
                       for f in schema.fields])


def export_store_summary_json(summary: DataFrame, path: str) -> DataFrame:
    """Write store summaries as JSON documents with explicit nulls; return them read back."""
    cols = ["id", "name", "email", "address", "owner_id", "total_ratings", "average_rating",
            "created_at", "updated_at"]
    docs = summary.select(*cols)
    export_json(docs, path)
    return read_json(docs.sparkSession, path, docs)
