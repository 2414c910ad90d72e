"""Sinks: typed tables written as new folders, and JSON documents that keep null fields."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starfold.schemas import SCHEMAS, struct_type
from starfold.sources.tables import table_path


def write_table(df: DataFrame, root: str, name: str, fmt: str = "parquet",
                mode: str = "errorifexists", partition_by: tuple[str, ...] = ()) -> str:
    """Write ``df`` as table ``name`` under ``root``, with a folder for each value of the columns
    ``partition_by``, and return its path.

    Known tables are cast to their declared schema first, so a merge can never publish a
    drifted type. The default mode refuses to replace an existing table: publish a new ``root``
    per version and switch readers to it, so a table is never rewritten while being read.
    """
    if name in SCHEMAS:
        schema = struct_type(name)
        df = df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
    path = table_path(root, name, fmt)
    df.write.mode(mode).format(fmt).save(path, partitionBy=list(partition_by) or None)
    return path


def read_written(spark: SparkSession, path: str, like: DataFrame, fmt: str = "parquet") -> DataFrame:
    """Read back a table written by ``write_table`` with the schema of ``like``."""
    return spark.read.schema(like.schema).format(fmt).load(path)


def export_json(df: DataFrame, path: str, mode: str = "errorifexists", compression: str = "none") -> str:
    """Write one JSON document per row; null fields are written as JSON null, not dropped.
    Timestamps keep microseconds. ``compression`` may be ``gzip`` for large exports."""
    (df.write.mode(mode)
     .option("ignoreNullFields", "false")
     .option("compression", compression)
     .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
     .json(path))
    return path


def read_json(spark: SparkSession, path: str, like: DataFrame) -> DataFrame:
    """Read JSON documents back with the column types of ``like``."""
    return (spark.read.schema(like.schema)
            .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS")
            .json(path))


def write_jdbc(df: DataFrame, url: str, table: str, mode: str = "append", partitions: int | None = None,
               **options: str) -> None:
    """Write ``df`` to a relational table over JDBC, ``partitions`` connections in parallel
    (``numPartitions``; defaults to the frame's partitioning)."""
    writer = df.write.format("jdbc").option("url", url).option("dbtable", table).options(**options)
    if partitions:
        writer = writer.option("numPartitions", partitions)
    writer.mode(mode).save()
