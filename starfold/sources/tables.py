"""Typed scans of the service's tables and request feeds.

A table lives at ``{root}/{name}.parquet`` (a file or a folder of part files) for Parquet, and at
``{root}/{name}`` for other formats. A table that was never written reads as empty, so a fresh
deployment and an incremental one run the same jobs.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starfold.schemas import SCHEMAS, struct_type

SNAPSHOT_TABLES = ("users", "stores", "ratings")


def table_path(root: str, name: str, fmt: str = "parquet") -> str:
    """Where table ``name`` lives under ``root``."""
    root = root.rstrip("/")
    return f"{root}/{name}.parquet" if fmt == "parquet" else f"{root}/{name}"


def empty_frame(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """An empty DataFrame with ``schema``, planned entirely in the JVM (no Python workers)."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    return spark.range(0).select(
        *[F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_table(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read one table with its declared schema; a missing table is an empty DataFrame."""
    schema = struct_type(name)
    try:
        return spark.read.schema(schema).format(fmt).load(table_path(root, name, fmt))
    except AnalysisException as exc:
        if "PATH_NOT_FOUND" in str(exc) or "Path does not exist" in str(exc):
            return empty_frame(spark, schema)
        raise


@dataclass(frozen=True)
class Tables:
    """The service's snapshot: people, stores and their star ratings."""

    users: DataFrame
    stores: DataFrame
    ratings: DataFrame

    def replace(self, **changes: DataFrame) -> Tables:
        """A copy with some tables swapped, e.g. after a merge."""
        return Tables(**{**self.__dict__, **changes})

    def register_views(self) -> None:
        """Expose the three tables to ``spark.sql`` under their names."""
        self.users.createOrReplaceTempView("users")
        self.stores.createOrReplaceTempView("stores")
        self.ratings.createOrReplaceTempView("ratings")


def load_tables(
    spark: SparkSession, root: str, fmt: str = "parquet", register: bool = False
) -> Tables:
    """Typed scan of users, stores and ratings under ``root``; optionally registers SQL views."""
    tables = Tables(*(read_table(spark, root, name, fmt) for name in SNAPSHOT_TABLES))
    if register:
        tables.register_views()
    return tables


def read_feed(spark: SparkSession, root: str, name: str, fmt: str = "parquet") -> DataFrame:
    """Read a request feed (rating_changes, signups, ...) with its declared schema."""
    if name not in SCHEMAS:
        raise ValueError(f"unknown table {name!r}")
    return read_table(spark, root, name, fmt)


def stream_table(spark: SparkSession, root: str, name: str, **options: str) -> DataFrame:
    """Read table ``name`` as a stream of Parquet files with its declared schema.

    A table that is a folder streams its files as they appear; a table stored as one file is
    streamed from ``root`` restricted to that file name (the file source only watches folders).
    """
    path = table_path(root, name)
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    reader = spark.readStream.schema(struct_type(name)).options(**options)
    if fs.exists(jvm_path) and not fs.getFileStatus(jvm_path).isDirectory():
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)
    return reader.parquet(path)
