"""Session helpers: the shared checkpoint folder and written intermediate stages."""

from pyspark.sql import functions as F

from starfold.session import checkpoint_dir, materialize, scratch_path


def test_checkpoint_folder_comes_from_the_session(spark):
    folder = checkpoint_dir(spark)
    assert folder
    assert scratch_path(spark, "stage").startswith(folder.rstrip("/"))
    assert scratch_path(spark, "stage") != scratch_path(spark, "stage")


def test_materialize_round_trips_and_cuts_lineage(spark):
    df = spark.range(100).withColumn("v", F.col("id") * 2).filter("id % 3 = 0")
    written = materialize(df, "test-stage")
    assert sorted(tuple(r) for r in written.collect()) == sorted(tuple(r) for r in df.collect())
    assert [(f.name, f.dataType) for f in written.schema] == [(f.name, f.dataType) for f in df.schema]
    assert "Filter" not in written._jdf.queryExecution().optimizedPlan().toString()
