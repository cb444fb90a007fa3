"""Where the corpus jobs keep what they derive once and read several times."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadflow.session import new_run_dir, ship_package


def saved(df: DataFrame, label: str) -> DataFrame:
    """``df`` written as Parquet under the cluster's shared folder and read back.

    Later steps then read the table instead of deriving it again, and a lost executor costs
    only the tasks that it ran.
    """
    spark = df.sparkSession
    path = new_run_dir(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def with_python_workers(spark: SparkSession) -> None:
    """Call before a job with Python functions: ships this package and bounds their batches.

    A batch holds 1,000 documents, so that a few very long texts in a row still fit a worker.
    """
    ship_package(spark)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")
