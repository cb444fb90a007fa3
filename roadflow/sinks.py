"""Writing tables: whole replacement, clustering, date partitions and views.

Each sink runs its input once and returns the table read back from storage,
so later steps start from the written files rather than recomputing the
lineage, and an executor lost afterwards costs nothing.  Row counts come from
an ``Observation`` on the write itself, not from a second pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F


def _observed(df: DataFrame) -> tuple[DataFrame, Observation]:
    obs = Observation()
    return df.observe(obs, F.count(F.lit(1)).alias("rows")), obs


def write_table(df: DataFrame, path: str) -> tuple[DataFrame, int]:
    """Replace the Parquet table at ``path``; return it read back and its row count."""
    observed, obs = _observed(df)
    observed.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path), int(obs.get["rows"])


def write_clustered(df: DataFrame, path: str, cluster_by: list[str]) -> tuple[DataFrame, int]:
    """Replace the table, range-partitioned and sorted on ``cluster_by``.

    Files then hold disjoint, sorted key ranges, so Parquet min/max statistics
    let readers skip files and row groups when they filter on those keys.
    """
    clustered = df.repartitionByRange(*cluster_by).sortWithinPartitions(*cluster_by)
    return write_table(clustered, path)


def write_date_partitioned(
    df: DataFrame, path: str, partition_by: str, sort_by: list[str]
) -> tuple[DataFrame, int]:
    """Replace the table as one folder per ``partition_by`` value, rows sorted on ``sort_by``.

    Filters on the date column then prune whole folders.
    """
    observed, obs = _observed(df.repartition(partition_by).sortWithinPartitions(partition_by, *sort_by))
    observed.write.mode("overwrite").partitionBy(partition_by).parquet(path)
    back = df.sparkSession.read.schema(df.schema).parquet(path).select(*df.columns)
    return back, int(obs.get["rows"])


def _fs(spark, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return jvm, p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def has_partitions(spark, path: str) -> bool:
    """Whether the partitioned table at ``path`` holds at least one committed partition folder."""
    _, p, fs = _fs(spark, path)
    if not fs.exists(p):
        return False
    return any(
        st.isDirectory() and "=" in st.getPath().getName() and not st.getPath().getName().startswith(".")
        for st in fs.listStatus(p)
    )


def complete_tables(spark, folder: str) -> list[str]:
    """The tables directly under ``folder`` that their writer finished, by its ``_SUCCESS`` marker, in order of name."""
    jvm, p, fs = _fs(spark, folder)
    if not fs.exists(p):
        return []
    found = [status.getPath().toString() for status in fs.listStatus(p) if status.isDirectory()]
    return sorted(path for path in found if fs.exists(jvm.org.apache.hadoop.fs.Path(path + "/_SUCCESS")))


def stored_bytes(spark, path: str) -> int:
    _, p, fs = _fs(spark, path)
    return fs.getContentSummary(p).getLength()


def write_finished(spark, path: str) -> bool:
    """Whether the job that wrote the table at ``path`` as a whole ended, by its ``_SUCCESS`` marker."""
    _, marker, fs = _fs(spark, path + "/_SUCCESS")
    return fs.exists(marker)


def table_written(spark, path: str) -> bool:
    """Whether a complete table is at ``path``: its writer's ``_SUCCESS`` marker, or committed partitions."""
    return write_finished(spark, path) or has_partitions(spark, path)


def publish_view(df: DataFrame, name: str) -> DataFrame:
    """Make ``df`` queryable by name from SQL in this session."""
    df.createOrReplaceTempView(name)
    return df
