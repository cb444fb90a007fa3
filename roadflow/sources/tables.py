"""Reading the raw tables with declared schemas.

Every table is one Parquet dataset named ``<root>/<name>.parquet``.  Declaring
the schema keeps reads stable across files and lets Spark prune columns and
push filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from roadflow.schemas import TABLE_SCHEMAS


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read raw table ``name`` under ``root``, with its declared schema if it has one."""
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


def load_landed(spark: SparkSession, reader, root: str, name: str) -> DataFrame:
    """Load the files of table ``name`` under ``root`` with ``reader``, a batch or a stream reader.

    A table that is a folder is read from that folder.  Otherwise its files lie in ``root``
    itself, where more may land, and their names start with the table's.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table_path(root, name))
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(path) and fs.getFileStatus(path).isDirectory():
        return reader.parquet(table_path(root, name))
    return reader.option("pathGlobFilter", f"{name}*.parquet").parquet(root)


def count_loads(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "count_loads")


def road_loads(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "road_loads")


def road_links(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "road_links")


def boundaries(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "boundaries")


def borough_areas(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "borough_areas")


def count_pages(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "count_pages")
