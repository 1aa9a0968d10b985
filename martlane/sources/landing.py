"""Reading the landing tables.

A landing folder holds one Parquet data set per entity, ``<root>/<name>.parquet``.
Reads are lazy; Catalyst prunes columns and pushes filters into the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from martlane.schemas import ENTITIES

# Inferred schemas by (path, modification time): a job reads the same tables many
# times, and inferring a Parquet schema reads file footers each time.
_SCHEMAS: dict[tuple[str, int], T.StructType] = {}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def _modified(spark: SparkSession, path: str) -> int | None:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return None
    return int(fs.getFileStatus(hpath).getModificationTime())


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """The landing table ``name`` under ``root``.

    The schema is inferred once per version of the table (its modification
    time) and given to later reads.
    """
    path = table_path(root, name)
    stamp = _modified(spark, path)
    if stamp is None:
        return spark.read.parquet(path)
    key = (path, stamp)
    if key not in _SCHEMAS:
        _SCHEMAS[key] = spark.read.parquet(path).schema
    return spark.read.schema(_SCHEMAS[key]).parquet(path)


def read_all(spark: SparkSession, root: str, names: tuple[str, ...] | None = None) -> dict[str, DataFrame]:
    """Several landing tables by name (all nine entities by default)."""
    names = names or tuple(e.name for e in ENTITIES)
    return {n: read_table(spark, root, n) for n in names}
