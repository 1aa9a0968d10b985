"""A current-state table merged from append-only batches (latest load wins).

Keys are dealt to buckets by hash.  The table keeps two data sets under its folder:

* ``seen`` -- every distinct raw row ever merged (exact repeats once), by merge and bucket;
* ``current`` -- per key, the winning row and the number of distinct rows seen.

A merge only processes batch rows that are not yet in ``seen``, and reads and writes only
the buckets of their keys, under a new version number.  A reader takes each bucket from the
last committed version that holds it, so a failed merge never damages the table, and
untouched buckets stay the files they were.  The winner per key is combined with the stored
winner by the same ordering (a maximum), and the counts are added, so merging batches in any
order, or merging a batch twice, gives the same table as merging everything at once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _null_safe_equal(left: DataFrame, right: DataFrame, columns: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in columns])


class CurrentStateTable:
    """A keyed current-state table at ``path`` (a folder on shared storage)."""

    def __init__(self, spark: SparkSession, path: str, key: str, order: list[Column], buckets: int = 32):
        """``order`` ranks the rows of one key; the greatest wins (ties fall to the whole row).

        ``buckets`` is fixed for the life of the table.  A bucket is the least that a merge
        rewrites: a few hundred megabytes each suit large tables.
        """
        self.spark = spark
        self.path = path.rstrip("/")
        self.key = key
        self.order = order
        self.bucket = F.pmod(F.xxhash64(key), F.lit(buckets)).cast("int")

    def _version_path(self, version: int) -> str:
        return f"{self.path}/v{version:06d}"

    def _children(self, path: str) -> list[str]:
        """Names in a folder; none if it does not exist."""
        hpath = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        fs = hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        return [status.getPath().getName() for status in fs.listStatus(hpath)] if fs.exists(hpath) else []

    def _buckets(self, path: str) -> list[int]:
        return sorted(int(name.removeprefix("bucket=")) for name in self._children(path) if name.startswith("bucket="))

    def _versions(self) -> list[int]:
        """Committed version numbers, oldest first."""
        numbered = sorted(int(name[1:]) for name in self._children(self.path) if name.startswith("v") and name[1:].isdigit())
        return [v for v in numbered if "_COMMITTED" in self._children(self._version_path(v))]

    def latest_version(self) -> int:
        """The newest committed version number, 0 when the table is empty."""
        return max(self._versions(), default=0)

    def bucket_folders(self) -> dict[int, str]:
        """The folder that holds each bucket's current rows."""
        folders = {}
        for version in self._versions():
            current = f"{self._version_path(version)}/current"
            folders |= {b: f"{current}/bucket={b}" for b in self._buckets(current)}
        return folders

    def current(self, buckets: list[int] | None = None) -> DataFrame | None:
        """The current rows, of the listed buckets or all; None while there are none."""
        folders = [path for b, path in self.bucket_folders().items() if buckets is None or b in buckets]
        return self.spark.read.parquet(*folders) if folders else None

    def _not_seen(self, batch: DataFrame, version: int) -> DataFrame:
        """Distinct batch rows that no merge up to ``version`` had (later, uncommitted folders are ignored)."""
        if version == 0:
            return self._place(batch).distinct()
        touched = [r[0] for r in batch.select(self.bucket).distinct().collect()]
        seen = self.spark.read.option("basePath", f"{self.path}/seen").parquet(f"{self.path}/seen")
        seen = seen.where((F.col("merge_version") <= version) & F.col("bucket").isin(touched))
        batch = batch.distinct()
        return self._place(batch.join(seen, _null_safe_equal(batch, seen, batch.columns), "left_anti"))

    def _place(self, rows: DataFrame) -> DataFrame:
        """The rows brought together by bucket; grouping them by bucket and more needs no further shuffle."""
        return rows.withColumn("bucket", self.bucket).repartition("bucket")

    def _write(self, placed: DataFrame, path: str) -> None:
        placed.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("bucket").parquet(path)

    def _ranked(self, rows: DataFrame, columns: list[str], versions: Column) -> DataFrame:
        ranked = F.struct(
            *[o.alias(f"_o{i}") for i, o in enumerate(self.order)], F.struct(*columns).alias("row")
        )
        return rows.select(self.key, ranked.alias("_best"), versions.cast("bigint").alias("versions"))

    def merge(self, batch: DataFrame) -> DataFrame:
        """Merge one batch and return the new current state (as written)."""
        columns = batch.columns
        version = self.latest_version()
        nxt = version + 1
        # New distinct rows are appended to ``seen`` and read back, so the anti join runs once.
        fresh_path = f"{self.path}/seen/merge_version={nxt}"
        self._write(self._not_seen(batch, version), fresh_path)
        touched = self._buckets(fresh_path)
        if not touched:
            known = self.current()
            return batch.limit(0).withColumn("versions", F.lit(0).cast("bigint")) if known is None else known
        parts = self._ranked(self.spark.read.parquet(fresh_path), columns, F.lit(1))
        current = self.current(touched)
        if current is not None:
            parts = self._ranked(current, columns, F.col("versions")).unionByName(parts)
        combined = self._place(parts).groupBy("bucket", self.key).agg(F.max("_best").alias("_best"), F.sum("versions").alias("versions"))
        new_current = combined.select(
            *[F.col("_best.row").getField(c).alias(c) for c in columns], F.col("versions").cast("bigint"), "bucket"
        )
        out = self._version_path(nxt)
        self._write(new_current, f"{out}/current")
        self._mark_committed(out)
        return self.current()

    def _mark_committed(self, version_path: str) -> None:
        """Create the empty marker file that makes a version visible to readers."""
        jvm = self.spark.sparkContext._jvm
        marker = jvm.org.apache.hadoop.fs.Path(f"{version_path}/_COMMITTED")
        fs = marker.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        fs.create(marker, True).close()
