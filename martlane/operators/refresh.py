"""A model kept current load by load, without building it again from all rows.

The model has a key, and the rows of one key depend only on source rows with that key, as
an order's row depends on its header and items.  Keys are dealt to buckets by hash.  A load
therefore concerns only the buckets of its own keys: their stored source rows are read, the
keys that the load names are built again, and these buckets are written anew.  All other
buckets stay the files they were.

Every merge writes fresh folders and is then published by one small record.  A merge that
breaks off leaves nothing behind that a reader sees, and can be repeated.  Merging a load
again replaces its former rows, so the order of the loads and repeated loads make no difference.

Rows and model are tables bucketed by the key.  A load's rows are shuffled once, when they
are stored; from then on stored rows, model and named keys meet bucket by bucket, without a
shuffle or a sort of what was stored before.

    <path>/rows/part=<merge>     source rows of one load, a file per bucket
    <path>/model/part=<merge>    the model's rows in the buckets that the load touched
    <path>/merges                published merges
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MERGES = (
    "version long, load string, part string, buckets array<int>, new_keys long, changed_keys long, total_keys long, "
    "model_rows long, rows_schema string, model_schema string"
)


class RefreshedModel:
    """The stored model of ``build(tables)``, whose rows for a ``key`` depend only on source rows with that key."""

    def __init__(self, spark: SparkSession, path: str, key: str, build: Callable[[dict[str, DataFrame]], DataFrame], buckets: int = 32):
        self.spark, self.path, self.key, self.build, self.buckets = spark, path.rstrip("/"), key, build, buckets
        # The list of merges exists from the start; its first record is none.
        self._append(Row(version=0))

    def _append(self, merge: Row) -> None:
        known = merge.asDict()
        row = [F.lit(known.get(c.name)).cast(c.dataType).alias(c.name) for c in T.StructType.fromDDL(MERGES)]
        self.spark.range(1, numPartitions=1).select(*row).write.parquet(f"{self.path}/merges/{uuid.uuid4().hex}")

    def merges(self) -> DataFrame:
        """One row per published merge: the load, and how many keys it added and changed and the model then had."""
        return self.spark.read.schema(MERGES).parquet(f"{self.path}/merges/*").where("version > 0")

    def _published(self) -> list[Row]:
        return sorted(self.merges().collect(), key=lambda m: m.version)

    def _read(self, kind: str, schema: str, live: Column) -> DataFrame:
        return self.spark.read.schema(T.StructType.fromJson(json.loads(schema))).parquet(f"{self.path}/{kind}").where(live)

    def _live(self, merges: list[Row], buckets: list[int] | None = None) -> Column:
        """Whether a stored row is the model's: each bucket counts as the last merge that touched it left it."""
        newest = {b: m.part for m in merges for b in m.buckets if buckets is None or b in buckets}
        live = F.lit(False)
        for part in sorted(set(newest.values())):
            live |= (F.col("part") == part) & F.col("bucket").isin([b for b, p in newest.items() if p == part])
        return live

    def read(self) -> DataFrame:
        """The whole model as of the last merge; at least one load must have been merged."""
        merges = self._published()
        return self._read("model", merges[-1].model_schema, self._live(merges)).drop("part", "bucket", "_rebuilt")

    def _bucket(self, key: str) -> Column:
        """The bucket that Spark's bucketed tables give a key."""
        return F.pmod(F.hash(key), F.lit(self.buckets)).alias("bucket")

    @contextmanager
    def _table(self, kind: str, key: str, schema: T.StructType, parts: list[str]) -> Iterator[str]:
        """Name the stored rows of ``parts`` as a bucketed table for the time of one merge; its files outlast the name."""
        name = f"refreshed_{kind}_{uuid.uuid4().hex}"
        self.spark.sql(
            f"CREATE TABLE {name} ({schema.toDDL()}, part STRING) USING parquet OPTIONS (compression 'zstd') PARTITIONED BY (part) "
            f"CLUSTERED BY (`{key}`) INTO {self.buckets} BUCKETS LOCATION '{self.path}/{kind}'"
        )
        try:
            if parts:
                self.spark.sql(f"ALTER TABLE {name} ADD " + " ".join(f"PARTITION (part = '{p}')" for p in parts))
            yield name
        finally:
            self.spark.sql(f"DROP TABLE {name}")

    def _stack(self, tables: dict[str, DataFrame]) -> DataFrame:
        """All source rows in one table: the key, its bucket, and a struct column per source, one of them filled."""
        stacked = None
        for name, table in tables.items():
            own = {n: F.struct(*t.columns) if n == name else F.lit(None).cast(t.schema) for n, t in tables.items()}
            rows = table.select(F.col(self.key).alias("_key"), self._bucket(self.key), *[c.alias(n) for n, c in own.items()])
            stacked = rows if stacked is None else stacked.unionByName(rows)
        return stacked

    def merge(self, load: str, tables: dict[str, DataFrame]) -> None:
        """Add the rows of one load, ``tables`` by source name; all loads have the same sources and columns."""
        done, part = self._published(), uuid.uuid4().hex
        # The last merge of every load holds its rows; those of this load's former merge give way.
        rows_of = {m.load: m.part for m in done}
        former = [p for p in [rows_of.pop(load, None)] if p]
        new = self._stack(tables)
        with self._table("rows", "_key", new.schema, [*rows_of.values(), *former]) as rows_table:
            new.repartition(self.buckets, "_key").withColumn("part", F.lit(part)).write.insertInto(rows_table)
            stored = self.spark.table(rows_table)
            named = stored.where(F.col("part").isin([part, *former]))
            touched = sorted(r.bucket for r in named.select("bucket").distinct().collect())
            # The keys of one load are looked up by hash, so that stored rows are only read past them.
            keys = named.select("_key").distinct().hint("shuffle_hash")
            rows = stored.where(F.col("part").isin([part, *rows_of.values()]) & F.col("bucket").isin(touched)).join(keys, "_key", "left_semi")
            sources = {}
            for n, t in tables.items():
                columns = [F.col("_key").alias(c) if c == self.key else F.col(f"{n}.{c}") for c in t.columns]
                sources[n] = rows.where(F.col(n).isNotNull()).select(*columns)
            rebuilt = self.build(sources).withColumns({"_rebuilt": F.lit(True), "bucket": self._bucket(self.key)})
            named_keys = keys.withColumnRenamed("_key", self.key).hint("shuffle_hash")
            with self._table("model", self.key, rebuilt.schema, sorted({m.part for m in done})) as model_table:
                before = self.spark.table(model_table).where(self._live(done, touched)).drop("part")
                kept = before.join(named_keys, self.key, "left_anti").withColumn("_rebuilt", F.lit(False)).select(*rebuilt.columns)
                model = rebuilt.repartition(self.buckets, self.key).union(kept).withColumn("part", F.lit(part))
                model.write.insertInto(model_table)
                after = self.spark.table(model_table).where((F.col("part") == part) & F.col("_rebuilt"))
                change = self._compare(before.join(named_keys, self.key, "left_semi"), after)
        last = done[-1] if done else Row(version=0, total_keys=0, model_rows=0)
        self._append(
            Row(
                version=last.version + 1,
                load=load,
                part=part,
                buckets=touched,
                new_keys=change.new_keys,
                changed_keys=change.changed_keys,
                total_keys=last.total_keys + change.new_keys - change.lost_keys,
                model_rows=last.model_rows + change.more_rows,
                rows_schema=new.schema.json(),
                model_schema=after.schema.json(),
            )
        )

    def _compare(self, before: DataFrame, after: DataFrame) -> Row:
        """Keys that are new, lost or have other rows than before, and by how much the rows grew."""
        columns = [c for c in after.columns if c not in {"part", "bucket", "_rebuilt"}]

        def content(model: DataFrame, n: str, digest: str) -> DataFrame:
            # Equal sets of rows have equal sums of row hashes; null takes no part in a hash, so its place is hashed too.
            row = F.xxhash64(*columns, *[F.col(c).isNull() for c in columns]).cast("decimal(38,0)")
            return model.groupBy(self.key).agg(F.count(F.lit(1)).alias(n), F.sum(row).alias(digest))

        both = content(before, "n", "digest").join(content(after, "m", "other"), self.key, "full_outer")
        return both.agg(
            F.count_if(F.col("n").isNull()).alias("new_keys"),
            F.count_if(F.col("m").isNull()).alias("lost_keys"),
            F.count_if((F.col("n") != F.col("m")) | (F.col("digest") != F.col("other"))).alias("changed_keys"),
            F.coalesce(F.sum(F.coalesce("m", F.lit(0)) - F.coalesce("n", F.lit(0))), F.lit(0)).alias("more_rows"),
        ).first()
