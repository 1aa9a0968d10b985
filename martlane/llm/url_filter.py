"""Allow and block lists for web addresses.

A list entry is a canonical address: a lower-case host and the beginning of a path, such as
``example.org/en/``.  It fits the host and all its subdomains if the address's path starts
with the entry's, and the longest fitting entry decides.

Every address is cut into the forms that could be listed.  A blocked Bloom filter of the
list discards nearly all of them within the scan, and an exact hash join with the list
removes those that passed by mistake.

Defined results for odd input: a null address or one without ``://`` has an empty host and
path, which no entry fits; of equal entries with different verdicts, "block" holds; an empty
list or table is fine; repeated addresses are judged once; a column named _decided is lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlane.llm.membership import build_filter, maybe_listed
from martlane.session import run_folder
from martlane.sources.tables import materialize

_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def url_host(url: Column) -> Column:
    """What follows the first ``://`` up to ``/``, ``?``, ``#`` or the end, with A-Z lower-cased."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), "://([^/?#]*)", 1)
    return F.translate(host, _UPPER, _UPPER.lower())


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), "://[^/?#]*([^?#]*)", 1)


def judge_urls(pages: DataFrame, entries: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """``pages`` with the columns host, path, rule and verdict (existing ones are replaced).

    ``entries`` has host, path (from its slash on, or empty) and verdict ("allow" or "block").
    ``rule`` is the deciding entry as host and path; addresses that no entry fits have no rule and get ``default``.
    """
    spark = pages.sparkSession
    listed = entries.groupBy(F.concat("host", "path").alias("rule")).agg(F.max("verdict").alias("verdict"))
    # The forms to look up: how many host labels and how many path characters entries have.
    labels = F.size(F.split("host", "\\."))
    shapes = entries.agg(F.collect_set(labels).alias("labels"), F.collect_set(F.length("path")).alias("characters"), F.count(F.lit(1)).alias("n")).first()
    pages = pages.drop("host", "path", "rule", "verdict").withColumns({"host": url_host(F.col(url)), "path": url_path(F.col(url))})
    if not shapes.n:
        return pages.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit(default)})

    hosts = [F.when(labels >= n, F.substring_index("host", ".", -n)) for n in sorted(shapes.labels)]
    lengths = F.filter(F.lit(sorted(shapes.characters)), lambda n: n <= F.length("path"))
    paths = F.transform(lengths, lambda n: F.substring("path", F.lit(1), n))
    addresses = pages.select("host", "path").where("host <> ''").distinct()
    begun = addresses.withColumn("begin", F.explode(F.array_compact(F.array(*hosts))))
    asked = begun.withColumn("end", F.explode(paths)).withColumn("form", F.concat("begin", "end"))
    passed = maybe_listed(asked, F.col("form"), build_filter(listed, "rule", shapes.n))
    decided = (
        passed.join(listed, F.col("form") == F.col("rule"))
        .groupBy("host", "path")
        .agg(F.max_by(F.struct("rule", "verdict"), F.length("rule")).alias("_decided"))
    )
    # As a written table, the decided addresses are broadcast if they are few; if not, Spark can split the pages
    # of one frequent address.
    decided = materialize(decided, run_folder(spark, "decided_addresses"))
    return (
        pages.join(decided, ["host", "path"], "left")
        .withColumns({"rule": F.col("_decided.rule"), "verdict": F.coalesce("_decided.verdict", F.lit(default))})
        .drop("_decided")
    )
