"""Distinct customers of any set of months and places, from one stored summary.

Counts of distinct customers can't be added up: who buys in two months is one customer of the
year.  Sets can be merged, though.  Every person gets a number, and the summary holds, for
each month and city, the set of its customers as bits at their numbers.  Merging sets is an OR of
bits, which Spark does in its aggregates, and counting their bits is exact.

Numbers follow the places: persons of one city have neighbouring numbers, so a city's set
fills few pages of 32,768 bits and stays small, however many persons there are overall.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from martlane.session import run_folder
from martlane.sources.tables import materialize

PLACES = ("customer_state", "customer_city")


def number_persons(rows: DataFrame) -> DataFrame:
    """(customer_unique_id, number): persons of ``rows`` numbered from 1, ordered by place as nearly as files allow."""
    persons = rows.where(F.col("customer_unique_id").isNotNull()).groupBy("customer_unique_id").agg(F.min(F.struct(*PLACES)).alias("place"))
    ordered = persons.repartitionByRange("place", "customer_unique_id").sortWithinPartitions("place", "customer_unique_id")
    written = materialize(ordered, run_folder(rows.sparkSession, "numbered_persons"))
    # A person's number is its row in its file after all rows of earlier files; only one count per file is sorted.
    placed = written.select("customer_unique_id", F.col("_metadata.file_path").alias("file"), F.col("_metadata.row_index").alias("row"))
    files = placed.groupBy("file").agg(F.count(F.lit(1)).alias("n"))
    before = files.select("file", (F.sum("n").over(Window.orderBy("file")) - F.col("n")).alias("before"))
    return placed.join(before, "file").select("customer_unique_id", (F.col("before") + F.col("row") + 1).alias("number"))


def customer_sets(fact: DataFrame) -> DataFrame:
    """The summary: month ('yyyy-MM', or null), customer_state, customer_city, page and the page's bits.

    ``fact`` has order_purchase_timestamp, customer_unique_id and the place.  Places and months
    without any known person keep a row without bits.
    """
    month = F.date_format("order_purchase_timestamp", "yyyy-MM").alias("month")
    bought = fact.select(month, *PLACES, "customer_unique_id").distinct()
    numbered = bought.join(number_persons(fact), "customer_unique_id", "left")
    page = F.call_function("bitmap_bucket_number", F.col("number")).alias("page")
    sets = numbered.where("number IS NOT NULL").groupBy("month", *PLACES, page).agg(
        F.call_function("bitmap_construct_agg", F.call_function("bitmap_bit_position", F.col("number"))).alias("bits")
    )
    unknown = numbered.where("number IS NULL").select("month", *PLACES, F.lit(None).cast("long").alias("page"), F.lit(None).cast("binary").alias("bits"))
    return sets.unionByName(unknown.distinct())


def count_customers(sets: DataFrame, by: list[str]) -> DataFrame:
    """Distinct customers per combination of ``by``, columns of the summary or made from them."""
    merged = sets.groupBy(*by, "page").agg(F.call_function("bitmap_or_agg", F.col("bits")).alias("bits"))
    known = F.when(F.col("page").isNotNull(), F.call_function("bitmap_count", F.col("bits")))
    return merged.groupBy(*by).agg(F.coalesce(F.sum(known), F.lit(0)).alias("customers"))


def distinct_customers_by_period(sets: DataFrame) -> DataFrame:
    """Customers of every month, year and all time, by city, state and overall."""
    month = F.col("month")
    periods = F.array_compact(F.array(month, F.substring(month, 1, 4), F.lit("all")))
    state, city = (F.col(c) for c in PLACES)
    none = F.lit(None).cast("string")
    levels = {"city": (state, city), "state": (state, none), "all": (none, none)}
    places = F.array(*[F.struct(F.lit(n).alias("level"), s.alias("state"), c.alias("city")) for n, (s, c) in levels.items()])
    dealt = sets.select(F.explode(periods).alias("period"), "page", "bits", places.alias("places")).select(
        "period", "page", "bits", F.inline("places")
    )
    counted = count_customers(dealt, ["period", "level", "state", "city"])
    return counted.select("period", "level", F.col("state").alias("customer_state"), F.col("city").alias("customer_city"), "customers")
