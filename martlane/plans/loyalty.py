"""Who comes back, and what is bought together.

Orders count in their current state, so reloads and outdated versions change nothing, and a
person is all customer ids that share the least customer_unique_id of theirs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlane.functions.casts import lenient_timestamp
from martlane.plans.sentiment import first_review_score
from martlane.plans.star import star_dim_products
from martlane.schemas import LOAD_STAMP


def current_orders(orders_raw: DataFrame) -> DataFrame:
    """Each order's row of the latest load, ties going to the greater status, delivery text and whole row."""
    order = [F.col(LOAD_STAMP), F.coalesce("order_status", F.lit("")), F.coalesce("order_delivered_customer_date", F.lit(""))]
    ranked = F.struct(*[o.alias(f"_o{k}") for k, o in enumerate(order)], F.struct(*orders_raw.columns).alias("row"))
    return orders_raw.groupBy("order_id").agg(F.max(ranked).alias("best")).select("best.row.*")


def person_purchases(orders_raw: DataFrame, customers_raw: DataFrame) -> DataFrame:
    """(person, order_id, at) of every current order with a purchase time and a known customer."""
    persons = customers_raw.groupBy("customer_id").agg(F.min("customer_unique_id").alias("person"))
    bought = current_orders(orders_raw).select("order_id", "customer_id", lenient_timestamp("order_purchase_timestamp").alias("at"))
    return bought.where("at IS NOT NULL").join(persons, "customer_id").select("person", "order_id", "at")


def _month_number(at: Column) -> Column:
    return F.year(at) * 12 + F.month(at) - 1


def customer_retention(purchases: DataFrame) -> DataFrame:
    """Per month in which persons first bought, and month since: how many of them bought again then.

    Persons are reduced to the months in which they bought; the grid of cohorts and months
    is bounded by the calendar.
    """
    months = purchases.groupBy("person").agg(F.collect_set(_month_number(F.col("at"))).alias("months"))
    cohorts = months.select(F.array_min("months").alias("cohort"), F.explode("months").alias("month"))
    active = cohorts.groupBy("cohort", "month").agg(F.count(F.lit(1)).alias("active"))
    # One row per cohort: its months up to the last month of all, with those persons who bought.
    by_cohort = active.groupBy("cohort").agg(F.map_from_entries(F.collect_list(F.struct("month", "active"))).alias("found"))
    last = active.agg(F.max("month").alias("last"))
    grid = by_cohort.join(F.broadcast(last)).select(
        "cohort", F.element_at("found", F.col("cohort")).alias("cohort_size"), "found", F.explode(F.sequence("cohort", "last")).alias("month")
    )
    came = F.coalesce(F.try_element_at("found", F.col("month")), F.lit(0))
    year, month = F.floor(F.col("cohort") / 12), F.col("cohort") % 12 + 1
    return grid.select(
        F.format_string("%04d-%02d", year, month).alias("cohort_month"),
        (F.col("month") - F.col("cohort")).cast("bigint").alias("months_since"),
        "cohort_size",
        came.alias("active"),
        (came / F.col("cohort_size")).alias("share"),
    )


def repurchase_by_review_score(purchases: DataFrame, reviews_raw: DataFrame) -> DataFrame:
    """Per score of a person's first order: persons, and how many ordered again."""
    persons = purchases.groupBy("person").agg(F.min(F.struct("at", "order_id")).alias("first"), F.count(F.lit(1)).alias("orders"))
    scored = persons.select(F.col("first.order_id").alias("order_id"), "orders").join(first_review_score(reviews_raw), "order_id", "left")
    return (
        scored.groupBy("review_score")
        .agg(F.count(F.lit(1)).alias("persons"), F.count_if(F.col("orders") > 1).alias("returned"))
        .withColumn("return_rate", F.col("returned") / F.col("persons"))
    )


def category_pairs(items_raw: DataFrame, products_raw: DataFrame, translation_raw: DataFrame) -> DataFrame:
    """Pairs of English product categories in the same orders, and how far that exceeds chance.

    An order is reduced to its set of categories, of which there are a few dozen at all, so
    its pairs are bounded however many items it has.
    """
    names = star_dim_products(products_raw, translation_raw).select("product_id", F.col("product_category_name_english").alias("category"))
    named = items_raw.select("order_id", "product_id").join(names.where("category IS NOT NULL").distinct(), "product_id")
    baskets = named.groupBy("order_id").agg(F.sort_array(F.collect_set("category")).alias("own"))
    # A set alone stands for its categories' and the orders' totals, so all counts come from one pass.
    kinds = baskets.where("order_id IS NOT NULL").groupBy("own").agg(F.count(F.lit(1)).alias("n"))
    each = kinds.select(F.explode("own").alias("category"), "n").groupBy("category").agg(F.sum("n").alias("orders"))
    later = F.transform("own", lambda a: F.transform(F.filter("own", lambda b: b > a), lambda b: F.struct(a.alias("category_a"), b.alias("category_b"))))
    pairs = kinds.select("n", F.inline(F.flatten(later))).groupBy("category_a", "category_b").agg(F.sum("n").alias("orders_both"))
    total = kinds.agg(F.sum("n").alias("total"))
    counted = pairs.join(each.toDF("category_a", "orders_a"), "category_a").join(each.toDF("category_b", "orders_b"), "category_b")
    lift = F.col("orders_both") * F.col("total") / (F.col("orders_a").cast("double") * F.col("orders_b"))
    return counted.join(F.broadcast(total)).select("category_a", "category_b", "orders_both", "orders_a", "orders_b", lift.alias("lift"))
