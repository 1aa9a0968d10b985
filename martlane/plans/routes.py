"""Freight cost against shipping distance per route between states."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlane.functions.casts import lenient_long, normalize_code
from martlane.operators.stats import interpolated_quantiles, ranked_counts

EARTH_RADIUS_KM = 6371.0


def zip_points(geolocation: DataFrame) -> DataFrame:
    """One point per zip prefix: the median latitude and the median longitude of its rows."""
    axes = [F.struct(F.lit(a).alias("axis"), F.col(f"geolocation_{a}").alias("degrees")) for a in ("lat", "lng")]
    ranked = ranked_counts(geolocation.select("geo_zip", F.inline(F.array(*axes))), ["geo_zip", "axis"], "degrees")
    medians = interpolated_quantiles(ranked, ["geo_zip", "axis"], "degrees", [0.5])
    return medians.groupBy("geo_zip").agg(
        *[F.max(F.when(F.col("axis") == a, F.col("_q")[0])).alias(a) for a in ("lat", "lng")]
    )


def great_circle_km(lat_a: Column, lng_a: Column, lat_b: Column, lng_b: Column) -> Column:
    """Haversine distance of two points given in degrees."""
    half_lat = F.sin(F.radians(lat_b - lat_a) / 2)
    half_lng = F.sin(F.radians(lng_b - lng_a) / 2)
    h = half_lat * half_lat + F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b)) * half_lng * half_lng
    # Rounding can lift the value of opposite points just above 1; an unknown point stays NULL.
    return F.lit(2 * EARTH_RADIUS_KM) * F.asin(F.when(h > 1, F.lit(1.0)).otherwise(F.sqrt(h)))


def freight_by_route(fact: DataFrame, geolocation: DataFrame) -> DataFrame:
    """Orders, mean distance and mean freight per seller state and customer state.

    ``fact`` is the extended order fact and ``geolocation`` the staged table.
    Orders are first totalled per pair of zip prefixes, so a busy pair is one row
    in the joins that locate its ends.
    """
    ends = fact.select(
        normalize_code("seller_state").alias("seller_state"),
        normalize_code("customer_state").alias("customer_state"),
        lenient_long(F.col("seller_zip").cast("string")).alias("_from"),
        lenient_long(F.col("customer_zip").cast("string")).alias("_to"),
        "total_freight",
    ).where("seller_state <> '' AND customer_state <> ''")
    pairs = ends.groupBy("seller_state", "customer_state", "_from", "_to").agg(
        F.count(F.lit(1)).alias("_orders"), F.sum("total_freight").alias("_freight")
    )
    points = zip_points(geolocation)
    start = points.select(F.col("geo_zip").alias("_from"), F.col("lat").alias("_lat_a"), F.col("lng").alias("_lng_a"))
    end = points.select(F.col("geo_zip").alias("_to"), F.col("lat").alias("_lat_b"), F.col("lng").alias("_lng_b"))
    km = great_circle_km(F.col("_lat_a"), F.col("_lng_a"), F.col("_lat_b"), F.col("_lng_b"))
    located = pairs.join(start, "_from", "left").join(end, "_to", "left").withColumn("_km", km)
    located_orders = F.coalesce(F.sum(F.when(F.col("_km").isNotNull(), F.col("_orders"))), F.lit(0))
    return located.groupBy("seller_state", "customer_state").agg(
        F.sum("_orders").alias("orders"),
        located_orders.alias("located_orders"),
        F.try_divide(F.sum(F.col("_km") * F.col("_orders")), located_orders).alias("avg_distance_km"),
        (F.sum("_freight") / F.sum("_orders")).alias("avg_freight"),
    )
