"""Monthly customer features as they were known at each month's end."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from martlane.functions.casts import from_cents, lenient_double, lenient_long, lenient_timestamp, to_cents
from martlane.plans.loyalty import current_orders


def _month(at: Column | str) -> Column:
    """First day of the month of a time."""
    return F.trunc(F.to_date(at), "month")


EVENT = {"month": "date", "orders": "bigint", "cents": "bigint", "last": "date", "late": "bigint", "score_sum": "bigint", "scores": "bigint"}


def _event(**known: Column) -> Column:
    """What became known in a month; measures that are not named stay NULL."""
    return F.struct(*[known.get(n, F.lit(None)).cast(t).alias(n) for n, t in EVENT.items()])


def customer_features_by_month(
    orders_raw: DataFrame, items_raw: DataFrame, reviews_raw: DataFrame, customers_raw: DataFrame
) -> DataFrame:
    """Per person and month since their first purchase: what was known at its end, and what they spent next.

    Every order, late delivery and answered review is an event of the month in which it
    became known.  Events are totalled per person and month before anything is accumulated,
    so a person has at most one row a month however many orders they place, and a later
    event never changes an earlier month.  Months without events are filled in last, so
    they are never shuffled or sorted here.
    """
    persons = customers_raw.groupBy("customer_id").agg(F.min("customer_unique_id").alias("customer_unique_id"))
    times = {
        "bought": "order_purchase_timestamp",
        "delivered": "order_delivered_customer_date",
        "estimated": "order_estimated_delivery_date",
    }
    orders = current_orders(orders_raw).select("order_id", "customer_id", *[lenient_timestamp(c).alias(n) for n, c in times.items()])
    orders = orders.where("bought IS NOT NULL")
    worth = to_cents(lenient_double("price")) + to_cents(lenient_double("freight_value"))
    values = items_raw.distinct().groupBy("order_id").agg(F.sum(worth).alias("cents"))
    scores = (
        reviews_raw.distinct()
        .select("order_id", lenient_long("review_score").alias("score"), lenient_timestamp("review_answer_timestamp").alias("answered"))
        .where("score IS NOT NULL AND answered IS NOT NULL")
        .groupBy("order_id", _month("answered").alias("answered"))
        .agg(F.sum("score").alias("score_sum"), F.count(F.lit(1)).alias("scores"))
        .groupBy("order_id")
        .agg(F.collect_list(F.struct("answered", "score_sum", "scores")).alias("answers"))
    )
    # All that belongs to an order meets there first, so that orders are dealt by order, customer and person once each.
    whole = orders.join(values, "order_id", "left").join(scores, "order_id", "left").join(persons, "customer_id")
    month, none = _month("bought"), F.array().cast(f"array<struct<{','.join(f'{n}:{t}' for n, t in EVENT.items())}>>")
    purchase = _event(month=month, orders=F.lit(1), cents=F.coalesce("cents", F.lit(0)), last=F.to_date("bought"))
    delay = _event(month=F.greatest(month, _month("delivered")), late=F.lit(1))
    answers = F.transform("answers", lambda a: _event(month=F.greatest(month, a.answered), score_sum=a.score_sum, scores=a.scores))
    events = whole.select(
        "customer_unique_id",
        F.inline(
            F.concat(F.array(purchase), F.when(F.expr("delivered > estimated"), F.array(delay)).otherwise(none), F.coalesce(answers, none))
        ),
    )
    last_month = orders.join(persons, "customer_id").agg(F.max(month).alias("last_month"))
    # An unknown person has months, but nothing is known of them.
    known_person = F.col("customer_unique_id").isNotNull()
    totals = {"last": F.max("last")} | {c: F.sum(c) for c in EVENT if c not in {"month", "last"}}
    monthly = (
        events.repartition("customer_unique_id")
        .groupBy("customer_unique_id", "month")
        .agg(*[F.when(known_person, t).alias(c) for c, t in totals.items()])
        .join(F.broadcast(last_month))
        .where("month <= last_month")
    )
    in_order = Window.partitionBy("customer_unique_id").orderBy("month")
    so_far = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    sums = {c: F.coalesce(F.sum(c).over(so_far), F.lit(0)).alias(c) for c in totals if c != "last"}
    following = F.lead("month").over(in_order)
    standing = monthly.select(
        "customer_unique_id",
        "month",
        "last_month",
        *sums.values(),
        F.max("last").over(so_far).alias("last"),
        F.add_months(following, -1).alias("until"),
        F.lead(F.coalesce("cents", F.lit(0))).over(in_order).alias("next_cents"),
    )
    # What is known stands until the month before the next event.
    months = F.expr("sequence(month, coalesce(until, last_month), interval 1 month)")
    filled = standing.withColumn("month", F.explode(months))
    next_cents = F.when(F.col("month") == F.col("until"), F.col("next_cents")).when(F.col("month") < F.col("last_month"), F.lit(0))
    return filled.select(
        "customer_unique_id",
        F.date_format("month", "yyyy-MM").alias("month"),
        "orders",
        from_cents("cents").alias("revenue"),
        F.datediff(F.last_day("month"), "last").cast("bigint").alias("days_since_last_order"),
        F.col("late").alias("late_orders"),
        F.try_divide(F.col("score_sum").cast("double"), "scores").alias("avg_review_score"),
        from_cents(next_cents).alias("next_month_revenue"),
    )
