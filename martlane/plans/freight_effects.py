"""Least squares of item freight without joining items to payments.

The model's rows are every item of an order with every payment of it, located by the
order's customer.  A sum over such pairs of a product of an item's and a payment's value is
the product of the two sums, so each side is first reduced to one row of sums per order.
What least squares needs is then a few sums per state.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations_with_replacement
from operator import mul

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlane.functions.casts import lenient_double
from martlane.plans.ml import category_label

# Every number of the model and the table that holds it; the last one is predicted.
SOURCES = {
    "price": "items",
    "payment_value": "payments",
    "customer_zip_code_prefix": "places",
    "freight_value": "items",
}
LABEL = "freight_value"
_TERMS = ("intercept", *SOURCES)
_PAIRS = list(combinations_with_replacement(range(len(_TERMS)), 2))


def _sum_name(source: str, pair: tuple[int, int]) -> str:
    return "_".join([source, *[_TERMS[i] for i in pair if SOURCES.get(_TERMS[i]) == source]])


def _sums_per_order(rows: DataFrame, source: str, keys: list[str]) -> DataFrame:
    """The table's row count and its sums of products per order; rows lacking a number are left out."""
    products = {}
    for pair in _PAIRS:
        own = [F.col(_TERMS[i]) for i in pair if SOURCES.get(_TERMS[i]) == source]
        products[_sum_name(source, pair)] = reduce(mul, own, F.lit(1.0))
    return rows.dropna().groupBy(*keys).agg(*[F.sum(p).alias(n) for n, p in products.items()])


def held_out(order_id: Column | str, test_share: float, seed: int = 42) -> Column:
    """Whether an order is kept for testing; all its rows fall on the same side."""
    return F.pmod(F.xxhash64(F.lit(seed), order_id), F.lit(10_000)) < int(test_share * 10_000)


def state_moments(
    items_raw: DataFrame, payments_raw: DataFrame, orders_raw: DataFrame, customers_raw: DataFrame, test_share: float = 0.2
) -> DataFrame:
    """Per side of the split and customer state: the sums over all item and payment pairs that least squares needs."""

    def numbers(raw: DataFrame, source: str, *others: Column | str) -> DataFrame:
        return raw.select(*others, *[lenient_double(c).alias(c) for c, s in SOURCES.items() if s == source])

    state = category_label(F.col("customer_state")).alias("customer_state")
    places = orders_raw.select("order_id", "customer_id").join(numbers(customers_raw, "places", "customer_id", state), "customer_id")
    joined = (
        _sums_per_order(numbers(items_raw, "items", "order_id"), "items", ["order_id"])
        .join(_sums_per_order(numbers(payments_raw, "payments", "order_id"), "payments", ["order_id"]), "order_id")
        .join(_sums_per_order(places, "places", ["order_id", "customer_state"]), "order_id")
    )
    sums = [F.sum(reduce(mul, [F.col(_sum_name(s, p)) for s in ("items", "payments", "places")])).alias(f"m{i}") for i, p in enumerate(_PAIRS)]
    return joined.groupBy(held_out("order_id", test_share).alias("held_out"), "customer_state").agg(*sums)


def _design_moments(by_state: dict[str, np.ndarray], levels: list[str]) -> np.ndarray:
    """Cross products of intercept, numbers, one column per listed state, and label."""
    n = len(_TERMS) - 1
    full = np.zeros((n + len(levels) + 1,) * 2)
    numeric = [*range(n), n + len(levels)]
    for state, moments in by_state.items():
        full[np.ix_(numeric, numeric)] += moments
        if state in levels:
            at = n + levels.index(state)
            full[at, numeric] = full[numeric, at] = moments[0]
            full[at, at] = moments[0, 0]
    return full


def fit_freight_effects(moments: DataFrame) -> DataFrame:
    """One row per term of the fitted model with its coefficient, beside the model's row counts and hold-out errors.

    ``moments`` has two rows per state at most.  The state with the most training rows is the
    reference level; a state without training rows counts like it.  Without training rows there are no terms.
    """
    sides: dict[bool, dict[str, np.ndarray]] = {False: {}, True: {}}
    for row in moments.collect():
        square = np.zeros((len(_TERMS),) * 2)
        for k, (i, j) in enumerate(_PAIRS):
            square[i, j] = square[j, i] = row[f"m{k}"]
        sides[row["held_out"]][row["customer_state"]] = square
    train, test = sides[False], sides[True]
    levels = sorted(train, key=lambda s: (-train[s][0, 0], s))[1:]
    terms = [*_TERMS[:-1], *[f"state {s}" for s in levels]]
    found = []
    if train:
        fit, check = _design_moments(train, levels), _design_moments(test, levels)
        # Numbers of very different size are brought to one scale before solving.
        scale = np.sqrt(np.diag(fit)[:-1])
        scale[scale == 0] = 1.0
        solved = np.linalg.lstsq(fit[:-1, :-1] / np.outer(scale, scale), fit[:-1, -1] / scale, rcond=1e-13)[0] / scale
        rest = np.append(-solved, 1.0)
        rows, squares = check[0, 0], max(float(rest @ check @ rest), 0.0)
        spread = check[-1, -1] - check[0, -1] ** 2 / rows if rows else 0.0
        quality = (float(np.sqrt(squares / rows)) if rows else None, float(1 - squares / spread) if spread > 0 else None)
        found = [(t, float(c), round(fit[0, 0]), round(rows), *quality) for t, c in zip(terms, solved)]
    columns = "term string, coefficient double, train_rows long, test_rows long, rmse double, r2 double"
    return moments.sparkSession.createDataFrame(found, columns)
