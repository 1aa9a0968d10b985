"""Business labels and flags derived from typed columns."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def sentiment_label(score: Column | str, missing_is_negative: bool = True) -> Column:
    """4 or more is positive, exactly 3 neutral, anything else negative.

    A missing score is negative by default; with ``missing_is_negative=False``
    it gets no label (NULL).
    """
    s = F.col(score) if isinstance(score, str) else score
    label = F.when(s >= 4, F.lit("positive")).when(s == 3, F.lit("neutral"))
    if not missing_is_negative:
        label = label.when(s.isNull(), F.lit(None).cast("string"))
    return label.otherwise(F.lit("negative"))


def late_flag(delivered: Column | str, estimated: Column | str) -> Column:
    """1 when delivery is strictly later than the estimate, else 0 (also when either is missing)."""
    d = F.col(delivered) if isinstance(delivered, str) else delivered
    e = F.col(estimated) if isinstance(estimated, str) else estimated
    return F.when(d > e, F.lit(1)).otherwise(F.lit(0)).cast("bigint")


def year_month(ts: Column | str) -> Column:
    """'yyyy-MM' of a timestamp or date."""
    t = F.col(ts) if isinstance(ts, str) else ts
    return F.date_format(t, "yyyy-MM")
