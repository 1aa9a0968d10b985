"""A build must not accept text that its strict casts can't read, and CSV files may order columns freely."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from landing_data import data_dir
from martlane.jobs.extended import build_extended_project
from martlane.schemas import ENTITIES


@pytest.mark.parametrize(
    "table, column",
    [("order_reviews", "review_score"), ("geolocation", "geolocation_lat"), ("order_items", "price")],
)
def test_a_malformed_value_fails_the_build(spark, tmp_path, table, column):
    for entity in ENTITIES:
        rows = spark.read.parquet(f"{data_dir('sf0.001')}/{entity.name}.parquet").limit(30)
        if entity.name == table:
            # Deliberately corrupted for the test.
            rows = rows.withColumn(column, F.lit("five"))
        rows.write.parquet(f"{tmp_path}/{entity.name}.parquet")
    with pytest.raises(Exception, match="five|not a number|not an integer|CAST|number"):
        build_extended_project(spark, str(tmp_path), f"{tmp_path}/out")
