"""Location dimension job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from martlane.plans import locations as plan
from martlane.plans.staging import stage_geolocation
from martlane.sources.landing import read_table


def location_dimension(spark: SparkSession, root: str) -> DataFrame:
    """One row per zip prefix with its typical coordinate and agreed city and state, for maps and address checks."""
    return plan.location_dimension(stage_geolocation(read_table(spark, root, "geolocation")))


LOCATION_DIMENSION_SQL = r"""
WITH g AS (
  SELECT CAST(geolocation_zip_code_prefix AS BIGINT) AS geo_zip, TRY_CAST(nullif(geolocation_lat, '') AS DOUBLE) AS lat,
         TRY_CAST(nullif(geolocation_lng, '') AS DOUBLE) AS lng,
         nullif(trim(regexp_replace(strip_accents(lower(geolocation_city)), '\s+', ' ', 'g')), '') AS city,
         nullif(upper(trim(geolocation_state)), '') AS state
  FROM geolocation WHERE nullif(geolocation_zip_code_prefix, '') IS NOT NULL),
c AS (SELECT geo_zip, city FROM g WHERE city IS NOT NULL GROUP BY 1, 2
      QUALIFY row_number() OVER (PARTITION BY geo_zip ORDER BY COUNT(*) DESC, city) = 1),
s AS (SELECT geo_zip, state FROM g WHERE state IS NOT NULL GROUP BY 1, 2
      QUALIFY row_number() OVER (PARTITION BY geo_zip ORDER BY COUNT(*) DESC, state) = 1),
m AS (SELECT geo_zip, quantile_cont(lat, 0.5) AS latitude, quantile_cont(lng, 0.5) AS longitude, COUNT(*) AS points FROM g GROUP BY 1)
SELECT geo_zip, latitude, longitude, city, state, points FROM m LEFT JOIN c USING (geo_zip) LEFT JOIN s USING (geo_zip)
"""
