"""Location dimension: one agreed place per zip prefix."""

from __future__ import annotations

import sys
import unicodedata
from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from martlane.functions.casts import blank_to_null, normalize_code
from martlane.plans.routes import zip_points


@cache
def _accented_letters() -> tuple[str, str]:
    """Every character that canonically decomposes to one character and marks, and those characters."""
    accented, plain = [], []
    for code in range(0x80, sys.maxunicode + 1):
        letter = chr(code)
        if not unicodedata.decomposition(letter) or unicodedata.category(letter).startswith("M"):
            continue
        kept = [c for c in unicodedata.normalize("NFD", letter) if not unicodedata.category(c).startswith("M")]
        if len(kept) == 1 and kept[0] != letter:
            accented.append(letter)
            plain.append(kept[0])
    return "".join(accented), "".join(plain)


def normalize_name(name: Column | str) -> Column:
    """A place name in lower case, without accents, outer white space or repeated inner white space; NULL if blank.

    Hangul syllables, which decompose to several letters, stay whole.
    """
    plain = F.translate(F.lower(name), *_accented_letters())
    spaced = F.regexp_replace(F.regexp_replace(plain, r"\p{M}+", ""), r"(?U)\s+", " ")
    return blank_to_null(F.trim(spaced))


def location_dimension(geolocation: DataFrame) -> DataFrame:
    """Median coordinate, most frequent city and state, and number of points of every zip prefix.

    ``geolocation`` is the staged table.  Rows are first counted per spelling, so a prefix
    with very many rows is a few rows when its names are compared; ties go to the least name.
    """
    known = geolocation.where("geo_zip IS NOT NULL")
    spellings = known.groupBy("geo_zip", "geolocation_city", "geolocation_state").agg(F.count(F.lit(1)).alias("n"))
    names = F.array(
        F.struct(F.lit("city").alias("kind"), normalize_name("geolocation_city").alias("name")),
        F.struct(F.lit("state").alias("kind"), blank_to_null(normalize_code("geolocation_state")).alias("name")),
    )
    counted = spellings.select("geo_zip", "n", F.inline(names)).groupBy("geo_zip", "kind", "name").agg(F.sum("n").alias("n"))

    def most_frequent(kind: str) -> Column:
        named = (F.col("kind") == kind) & F.col("name").isNotNull()
        return F.min(F.when(named, F.struct(-F.col("n"), F.col("name"))))["name"].alias(kind)

    agreed = counted.groupBy("geo_zip").agg(
        most_frequent("city"), most_frequent("state"), F.sum(F.when(F.col("kind") == "city", F.col("n"))).alias("points")
    )
    return agreed.join(zip_points(known), "geo_zip", "left").select(
        "geo_zip", F.col("lat").alias("latitude"), F.col("lng").alias("longitude"), "city", "state", "points"
    )
