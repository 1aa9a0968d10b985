"""Short forms of ids for shuffles.

Marketplace ids are mostly MD5 digests written as 32 hexadecimal digits, and they make up most of what
the marts' joins and groupings move.  Their short form has 16 bytes; any other text keeps its own
bytes behind a prefix.  So equal ids have equal short forms, different ids different ones, and every id comes back.
Short forms do not sort like the ids.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DIGEST_BYTES = 16
# Longer than a digest, so that no other text's short form can be taken for one.
PREFIX = "-" * (DIGEST_BYTES + 1)


def short_id(c: Column) -> Column:
    digest = F.unhex(c)
    is_digest = (F.octet_length(c) == 2 * DIGEST_BYTES) & F.coalesce(F.lower(F.hex(digest)) == c, F.lit(False))
    return F.when(is_digest, digest).otherwise(F.encode(F.concat(F.lit(PREFIX), c), "UTF-8"))


def full_id(c: Column) -> Column:
    """The id of a short form."""
    text = F.decode(F.substring(c, len(PREFIX) + 1, 2**31 - 1), "UTF-8")
    return F.when(F.octet_length(c) == DIGEST_BYTES, F.lower(F.hex(c))).otherwise(text)


def shorten_ids(df: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """``df`` with those of the id ``columns`` that it has in their short form."""
    return df.withColumns({c: short_id(F.col(c)) for c in columns if c in df.columns})


def restore_ids(df: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Undo :func:`shorten_ids`."""
    return df.withColumns({c: full_id(F.col(c)) for c in columns if c in df.columns})
