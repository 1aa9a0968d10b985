"""Column expressions for typing raw text.

Two regimes exist.  *Strict* casts fail the job on a non-blank value that does not
parse; *lenient* casts give NULL.  Both treat a blank (``''``) or NULL input as
missing.  Failure is raised explicitly with ``raise_error`` so that the result
does not depend on the session's ANSI setting, and timestamps are parsed as
zone-free wall time so that it does not depend on the session time zone either.

When a column is given by name, a cast is built as one SQL expression, which the
Spark driver parses in a single call; a staging view has dozens of casts.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Raw timestamps look like 2018-01-31 23:59:00.
_TIMESTAMP_TEXT = "^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _quoted(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _parse_sql(name: str, target: str, timestamp: bool) -> str:
    """SQL text of the lenient parse of column ``name``: blank or malformed text is NULL."""
    raw = f"nullif({_quoted(name)}, '')"
    parsed = f"try_cast({raw} AS {target})"
    if timestamp:
        parsed = f"CASE WHEN {raw} RLIKE '{_TIMESTAMP_TEXT}' THEN {parsed} END"
    return parsed


def _strict_sql(name: str, target: str, timestamp: bool, what: str) -> Column:
    raw = f"nullif({_quoted(name)}, '')"
    parsed = _parse_sql(name, target, timestamp)
    message = "concat('cannot read " + what + " from text: [', " + raw + ", ']')"
    return F.expr(f"CASE WHEN {raw} IS NOT NULL AND ({parsed}) IS NULL THEN raise_error({message}) ELSE {parsed} END")


def _strict(raw: Column, parsed: Column, what: str) -> Column:
    message = F.concat(F.lit(f"cannot read {what} from text: ["), raw, F.lit("]"))
    return F.when(raw.isNotNull() & parsed.isNull(), F.raise_error(message)).otherwise(parsed)


def blank_to_null(c: Column | str) -> Column:
    """``''`` becomes NULL; every other value is kept."""
    return F.nullif(_col(c), F.lit(""))


def recode(c: Column | str, mapping: dict) -> Column:
    """Replace listed values exactly; keep every other value, NULL included."""
    c = _col(c)
    out = None
    for old, new in mapping.items():
        out = (F.when(c == F.lit(old), F.lit(new))) if out is None else out.when(c == F.lit(old), F.lit(new))
    return c if out is None else out.otherwise(c)


def _lenient(c: Column | str, target: str, timestamp: bool = False) -> Column:
    if isinstance(c, str):
        return F.expr(_parse_sql(c, target, timestamp))
    raw = blank_to_null(c)
    parsed = raw.try_cast(target)
    return F.when(raw.rlike(_TIMESTAMP_TEXT), parsed) if timestamp else parsed


def _strict_cast(c: Column | str, target: str, what: str, timestamp: bool = False) -> Column:
    if isinstance(c, str):
        return _strict_sql(c, target, timestamp, what)
    raw = blank_to_null(c)
    return _strict(raw, _lenient(c, target, timestamp), what)


def lenient_timestamp(c: Column | str) -> Column:
    """'yyyy-MM-dd HH:mm:ss' text as a zone-free timestamp; anything else NULL."""
    return _lenient(c, "timestamp_ntz", timestamp=True)


def strict_timestamp(c: Column | str) -> Column:
    """Like :func:`lenient_timestamp`, but a non-blank value that does not parse fails the job."""
    return _strict_cast(c, "timestamp_ntz", "a timestamp", timestamp=True)


def lenient_long(c: Column | str) -> Column:
    """Whole number, or NULL when the text is blank or not an integer."""
    return _lenient(c, "bigint")


def strict_long(c: Column | str) -> Column:
    """Whole number; a non-blank value that is not an integer fails the job."""
    return _strict_cast(c, "bigint", "a whole number")


def lenient_double(c: Column | str) -> Column:
    """Nearest double to the decimal text (surrounding spaces allowed), else NULL."""
    return _lenient(c, "double")


def strict_double(c: Column | str) -> Column:
    """Nearest double to the decimal text; a non-blank value that does not parse fails the job."""
    return _strict_cast(c, "double", "a number")


def lenient_decimal(c: Column | str, precision: int = 27, scale: int = 9) -> Column:
    """Exact decimal of the text, else NULL."""
    return _lenient(c, f"decimal({precision},{scale})")


def to_cents(c: Column | str) -> Column:
    """A two-decimal money amount as whole cents, for exact sums and exact ties."""
    return F.round(_col(c) * F.lit(100)).cast("long")


def from_cents(c: Column | str) -> Column:
    """Whole cents back to a double amount (correctly rounded)."""
    return _col(c).cast("double") / F.lit(100.0)


def normalize_code(c: Column | str) -> Column:
    """Upper-case with leading and trailing white space removed."""
    return F.upper(F.regexp_replace(_col(c), r"^\s+|\s+$", ""))


def parse_grouped_number(c: Column | str) -> Column:
    """A number written with thousands separators ('1,234.5'): commas removed, then a strict cast."""
    raw = blank_to_null(F.replace(_col(c), F.lit(","), F.lit("")))
    return _strict(raw, raw.try_cast("double"), "a number")


def format_metric(c: Column | str, digits: int = 2, percent: bool = False) -> Column:
    """Half-even rounding to ``digits`` with thousands separators, and a percent sign if asked."""
    text = F.format_number(F.bround(_col(c), digits), digits)
    return F.concat(text, F.lit("%")) if percent else text
