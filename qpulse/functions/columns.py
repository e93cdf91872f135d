"""Column expressions shared by the operators."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 date-time as sent on the wire: date, 'T', time, optional fraction of up
# to six digits, optional 'Z' or +hh:mm offset. Text without a zone is UTC.
ISO_DATETIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?(Z|[+-][0-9]{2}:[0-9]{2})?$"

MICROS_PER_SECOND = 1_000_000


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def iso_instant(text: str | Column) -> Column:
    """Parse ISO-8601 text to a timestamp; null when it is not a valid date-time.

    Offsets are converted to UTC and zone-less text is read as UTC, whatever the
    session time zone is. Impossible dates (month 13, hour 99) give null.
    """
    t = col(text)
    has_zone = t.endswith("Z") | F.substring(t, -6, 1).isin("+", "-")
    zoned = F.when(has_zone, t).otherwise(F.concat(t, F.lit("Z")))
    return F.when(t.rlike(ISO_DATETIME), zoned).try_cast("timestamp")


def epoch_micros(ts: str | Column) -> Column:
    return F.unix_micros(col(ts))


def window_start(ts: str | Column, size_s: int) -> Column:
    """Start of the epoch-aligned tumbling window of ``size_s`` seconds holding ``ts``."""
    size = size_s * MICROS_PER_SECOND
    return F.timestamp_micros(F.floor(epoch_micros(ts) / F.lit(size)).cast("long") * F.lit(size))


def time_bucket(ts: str | Column, size_s: int) -> Column:
    """Integer index of the epoch-aligned bucket of ``size_s`` seconds holding ``ts``."""
    return F.floor(epoch_micros(ts) / F.lit(size_s * MICROS_PER_SECOND)).cast("long")


def utc_day(ts: str | Column) -> Column:
    """UTC calendar date of an instant, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(epoch_micros(ts) / F.lit(86_400 * MICROS_PER_SECOND)).cast("int"))


def seconds_between(later: str | Column, earlier: str | Column) -> Column:
    """``later - earlier`` in fractional seconds."""
    return (epoch_micros(later) - epoch_micros(earlier)) / F.lit(float(MICROS_PER_SECOND))


def add_seconds(ts: str | Column, seconds: str | Column | int | float) -> Column:
    s = col(seconds) if isinstance(seconds, (str, Column)) else F.lit(seconds)
    return F.timestamp_micros(epoch_micros(ts) + (s * F.lit(MICROS_PER_SECOND)).cast("long"))


def is_number(c: str | Column) -> Column:
    """True for a non-null, non-NaN double."""
    x = col(c)
    return x.isNotNull() & ~F.isnan(x)


def json_type(doc: str | Column, path: str) -> Column:
    """JSON type name of the value at ``path`` ('$.a'): OBJECT, ARRAY, STRING, NUMBER ... or null."""
    return F.schema_of_variant(F.try_variant_get(F.try_parse_json(col(doc)), path, "variant"))


def json_field(doc: str | Column, path: str, spark_type: str) -> Column:
    """Value at ``path`` when it has exactly the JSON type behind ``spark_type``, else null.

    Strict: the text "5" is not an integer, 5.5 is not an integer, true is not a number.
    """
    v = F.try_variant_get(F.try_parse_json(col(doc)), path, "variant")
    kind = F.schema_of_variant(v)
    if spark_type == "string":
        ok = kind == "STRING"
    elif spark_type in ("int", "bigint"):
        raw = F.get_json_object(col(doc), path)
        integral = kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT") | kind.rlike(r"^DECIMAL\([0-9]+,0\)$")
        ok = integral & ~F.coalesce(raw.rlike("[.eE]"), F.lit(False))
    elif spark_type == "double":
        ok = kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT") | kind.startswith("DECIMAL")
    elif spark_type == "boolean":
        ok = kind == "BOOLEAN"
    else:
        ok = F.lit(True)
    return F.when(ok, F.try_variant_get(v, "$", spark_type))
