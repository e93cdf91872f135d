"""Pattern matches with their places, as column expressions."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

SPAN = "struct<start:int,rank:int,end:int,kind:string,value:string>"


def find_spans(text: Column, kind: str, rank: int, pattern: str, valid: Callable[[Column, Column], Column] | None = None, group: int = 0, lead: int = 0) -> Column:
    """All matches of ``pattern``, leftmost first and without overlaps, that are ``valid``.

    ``valid`` gets the match and its ``group``. Places count code points, and
    the end is exclusive. The text between matches gives their places: each one
    starts where the texts and matches before it end. The ``value`` of a span is the
    match, after up to ``lead`` characters of the text between it and the match before.
    """
    matches = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    parts = F.arrays_zip(
        F.split(text, pattern, -1).alias("before"), matches.alias("found"), F.regexp_extract_all(text, F.lit(pattern), F.lit(group)).alias("inner")
    )
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans"))

    def step(state: Column, part: Column) -> Column:
        begin = state["at"] + F.length(part["before"])
        end = begin + F.length(part["found"])
        value = F.concat(F.right(part["before"], F.lit(lead)), part["found"]) if lead else part["found"]
        span = F.struct(begin.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind).alias("kind"), value.alias("value"))
        kept = F.array(span) if valid is None else F.when(valid(part["found"], part["inner"]), F.array(span)).otherwise(F.array().cast(f"array<{SPAN}>"))
        return F.when(part["found"].isNull(), state).otherwise(F.struct(end.alias("at"), F.concat(state["spans"], kept).alias("spans")))

    # Most texts hold no match: they are not taken apart.
    return F.when(F.size(matches) > 0, F.aggregate(parts, start, step)["spans"]).otherwise(F.array().cast(f"array<{SPAN}>"))


def in_order(*spans: Column) -> Column:
    """Spans of several kinds by start, then by the rank of their kind."""
    return F.array_sort(reduce(F.concat, spans))


def as_text(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def count_kind(spans: Column, kind: str) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
