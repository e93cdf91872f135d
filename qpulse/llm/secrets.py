"""Secrets in texts: strong patterns, and weak parts that only count together.

An account name, a random-looking token or a service address alone is no
finding. Within one scope of a text they complete each other to a usable
credential, so each is reported when its complements stand nearby.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from qpulse.llm.spans import as_text, count_kind, find_spans, in_order
from qpulse.session import ensure_checkpoint_dir

ASSIGN = r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = r"AKIA[A-Z0-9]{14,}"
HEX = r"[0-9a-f]{16,}"
#: Weak parts of a credential: who, with what, and where.
IDENTIFIER = r"""(?i:\b(?:user(?:name)?|login|account|client_id|access_key(?:_id)?))["']?\x20*[:=]\x20*["']?[A-Za-z0-9@._-]{3,}"""
KEY = r"(?<![A-Za-z0-9+/_=-])(?=[A-Za-z+/_-]*+[0-9])(?=[a-z0-9+/_-]*+[A-Z])[A-Za-z0-9+/_-]{20,}+=*+"
ENDPOINT = r"(?:https?|postgres|mysql|redis|amqp|s3)://[A-Za-z0-9._:@/-]{4,}+"
SCOPE = 300


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", scope: int = SCOPE) -> DataFrame:
    """Places of secrets in every whole text.

    Returns one row per input row: ``id_col``, ``base`` (assigned values of 12 or
    more characters, access keys of 18 or more, hexadecimal runs of 16 or more)
    and ``linked`` (identifiers, keys and endpoints), each an array of spans by
    start. A weak identifier or key is reported if the other stands within
    ``scope`` characters, an endpoint if both do; strong findings complete weak
    ones too. A null or empty text has no spans; repeated rows and null ids are
    kept, other columns ignored.

    The text is scanned once. Weak parts are joined on the stretch of text they
    stand in and its neighbours, so the work grows with the number of parts, not
    with its square, however long a text is.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    long_value = lambda _, value: F.length(value) >= 12
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text")).select(
        "id",
        in_order(
            find_spans(F.col("text"), "assign", 0, ASSIGN, long_value, 2),
            find_spans(F.col("text"), "access", 1, ACCESS),
            find_spans(F.col("text"), "hex", 2, HEX),
        ).alias("base"),
        in_order(
            find_spans(F.col("text"), "identifier", 3, IDENTIFIER),
            find_spans(F.col("text"), "key", 4, KEY),
            find_spans(F.col("text"), "endpoint", 5, ENDPOINT),
        ).alias("weak"),
    )
    rows = rows.withColumn("row", F.monotonically_increasing_id()).checkpoint()

    part = F.explode(F.concat(F.transform("base", lambda s: s.withField("kind", F.when(s["kind"] == "access", "identifier").otherwise("key"))), "weak"))
    parts = rows.where(F.size("weak") > 0).select("row", part.alias("part")).select("row", "part.start", "part.end", "part.rank", "part.kind")
    stretch = F.floor(F.col("start") / scope)
    near = parts.select(
        "row",
        F.explode(F.array(stretch - 1, stretch, stretch + 1)).alias("stretch"),
        F.col("start").alias("other_start"),
        F.col("kind").alias("other_kind"),
    )
    linked = (
        parts.where("rank >= 3")
        .withColumn("stretch", stretch)
        .join(near, ["row", "stretch"])
        .where(F.abs(F.col("start") - F.col("other_start")) <= scope)
        .groupBy("row", "start", "rank", "end", "kind")
        .agg(F.bool_or(F.col("other_kind") == "identifier").alias("who"), F.bool_or(F.col("other_kind") == "key").alias("what"))
        .where("who and what")
        .groupBy("row")
        .agg(F.array_sort(F.collect_list(F.struct("start", "rank", "end", "kind"))).alias("linked"))
    )
    plain = lambda spans: F.transform(spans, lambda s: F.struct(s["start"], s["rank"], s["end"], s["kind"]))
    none = F.array().cast("array<struct<start:int,rank:int,end:int,kind:string>>")
    return rows.join(linked, "row", "left").select(
        F.col("id").alias(id_col), plain(F.col("base")).alias("base"), F.coalesce("linked", none).alias("linked")
    )


def secret_report(found: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Counts, a checksum of the strong findings and all places as text."""
    return found.select(
        id_col,
        *[count_kind(F.col("base"), kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")],
        F.sha2(as_text(F.col("base")), 256).alias("base_sha256"),
        as_text(in_order(F.col("base"), F.col("linked"))).alias("spans"),
    )
