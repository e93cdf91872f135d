"""Near-duplicate documents by exact Jaccard similarity of word shingles.

Overlaps are found by T-occurrence search: similar sets must share at least T
shingles, so the inverted lists of a document's shingles are merged and only
documents that occur T times are kept (Li, Lu and Lu 2008, DivideSkip).
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from qpulse.llm.hashing import distinct_rows, find_words, mix, shingle_hashes, text_slices
from qpulse.operators.components import connected_components
from qpulse.session import ensure_checkpoint_dir

SKETCH = 48
MISS = 1e-10
BLOCK_SHINGLES = 2_000_000
PROBE_COST = 0.5
FILTER_BITS = 1 << 27


def needed_in_sketch(size: int, percent: int) -> int:
    """How many of a sketch's ``size`` shingles a partner holds, but for a chance of ``MISS``.

    The sketch is a random sample of the set (smallest hashes), so a partner at
    the similarity bound holds each of them with at least that probability.
    """
    p, tail = percent / 100, 0.0
    for t in range(size + 1):
        tail += math.comb(size, t) * p**t * (1 - p) ** (size - t)
        if tail > MISS:
            return max(t, 1)
    return size


def _set_key(shingles: np.ndarray) -> int:
    """One 63-bit key for a set; equal sets have equal keys."""
    total = mix(shingles).sum(dtype=np.uint64) + np.uint64(len(shingles))
    return int(mix(np.array([total], np.uint64))[0] >> np.uint64(1))


def _sketches(width: int, whole: bool):
    """Arrow function: the sets of documents as key and size, with a sketch or the whole set."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, data, offsets in text_slices(batch, "text"):
                words = find_words(data, offsets)
                sets = list(distinct_rows(*shingle_hashes(words.hashes, words.rows, width)))
                held = [x.tobytes() for x in sets] if whole else [x[:SKETCH].view(np.int64) for x in sets]
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("id"),
                        pa.array([_set_key(x) if len(x) else None for x in sets], pa.int64()),
                        pa.array([len(x) for x in sets], pa.int64()),
                        pa.array(held, pa.binary() if whole else pa.list_(pa.int64())),
                    ],
                    ["id", "set_key", "n_shingles", "shingles"],
                )

    return run


def _map_sets(docs: DataFrame, width: int, whole: bool) -> DataFrame:
    held = T.BinaryType() if whole else T.ArrayType(T.LongType())
    schema = T.StructType(
        [
            T.StructField("id", docs.schema["id"].dataType),
            T.StructField("set_key", T.LongType()),
            T.StructField("n_shingles", T.LongType()),
            T.StructField("shingles", held),
        ]
    )
    return docs.mapInArrow(_sketches(width, whole), schema)


def t_occurrence_links(sets: list[np.ndarray], n_queries: int, percent: int) -> Iterator[tuple[int, int]]:
    """Links (i, j) that join sets whose Jaccard similarity is at least ``percent``.

    The first ``n_queries`` sets search the others, or one another if there are
    no others. Short inverted lists are merged by counting; the longest ones are
    only probed, by binary search, for sets that can still reach the needed
    overlap. Sets already joined to the query are not probed again, so the links
    span each group without listing all of its pairs.
    """
    n, sizes = len(sets), np.array([len(x) for x in sets])
    first = n_queries if n_queries < n else 0
    tokens = np.concatenate(sets[first:])
    ids = np.repeat(np.arange(first, n), sizes[first:])
    order = np.argsort(tokens, kind="stable")
    tokens, ids = tokens[order], ids[order]
    opens = np.flatnonzero(np.concatenate([[True], tokens[1:] != tokens[:-1]]))
    closes = np.append(opens[1:], len(tokens))
    names = tokens[opens]
    postings = np.repeat(np.arange(len(opens)), closes - opens) * n + ids
    group = np.arange(n)

    for x in range(n_queries):
        lists = np.minimum(np.searchsorted(names, sets[x]), len(names) - 1)
        lists = lists[names[lists] == sets[x]]
        lengths = closes[lists] - opens[lists]
        lists, lengths = lists[lengths > (first == 0)], lengths[lengths > (first == 0)]
        least = -(-percent * int(sizes[x]) // 100)
        if len(lists) < least:
            continue
        n_long = int(least / (PROBE_COST * math.log2(lengths.max() + 1) + 1))
        lists = lists[np.argsort(lengths, kind="stable")]
        short, long = lists[: len(lists) - n_long], lists[len(lists) - n_long :]
        counts = np.bincount(np.concatenate([ids[opens[k] : closes[k]] for k in short]), minlength=n)
        found = np.flatnonzero(counts >= max(1, least - n_long))
        fits = (100 * sizes[found] >= percent * sizes[x]) & (100 * sizes[x] >= percent * sizes[found])
        found = found[fits & (group[found] != group[x])]
        if not len(found):
            continue
        wanted = long[:, None] * n + found[None, :]
        at = np.minimum(np.searchsorted(postings, wanted), len(postings) - 1)
        shared = counts[found] + (postings[at] == wanted).sum(axis=0)
        for y in found[100 * shared >= percent * (sizes[x] + sizes[found] - shared)]:
            if group[y] != group[x]:
                group[group == group[y]] = group[x]
                yield x, int(y)


def _link_block(percent: int):
    """Arrow function: links within one block of sets, or from one block to another."""

    def run(table: pa.Table) -> pa.Table:
        table = table.sort_by([("right", "ascending"), ("n_shingles", "ascending"), ("set_key", "ascending")])
        sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in table["shingles"]]
        keys = table["set_key"].to_numpy()
        n_queries = len(sets) - sum(table["right"].to_pylist())
        links = np.array(list(t_occurrence_links(sets, n_queries, percent)) if n_queries else [], np.int64).reshape(-1, 2)
        return pa.table({"src": keys[links[:, 0]], "dst": keys[links[:, 1]]})

    return run


def _maybe_among(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """Rows whose ``id`` may be among ``wanted``: all that are, and a few others.

    The wanted ids are hashed to a bitmap of ``FILTER_BITS`` bits, 16 MB at most
    however many there are, so it is safe to broadcast. Texts that nobody asks for
    are dropped where they are read, ahead of the exact join.
    """
    slot = F.pmod(F.xxhash64("id"), F.lit(FILTER_BITS))
    bucket, place = F.bitmap_bucket_number(slot), F.bitmap_bit_position(slot)
    # Dealt by bucket first: partial bitmaps of every task would be larger than the ids.
    maps = wanted.select(bucket.alias("bucket"), place.alias("place")).repartition("bucket")
    maps = maps.groupBy("bucket").agg(F.bitmap_construct_agg("place").alias("bits"))
    byte = F.conv(F.hex(F.substring("bits", (place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    marked = rows.withColumn("bucket", bucket).join(F.broadcast(maps), "bucket")
    return marked.where(F.getbit(byte, (place % 8).cast("int")) == 1).select(rows.columns)


def near_duplicate_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", width: int = 5, percent: int = 80
) -> DataFrame:
    """Group documents whose shingle sets overlap by at least ``percent`` of their union.

    Words are runs of characters other than ASCII white space, with A-Z in lower
    case. A document's set holds its distinct runs of ``width`` words; with fewer
    words, the whole sequence is its one shingle. Returns one row per input row:
    ``id_col``, ``n_shingles`` and ``component_id``, the smallest id reachable by
    links. Documents without words (null or empty text) have 0 shingles and stand
    alone. Rows that repeat an id are compared like any others. A null id stays
    null and names no group. Other columns are ignored.

    How it scales: equal sets are folded into one class first. Each class sends a
    fixed-size random sample of its shingles to be counted, which rules out all
    that cannot reach the overlap with any other. Only the rest is grouped by its
    rarer common shingles and compared in full, with large groups cut into pairs
    of blocks that separate tasks compare.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    sketches = _map_sets(docs, width, whole=False).checkpoint()
    classes = (
        sketches.where("set_key is not null")
        .groupBy("set_key")
        .agg(F.min("id").alias("id"), F.first("n_shingles").alias("n"), F.first("shingles").alias("shingles"))
    )
    spread = classes.select("set_key", F.explode("shingles").alias("shingle"))
    common = spread.groupBy("shingle").agg(F.count("*").alias("k"), F.min("set_key").alias("hub")).where("k > 1")
    # Sets so small that every partner's sketch is its whole set are held to the exact count.
    least = F.when(F.col("n") * 100 <= SKETCH * percent, F.ceil(F.col("n") * percent / 100)).otherwise(
        needed_in_sketch(SKETCH, percent)
    )
    hubs = (
        spread.join(common, "shingle")
        .groupBy("set_key")
        .agg(F.array_sort(F.collect_list(F.struct("k", "hub"))).alias("hubs"))
        .join(classes.select("set_key", "id", "n"), "set_key")
        .where(F.size("hubs") >= least)
        # Partners share at least so many shingles, so one is left if each drops all but one of these,
        # commonest first. Passages that many documents quote then tie no groups together.
        .select("set_key", "id", "n", F.array_distinct(F.slice("hubs", 1, F.size("hubs") - least.cast("int") + 1)["hub"]).alias("hubs"))
        .checkpoint()
    )
    # A hub may itself have been ruled out: it still names the group of those that share the shingle.
    groups = connected_components(
        hubs.select(F.col("set_key").alias("src"), F.explode("hubs").alias("dst"))
    ).withColumnRenamed("node", "set_key")
    members = hubs.select("set_key", "id", "n").join(groups, "set_key")
    sizes = members.groupBy("component").agg(F.count("*").alias("k"), F.sum("n").alias("total")).where("k > 1")
    members = members.join(sizes, "component").withColumn(
        "blocks", F.ceil(F.col("total") / F.lit(BLOCK_SHINGLES)).cast("int")
    )
    block = F.pmod(F.xxhash64("set_key"), F.col("blocks")).cast("int")
    members = members.select("set_key", "id", "component", "blocks", block.alias("block"))
    wanted = members.select("id").distinct()
    texts = _maybe_among(docs, wanted).join(wanted.withColumnRenamed("id", "wanted"), F.col("id").eqNullSafe(F.col("wanted")))
    sets = _map_sets(texts.select("id", "text"), width, whole=True).dropDuplicates(["set_key"])
    others = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other")
    placed = (
        sets.select("set_key", "n_shingles", "shingles")
        .join(members.drop("id"), "set_key")
        .select("*", others)
        .select(
            "component",
            F.least("block", "other").alias("low"),
            F.greatest("block", "other").alias("high"),
            (F.col("block") > F.col("other")).alias("right"),
            "set_key",
            "n_shingles",
            "shingles",
        )
    )
    links = placed.groupBy("component", "low", "high").applyInArrow(_link_block(percent), "src long, dst long")
    joined = connected_components(links).withColumnRenamed("node", "set_key")
    keyed = sketches.select("id", "n_shingles", "set_key").join(joined, "set_key", "left")
    keyed = keyed.withColumn("class", F.coalesce("component", "set_key"))
    firsts = keyed.where("class is not null").groupBy("class").agg(F.min("id").alias("first"))
    return keyed.join(firsts, "class", "left").select(
        F.col("id").alias(id_col),
        "n_shingles",
        F.when(F.col("id").isNotNull(), F.coalesce("first", "id")).alias("component_id"),
    )
