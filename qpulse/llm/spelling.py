"""Spelling variants: words that differ by one inserted, deleted or replaced letter.

Every word is marked with an end sign and rotated to start at each of its places
in turn (a permuterm index). A rotation without its last letter is then what all
words share that differ in that letter only, and it is also the whole rotation
of the word that lacks the letter. So near words are those that meet on one
such prefix, and no two words need to be compared letter by letter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from qpulse.operators.scan import global_position
from qpulse.session import ensure_checkpoint_dir

RUN = "[A-Za-zÀ-ÿ]+"
#: What a word is on a prefix: itself, or itself without a letter, which counts as a deletion or only as a replacement.
WHOLE, DELETED, REPLACED = 2, 1, 0


def letter_runs(text: Column) -> Column:
    """All maximal runs of Latin letters of a text, with A to Z in lower case."""
    capitals = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.regexp_extract_all(F.translate(text, capitals, capitals.lower()), F.lit(RUN), F.lit(0))


def _rotations(words: DataFrame) -> DataFrame:
    """One row per rotation of each word, and one per rotation without its last letter.

    A rotation is what follows a place in the word, the end sign, and what comes
    before the place. Its hash (96 bits) stands for it, so that long words stay
    cheap. Of equal letters in a row only the last counts as a deletion, as
    leaving out any of them gives the same word.
    """
    size, word = F.length("word"), F.col("word")

    def row(place: Column, before: Column, kind: Column) -> Column:
        ends = F.substring(word, place + 1, size), F.substring(word, F.lit(1), before)
        return F.struct(F.xxhash64(*ends).alias("prefix"), F.hash(*ends).alias("check"), kind.alias("kind"))

    def gap(i: Column) -> Column:
        repeats = F.substring(word, i, F.lit(1)) == F.substring(word, i + 1, F.lit(1))
        return row(i, i - 1, F.when(repeats, REPLACED).otherwise(DELETED))

    whole = words.select("id", F.inline(F.transform(F.sequence(F.lit(0), size), lambda i: row(i, i, F.lit(WHOLE)))))
    return whole.unionByName(words.select("id", F.inline(F.transform(F.sequence(F.lit(1), size), gap))))


def near_words(words: DataFrame) -> DataFrame:
    """For every word (``id``, ``word``) with near words: their number ``n_near`` and the smallest id among them, ``best``.

    Words that meet on a prefix differ in one letter, so there are never more of
    them than letters in the alphabet, however many words there are.
    """
    groups = _rotations(words).groupBy("prefix", "check").agg(F.collect_list(F.struct("id", "kind")).alias("members"))

    def others(one: Column) -> Column:
        both_replaced = lambda x: (x["kind"] < WHOLE) & (one["kind"] < WHOLE)
        one_deleted = lambda x: x["kind"] + one["kind"] == WHOLE + DELETED
        near = F.filter("members", lambda x: (x["id"] != one["id"]) & (both_replaced(x) | one_deleted(x)))
        return F.transform(near, lambda x: x["id"])

    each = F.transform("members", lambda one: F.struct(one["id"].alias("id"), others(one).alias("near")))
    found = groups.where(F.size("members") > 1).select(F.inline(each)).where(F.size("near") > 0)
    return found.groupBy("id").agg(F.sum(F.size("near")).alias("n_near"), F.min(F.array_min("near")).alias("best"))


def spelling_variants(words: DataFrame, word_col: str = "word", n_col: str = "n", times: int = 10) -> DataFrame:
    """Group words with the more usual spelling that they are probably meant to be.

    A word's ``form`` is its most frequent near word (ties: the first in code-point
    order), if that occurs at least ``times`` as often; else null. Returns ``word``,
    ``form``, ``root`` (forms followed to the last; the word itself if it has none),
    ``n``, ``n_near`` and ``form_n``. ``times`` must be above 1, so that forms lead to
    ever more frequent words and chains stay short.

    Rows with a null or empty word are left out, repeated words are added up, and a
    null count is zero. Other columns are ignored. Words are numbered by falling
    frequency, so that the smallest number among near words is the form. Numbers are
    shuffled by prefix and then by word; both groups are bounded by the alphabet and
    the length of words.
    """
    if times <= 1:
        raise ValueError(f"times={times} must be above 1")
    ensure_checkpoint_dir(words.sparkSession)
    counted = words.select(F.col(word_col).cast("string").alias("word"), F.coalesce(F.col(n_col).cast("long"), F.lit(0)).alias("n"))
    counted = counted.where("word <> ''").groupBy("word").agg(F.sum("n").alias("n"))
    counted = global_position(counted, [F.desc("n"), F.col("word")], "id").checkpoint()
    forms = counted.select(F.col("id").alias("best"), F.col("word").alias("near"), F.col("n").alias("near_n"))
    joined = counted.join(near_words(counted).join(forms, "best"), "id", "left")
    usual = F.col("near_n") >= times * F.greatest("n", F.lit(1))
    judged = joined.select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(usual, F.col("near")).alias("form"), F.when(usual, F.col("near_n")).alias("form_n"),
    ).checkpoint()
    roots = judged.where("form is not null").select("word", F.col("form").alias("root"))
    while True:  # each pass doubles how far a root lies ahead
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = roots.join(ahead, "root", "left")
        if longer.where("next is not null").isEmpty():
            break
        roots = longer.select("word", F.coalesce("next", "root").alias("root")).checkpoint()
    return judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
