"""Personal data in texts: certain patterns, and candidates judged by boosted trees.

Wide patterns for several kinds propose candidates. Trees over the form of a
candidate and the text before it tell personal data from other numbers. They learn
from candidates that a rule or the word right before them decides; all others teach
nothing, whichever way they are judged. A threshold is set on a fold left out.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from qpulse.llm.spans import as_text, count_kind, find_spans, in_order
from qpulse.session import ensure_checkpoint_dir

KINDS = ("email", "ip", "card", "phone")
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"
CARD = r"(?<![0-9])(?<![0-9][\x20-])[0-9](?:[\x20-]?[0-9]){13,18}(?![\x20-]?[0-9])"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
#: A word before a candidate, which may say what it is.
LEAD = r"(?:[A-Za-zÀ-ÿ]{2,12}[.:#]{0,2}\x20)?"
#: Digits in groups without spaces; what ends a sentence is left out.
DIGITS = r"[0-9]++(?:[().-]{1,2}+[0-9]++)*+"
#: Candidates by kind. They may overlap; of those judged alike the first kind is kept.
CANDIDATES = {
    "social": LEAD + r"(?<![0-9A-Za-z.+-])[0-9]{3}[\x20-][0-9]{2}[\x20-][0-9]{4}(?![0-9-])",
    "account": LEAD + r"(?<![0-9A-Za-z])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![0-9A-Za-z])",
    "number": LEAD + r"(?<![0-9A-Za-z.+-])[+(]?" + DIGITS + r"(?:\)?\x20\(?" + DIGITS + "){0,5}+",
}
BYTES = r"^0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])(\.0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])){3}$"
CONTEXT = r"(?i)^(tel|phone|call|fax|mobile|cell|card|visa|account|acct|iban|ssn|telefon|móvil|numéro|nummer|konto|compte|cuenta)[.:#]{0,2} "
#: Forms of dates, times of day after them, decimal numbers and versions.
HARMLESS = (
    r"^((19|20)[0-9]{2}([-./])[01]?[0-9]\3[0-3]?[0-9]|[0-3]?[0-9]([-./])[0-3]?[0-9]\4(19|20)[0-9]{2})\.?( [0-9]{1,2}[.]?)*$"
    r"|^[0-9]+\.[0-9]+\.?$|^[0-9]{1,3}(\.[0-9]{3})+\.?$"
)
VERSION = r"(?i)^(version|release|build|v)[.:#]{0,2} "
#: Characters before a candidate, and the word that may lead it, in which the trees look for context.
AROUND = 40
#: What the text before a candidate may tell: it is about people and how to reach them, about
#: things that carry numbers, or about amounts; or the candidate begins a line.
SURROUNDINGS = (
    r"(?i)\b(contact|reach|write|ring|dial|name|born|address|customer|patient|employee|mr|mrs|ms|dr|herr|frau|señora?|madame|monsieur|kontakt|contacto|contacter)\b",
    r"(?i)\b(order|invoice|ticket|part|model|serial|item|batch|isbn|article|page|section|figure|rechnung|artikel|pedido|factura|commande|facture)\b",
    r"(?i)([$€£¥%]|\b(total|price|cost|sum|amount|usd|eur|gbp|preis|precio|prix))[^A-Za-z]*$",
    r"(^|\n)\s*$",
)
PRECISION = 0.95
ROUNDS = 40


def _digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def _luhn(value: Column) -> Column:
    """Whether the checksum of a card number holds."""
    digits = F.reverse(_digits(value))

    def add(total: Column, at: Column) -> Column:
        digit = F.substring(digits, at, F.lit(1)).cast("int") * F.when(at % 2 == 0, 2).otherwise(1)
        return total + digit - F.when(digit > 9, 9).otherwise(0)

    return F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), add) % 10 == 0


def _certain(text: Column) -> Column:
    """Spans whose own rules make them personal data."""
    return in_order(
        find_spans(text, "email", 0, EMAIL),
        find_spans(text, "ip", 1, IP, lambda m, _: m.rlike(BYTES)),
        find_spans(text, "card", 2, CARD, lambda m, _: _luhn(m)),
        find_spans(text, "phone", 3, PHONE, lambda m, _: F.length(_digits(m)).between(10, 15)),
    )


def _bare(value: Column) -> Column:
    """A candidate without the word before it."""
    return F.regexp_replace(value, r"^[A-Za-zÀ-ÿ]{2,12}[.:#]{0,2} ", "")


def _harmless(value: Column) -> Column:
    """Whether a rule says that a candidate is no personal data: dates, versions, failed checksums, impossible addresses."""
    number = _bare(value)
    card = number.rlike(r"^[0-9](?:[ -]?[0-9]){13,18}[.]?$") & ~_luhn(number)
    address = number.rlike(r"^[0-9]+(\.[0-9]+){3}$") & ~number.rlike(BYTES)
    return number.rlike(HARMLESS) | value.rlike(VERSION) | card | address


def _features(number: Column, before: Column) -> Column:
    """Form of a candidate and, in the highest bits, its surroundings as a bit mask."""
    size = F.length(_digits(number))
    tests = [
        number.rlike(r"^[0-9]{3}[ -][0-9]{2}[ -][0-9]{4}"),
        number.startswith("+"),
        number.contains("("),
        number.contains("-"),
        number.rlike(r"^[0-9]+(\.[0-9]+){3}$"),
        number.contains(" "),
        number.rlike("^[A-Z]"),
        size >= 10,
        size >= 14,
        size > 15,
        number.rlike(r"[0-9]{3}[ .-][0-9]{4}$"),
        *[before.rlike(pattern) for pattern in SURROUNDINGS],
    ]
    return sum((F.when(test, 1 << bit).otherwise(0) for bit, test in enumerate(tests)), F.lit(0))


N_FORMS = 11
N_FEATURES = N_FORMS + len(SURROUNDINGS)


def boost_trees(masks: np.ndarray, good: np.ndarray, bad: np.ndarray, rounds: int = ROUNDS) -> np.ndarray:
    """Chance of being personal data for every feature mask.

    Gradient boosting with trees of two levels on counts per mask. As the masks
    are few, the sum of the trees is returned as a table over all of them.
    """
    bits = (np.arange(1 << N_FEATURES)[:, None] >> np.arange(N_FEATURES)) & 1
    own, weight = bits[masks], good + bad
    logits = np.full(1 << N_FEATURES, np.log((good.sum() + 1) / (bad.sum() + 1)))
    for _ in range(rounds):
        chance = 1 / (1 + np.exp(-logits[masks]))
        slope, curve = good - weight * chance, weight * chance * (1 - chance)
        best = (-1.0, None)
        for i in range(N_FEATURES):
            for j in range(i, N_FEATURES):
                leaf = 2 * own[:, i] + own[:, j]
                steps = np.bincount(leaf, slope, 4) / (np.bincount(leaf, curve, 4) + 1)
                gain = float((np.bincount(leaf, slope, 4) * steps).sum())
                if gain > best[0]:
                    best = (gain, (i, j, steps))
        i, j, steps = best[1]
        logits += 0.3 * steps[2 * bits[:, i] + bits[:, j]]
    return 1 / (1 + np.exp(-logits))


def _threshold(chances: np.ndarray, good: np.ndarray, bad: np.ndarray) -> float:
    """The lowest score from which on at least ``PRECISION`` of the left-out candidates are right."""
    order = np.argsort(-chances, kind="stable")
    right, wrong = np.cumsum(good[order]), np.cumsum(bad[order])
    fine = np.flatnonzero((right >= PRECISION * (right + wrong)) & (right > 0))
    return max(0.5, float(chances[order[fine[-1]]])) if len(fine) else 2.0


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Places of personal data in every whole text.

    Returns one row per input row: ``id_col``, ``base`` (e-mail addresses, IP
    addresses, card numbers with a right checksum, international phone numbers)
    and ``added`` (what the trees judge alike: kinds ``social``, ``account`` and
    ``number``, such as local phone numbers), each an array of spans by start. A null or empty text has no spans; repeated rows and
    null ids are kept, other columns ignored. Candidates after a word such as
    ``phone`` are added whatever their form. Those that a rule calls harmless (dates,
    versions, failed checksums) never are.

    What stands before a candidate (see ``SURROUNDINGS``) can decide between candidates
    of the same form. The words that label a candidate are not among these features.

    The text is scanned once and only spans are kept. Training needs one count
    per feature mask, label and fold, over all candidates of the corpus.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    rows = docs.select(F.col(id_col).alias("id"), text.alias("text")).select(
        "id",
        _certain(F.col("text")).alias("certain"),
        F.concat(*[find_spans(F.col("text"), kind, 4 + i, p, lambda m, _: F.length(_digits(m)) >= 7, lead=AROUND) for i, (kind, p) in enumerate(CANDIDATES.items())]).alias("numbers"),
    )
    inside = lambda n: F.exists("certain", lambda c: (c["start"] < n["end"]) & (n["start"] < c["end"]))
    # 1: personal data by the base patterns, 2: by the word before, 0: harmless by a rule, -1: not known.
    label = lambda n, match: F.when(inside(n), 1).when(_harmless(match), 0).when(match.rlike(CONTEXT), 2).otherwise(-1)

    def judge(n: Column) -> Column:
        match = F.right(n["value"], n["end"] - n["start"])
        number = _bare(match)
        return F.struct(
            (n["end"] - F.length(number)).alias("start"),
            n["rank"],
            n["end"],
            n["kind"],
            _features(number, F.left(n["value"], F.length(n["value"]) - F.length(number))).alias("mask"),
            label(n, match).alias("label"),
            (F.crc32(match.cast("binary")) % 5 == 0).alias("left_out"),
        )

    judged = F.transform("numbers", judge)
    bare = F.transform("certain", lambda s: F.struct(s["start"], s["rank"], s["end"], s["kind"]))
    rows = rows.select("id", bare.alias("base"), judged.alias("numbers")).checkpoint()

    cells = rows.select(F.explode("numbers").alias("n")).groupBy("n.mask", "n.label", "n.left_out").count().toPandas()
    size = 1 << N_FEATURES
    count = lambda labels, out: np.bincount(*cells[cells["label"].isin(labels) & (cells["left_out"] == out)][["mask", "count"]].to_numpy().T, size)
    good, bad = count((1, 2), False), count((0,), False)
    known = np.flatnonzero(good + bad)
    chances = boost_trees(known, good[known], bad[known])
    # Forms without any labelled case are not judged, whatever their surroundings.
    form = (1 << N_FORMS) - 1
    open_masks = np.unique(cells.loc[cells["label"] == -1, "mask"].to_numpy(dtype=np.int64))
    seen = open_masks[np.isin(open_masks & form, known & form)]
    bound = _threshold(chances, count((1, 2), True), count((0,), True))
    chosen = [int(mask) for mask in seen if chances[mask] >= bound]
    alike = lambda n: (n["label"] == -1) & F.array_contains(F.lit(chosen) if chosen else F.array(F.lit(-1)), n["mask"])
    likely = F.filter("numbers", lambda n: (n["label"] == 2) | alike(n))
    added = F.transform(likely, lambda n: F.struct(n["start"], n["rank"], n["end"], n["kind"]))
    # Candidates come kind by kind, so what is kept first has the first kind.
    clear = lambda kept, n: ~F.exists(kept, lambda k: (k["start"] < n["end"]) & (n["start"] < k["end"]))
    none = F.array().cast("array<struct<start:int,rank:int,end:int,kind:string>>")
    added = in_order(F.aggregate(added, none, lambda kept, n: F.when(clear(kept, n), F.concat(kept, F.array(n))).otherwise(kept)))
    return rows.select(F.col("id").alias(id_col), "base", added.alias("added"))


def personal_data_report(found: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Counts, a checksum of the certain findings and all places as text."""
    return found.select(
        id_col,
        *[count_kind(F.col("base"), kind).alias(f"n_{kind}") for kind in KINDS],
        F.sha2(as_text(F.col("base")), 256).alias("base_sha256"),
        as_text(in_order(F.col("base"), F.col("added"))).alias("spans"),
    )
