"""The pipeline on a small made-up corpus: what goes, what stays, what is changed."""

import random

import corpus_pipeline
from qpulse.llm.queries import tokenizer_file
from tokenizers import Tokenizer


def test_stages_drop_and_redact_what_they_should(spark, tmp_path):
    rng = random.Random(4)
    word = lambda: "".join(rng.choice("abcdefgh") for _ in range(rng.randint(3, 7)))
    text = lambda n: " ".join(word() for _ in range(n))
    rows = [(i, text(60) + (" worthless" if i < 30 else "")) for i in range(120)]
    copied, item = text(80), text(40)
    rows += [(200, copied), (201, copied), (202, copied + " more"), (203, text(30) + " " + item), (204, "mail ann.b@example.org now"), (205, None), (206, "")]
    docs = spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in rows], "doc_id long, text string, lang string, source string, n_chars long")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i < 30)) for i in range(120)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    got = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(got) == {*range(30, 120), 200, 204, 205, 206}
    library = Tokenizer.from_file(tokenizer_file())
    assert got[204].ids == library.encode("mail [EMAIL] now").ids and got[205].n_tokens == 0


def test_rows_with_null_or_repeated_ids_are_treated_like_others(spark, tmp_path):
    """Made-up texts and addresses; three rows have no id, and two rows are the same."""
    rng = random.Random(5)
    text = lambda n: " ".join("".join(rng.choice("abcdefgh") for _ in range(6)) for _ in range(n))
    copied, item, mail = text(60), text(40), "mail ann.b@example.org now"
    rows = [*[(i, text(50)) for i in range(20)], (None, copied), (None, copied + " more"), (None, text(20) + " " + item), (None, mail + " or later")]
    rows += [(30, mail), (30, mail), (31, copied)]
    docs = spark.createDataFrame([(i, t, len(t)) for i, t in rows], "doc_id long, text string, n_chars long")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for name, stage in corpus_pipeline.STAGES[1:4]:
        stage(spark, docs, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        docs = spark.read.parquet(f"{tmp_path}/{name}")
    got = sorted((r.doc_id or -1, r.text) for r in docs.where("doc_id is null or doc_id >= 20").collect())
    assert got == [(-1, "mail [EMAIL] now or later"), (30, "mail [EMAIL] now"), (31, copied)]
