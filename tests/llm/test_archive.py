"""Archives: exact round trip of payloads, revisits, and ZIP64 directories."""

import io
import zipfile

import pyarrow as pa

from qpulse.llm.archive import data_start, digest_of, read_archives, read_directory, write_archives


def test_pages_round_trip(spark, tmp_path):
    pages = ["<p>é😀</p>", None, "", "<p>é😀</p>", "a\r\n\r\nb\x00", "x" * 300_000, "a\r\n\r\nb\x00", "<p>é😀</p>"]
    rows = [(i * 5 + 2, "http://a b\r\nX: y" if i else None, html, "k") for i, html in enumerate(pages)]
    table = spark.createDataFrame([*rows, (None, "u", "lost", "k")], "page_id long, url string, html string, first string")
    got = {int(r.id): r for r in read_archives(write_archives(table, f"file://{tmp_path}/a"), with_payload=True).collect()}
    texts = {i: (html or "").encode() for i, _, html, _ in rows}
    assert set(got) == set(texts)
    for i, text in texts.items():
        first = min(j for j, other in texts.items() if other == text)
        assert (got[i].payload_bytes, got[i].payload_digest) == (len(text), digest_of(text))
        assert (got[i].record_type, got[i].refers_to) == (("response", None) if first == i else ("revisit", str(first)))
        assert first != i or got[i].payload == text
    assert write_archives(table.limit(0), f"file://{tmp_path}/b").count() == 0


def test_small_payloads_can_stay_whole(spark, tmp_path):
    table = spark.createDataFrame([(1, "u", "ab"), (2, "u", "ab"), (3, "u", "abcd"), (4, "u", "abcd")], "page_id long, url string, html string")
    got = read_archives(write_archives(table, str(tmp_path / "c"), min_revisit_bytes=3)).collect()
    assert {int(r.id): r.record_type for r in got} == {1: "response", 2: "response", 3: "response", 4: "revisit"}


def test_zip64_directory(monkeypatch):
    """Lower limits make the standard writer use ZIP64 fields for a small file."""
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
    monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 1)
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as file:
        for name, text in (("a.txt", "A" * 50), ("b/c.txt", "other")):
            file.writestr(name, text)
        file.comment = b"end"
    reader = pa.BufferReader(buffer.getvalue())
    members = read_directory(reader)
    assert {n: reader.read_at(m.size, data_start(reader, m)) for n, m in members.items()} == {"a.txt": b"A" * 50, "b/c.txt": b"other"}
