"""Archives of made-up pages read back, also by a plain Zstandard reader."""

import glob
import hashlib
import io

import pytest
import zstandard

from rankloom.llm import warc

PAGES = "page_id long, url string, html string, digest string"


def test_pages_come_back_from_the_archives(spark, tmp_path):
    long, short = "<p>é same page</p>" * 30, "<p>short</p>"
    html = [long, short, long, None, "", short, "x" * 300_000, long + "!", "a" * 100, "a" * 100, "b" * 99, "b" * 99]
    rows = [(i, None if i == 4 else f"http://h/{i}?q=a b\r\nX: 1", text, "d") for i, text in enumerate(html)][::-1]
    path = str(tmp_path / "warc")
    warc.write_warc(spark.createDataFrame(rows, PAGES).repartition(3), path)
    found = sorted(warc.read_warc(spark, path).collect(), key=lambda r: r["page_id"])
    for row, text in zip(found, html, strict=True):
        payload = (text or "").encode()
        first = html.index(text) if len(payload) >= 100 else row["page_id"]
        revisit = first != row["page_id"]
        assert (row["payload_bytes"], row["payload_digest"]) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert (row["record_type"], row["refers_to"]) == (("revisit", first) if revisit else ("response", None))
        assert row["html"] == (None if revisit else text or "")


def test_archives_are_valid_zstandard_files(spark, tmp_path):
    path = str(tmp_path / "warc")
    rows = [(i, f"http://h/{i}", f"<html>page {i} {'text ' * i}</html>", "") for i in range(300)]
    warc.write_warc(spark.createDataFrame(rows, PAGES).coalesce(1), path)
    (name,) = [f for f in glob.glob(f"{path}/part-*")]
    content = open(name, "rb").read()
    size = int.from_bytes(content[4:8], "little")
    reader = zstandard.ZstdDecompressor(zstandard.ZstdCompressionDict(content[8 : 8 + size]))
    text = reader.stream_reader(io.BytesIO(content[8 + size :]), read_across_frames=True).read()
    assert text.count(b"WARC/1.1\r\nWARC-Type: response") == 300
    with pytest.raises((ValueError, zstandard.ZstdError)):
        list(warc.read_archive(content[:-30]))


def test_null_ids_and_no_pages(spark, tmp_path):
    pages = spark.createDataFrame([(None, None, "z" * 200, ""), (5, None, "z" * 200, "")], PAGES)
    warc.write_warc(pages, str(tmp_path / "a"))
    found = {r["page_id"]: r["refers_to"] for r in warc.read_warc(spark, str(tmp_path / "a")).collect()}
    assert found == {None: 5, 5: None}
    warc.write_warc(pages.limit(0), str(tmp_path / "b"))
    assert warc.read_warc(spark, str(tmp_path / "b")).collect() == []
