"""Mixing, sharding, archives, URL rules and the pipeline. All rows are made up for the tests."""

import hashlib
import io
import struct
import zipfile
import zlib

import pytest

from nightledger.llm import sharding, url_rules, warc
from nightledger.llm.frames import stage


def test_more_shards_take_rows_only_into_the_new_one(documents):
    texts = [None, "", "é", *["t" * (i % 50) for i in range(3000)]]
    rows = sharding.assign_shards(documents(texts)).collect()
    for r in rows:
        data = (texts[r.doc_id] or "").encode()
        assert (r["size"], r.text_crc32) == (len(data) + 1, zlib.crc32(data)) and r.grown_shard in {r.shard, 8}
    for shard in range(8):
        slots = sorted(r.slot for r in rows if r.shard == shard)
        assert slots == list(range(len(slots))) and 280 < len(slots) < 480


def test_archives_read_back_every_page(spark, tmp_path):
    long = "<p>été</p>" * 20
    bodies = [long, None, "", "short", "short", long, long + "x", long]
    pages = spark.createDataFrame([(i, f"http://x/\n{i}", b) for i, b in enumerate(bodies)], "page_id long, url string, html string")
    got = {r.page_id: r for r in warc.read_archives(warc.write_archives(pages, str(tmp_path))).collect()}
    for i, body in enumerate(bodies):
        data, revisit = (body or "").encode(), i in (5, 7)
        assert (got[i].payload_bytes, got[i].payload_digest) == (len(data), hashlib.sha256(data).hexdigest())
        assert (got[i].record_type, got[i].refers_to) == (("revisit", 0) if revisit else ("response", None))
        assert revisit or bytes(got[i].payload) == data
    assert warc.archive_pages(pages.limit(0)).count() == 0


def test_members_are_found_through_zip64_records():
    file = io.BytesIO()
    with zipfile.ZipFile(file, "w") as package:
        package.writestr("a.txt", b"first")
        package.writestr("b.txt", b"second")
    data = file.getvalue()
    end = data.rindex(b"PK\x05\x06")
    count, length, at = struct.unpack("<HII", data[end + 10 : end + 20])
    wide = struct.pack("<4sQHHIIQQQQ", b"PK\x06\x06", 44, 45, 45, 0, 0, count, count, length, at) + struct.pack("<4sIQI", b"PK\x06\x07", 0, end, 1)
    data = data[:end] + wide + struct.pack("<4sHHHHIIH", b"PK\x05\x06", 0, 0, 0xFFFF, 0xFFFF, 0xFFFFFFFF, 0xFFFFFFFF, 0)
    members = warc.locate_members(io.BytesIO(data), len(data))
    assert {name: data[a : a + n] for name, (a, n) in members.items()} == {"a.txt": b"first", "b.txt": b"second"}


@pytest.mark.parametrize(
    ("url", "host", "path", "rule", "verdict"),
    [
        ("http://WWW.Shop.net/a?b", "www.shop.net", "/a", "net/", "block"),
        ("http://shop.net", "shop.net", "", None, "allow"),
        ("https://m.example.net/en/1#top", "m.example.net", "/en/1", "example.net/en/", "allow"),
        ("https://example.com/de/", "example.com", "/de/", "example.com/de/", "block"),
        ("https://notexample.com/de/", "notexample.com", "/de/", None, "allow"),
        ("https://a.org/fr/casino", "a.org", "/fr/casino", "org/fr/", "allow"),
        ("https://big-casino.com/x", "big-casino.com", "/x", None, "block"),
        ("https://alphabet.com/x", "alphabet.com", "/x", None, "allow"),
        ("no address", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ],
)
def test_url_rules(url, host, path, rule, verdict):
    index = url_rules.RuleIndex(url_rules.DEFAULT_RULES, {"example": 9, "net": 3})
    assert index.judge(url) == {"host": host, "path": path, "rule": rule, "verdict": verdict}


def test_url_verdicts_keep_rows_and_columns(spark):
    pages = spark.createDataFrame([(1, "http://a.net/x", "h"), (1, "http://a.net/x", "h"), (None, None, None)], "page_id long, url string, host string")
    judged = url_rules.judge_urls(pages)
    assert judged.columns == ["page_id", "url", "host", "path", "rule", "verdict"] and judged.where("verdict = 'block'").count() == 2


def test_pipeline_runs_every_stage(spark, documents, tmp_path):
    import corpus_pipeline

    prose = [f"Text number {i} has a fair share of its own words, like w{i * 7} and v{i * 13}, to stay apart." for i in range(60)]
    leak = "which of these seven answers is the right one to give here"
    documents([*prose, prose[0], None, f"{prose[1]} {leak} {prose[2]}", "a | b | c | d | e | f | g | h | i | j | k"]).write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(1, leak)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    out = corpus_pipeline.run(spark, str(tmp_path))
    ids = {r.doc_id for r in out.collect()}
    assert ids <= set(range(61)) and len(ids & {0, 60}) == 1 and len(ids) >= 58 and "shard" in out.columns
