"""Web archives: round trip, revisits and damaged files. Pages are made up for the test."""

from __future__ import annotations

import base64
import hashlib
import random

import zstandard

from starmart.llm import warc


def test_pages_survive_and_copies_become_revisits(spark):
    draw = random.Random(2)
    rows = [(i, f"http://example.org/{i}", "<p>" + " ".join(draw.choices(["one", "two", "é"], k=200))) for i in range(60)]
    rows += [(70, "http://example.org/a b\r\nX: y", "same"), (65, None, "same"), (65, None, "same"), (None, "u", "same"), (66, "u", None), (67, "u", "")]
    pages = spark.createDataFrame([(*r, 1) for r in rows], "page_id long, url string, html string, digest int")
    got = warc.read_archives(warc.write_archives(pages)).collect()
    assert not [r["problem"] for r in got if r["problem"]]
    stored = {r["record_id"]: bytes(r["payload"]) for r in got if r["record_type"] == "response"}
    found = sorted((r["record_id"].split(":")[2], stored[r["refers_to"] or r["record_id"]].decode()) for r in got)
    assert found == sorted((str(i) if i is not None else "", t or "") for i, _, t in rows)
    same = [r for r in got if r["payload_digest"] == base64.b32encode(hashlib.sha1(b"same").digest()).decode()]
    assert sorted((r["record_type"], r["payload_bytes"], (r["refers_to"] or "::").split(":")[2]) for r in same) == [
        ("response", 4, ""), *[("revisit", 4, "65")] * 3]
    assert warc.read_archives(warc.write_archives(pages.limit(0))).count() == 0


def test_short_payloads_are_not_merged_below_the_least_size(spark):
    pages = spark.createDataFrame([(1, "u", "ab"), (2, "u", "ab")], "page_id int, url string, html string")
    assert {r["record_type"] for r in warc.read_archives(warc.write_archives(pages, least_bytes=3)).collect()} == {"response"}


def test_damage_is_reported(spark, scratch_dir):
    good = warc.record("urn:page:1:1", "http://example.org", b"payload", None, "2025-01-01T00:00:00Z")
    wrong = [good.replace(b"payload\r\n", b"payloads\r\n"), good.replace(b"payload\r\n", b"paylaod\r\n"), good.replace(b"WARC/1.1", b"WARC/9"),
             good.replace(b"WARC-Date", b"Date")]
    pack = zstandard.ZstdCompressor().compress
    with open(f"{scratch_dir}/a.warc.zst", "wb") as file:
        file.write(b"".join(map(pack, [good, *wrong])) + pack(good)[:-9])
    files = spark.createDataFrame([(f"{scratch_dir}/a.warc.zst",)], "path string")
    assert [r["problem"] for r in warc.read_archives(files).collect()] == [
        None, "wrong record length", "wrong payload digest", "unknown version line", "missing header", "archive ends inside a record"]
