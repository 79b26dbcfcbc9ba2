"""Round trips through archives, their layout, and odd tables."""

from __future__ import annotations

import glob
import gzip
import hashlib
import random

from dockyard.llm.warc import parse_records, read_archives, write_archives
from tests.llm.tables import prose

SCHEMA = "page_id bigint, url string, html string"


def _pages():
    rng = random.Random(3)
    shared = [f"<p>{prose(rng, 40)}</p>" for _ in range(3)]
    rows = [(i * 3, f"http://a.example/{i}", rng.choice([*shared, f"<b>{prose(rng, 60)}</b>\r\n\r\n", "short"])) for i in range(300)]
    return [*rows, (5, "http://b.example/ü x\r\nWARC-Type: no", None), (7, None, "")]


def test_round_trip(spark, tmp_path):
    rows = _pages()
    manifest = write_archives(spark.createDataFrame(rows, SCHEMA).repartition(4), f"{tmp_path}/a", shard_bytes=9000, roll_bytes=2000).collect()
    got = {r.page_id: r for r in read_archives(spark, f"{tmp_path}/a").collect()}
    first = {}
    for i, _, html in sorted(rows, key=lambda r: r[0]):
        payload = (html or "").encode()
        digest = hashlib.sha256(payload).hexdigest()
        refers = first.setdefault(digest, i) if len(payload) >= 100 else i
        assert got[i][2:] == ("response" if refers == i else "revisit", len(payload), digest, None if refers == i else refers,
                              payload.decode() if refers == i else None)
    assert len(got) == len(rows) == sum(r.records for r in manifest) and len(manifest) > 5


def test_same_pages_give_same_files(spark, tmp_path):
    pages = spark.createDataFrame(_pages(), SCHEMA)
    files = [sorted(map(tuple, write_archives(pages.repartition(n), f"{tmp_path}/{n}", shard_bytes=9000, roll_bytes=2000).collect())) for n in (2, 5)]
    assert files[0] == files[1]
    ids = []
    for name, records, size, digest in files[0]:
        with open(f"{tmp_path}/2/{name}", "rb") as f:
            content = f.read()
        assert (len(content), hashlib.sha256(content).hexdigest()) == (size, digest)
        with gzip.open(f"{tmp_path}/2/{name}") as f:
            own = [int(h["warc-record-id"].split(":")[2]) for h, _ in parse_records(f)]
        assert len(own) == records
        ids += own
    assert ids == sorted(ids) and len(glob.glob(f"{tmp_path}/2/*.warc.gz")) == len(files[0])


def test_odd_tables(spark, tmp_path):
    assert write_archives(spark.createDataFrame([], SCHEMA), f"{tmp_path}/none").count() == 0
    assert read_archives(spark, f"{tmp_path}/none").count() == 0
    html = "x" * 200
    odd = spark.createDataFrame([(None, "u", html), (4, "u", html), (4, "u", html), (9, "u", html), (9, "v", "other" * 50)], SCHEMA)
    write_archives(odd.selectExpr("*", "1 AS digest", "2 AS id"), f"{tmp_path}/odd")
    got = sorted((r.page_id or 0, r.record_type, r.refers_to or 0) for r in read_archives(spark, f"{tmp_path}/odd").collect())
    assert got == [(0, "response", 0), (4, "response", 0), (4, "response", 0), (9, "response", 0), (9, "revisit", 4)]
