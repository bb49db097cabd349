"""Archives give back what was written to them."""

from __future__ import annotations

import hashlib
from collections import defaultdict

from taxlot.llm.warc import read_archives, resolved_payloads, write_archives


def test_payloads_survive_the_round_trip_in_chunks(spark):
    pages = {1: "é" * 5000, 2: None, 3: "é" * 5000, -5: "\r\n\r\n" * 300, 7: "short", 8: "short"}
    rows = [(i, None if i == 2 else f"http://x/{i} a", t, "clash") for i, t in pages.items()]
    table = spark.createDataFrame([*rows, (None, None, "dropped", None)], "page_id long, url string, html string, type string")
    chunks = read_archives(write_archives(table, chunk=777), chunk=1000)
    payloads = defaultdict(bytes)
    for r in sorted(chunks.collect(), key=lambda r: (r.record, r.chunk)):
        payloads[r.record] += r.content
        assert len(r.content) <= 1000 and r.digest_so_far == hashlib.sha256(payloads[r.record]).hexdigest()
    assert payloads == {i: b"" if i == 3 else (t or "").encode() for i, t in pages.items()}
    for r in resolved_payloads(chunks).collect():
        data = (pages[r.record] or "").encode()
        assert (r.payload_bytes, r.payload_digest) == (len(data), hashlib.sha256(data).hexdigest())
        assert (r.type, r.refers_to) == (("revisit", 1) if r.record == 3 else ("response", None))


def test_an_empty_table_gives_no_archives(spark):
    assert read_archives(write_archives(spark.createDataFrame([], "page_id long, url string, html string"))).count() == 0
