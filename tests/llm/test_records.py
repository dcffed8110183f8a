"""Sharding, url rules, web archives and vector search against plain versions, on small rows made up for the tests."""

import gzip
import hashlib
import io
import random

import numpy as np
from pyspark.sql import functions as F

from quayside.llm import nearest, sharding, url_filter, warc


def test_shards_are_gapless_and_growth_moves_rows_only_to_the_new_shard(spark):
    rows = [(i, "same" if i % 3 else None, 10, 99) for i in range(900)] + [(None, f"t{i}", 10, 99) for i in range(100)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, size long, shard int")
    got = sharding.write_shards(docs, "doc_id", "size", [1.0, 1.0, 2.0], file_bytes=500).toPandas()
    assert len(got) == 1000
    for _, part in got.groupby("shard"):
        assert sorted(part.slot) == list(range(len(part)))
    share = got.groupby("shard").size()
    assert 0.4 < share[2] / 1000 < 0.6
    assert set(got[got["shard"] != got.grown_shard].grown_shard) == {3}
    grown = sharding.assign_shards(docs.where("doc_id is not null"), "doc_id", [1.0, 1.0, 2.0, 1.0]).toPandas()
    keyed = got.dropna(subset="doc_id").set_index("doc_id")
    assert (keyed.grown_shard.sort_index() == grown.set_index("doc_id")["shard"].sort_index()).all()
    assert sharding.write_shards(docs.limit(0), "doc_id", "size", [1.0]).count() == 0


def test_block_follows_redirects_and_canonical_links_but_not_over_an_explicit_allow(spark):
    rules = spark.createDataFrame(
        [("bad.test", "/", "block"), ("good.test", "/", "allow"), ("sub.bad.test", "/ok/", "allow")],
        "rule_host string, rule_path string, decision string")
    canonical = '<html><link rel="canonical" href="http://bad.test/a"></html>'
    refresh = '<meta http-equiv="refresh" content="0; url=https://mirror.test/x">'
    pages = [
        (1, "http://BAD.test/a", None), (2, "https://mirror.test/x", canonical), (3, "http://hop.test/y/", refresh),
        (4, "http://good.test/z", canonical), (5, "http://free.test/", "<p>"), (6, None, None), (7, "no scheme", ""),
        (8, "http://sub.bad.test/ok/1?q#f", ""), (9, "http://notbad.test/a", ""), (9, "http://notbad.test/a", ""), (10, "http://bad.test", ""),
    ]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string").withColumn("host", F.lit("clash"))
    got = sorted(map(tuple, url_filter.judge_pages(frame, rules).collect()))
    assert [(r[0], r[3], r[4]) for r in got] == [
        (1, "bad.test/", "block"), (2, None, "block"), (3, None, "block"), (4, "good.test/", "allow"), (5, None, "allow"),
        (6, None, "allow"), (7, None, "allow"), (8, "sub.bad.test/ok/", "allow"), (9, None, "allow"), (9, None, "allow"), (10, None, "allow")]
    assert got[7][1:3] == ("sub.bad.test", "/ok/1") and got[5][1:3] == ("", "")
    assert url_filter.judge_pages(frame.limit(0), rules).count() == 0


def test_block_follows_relative_links_and_tells_queries_apart(spark):
    rules = spark.createDataFrame([("site.test", "/en/", "block")], "rule_host string, rule_path string, decision string")
    link = '<link rel="canonical" href="{}">'.format
    pages = [
        (1, "http://site.test/en/page", ""), (2, "http://site.test/a/b", link("/en/page")), (3, "https://other.test/", link("//site.test/en/page")),
        (4, "http://site.test/a/c?x", link("../en/./page#top")), (5, "http://shop.test/item?id=1", link("http://site.test/en/page")),
        (6, "http://shop.test/item?id=2", ""), (7, "http://shop.test/item", ""), (8, "http://www.shop.test/item/?id=1", ""),
        (9, "http://shop.test/self", link("#")), (10, "http://shop.test/go", link("/to?u=http://site.test/en/page")),
        (11, "http://site.test", link("en/page")), (12, "http://shop.test/mail", link("mailto:a@site.test")),
    ]
    got = url_filter.judge_pages(spark.createDataFrame(pages, "page_id long, url string, html string"), rules).collect()
    assert sorted(r.page_id for r in got if r.verdict == "block") == [1, 2, 3, 4, 5, 8, 11]


def test_a_link_removes_no_block_by_spelling_and_unlisted_targets_block(spark):
    rules = spark.createDataFrame([("net", "/es/", "block"), ("ok.net", "/es/", "allow")], "rule_host string, rule_path string, decision string")
    link = '<link rel="canonical" href="{}">'.format
    pages = [
        (1, "http://a.net/es/", link("http://free.test/other")), (2, "http://a.net/es?utm=1", ""), (3, "http://free.test/other", ""),
        (4, "http://free.test/other?x=1", ""), (5, "http://b.test/", link("http://unlisted.net/es/page")), (6, "http://ok.net/es/", link("http://a.net/es/")),
        (7, "http://c.test/", link("http://a.net/es?utm=2")), (8, "no scheme", link("http://a.net/es/")), (9, "", ""), (10, None, link("http://a.net/es/")),
    ]
    got = url_filter.judge_pages(spark.createDataFrame(pages, "page_id long, url string, html string"), rules).collect()
    assert sorted(r.page_id for r in got if r.verdict == "block") == [1, 2, 3, 5, 7] and len(got) == len(pages)


def test_archives_round_trip_with_revisits(spark, scratch):
    long_text = "payload é\r\n\r\nWARC/1.1\r\n" * 100
    pages = [(1, "http://a.test/1", long_text), (2, "http://a.test/2\nx", long_text), (3, None, long_text), (4, "http://b.test", "short"),
             (5, "http://b.test", "short"), (6, "http://c.test", None), (6, "http://c.test", None)]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    warc.write_captures(frame, f"{scratch}/archive")
    captures = warc.assemble_captures(warc.read_records(spark, f"{scratch}/archive")).collect()
    got = sorted((int(r.metadata[0].fields["page-id"]), r.response.record_type, bytes(r.response.payload or b""),
                  r.response.payload_bytes, r.response.payload_digest) for r in captures)
    assert all(len(r.requests) == 1 for r in captures)
    want = []
    for page_id, _, html in pages:
        body = (html or "").encode()
        revisit = page_id in (1, 2)
        want.append((page_id, "revisit" if revisit else "response", b"" if revisit else body, len(body), hashlib.sha1(body).hexdigest()))
    assert got == sorted(want)
    kept = next(r.capture_id for r in captures if r.metadata[0].fields["page-id"] == "3")
    assert {r.response.refers_to for r in captures if r.response.record_type == "revisit"} == {kept}


def test_revisits_name_the_capture_with_their_payload_when_a_page_has_two(spark, scratch):
    pages = [(9, "http://a.test/", "a" * 2000), (9, "http://a.test/", "b" * 2000), (1, "http://b.test/", "a" * 2000), (2, None, "b" * 2000)]
    warc.write_captures(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{scratch}/archive")
    responses = [r.response for r in warc.assemble_captures(warc.read_records(spark, f"{scratch}/archive")).collect()]
    kept = {r.record_id: r.payload_digest for r in responses if r.record_type == "response"}
    revisits = [r for r in responses if r.record_type == "revisit"]
    assert len(kept) == len(revisits) == 2
    assert all(kept[r.refers_to] == r.payload_digest for r in revisits)


def test_reader_takes_foreign_archives_and_links_in_either_direction(spark, scratch):
    def record(kind, name, block, *more):
        head = [f"WARC-Type: {kind}", f"WARC-Record-ID: <urn:{name}>", *more, f"Content-Length: {len(block)}"]
        return ("WARC/1.0\r\n" + "\r\n".join(head)).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"

    http = "Content-Type: application/http; msgtype=response"
    out = io.BytesIO()
    for part in (record("warcinfo", "i", b"software: x"), record("request", "q", b"GET /"),
                 record("response", "r", b"HTTP/1.1 200 OK\r\n\r\nbody", http, "WARC-Concurrent-To: <urn:q>"),
                 record("request", "alone", b"GET /", "WARC-Concurrent-To: <urn:gone>")):
        out.write(gzip.compress(part))
    with open(f"{scratch}/one.warc.gz", "wb") as f:
        f.write(out.getvalue())
    rows = {r.capture_id: r for r in warc.assemble_captures(warc.read_records(spark, scratch)).collect()}
    assert set(rows) == {"<urn:r>", "<urn:gone>"} and rows["<urn:gone>"].response is None
    assert bytes(rows["<urn:r>"].response.payload) == b"body" and rows["<urn:r>"].requests[0].record_id == "<urn:q>"


def test_nearest_vectors_reach_the_recall_of_brute_force(spark):
    rng = np.random.default_rng(8)
    vectors = rng.normal(size=(1500, 24)) * rng.uniform(0.5, 1.5, size=(1500, 1))
    vectors[100:600] = vectors[100]  # a third of all rows repeats one vector
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(2000, None), (2020, [0.0] * 24), (2040, [float("nan")] * 24), (2060, [None, *[1.0] * 23]), (2080, [1.0])]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>").withColumn("vector", F.lit(1))
    got = nearest.nearest_vectors(frame, F.col("vec_id") % 20 == 0, k=10).toPandas()
    found = 0
    for query_id, part in got.groupby("query_id"):
        part = part.sort_values("rank")
        scores = (vectors * vectors[query_id]).sum(axis=1)
        order = [i for i in np.lexsort((np.arange(1500), -scores)) if i != query_id][:10]
        assert len(part) == 10 and np.allclose(part.score, scores[part.vec_id])
        found += len(set(order) & set(part.vec_id))
    assert got.query_id.nunique() == 75 and found / 750 >= 0.9
    few = nearest.nearest_vectors(frame.where("vec_id < 5"), F.col("vec_id") == 0, k=10)
    assert few.count() == 4
    assert nearest.nearest_vectors(frame.limit(0), F.col("vec_id") == 0).count() == 0
