"""Duplicates, neighbours, quality, mixing, archives and the whole pipeline."""

import gzip
import io
import os
from collections import Counter, defaultdict

import numpy as np
import pytest

import corpus_pipeline
from eventline.llm import components, mixing, neighbours, resampling, simhash, warc


def _smallest_linked(links):
    parent = {}

    def find(a):
        parent.setdefault(a, a)
        while parent[a] != a:
            a = parent[a]
        return a

    for a, b in links:
        a, b = find(a), find(b)
        parent[max(a, b)] = min(a, b)
    return {a: find(a) for a in list(parent)}


def test_components_of_chains_stars_and_rings(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(60, 90)] + [(200, 201), (201, 202), (202, 200)]
    found = components.connected_components(spark.createDataFrame(links, "a long, b long"))
    got = {r.node: r.root for r in found.collect()}
    assert {a: got.get(a, a) for a in _smallest_linked(links)} == _smallest_linked(links)


@pytest.mark.parametrize("max_bits", [2, 4])
def test_all_near_fingerprints_are_connected(spark, max_bits):
    rng = np.random.default_rng(5)
    base = rng.integers(0, 2**63, 60, dtype=np.uint64)
    flips = [np.bitwise_or.reduce(np.uint64(1) << rng.integers(0, 64, n).astype(np.uint64)) for n in range(1, 7)]
    values = np.unique([b ^ f for b in base for f in flips] + [0, 1, 3, 2**63]).astype(np.uint64)
    near = [
        (int(a), int(b))
        for i, a in enumerate(values.view(np.int64))
        for b in values.view(np.int64)[i + 1 :]
        if bin((int(a) ^ int(b)) & (2**64 - 1)).count("1") <= max_bits
    ]
    frame = spark.createDataFrame([(int(v),) for v in values.view(np.int64)], "fingerprint long")
    links = [tuple(r) for r in simhash.near_fingerprints(frame, max_bits).collect()]
    want, got = _smallest_linked(near), _smallest_linked(links)
    assert {k: v for k, v in got.items() if v != k} == {k: v for k, v in want.items() if v != k}


def test_one_document_of_each_group_stays(spark, odd_documents, stored_tables):
    rows = simhash.document_components(spark, stored_tables(documents=odd_documents)).collect()
    assert len(rows) == odd_documents.count()
    found = {r.doc_id: (r.fingerprint, r.component_id) for r in rows}
    assert found[3] == found[5] == found[7] == ("0" * 16, 3) and found[2][1] == 1
    kept = simhash.drop_near_duplicates(odd_documents)
    assert kept.columns == odd_documents.columns
    assert Counter(r.doc_id for r in kept.collect()) == {1: 1, 3: 1, None: 1, 6: 1}


def test_neighbours_against_brute_force(spark, stored_tables):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(3000, 16)) * rng.uniform(0.2, 3, size=(3000, 1))
    vectors[100:400] = vectors[100]  # one frequent vector
    odd = [(5000, None), (5001, [0.0] * 16), (5002, [float("nan")] + [1.0] * 15), (None, [1.0] * 16), (5020, [1.0, 2.0])]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + odd
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    usable = neighbours.usable_vectors(table)
    index = neighbours.build_index(usable, 10, shard_rows=1000)
    found = neighbours.search_index(index, usable.where("vec_id % 50 = 0"), 10, block_rows=20).collect()
    got = defaultdict(dict)
    for r in found:
        got[r.query_id][r["rank"]] = (r.vec_id, r.score)
    hits = 0
    for query in range(0, 3000, 50):
        scores = vectors @ vectors[query]
        best = [i for i in np.lexsort((np.arange(3000), -scores)) if i != query][:10]
        assert sorted(got[query]) == list(range(1, 11))
        assert all(s == pytest.approx(scores[i]) and i != query for i, s in got[query].values())
        hits += len({i for i, _ in got[query].values()} & set(best))
    assert hits >= 0.9 * 600
    assert 5020 not in got and neighbours.nearest_embeddings(spark, stored_tables(embeddings=table.limit(0))).count() == 0


def test_quality_on_held_out_labels(spark, data_root):
    tables = os.path.join(data_root, "sf0.1")
    docs, labels = (spark.read.parquet(f"{tables}/{n}.parquet") for n in ("documents", "labels"))
    kept = resampling.keep_clean(docs, labels.where("doc_id % 3 != 0"))
    assert kept.columns == docs.columns
    held_out = labels.where("doc_id % 3 = 0")
    share = lambda rows: rows.join(kept, "doc_id", "left_semi").count() / rows.count()
    assert share(held_out.where("quality = 1 and toxic = 0")) > 0.93
    assert share(held_out.where("quality = 0")) < 0.1
    assert resampling.keep_clean(docs.limit(5), labels.limit(0)).count() == 5


@pytest.mark.parametrize("only_clean", [True, False])
def test_as_many_are_kept_as_the_input_has_clean_ones(spark, data_root, only_clean):
    tables = os.path.join(data_root, "sf0.1")
    docs, labels = (spark.read.parquet(f"{tables}/{n}.parquet") for n in ("documents", "labels"))
    is_clean = "(quality = 1 and toxic = 0)"
    unseen = labels.where(f"doc_id % 2 = 0 and {is_clean if only_clean else 'quality = 0'}")
    seen = labels.where("doc_id % 2 = 1")
    docs = docs.join(seen.union(unseen), "doc_id", "left_semi")
    kept = resampling.keep_clean(docs, seen)
    share = unseen.join(kept, "doc_id", "left_semi").count() / unseen.count()
    assert share > 0.95 if only_clean else share < 0.02


def test_kth_largest(spark):
    values = spark.range(1000).selectExpr("cast(id % 100 as double) as v")
    assert [resampling.kth_largest(values, k) for k in (1, 10, 11, 995)] == [99, 99, 98, 0]
    assert resampling.kth_largest(values, 1000) == float("-inf")


def _targets(sizes, weights=(5, 2, 1)):
    """Shares the excess out again until no source is above its limit."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % 3] for i, s in enumerate(order)}
    target, left, unfilled = dict.fromkeys(order, 0.0), float(sum(sizes.values())), set(order)
    while left > 1e-9 and unfilled:
        total = sum(weight[s] for s in unfilled)
        for s in list(unfilled):
            target[s] += left * weight[s] / total
        left = 0.0
        for s in list(unfilled):
            if target[s] >= 3 * sizes[s]:
                left += target[s] - 3 * sizes[s]
                target[s] = 3.0 * sizes[s]
                unfilled.discard(s)
    return target


def test_mix_comes_near_its_targets(spark, stored_tables):
    rng = np.random.default_rng(2)
    words = {"a": 3, "b": 60, "c": 20, "é": 1, None: 15}
    rows = [(i, " ".join("w" * int(n)), s) for s, k in words.items() for i, n in enumerate(rng.integers(0, 40, k * 20))]
    docs = spark.createDataFrame([(i, t, s) for i, (_, t, s) in enumerate(rows)], "doc_id long, text string, source string")
    tables = stored_tables(documents=docs)
    found = mixing.document_shares(spark, tables).collect()
    source = {i: s for i, (_, _, s) in enumerate(rows)}
    sizes, taken = Counter(), Counter()
    for r in found:
        sizes[source[r.doc_id]] += r.size
        taken[source[r.doc_id]] += r.taken
        assert r.taken <= 3 * r.size
    want = _targets(sizes)
    for r in found:
        assert r.target == pytest.approx(want[source[r.doc_id]])
    assert all(abs(taken[s] - want[s]) <= 40 for s in want)
    assert sorted(found) == sorted(mixing.document_shares(spark, tables).collect())


def test_archives_read_back(spark, stored_tables):
    pages = [(1, "http://a/ b", "same"), (2, None, "same"), (3, "u", None), (4, "u", ""), (None, "u", "é" * 9), (6, "x\ny", "<p>")]
    tables = stored_tables(pages=spark.createDataFrame(pages, "page_id long, url string, html string"))
    rows = {r.page_id: r for r in warc.archived_pages(spark, tables).collect()}
    assert {i: (r.payload_bytes, r.record_type, r.refers_to) for i, r in rows.items()} == {
        1: (4, "revisit", 2),
        2: (4, "response", None),
        3: (0, "revisit", 4),
        4: (0, "response", None),
        None: (18, "response", None),
        6: (3, "response", None),
    }
    assert rows[3].payload_digest == "3I42H3S6NNFQ2MSVX7XZKYAYSCX5QBYJ"


def test_damaged_archives_are_refused():
    record = warc.packed_record(1, "u", b"payload", None, "2026-01-01T00:00:00Z")
    assert [r.payload for r in warc.read_records(io.BytesIO(record * 3), chunk_bytes=7)] == [b"payload"] * 3
    with pytest.raises(ValueError):
        list(warc.read_records(io.BytesIO(record[:-9])))


def test_archives_of_other_tools(spark, tmp_path):
    # Made up for the test: no digests, other ids, lower-case names, folded lines.
    page = b"HTTP/1.1 200 OK\r\nServer: a\r\n b\r\n\r\nhello"
    records = [
        (b"WARC-Type: warcinfo\r\nWARC-Record-ID: <urn:uuid:1>\r\nContent-Type: application/warc-fields", b"software: x\r\n"),
        (b"warc-type:response\r\nwarc-record-id:<urn:uuid:2>\r\ncontent-type:application/http; msgtype=response", page),
        (b"WARC-Type: revisit\r\nWARC-Record-ID: <urn:uuid:3>\r\nWARC-Refers-To: <urn:uuid:2>\r\nContent-Type: application/http", b""),
        (b"WARC-Type: resource\r\nWARC-Record-ID: <urn:page:-1>\r\nWARC-Payload-Digest: md5:00", b"x"),
    ]
    path = tmp_path / "other.warc.gz"
    path.write_bytes(
        b"".join(
            gzip.compress(b"WARC/1.0\r\n%s\r\nContent-Length: %d\r\n\r\n%s\r\n\r\n" % (head, len(body), body))
            for head, body in records
        )
    )
    rows = warc.read_archives(spark.createDataFrame([(path.as_uri(),)], "path string")).collect()
    assert [(r.record_type, r.page_id, r.payload_bytes, r.payload and bytes(r.payload), r.refers_to_record) for r in rows] == [
        ("warcinfo", None, 13, b"software: x\r\n", None),
        ("response", None, 5, b"hello", None),
        ("revisit", None, None, None, "<urn:uuid:2>"),
        ("resource", -1, 1, b"x", None),
    ]
    assert rows[1].payload_digest == warc.digest(b"hello")


def test_pipeline_on_odd_rows(spark, odd_documents, stored_tables):
    labels = spark.createDataFrame([(1, 1, 0), (6, 1, None), (None, 0, 1)], "doc_id long, quality int, toxic int")
    tables = stored_tables(documents=odd_documents, labels=labels)
    docs = odd_documents
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, tables)
        assert docs.columns == odd_documents.columns
    assert "ids" in corpus_pipeline.run(spark, tables).columns
