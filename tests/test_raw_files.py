"""Raw landing files: elements, per-file audits and batch packing."""

import json

import duckdb

import brute_force as bf
from eventline.operators import raw
from eventline.plans import batch


def _files(tables_dir):
    return duckdb.connect().execute(
        f"SELECT path, content FROM read_parquet('{tables_dir}/raw_files.parquet')"
    ).fetchall()


def _same_body(got, want, status):
    if status == "malformed" or got == want:
        return got == want
    return json.loads(got) == json.loads(want)


def test_elements_match_rules(spark, tables_dir):
    got = {}
    for r in batch.read_raw_files(spark, tables_dir).collect():
        got.setdefault(r.source_file, []).append((r.position, r.body, r.status))
    for path, content in _files(tables_dir):
        want = bf.raw_elements(path, content)
        have = sorted(got.get(path, []), key=lambda x: (x[0] is None, x[0]))
        assert [(p, s) for p, _, s in have] == [(p, s) for p, _, s in want], path
        for (_, gb, s), (_, wb, _) in zip(have, want):
            assert _same_body(gb, wb, s), (path, gb, wb)


def test_file_counts_agree_with_elements(spark, tables_dir):
    counts = {r.path: r for r in batch.count_events_per_file(spark, tables_dir).collect()}
    for path, content in _files(tables_dir):
        want = bf.raw_elements(path, content)
        row = counts[path]
        unreadable = len(want) == 1 and want[0][0] is None
        assert row.unreadable == unreadable
        assert row.elements == (0 if unreadable else len(want))
        assert row.objects == sum(1 for _, _, s in want if s == "ok")


def test_array_file_with_mixed_elements(spark):
    # Made-up raw files for the test, some deliberately damaged.
    files = spark.createDataFrame(
        [
            ("20260301/000000-a.json", '[{"id":"a"},42,{"id":"b"},null,"{\\"id\\": 1}"]'),
            ("20260301/000001-b.json", "[]"),
            ("20260301/000002-c.json", '[{"id":"a"}'),
            ("ingest_date=20260301/part-1.jsonl", '{"id":"a"}\n\n  \n{"id":\n42\r\n'),
        ],
        "path string, content string",
    )
    rows = sorted(
        (r.source_file, r.position, r.status) for r in raw.read_raw_elements(files).collect()
    )
    assert rows == sorted(
        [
            ("20260301/000000-a.json", 0, "ok"),
            ("20260301/000000-a.json", 1, "not_object"),
            ("20260301/000000-a.json", 2, "ok"),
            ("20260301/000000-a.json", 3, "not_object"),
            ("20260301/000000-a.json", 4, "not_object"),
            ("20260301/000002-c.json", None, "malformed"),
            ("ingest_date=20260301/part-1.jsonl", 0, "ok"),
            ("ingest_date=20260301/part-1.jsonl", 3, "malformed"),
            ("ingest_date=20260301/part-1.jsonl", 4, "not_object"),
        ],
        key=lambda x: (x[0], x[1] is None, x[1] or 0),
    )


def test_pack_batches_cover_every_object_once(spark, tables_dir):
    packed = batch.pack_event_batches(spark, tables_dir, 7).collect()
    objects = batch.decode_messages(spark, tables_dir).count()
    sizes = sorted((r.batch_no, r.n_events) for r in packed)
    assert sum(n for _, n in sizes) == objects
    assert [b for b, _ in sizes] == list(range(len(sizes)))
    assert all(n == 7 for _, n in sizes[:-1])


def test_landing_folder_reads_like_the_file_table(spark, tmp_path, data_root):
    import os

    from eventline.sources import raw as raw_source

    base = os.path.join(data_root, "sf0.01")
    table = duckdb.connect().execute(
        f"SELECT path, content FROM read_parquet('{base}/raw_files.parquet')"
    ).fetchall()
    root = tmp_path / "landing"
    for path, content in table:
        target = root / path
        target.parent.mkdir(parents=True, exist_ok=True)
        target.write_bytes(content.encode("utf-8"))
    files = raw_source.read_landing_files(spark, str(root))
    got = sorted(tuple(r) for r in raw.read_raw_elements(files).collect())
    frame = spark.createDataFrame(table, "path string, content string")
    want = sorted(tuple(r) for r in raw.read_raw_elements(frame).collect())
    assert got == want
    listed = {r.path: r.length for r in raw_source.list_landing_files(spark, str(root)).collect()}
    assert listed == {p: len(c.encode("utf-8")) for p, c in table}
