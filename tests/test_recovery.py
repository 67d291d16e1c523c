"""Recovering the events of damaged raw files."""

import collections
import json

import brute_force as bf
from eventline.operators import raw
from eventline.plans import batch, flows, load
from eventline.sources import versions
from test_streaming import GOOD


def _readable(content):
    """The elements of the longest start that a closing bracket makes an array."""
    for end in range(len(content), 0, -1):
        try:
            value = json.loads(content[:end] + "]")
        except ValueError:
            continue
        return value if isinstance(value, list) else []
    return []


def test_recovered_rows_match_plain_rules(spark, tables_dir):
    (files,) = batch.read_tables(spark, tables_dir, "raw_files")
    want = collections.Counter()
    for file in files.collect():
        if not file.path.endswith(".jsonl") and [e[2] for e in bf.raw_elements(file.path, file.content)] == ["malformed"]:
            for element in _readable(file.content):
                if isinstance(element, dict) and not bf.check(element)["reasons"]:
                    want[file.path, element["id"]] += 1
    found = flows.recover_truncated_files(spark, tables_dir).select("source_file", "id").collect()
    assert collections.Counter(map(tuple, found)) == want


def test_files_cut_anywhere():
    # Damaged on purpose.
    content = ' [ {"a": [1, "]"]} , 12.5,"x\\"y" ,null]'
    for end in range(len(content) + 1):
        for damage in ("", " x", "[1"):
            text = content[:end] + damage
            length = raw._readable_length(text)
            assert (json.loads(text[:length] + "]") if length else []) == _readable(text)


def test_a_file_is_recovered_once(spark, tmp_path):
    store = str(tmp_path / "store")
    # Damaged on purpose: one good event, one that is no object, then a cut.
    cut = [("a.json", f'[{GOOD}, 7, {{"id": "B'), ("b.json", "{"), ("c.json", f"[{GOOD}]"), ("d.jsonl", "[1, ")]
    load.load_files(spark, spark.createDataFrame(cut, "path string, content string"), store)
    assert [(r.id, r.source_file) for r in load.recover_files(spark, store).collect()] == [("A", "a.json")]
    assert load.read_loaded(spark, store).count() == 2
    rejects = sorted((r.source_file, r.body, tuple(r.reasons)) for r in versions.read(spark, store, "rejects").collect())
    assert rejects == [
        ("a.json", ', {"id": "B', ("malformed", "rest_of_file")),
        ("a.json", "7", ("not_object",)),
        ("b.json", "{", ("malformed",)),
        ("d.jsonl", "[1, ", ("malformed",)),
    ]
    before = versions.latest(spark, store)
    assert load.recover_files(spark, store).count() == 0 and versions.latest(spark, store) == before
