"""The load audit and the projection of message keys against plain rules."""

import collections
import json

import brute_force as bf
from eventline.plans import batch


def test_load_audit_matches_plain_rules(spark, tables_dir):
    files, log = batch.read_tables(spark, tables_dir, "raw_files", "load_log")
    objects = {
        f.path: sum(status == "ok" for _, _, status in bf.raw_elements(f.path, f.content)) for f in files.collect()
    }
    loads = collections.defaultdict(list)
    for row in log.collect():
        loads[row.load_id].append(row)
    want = set()
    for load_id, rows in loads.items():
        paths = {r.path for r in rows}
        present = paths & objects.keys()
        latest = max(r.loaded_at for r in rows)
        want.add((load_id, latest, len(paths), len(paths - present), sum(objects[p] for p in present)))
    found = batch.load_audit(spark, tables_dir).select("load_id", "loaded_at", "files", "missing_files", "objects").collect()
    assert set(map(tuple, found)) == want and len(found) == len(want) > 0


def _same(text, value):
    if value is None or isinstance(value, str):
        return text == value
    return text is not None and repr(json.loads(text)) == repr(value)


def test_projection_matches_plain_rules(spark, tables_dir):
    (bus,) = batch.read_tables(spark, tables_dir, "bus_messages")
    want = collections.defaultdict(list)
    for row in bus.collect():
        if bf.classify(row.body) == "ok":
            want[row.message_id].append(bf.decode(row.body))
    found = collections.defaultdict(list)
    for row in batch.project_to_schema(spark, tables_dir).collect():
        found[row.message_id].append(row)
    assert found.keys() == want.keys()
    for message_id, rows in found.items():
        left = list(want[message_id])
        for row in rows:
            at = next(i for i, fields in enumerate(left) if all(_same(row[c], fields.get(c)) for c in bf.NAMES))
            left.pop(at)
        assert not left
