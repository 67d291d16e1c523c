"""Replayed rejects, lost events and registrations against plain rules."""

import collections
import unicodedata

import duckdb
from pyspark.sql import functions as F

from eventline.plans import batch, flows, load
from eventline.schema import EVENT_COLUMN_NAMES
from eventline.sources import versions


def _rows(df):
    return collections.Counter(map(tuple, df.collect()))


def test_replay_loads_what_wider_columns_allow(spark, tables_dir):
    store = flows._store_of_messages(spark, tables_dir)
    before = versions.read(spark, store, "rejects").count()
    assert load.replay_rejects(spark, store, {}).count() == 0
    taken = load.replay_rejects(spark, store, {"context_timezone": 32})
    # Only too long a time zone of at most 32 bytes was wrong with these.
    coerced = batch.coerce_types(spark, tables_dir)
    only = batch.validate_events(spark, tables_dir).where(F.col("reasons") == F.array(F.lit("too_long:context_timezone")))
    short = coerced.where(F.octet_length("context_timezone") <= 32).join(only.select("message_id", "body").distinct(), ["message_id", "body"])
    assert _rows(taken.drop("event_date")) == _rows(short.select("message_id", *EVENT_COLUMN_NAMES))
    assert taken.count() > 0
    left = versions.read(spark, store, "rejects")
    assert left.count() + taken.count() == before
    assert load.replay_rejects(spark, store, {"context_timezone": 32}).count() == 0


def test_lost_events_are_counted(spark, tables_dir):
    files, log, events = batch.read_tables(spark, tables_dir, "raw_files", "load_log", "app_events")
    logged = {r.path for r in log.collect()}
    ids = {r.id for r in events.select("id").collect()}
    found = {r.path: (r.events, r.missing) for r in flows.verify_loaded_files(spark, tables_dir).collect()}
    expected = {r.path: [0, 0] for r in files.select("path").collect() if r.path in logged}
    for row in flows.rebuild_events_from_raw(spark, tables_dir).select("source_file", "id").collect():
        if row.source_file in expected:
            expected[row.source_file][0] += 1
            expected[row.source_file][1] += row.id not in ids
    assert found == {path: tuple(counts) for path, counts in expected.items()}
    assert sum(missing for _, missing in found.values()) > 0


def test_registrations_match_reference_sql(spark, tables_dir):
    from eventline.operators.reports import REGISTRATION_CONVERSION_SQL

    con = duckdb.connect()
    con.execute(f"CREATE VIEW app_events AS SELECT * FROM '{tables_dir}/app_events.parquet'")
    want = con.execute(REGISTRATION_CONVERSION_SQL).fetchall()
    assert sorted(map(tuple, batch.registration_conversion(spark, tables_dir).collect())) == sorted(want)
    assert want


def test_uncatalogued_names_match_plain_rules(spark, tables_dir):
    def plain(name):
        text, before = unicodedata.normalize("NFKC", name).lower(), None
        while text != before:
            text, before = text.strip().strip("\u200b\u200c\u200d\ufeff"), text
        return text

    events, names = batch.read_tables(spark, tables_dir, "app_events", "event_names")
    catalog = {r.event for r in names.collect()}
    meant = {plain(name): name for name in sorted(catalog, reverse=True)}
    counts = collections.Counter(r.event for r in events.select("event").collect() if r.event not in catalog)
    want = {name: (n, meant.get(plain(name))) for name, n in counts.items()}
    found = batch.uncatalogued_event_names(spark, tables_dir).collect()
    assert {r.event: (r.rows, r.catalog_event) for r in found} == want and len(found) == len(want)
