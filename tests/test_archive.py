"""Moving loaded files out of the landing folder."""

import pytest

from eventline.plans import load
from eventline.sources import raw as raw_source


def test_only_loaded_files_move(spark, tmp_path):
    landing, archive = tmp_path / "landing", tmp_path / "archive"
    day = landing / "20260301"
    day.mkdir(parents=True)
    (day / "a b+c.json").write_text("[]")
    (day / "d.json").write_text('[{"id": 1}]')
    store = str(tmp_path / "store")
    load.load_files(spark, raw_source.read_landing_files(spark, str(landing)), store)
    (day / "later.json").write_text("[]")

    for _ in range(2):  # running it again changes nothing
        load.archive_loaded_files(spark, str(landing), store, str(archive))
        assert [p.name for p in day.iterdir()] == ["later.json"]
        assert sorted(p.name for p in (archive / "20260301").iterdir()) == ["a b+c.json", "d.json"]


def test_a_load_reads_each_file_once(spark, tmp_path):
    read = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    table = spark.createDataFrame([("a.json", "[]"), ("b.json", "[1]"), ("c.jsonl", "")], "path string, content string")
    load.load_files(spark, table.mapInArrow(count, table.schema), str(tmp_path / "store"))
    assert read.value == 3
    assert load.read_log(spark, str(tmp_path / "store")).count() == 3


def test_empty_files_are_found_in_any_folder(spark, tmp_path):
    (tmp_path / "a b" / "c").mkdir(parents=True)
    for name, text in (("x.json", ""), ("a b/y+1.jsonl", ""), ("a b/c/z.json", ""), ("a b/c/full.json", "[]")):
        (tmp_path / name).write_text(text)
    found = raw_source._empty_files(spark, str(tmp_path)).collect()
    assert sorted(r.path for r in found) == ["a b/c/z.json", "a b/y+1.jsonl", "x.json"]


def test_an_archived_file_is_not_overwritten(spark, tmp_path):
    for folder, text in (("landing", "new"), ("archive", "old")):
        (tmp_path / folder).mkdir()
        (tmp_path / folder / "a.json").write_text(text)
    moves = spark.createDataFrame([("a.json", f"{tmp_path}/archive/a.json")], "path string, archive_path string")
    with pytest.raises(Exception, match="FileExistsError"):
        raw_source.move_files(moves, str(tmp_path / "landing"))
    assert (tmp_path / "archive" / "a.json").read_text() == "old"
    assert (tmp_path / "landing" / "a.json").read_text() == "new"
