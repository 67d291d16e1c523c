"""Columns that the pipeline's stages don't know keep their values, whatever their names."""

import pytest

import corpus_pipeline
from eventline.llm import credentials

NAMES = ["_id", "_hash", "part", "size", "draw", "log_passages", "log_weight", "copies", "_copies", "copy", "_others", "c0"]


@pytest.mark.parametrize("name,stage", corpus_pipeline.STAGES[:-1])
def test_extra_columns_keep_their_values(spark, stored_tables, name, stage):
    # Made-up documents: clean ones of common words and bad ones of random letters.
    rows = [(i, " ".join(f"word{(i * k) % 50}" if i % 3 else f"x{i}q{k}" for k in range(40)), f"s{i % 2}", 9) for i in range(60)]
    schema = "doc_id long, text string, source string, n_chars long"
    docs = spark.createDataFrame(rows, schema)
    docs = docs.selectExpr("*", *[f"concat(doc_id, '{n}') AS `{n}`" for n in NAMES])
    labels = spark.createDataFrame([(i, int(i % 3 > 0), 0) for i in range(30)], "doc_id long, quality int, toxic int")
    found = stage(spark, docs, stored_tables(documents=docs, labels=labels))
    assert found.columns == docs.columns
    kept = found.collect()
    assert kept
    for row in kept:
        assert [row[n] for n in NAMES] == [f"{row.doc_id}{n}" for n in NAMES]


def test_an_undecodable_byte_hides_no_secret():
    escape = lambda data: "".join(f"%{b:02X}" for b in data)
    secret = b"password=abc123xyz"  # made up for the test
    for before, after in ((b"\xe9 ", b""), (b"", b"\xe9\xff"), (b"\xc3", b"\xc3")):
        text = "see " + escape(before + secret + after) + " end"
        spans = [(s.kind, s.start, s.end) for s in credentials.find_secrets(text)]
        start = 4 + 3 * len(before)
        assert ("assign", start, start + 3 * len(secret)) in spans
    broken = "\\ud800" + "".join(f"\\u{c:04x}" for c in secret)
    assert [s.kind for s in credentials.find_secrets(broken)] == ["assign"]
