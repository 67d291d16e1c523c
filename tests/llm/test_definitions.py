"""Queries over a whole sample of documents and pages, against plain definitions."""

import base64
import hashlib
import os
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash

from eventline.llm import credentials, licenses, simhash, warc

LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="module")
def texts(spark, tables):
    rows = spark.read.parquet(f"{tables}/documents.parquet").select("doc_id", "text").collect()
    return {r.doc_id: r.text or "" for r in rows}


def test_licence_phrases(spark, tables, texts):
    phrases = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
    for row in licenses.document_licenses(spark, tables).collect():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", texts[row.doc_id].translate(LOWER))
        at = [
            (i, label)
            for phrase, label in phrases.items()
            for i in range(len(words))
            if words[i : i + len(phrase.split())] == phrase.split()
        ]
        starts, labels = [i for i, _ in at], {label for _, label in at}
        want = (len(words), len(at), min(starts, default=None), max(starts, default=None), ",".join(sorted(labels)))
        assert (row.n_words, row.n_base, row.first_word, row.last_word, row.base_labels) == want
        assert labels <= set(row.labels.split(",")) and 0 <= row.score <= 1


def test_secrets_in_plain_sight(spark, tables, texts):
    assign = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    total = Counter()
    for row in credentials.document_secrets(spark, tables).collect():
        text, found = texts[row.doc_id], []
        for order, (kind, pattern, least) in enumerate(
            [("assign", assign, 6), ("access", r"AKIA[A-Z0-9]+", 20), ("hex", r"[0-9a-f]+", 24)]
        ):
            for m in re.finditer(pattern, text, re.I | re.A if kind == "assign" else 0):
                if len(m[m.lastindex or 0]) >= least:
                    found.append((m.start(), order, kind, m.end()))
        listed = [f"{kind}:{start}:{end}" for start, _, kind, end in sorted(found)]
        counts = Counter(kind for _, _, kind, _ in found)
        assert (row.n_assign, row.n_access, row.n_hex) == (counts["assign"], counts["access"], counts["hex"])
        assert row.base_sha256 == hashlib.sha256(",".join(listed).encode()).hexdigest()
        assert set(listed) <= set(row.spans.split(","))
        total += counts
    assert total


def test_fingerprints_and_their_components(spark, tables, texts):
    want = {}
    for doc_id, text in texts.items():
        words = re.findall(r"[^\x20\x09-\x0D]+", text.translate(LOWER))
        shingles = [" ".join(words[i : i + 4]) for i in range(max(len(words) - 3, min(len(words), 1)))]
        hashes = np.array([xxhash.xxh64_intdigest(s, seed=42) for s in shingles], dtype="<u8")
        bits = np.unpackbits(hashes.view("u1").reshape(-1, 8), axis=1, bitorder="little").sum(axis=0)
        want[doc_id] = sum(1 << i for i, n in enumerate(bits.tolist()) if 2 * n > len(shingles))
    ids = np.array(sorted(want))
    prints = np.array([want[i] for i in ids.tolist()], dtype=np.uint64)
    component = np.arange(len(ids))
    links = [(i, j) for i in range(len(ids)) for j in np.nonzero(np.bitwise_count(prints[i:] ^ prints[i]) <= 4)[0] + i]
    changed = True
    while changed:
        changed = False
        for i, j in links:
            if component[i] != component[j]:
                component[i] = component[j] = min(component[i], component[j])
                changed = True
    expected = {(i, f"{want[i]:016x}", int(ids[c])) for i, c in zip(ids.tolist(), component)}
    assert set(map(tuple, simhash.document_components(spark, tables).collect())) == expected


def test_archived_pages(spark, tables):
    pages = {r.page_id: (r.html or "").encode() for r in spark.read.parquet(f"{tables}/pages.parquet").select("page_id", "html").collect()}
    same = defaultdict(list)
    for page_id, payload in pages.items():
        same[payload].append(page_id)
    want = set()
    for page_id, payload in pages.items():
        first = max(same[payload])
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        kind, refers_to = ("response", None) if first == page_id else ("revisit", first)
        want.add((page_id, len(payload), digest, kind, refers_to))
    assert set(map(tuple, warc.archived_pages(spark, tables).collect())) == want
