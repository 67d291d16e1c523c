"""Vector clusters, vector codes and Jaccard links against plain Python."""

import hashlib
import random

import numpy as np
import pytest

from eventline.llm import centroids, token_groups, vector_codes

NAN, INF = float("nan"), float("inf")


@pytest.fixture(scope="module")
def vector_rows():
    generate = np.random.default_rng(5)
    values = generate.normal(0, 0.2, (300, 64)).round(3)
    rows = [(i, v.tolist(), i % 3 or None, "x") for i, v in enumerate(values)]
    rows.append((rows[7][0], *rows[7][1:]))  # a repeated row
    rows += [(500, [0.5] * 64, None, "x"), (501, None, 1, "x"), (502, [0.1] * 63 + [None], 1, "x")]
    rows += [(503, [0.1] * 63 + [NAN], 1, "x"), (504, [-INF] + [0.0] * 63, 2, "x"), (505, [0.0] * 64, 2, None)]
    return rows


SCHEMA = "vec_id long, vector array<double>, label int, code string"


def _whole(rows):
    return [r for r in rows if r[1] is not None and all(x is not None and np.isfinite(x) for x in r[1])]


def _nearest(points, centres):
    distance = ((points[:, None] - centres[None]) ** 2).sum(axis=2)
    return distance.argmin(axis=1), distance.min(axis=1)


def _moved(points, centres, best):
    return np.array([points[best == k].sum(0) // (best == k).sum() if (best == k).any() else c for k, c in enumerate(centres)])


def test_clusters_equal_a_full_search(spark, vector_rows):
    rows = _whole(vector_rows)
    points = np.floor(np.array([r[1] for r in rows]) * 64).astype(int)
    order = sorted(range(len(rows)), key=lambda i: hashlib.sha256(f"1:{rows[i][0]}".encode()).hexdigest())
    centres = points[order[:16]]
    for _ in range(3):
        centres = _moved(points, centres, _nearest(points, centres)[0])
    best, distance = _nearest(points, centres)
    digest = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centres.tolist()]
    expected = [
        (r[0], b, d, distance[best == b].sum(), distance.sum(), digest[b]) for r, b, d in zip(rows, best, distance)
    ]
    found = centroids.cluster_vectors(spark.createDataFrame(vector_rows, SCHEMA)).collect()
    assert sorted(map(tuple, found)) == sorted(expected)


def test_codes_equal_a_full_search(spark, vector_rows):
    rows = _whole(vector_rows)
    points = np.floor(np.array([r[1] for r in rows]) * 256).astype(int)
    first = points[sorted(range(len(rows)), key=lambda i: rows[i][0])[:64]]
    codes, errors, entries = [], 0, []
    for part in range(16):
        inside, book = (x[:, part * 4 : part * 4 + 4] for x in (points, first))
        for _ in range(2):
            book = _moved(inside, book, _nearest(inside, book)[0])
        code, error = _nearest(inside, book)
        codes.append(code)
        errors = errors + error
        entries += book.ravel().tolist()
    sums = {label: sum(e for r, e in zip(rows, errors) if r[2] == label) for label in {r[2] for r in rows}}
    digest = hashlib.sha256(",".join(map(str, entries)).encode()).hexdigest()
    text = ["".join(f"{c:02x}" for c in code) for code in zip(*codes)]
    expected = sorted((r[0], t, e, sums[r[2]], digest) for r, t, e in zip(rows, text, errors))
    found = vector_codes.compress_vectors(spark.createDataFrame(vector_rows, SCHEMA)).collect()
    assert sorted(map(tuple, found)) == expected


def test_cells_keep_the_nearest_entry_of_every_point():
    generate = np.random.default_rng(3)
    book = generate.integers(-90, 90, (40, 4))
    book[11] = book[3]  # a tie for every point, which the lower number wins
    points = generate.integers(-200, 200, (5000, 4))
    entry, distance = vector_codes.CellSearch(book, cell_bits=4).nearest(points)
    best, least = _nearest(points, book)
    assert (entry == best).all() and (distance == least).all()


def test_vectors_without_rows_or_of_odd_lengths(spark):
    nothing = spark.createDataFrame([], SCHEMA)
    assert centroids.cluster_vectors(nothing).count() == 0
    assert vector_codes.compress_vectors(nothing).count() == 0
    odd = [(1, [1.0] * 32, 1, ""), (2, [2.0] * 32, 1, ""), (3, [1.0], 1, ""), (4, [], 1, ""), (None, [2.0] * 32, 1, "")]
    odd = spark.createDataFrame(odd, SCHEMA)
    assert centroids.cluster_vectors(odd).count() == 0
    codes = {r.vec_id: (r.code, r.error) for r in vector_codes.compress_vectors(odd).collect()}
    assert codes[1] == ("00" * 16, 0) and codes[2] == ("01" * 16, 0)
    assert codes[3] == codes[4] == (None, None) and len(codes[None][0]) == 32


def _shingles(text):
    words = (text or "").lower().split()
    return {tuple(words[i : i + 4]) for i in range(max(1, len(words) - 3))} if words else set()


def _components(rows, percent=85):
    sets = {i: _shingles(text) for i, text in rows}
    root = {i: i for i in sets}
    for a in sorted(sets):
        for b in sets:
            common = len(sets[a] & sets[b])
            if common and common * 100 >= percent * len(sets[a] | sets[b]) and root[a] != root[b]:
                low, high = sorted((root[a], root[b]))
                root = {i: low if r == high else r for i, r in root.items()}
    return sorted((i, len(sets[i]), root[i]) for i, _ in rows)


def test_links_equal_a_comparison_of_all_pairs(spark):
    # Invented texts: unrelated ones, copies edited to different degrees, a passage that
    # many share, chains of edits, and short ones around the threshold.
    draw = random.Random(11)
    words = [f"w{i}" for i in range(400)]
    base = [draw.choice(words) for _ in range(120)]
    passage = " ".join(draw.choice(words) for _ in range(60))
    texts = []
    for edits in range(60):
        copy = list(base)
        for at in draw.sample(range(120), edits % 9):
            copy[at] = draw.choice(words)
        texts.append(" ".join(copy))
    texts += [passage + " " + " ".join(draw.choice(words) for _ in range(draw.randint(0, 90))) for _ in range(60)]
    chain = list(base[:80])
    for step in range(15):
        chain[step * 5] = f"new{step}"
        texts.append(" ".join(chain))
    line = " ".join(words[:10])
    texts += [line, line + " end", line.upper(), line + " other end", "one two", "One  two", "one two three", "ä b", "Ä b"]
    texts += ["", " \t\n", None, "long " * 50_000]
    draw.shuffle(texts)
    rows = list(enumerate(texts, 10))
    table = spark.createDataFrame([(i, t, "n", "s") for i, t in rows], "doc_id long, text string, node string, size string")
    found = token_groups.similar_documents(table).collect()
    expected = _components([(i, "".join(c.lower() if c < "\x80" else c for c in t or "")) for i, t in rows if t != "Ä b"])
    assert sorted(tuple(r) for r in found if texts[r.doc_id - 10] != "Ä b") == expected
    assert len(found) == len(rows)


def test_links_of_odd_rows(spark, odd_documents):
    found = token_groups.similar_documents(odd_documents)
    assert sorted((r.doc_id, r.component_id) for r in found.collect() if r.doc_id) == [
        (1, 1), (2, 1), (2, 1), (3, 3), (5, 5), (6, 6), (7, 7)
    ]
    assert [r.component_id for r in found.where("doc_id is null").collect()] == [None]
    assert token_groups.similar_documents(odd_documents.limit(0)).count() == 0
