"""Finding licence notices by diagonal voting.

Every run of three words in a text is looked up among those of the known notices.
A hit at word ``p`` of the text and word ``q`` of a notice votes for the notice
starting at ``p - q``, its diagonal. Votes are counted by diagonal, together with its
neighbours, as words left out or added shift a notice. Where enough of them meet, the
text is compared with the notice word by word. Some words must be there or must not, as
one word makes another licence.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from eventline.llm.tables import read_text_table

GRAM_WORDS = 3
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# ASCII letters and digits, and everything beyond ASCII.
_WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Phrases that must be there word for word.
PHRASES = [
    ("mit", "under the mit license"),
    ("apache-2", "apache license version 2"),
    ("cc-by-nc", "cc by nc"),
]
# Notices that may differ in some words.
NOTICES = [
    (
        "mit",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        "associated documentation files, to deal in the Software without restriction",
    ),
    (
        "apache-2",
        "Licensed under the Apache License, Version 2.0; you may not use this file except in compliance with "
        "the License",
    ),
    (
        "bsd",
        "Redistribution and use in source and binary forms, with or without modification, are permitted "
        "provided that the following conditions are met",
    ),
    ("gpl-3", "licensed under the GNU General Public License, version 3"),
    ("gpl-3", "under the terms of the GNU General Public License as published by the Free Software Foundation"),
    ("mpl-2", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"),
    ("cc-by", "licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by-sa", "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("cc-by-nc", "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
]
# By label: words that a notice must have, of which it must have one, and must not
# have up to so many words after its end.
_OTHER_CC = "noderivatives noderivs nd derivatives"
_NONCOMMERCIAL, _SHAREALIKE = "noncommercial non nc", "sharealike share sa"
RULES = {
    "mit": ("permission granted", "", "", 0),
    "apache-2": ("apache license 2", "", "", 0),
    "bsd": ("redistribution", "", "", 0),
    "gpl-3": ("general public license", "", "lesser library affero 2", 4),
    "mpl-2": ("mozilla public license 2", "", "", 0),
    "cc-by": ("attribution", "", f"{_NONCOMMERCIAL} {_SHAREALIKE} {_OTHER_CC}", 0),
    "cc-by-sa": ("attribution", _SHAREALIKE, f"{_NONCOMMERCIAL} {_OTHER_CC}", 0),
    "cc-by-nc": ("attribution", _NONCOMMERCIAL, f"{_SHAREALIKE} {_OTHER_CC}", 0),
}


def _words(text: Column) -> Column:
    lower = F.translate(F.coalesce(text, F.lit("")), _UPPER, _LOWER)
    return F.regexp_extract_all(lower, F.lit(_WORD), F.lit(0))


def _grams(words: Column) -> Column:
    """All runs of GRAM_WORDS words, in order."""
    starts = F.sequence(F.lit(0), F.size(words) - GRAM_WORDS)
    run = lambda i: F.concat_ws(" ", *[F.get(words, i + j) for j in range(GRAM_WORDS)])
    return F.when(F.size(words) >= GRAM_WORDS, F.transform(starts, run))


def _known_grams(spark: SparkSession, known: list[tuple[str, str, bool]]) -> DataFrame:
    """A row for each run of words in the known texts; their number is fixed."""
    listed = lambda words: F.array(*map(F.lit, words.split())).cast("array<string>")
    rows = []
    for i, (label, text, exact) in enumerate(known):
        needed, one_of, barred, after = ("", "", "", 0) if exact else RULES.get(label, ("", "", "", 0))
        values = {"notice": i, "label": label, "text": text, "exact": exact, "after": after}
        lists = {"needed": needed, "one_of": one_of, "barred": barred}
        rows.append(
            F.struct(*[F.lit(v).alias(k) for k, v in values.items()], *[listed(v).alias(k) for k, v in lists.items()])
        )
    table = spark.range(1).select(F.inline(F.array(*rows))).withColumn("known", _words(F.col("text"))).drop("text")
    return table.select("*", F.posexplode(_grams(F.col("known"))).alias("at", "known_gram"))


def _as_letters(words: Column, known: Column, most: int) -> Column:
    """A character for each word, by its place in ``known``, which has up to ``most``
    words; "@" for all others."""
    letters = F.lit("".join(map(chr, range(64, 65 + most))))
    return F.array_join(F.transform(words, lambda w: letters.substr(F.array_position(known, w) + 1, F.lit(1))), "")


def _least_votes(size: Column, least: float) -> Column:
    """So many word runs of a notice remain if no more words differ than ``least`` allows."""
    wrong = F.floor((1 - least) * size + 1e-9)
    return F.greatest(size - (GRAM_WORDS - 1) - GRAM_WORDS * wrong, F.lit(1))


def license_spans(
    docs: DataFrame,
    phrases: list[tuple[str, str]] = PHRASES,
    notices: list[tuple[str, str]] = NOTICES,
    least: float = 0.7,
    shift: int = 3,
) -> DataFrame:
    """Places of phrases and notices (of three words at least) in the texts:
    ``doc_id, text_hash, label, exact, start, end`` (in words, end exclusive) and
    ``score``, 1 less the share of words to change, add or leave out.

    A notice counts from ``least`` on, if it keeps the rules of its label; places up
    to ``shift`` words apart are one, and it may be as much longer or shorter.
    Rows of equal id and text count once. Only hits leave the task that reads a text.
    """
    known = [(*p, True) for p in phrases] + [(*n, False) for n in notices]
    lists = [re.findall(_WORD, text.lower()) for _, text, _ in known]
    runs = {" ".join(w[i : i + GRAM_WORDS]) for w in lists for i in range(len(w) - GRAM_WORDS + 1)}
    most = max(map(len, lists), default=0)
    reach = most + shift + max(rule[3] for rule in RULES.values())
    words = F.col("words")
    numbered = F.transform(_grams(words), lambda g, i: F.struct(i.alias("position"), g.alias("gram")))
    hits = F.filter(numbered, lambda h: h["gram"].isin(sorted(runs)))
    first = lambda h: F.greatest(h["position"] - reach, F.lit(0))
    around = lambda h: F.struct(
        h["position"].alias("position"),
        h["gram"].alias("gram"),
        first(h).alias("first"),
        F.slice(words, first(h) + 1, F.lit(2 * reach)).alias("around"),
    )
    found = docs.select("doc_id", _text_hash(), _words(F.col("text")).alias("words")).select(
        "doc_id", "text_hash", F.inline(F.transform(hits, around))
    )
    start = F.greatest(F.col("position") - F.col("at"), F.lit(0))
    size = F.size("known")
    rest = F.slice("around", F.col("start") - F.col("first") + 1, size + shift + F.col("after"))
    letters = lambda length: F.col("letters").substr(F.lit(1), length)
    lengths = F.sequence(F.greatest(size - shift, F.lit(1)), size + shift)
    compared = lambda n: F.struct(
        F.levenshtein(letters(n), _as_letters(F.col("known"), F.col("known"), most)).alias("wrong"),
        F.abs(n - size).alias("longer"),
        F.least(n, F.size("rest")).alias("length"),
    )
    span = F.slice("rest", F.lit(1), F.col("best.length"))
    beyond = F.slice("rest", F.lit(1), F.col("best.length") + F.col("after"))
    keeps_rules = (
        (F.size(F.array_except("needed", span)) == 0)
        & ((F.size("one_of") == 0) | F.arrays_overlap("one_of", span))
        & ~F.arrays_overlap("barred", beyond)
    )
    keys = ["doc_id", "text_hash", "notice", "label", "exact"]
    in_order = Window.partitionBy("doc_id", "text_hash", "notice").orderBy("start")
    # Every word that is left out or added moves what follows to the next diagonal.
    drift = int((1 - least) * most) + 1
    # All votes of a diagonal have the same words from its start on.
    votes = (
        found.join(F.broadcast(_known_grams(docs.sparkSession, known)), F.col("gram") == F.col("known_gram"))
        .withColumn("start", start)
        .withColumn("rest", rest)
        .groupBy(*keys, "start", "rest", "known", "after", "needed", "one_of", "barred")
        .agg(F.count("*").alias("votes"))
        .withColumn("votes", F.sum("votes").over(in_order.rangeBetween(-drift, drift)))
    )
    places = (
        votes.where(F.col("votes") >= _least_votes(size, least))
        .withColumn("letters", _as_letters(F.col("rest"), F.col("known"), most))
        .withColumn("best", F.array_min(F.transform(lengths, compared)))
        .withColumn("score", 1 - F.col("best.wrong") / size)
        .where((F.col("score") >= F.when(F.col("exact"), 1.0).otherwise(least)) & keeps_rules)
        .groupBy(*keys, "start")
        .agg(F.max("score").alias("score"), F.max(F.col("start") + F.col("best.length")).alias("end"))
    )
    apart = F.col("exact") | (F.col("start") - F.lag("start").over(in_order) > shift)
    return (
        places.withColumn("place", F.sum(F.coalesce(apart, F.lit(True)).cast("int")).over(in_order))
        .groupBy(*keys, "place")
        .agg(F.max(F.struct("score", -F.col("start"), "start", "end")).alias("best"))
        .select("doc_id", "text_hash", "label", "exact", "best.start", "best.end", "best.score")
    )


def _text_hash() -> Column:
    return F.xxhash64("text").alias("text_hash")


def document_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document: number of words, places of the exact phrases with the first and
    last start, their labels, and the labels and best score of all finds."""
    docs = read_text_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = lambda column: F.array_join(F.sort_array(F.collect_set(column)), ",")
    exact = lambda column: F.when(F.col("exact"), F.col(column))
    found = (
        license_spans(docs)
        .groupBy(F.col("doc_id").alias("of"), F.col("text_hash").alias("of_text"))
        .agg(
            F.count(exact("start")).alias("n_base"),
            F.min(exact("start")).cast("long").alias("first_word"),
            F.max(exact("start")).cast("long").alias("last_word"),
            labels(exact("label")).alias("base_labels"),
            labels("label").alias("labels"),
            F.max("score").alias("score"),
        )
    )
    sizes = docs.select("doc_id", _text_hash(), F.size(_words(F.col("text"))).cast("long").alias("n_words"))
    same = F.col("doc_id").eqNullSafe(F.col("of")) & (F.col("text_hash") == F.col("of_text"))
    return (
        sizes.join(found, same, "left")
        .na.fill({"n_base": 0, "base_labels": "", "labels": "", "score": 0.0})
        .select("doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score")
    )
