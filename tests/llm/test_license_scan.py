"""Licence statements against a word-by-word search in plain Python."""

from __future__ import annotations

import os
import re

from castlake.llm import license_rules, license_scan, queries
from tests.conftest import data_dir

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
PHRASES = {("cc", "by"): "cc-by", ("general", "public", "license"): "gpl", ("all", "rights", "reserved"): "reserved"}


def places(text):
    """(words, sorted (place, label) of the base phrases)."""
    words = WORD.findall((text or "").translate(LOWER))
    return len(words), sorted((i, label) for phrase, label in PHRASES.items()
                              for i in range(len(words)) if tuple(words[i:i + len(phrase)]) == phrase)


def labels(spark, *texts):
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    found = license_scan.find_licenses(rows).orderBy("document.doc_id").collect()
    return [[(f.first_word, f.last_word, f.label) for f in r.findings if f.kept] for r in found]


def test_rules_are_well_formed():
    for rule in license_rules.rules():
        assert 0 <= rule.lead <= 8 and "k" not in rule.anchor
        assert re.compile(rule.pattern) and rule.priority in license_rules.WEIGHTS
    assert len(license_rules.rules()) > 250


def test_better_findings_hide_those_within_them(spark):
    got = labels(
        spark, "Licensed under the Apache License, Version 2.0 (the \"License\")", "SPDX-License-Identifier: MIT",
        "under the GNU General Public License version 3, MIT License", "CC BY-SA 4.0", "nothing here", None, "",
        "Permission is hereby granted, free of charge, to any person. Apache 2.0")
    assert got == [[(0, 7, "apache-2.0")], [(0, 3, "mit")], [(2, 7, "gpl-3.0"), (8, 9, "mit")], [(0, 4, "cc-by-sa-4.0")],
                   [], [], [], [(0, 9, "mit"), (10, 12, "apache-2.0")]]


def test_base_phrases_on_odd_rows_and_whole_tables(spark, tmp_path):
    folder = data_dir()
    documents = [(r.doc_id, r.text) for r in spark.read.parquet(os.path.join(folder, "documents.parquet"))
                 .select("doc_id", "text").collect()]
    odd = [(10 ** 6, None), (10 ** 6 + 1, ""), (10 ** 6 + 1, ""), (10 ** 6 + 2, "CC-by cc by cC\nBY cc by cc by"),
           (10 ** 6 + 3, "all rights reserved " * 20_000), (10 ** 6 + 4, "cc"), (10 ** 6 + 5, "by cc"),
           (10 ** 6 + 6, "general public licence; General_Public\x00LICENSE, Kall rights reserved İ"),
           (None, "reserved all rights reserved")]
    rows = spark.createDataFrame(documents + odd, "doc_id long, text string").selectExpr("*", "1 as row", "2 as places")
    rows.write.parquet(str(tmp_path / "documents.parquet"))
    found = queries.license_statements(spark, str(tmp_path))
    assert [t for _, t in found.dtypes] == ["bigint", "bigint", "bigint", "bigint", "bigint", "string", "string", "double"]
    want = []
    for doc_id, text in documents + odd:
        n, at = places(text)
        want.append((doc_id, n, len(at), at[0][0] if at else None, at[-1][0] if at else None,
                     ",".join(sorted({label for _, label in at}))))
    result = found.collect()
    assert sorted((tuple(r)[:6] for r in result), key=str) == sorted(want, key=str)
    assert all(set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and 0 <= r.score <= 1
               and (r.score > 0) == bool(r.labels) for r in result)


def test_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert license_scan.find_licenses(docs).count() == 0
