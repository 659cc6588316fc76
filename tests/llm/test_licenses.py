"""Licence scanning: phrases against a plain scan, and notices with changed words."""

import re

from ledgerline.llm.licenses import PHRASES, TEMPLATES, find_licenses, scan_licenses

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def expected(text):
    found = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    hits = []
    for label, phrases in PHRASES.items():
        for phrase in (p.split() for p in phrases):
            hits += [(i, label) for i in range(len(found)) if found[i : i + len(phrase)] == phrase]
    places = [i for i, _ in hits]
    return len(found), len(hits), min(places, default=None), max(places, default=None), ",".join(sorted({x for _, x in hits}))


def test_phrases_equal_a_plain_scan(spark, sf, scratch):
    texts = [None, "", "Under the MIT License. CC-BY-NC, cc by nc", "É under the mit\nlicenses", "Apache License, Version 2.0 " * 3000, "_\x7f[the]é日1"]
    rows = [(i, t, 1) for i, t in enumerate(texts)] + [(2, texts[2], 1)]
    spark.createDataFrame(rows, "doc_id long, text string, score int").write.parquet(f"{scratch}/documents.parquet")
    for tables in (scratch, sf):
        truth = {r.doc_id: expected(r.text) for r in spark.read.parquet(f"{tables}/documents.parquet").collect()}
        for r in find_licenses(spark, tables).collect():
            assert (r.n_words, r.n_base, r.first_word, r.last_word, r.base_labels) == truth[r.doc_id]
            assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and 0 <= r.score <= 1


def test_notices_are_found_despite_changes_but_not_without_their_key_phrase(spark):
    bsd = TEMPLATES["bsd"][0]
    rows = [(1, "intro words " + bsd.replace("with or without modification", "with or without any modification").upper())]
    rows += [(2, " ".join(reversed(bsd.split()))), (3, bsd.replace("source and binary forms", "some forms")), (4, "plain prose")]
    got = {r.doc_id: [n.label for n in r.notices] for r in scan_licenses(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {1: ["bsd"], 2: [], 3: [], 4: []}


def test_a_notice_that_every_document_holds_is_found(spark):
    for label, (notice, _) in TEMPLATES.items():
        for count in (1, 3):
            docs = spark.createDataFrame([(i, f"file {i} {notice}") for i in range(count)], "doc_id long, text string").coalesce(1)
            assert all(label in {n.label for n in r.notices} for r in scan_licenses(docs).collect())


def test_empty_table(spark):
    assert scan_licenses(spark.createDataFrame([], "doc_id long, text string")).count() == 0
