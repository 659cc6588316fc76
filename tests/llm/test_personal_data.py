"""Personal data: form-only spans against plain patterns, and learned judgement. All data here is made up for the test."""

import hashlib
import random
import re

from ledgerline.llm.personal_data import (
    SpanClassifier, find_document_personal_data, find_personal_data, mask_personal_data, strong_spans, vote_counts,
)

EMAIL = re.compile(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def luhn(digits):
    total = 0
    for i, d in enumerate(reversed(digits)):
        d = int(d) * (1 + i % 2)
        total += d - 9 * (d > 9)
    return total % 10 == 0


def expected(text):
    text = text or ""
    size = lambda m: sum(c.isdigit() for c in m[0])
    spans = [(m.start(), 0, "email", m.end()) for m in EMAIL.finditer(text)]
    spans += [(m.start(), 1, "ip", m.end()) for m in IP.finditer(text) if all(int(p) <= 255 for p in m[0].split("."))]
    spans += [(m.start(), 2, "card", m.end()) for m in CARD.finditer(text) if 12 <= size(m) <= 19 and luhn(re.sub("[^0-9]", "", m[0]))]
    spans += [(m.start(), 3, "phone", m.end()) for m in PHONE.finditer(text) if 9 <= size(m) <= 15]
    return ",".join(f"{k}:{s}:{e}" for s, _, k, e in sorted(spans))


def listed(text):
    return ",".join(f"{k}:{s}:{e}" for s, k, e in strong_spans(text))


def test_random_texts_equal_plain_patterns():
    rng = random.Random(3)
    parts = [*"a_@@..--+ ()0159é", "4111 1111 1111 1111", "192.168.", "0255.", "x@y.zz", "+1 (555) 010-9999", "000"]
    for _ in range(20000):
        text = "".join(rng.choices(parts, k=rng.randint(0, 12)))
        assert listed(text) == expected(text), repr(text)


def test_long_runs_take_linear_time():
    for text in ("9" * 200_000, "a" * 200_000, "a@" * 50_000, "1." * 100_000, "+1 " * 50_000, "+" + " 1(" * 50_000):
        strong_spans(text)


def test_whole_table(spark, sf):
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{sf}/documents.parquet").collect()}
    for r in find_document_personal_data(spark, sf).collect():
        want = expected(texts[r.doc_id])
        assert r.base_sha256 == hashlib.sha256(want.encode()).hexdigest()
        assert set(want.split(",")) <= set(r.spans.split(","))


def test_classifier_learns_to_tell_candidates_apart(spark):
    personal = [f"please call 212-555-{i:04} now, mail a{i}@example.test" for i in range(100, 160)]
    other = [f"order 155-155-{i:04} shipped" for i in range(100, 160)]
    rows = list(enumerate([None, "", *personal, *other])) + [(2, personal[0])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    classifier = SpanClassifier(vote_counts(docs))
    found = find_personal_data(docs, classifier).collect()
    assert all(bool(r.judged) == (2 <= r.doc_id < 62) for r in found)
    masked = [r.text for r in mask_personal_data(docs, classifier).collect()]
    assert masked[:3] == [None, "", "please call <LOCAL_PHONE> now, mail <EMAIL>"]
    assert masked[-2] == other[-1]
    empty = docs.limit(0)
    assert find_personal_data(empty, SpanClassifier(vote_counts(empty))).count() == 0
