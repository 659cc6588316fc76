"""Collocations against a count of every phrase with dictionaries."""

import random
import re
from collections import Counter, defaultdict

import numpy as np

from ledgerline.llm import collocations as C
from ledgerline.llm.marks import marked


def expected(rows, least, best, longest=5):
    counts, totals = defaultdict(Counter), Counter()
    for lang, text in rows:
        lower = "".join(c.lower() if c.isascii() else c for c in text or "")
        for piece in re.split(r"[.,;:!?\n-\r]", lower):
            words = re.findall(r"[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            for size in range(1, longest + 1):
                counts[lang or "und"].update(tuple(words[i : i + size]) for i in range(len(words) - size + 1))
    found = []
    for lang, held in counts.items():
        frequent = {phrase: a for phrase, a in held.items() if a >= least and len(phrase) > 1}
        ranked = []
        for phrase, a in frequent.items():
            joined = f" {' '.join(phrase)} "
            if any(len(x) > len(phrase) and b >= a and joined in f" {' '.join(x)} " for x, b in frequent.items()):
                continue
            cuts = [(held[phrase[:k]], held[phrase[k:]]) for k in range(1, len(phrase))]
            score, _, left, right = min((1000 * a * totals[lang] // (x * y), k, x, y) for k, (x, y) in enumerate(cuts))
            ranked.append((-score, -a, " ".join(phrase).encode(), left, right))
        found += [(lang, i, p.decode(), -a, x, y, totals[lang], -s) for i, (s, a, p, x, y) in enumerate(sorted(ranked)[:best], 1)]
    return sorted(found)


def found(spark, rows, **options):
    docs = spark.createDataFrame([(lang, text, i, "x") for i, (lang, text) in enumerate(rows)], "lang string, text string, n long, word string")
    return sorted(tuple(row) for row in C.collocations(docs.repartition(3), **options).collect())


def test_every_phrase_of_made_up_texts(spark):
    """Sentences made up for the test, with fixed phrases among random words."""
    rng = random.Random(8)
    fixed = ["in spite of", "Ça VA bien merci", "once upon a time there was", "new york", "a a a", "\x1c\xa0 x"]
    rows = []
    for _ in range(400):
        words = [rng.choice(fixed) if rng.random() < 0.2 else f"w{int(rng.paretovariate(0.8)) % 50}" for _ in range(rng.randrange(60))]
        rows.append((rng.choice(["en", "en", "fr", None]), "".join(w + rng.choice([" ", " ", " ", "  ", "\t", ", ", ".", "\r\n"]) for w in words)))
    for least, best in ((8, 10_000), (20, 15)):
        assert found(spark, rows, least_count=least, best=best) == expected(rows, least, best)


def test_odd_texts(spark):
    rows = [("en", None), ("en", ""), (None, " \t\n"), ("en", "a b " * 3000), ("und", "a b"), (None, "A B"), ("fr", "...")]
    assert found(spark, rows, least_count=2) == expected(rows, 2, 2000)
    assert found(spark, [], least_count=1) == []
    assert found(spark, [("en", "a b c")], least_count=2) == []


def test_stripes_merge_in_any_order():
    rng = np.random.default_rng(1)
    phrases, words, counts = rng.integers(0, 5, 500).astype("u8"), rng.integers(0, 9, 500).astype("u8"), rng.integers(1, 1 << 31, 500)
    whole = C.merge_stripes(phrases, words, counts)
    halves = [C.merge_stripes(phrases[part], words[part], counts[part]) for part in (slice(300, None), slice(0, 300))]
    merged = C.merge_stripes(*(np.concatenate(x) for x in zip(*halves)))
    assert all((a == b).all() for a, b in zip(whole, merged))
    totals = Counter()
    for phrase, word, n in zip(phrases, words, counts):
        totals[int(phrase), int(word)] += int(n)
    assert dict(totals) == {(int(p), int(w)): int(n) for p, w, n in zip(*whole)}


def test_only_phrases_that_may_be_frequent_get_stripes(spark):
    """Pairs of 60 frequent words: one pair is frequent too, all others are rare."""
    rng = random.Random(3)
    words = [f"w{i}" for i in range(60)]
    rows = [("en", "x y. " + " ".join(rng.sample(words, 60))) for _ in range(50)]
    docs = spark.createDataFrame(rows + [(None, None), ("en", "")], "lang string, text string").repartition(3)
    ids = C.WordIds().array("en", [b"x", b"y"] + [word.encode() for word in words])
    frequent = marked(spark.createDataFrame([(int(i),) for i in ids.view("i8")], "id long"))
    texts = C._numbered(docs.where("lang = 'en'"), frequent)
    likely = C.likely_phrases(texts, 2, frequent, 50, 1 << 15)
    assert likely(C.extended(ids[:1], ids[1:2])).all()
    rare = C.extended(np.repeat(ids[2:], 60), np.tile(ids[2:], 60))
    assert likely(rare).sum() < 10
    stripes = C._stripes(texts, 2, frequent, likely, 1).collect()
    assert sum(len(row["words"]) // 8 for row in stripes) < 20
