"""Licence notices found through a positional index of rare words.

Each template's rarest words (by how many documents hold them) form the index.
Where such words occur in a text, every posting says where the template would
have to start; words that agree on a start, give or take a few words, mark a
candidate, which counts once the template's key phrase stands there in full.
"""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.llm.batches import sliced

# label -> phrases that name a licence by themselves
PHRASES = {
    "mit": ["under the mit license"],
    "apache-2": ["apache license version 2"],
    "cc-by-nc": ["cc by nc"],
}

# label -> (notice, phrase without which it isn't this licence)
TEMPLATES = {
    "apache-2": ("licensed under the apache license version 2 0 you may not use this file except in compliance with the license", "apache license version 2"),
    "mit": ("permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files", "permission is hereby granted free of charge"),
    "bsd": ("redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met", "redistribution and use in source and binary forms"),
    "gpl": ("this program is free software you can redistribute it and or modify it under the terms of the gnu general public license as published by the free software foundation", "gnu general public license"),
    "mpl-2": ("this source code form is subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
    "isc": ("permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted", "permission to use copy modify and or distribute"),
    "cc-by": ("this work is licensed under a creative commons attribution 4 0 international license", "creative commons attribution"),
    "cc-by-nc": ("this work is licensed under a creative commons attribution noncommercial 4 0 international license", "attribution noncommercial"),
    "all-rights-reserved": ("copyright all rights reserved no part of this publication may be reproduced", "all rights reserved"),
}

RARE_WORDS = 6
LEAST_AGREEING = 3
SLACK = 3

# UTF-8 bytes of words: digits, letters in lower case and everything beyond ASCII; the rest separates.
_WORDS = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def words(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(_WORDS).split()


def document_frequencies(docs: DataFrame) -> tuple[int, dict[bytes, int]]:
    """The number of documents, and how many hold each word of the templates; every document counts."""
    vocabulary = {w for notice, _ in TEMPLATES.values() for w in words(notice)}

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, rows = Counter(), 0
        for batch in sliced(batches):
            rows += batch.num_rows
            for text in batch.column(0):
                found.update(vocabulary.intersection(words(text.as_py())))
        found[b""] = rows
        yield pa.RecordBatch.from_pydict({"word": [w.decode() for w in found], "documents": list(found.values())})

    counts = docs.select("text").mapInArrow(count, "word string, documents long").groupBy("word").agg(F.sum("documents").alias("n"))
    found = {r.word.encode(): r.n for r in counts.collect()}  # one row for each word of the templates
    return found.pop(b"", 0), found


class LicenseIndex:
    def __init__(self, documents: int, frequencies: dict[bytes, int], rare_words: int = RARE_WORDS):
        # Above 0 even for a word that every document holds, so that a notice in all of them still counts.
        self.idf = {w: math.log(1 + (documents + 1) / (frequencies.get(w, 0) + 1)) for n, _ in TEMPLATES.values() for w in words(n)}
        self.phrases = [(label, words(p)) for label, phrases in PHRASES.items() for p in phrases]
        self.keys = {label: words(key) for label, (_, key) in TEMPLATES.items()}
        self.lengths = {label: len(words(notice)) for label, (notice, _) in TEMPLATES.items()}
        self.postings: dict[bytes, list[tuple[str, int]]] = defaultdict(list)
        self.weights = {}
        for label, (notice, _) in TEMPLATES.items():
            placed = words(notice)
            rare = sorted(set(placed), key=lambda w: (-self.idf[w], w))[:rare_words]
            self.weights[label] = sum(self.idf[w] for w in rare) or 1.0
            for place, word in enumerate(placed):
                if word in rare:
                    self.postings[word].append((label, place))
        self.first_words = {p[0] for _, p in self.phrases}
        self.looked_up = self.first_words | set(self.postings)

    def scan(self, text: str | None) -> tuple[int, list[tuple[str, int]], dict[str, float]]:
        """(number of words, (label, word) of each phrase, label -> score of the templates found)."""
        found = words(text)
        places = [i for i, w in enumerate(found) if w in self.looked_up]
        phrases = [
            (label, i) for i in places if found[i] in self.first_words
            for label, phrase in self.phrases if found[i : i + len(phrase)] == phrase
        ]
        starts: dict[str, list[tuple[int, bytes]]] = defaultdict(list)
        for i in places:
            for label, place in self.postings.get(found[i], ()):
                starts[label].append((i - place, found[i]))
        return len(found), phrases, {
            label: score for label, marks in starts.items() if (score := self._verified(label, sorted(marks), found))
        }

    def _verified(self, label: str, marks: list[tuple[int, bytes]], found: list[bytes]) -> float:
        """The best share of the rare words' weight among marks that agree on a start and have the key phrase by them."""
        best, first, held = 0.0, 0, Counter()
        key = self.keys[label]
        for start, word in marks:
            held[word] += 1
            while marks[first][0] < start - SLACK:
                held[marks[first][1]] -= 1
                first += 1
            agreeing = [w for w, n in held.items() if n]
            score = sum(self.idf[w] for w in agreeing) / self.weights[label]
            if len(agreeing) >= LEAST_AGREEING and score > best:
                low = max(0, start - 2 * SLACK)
                near = range(low, min(len(found), start + self.lengths[label] + 2 * SLACK))
                if any(found[i : i + len(key)] == key for i in near):
                    best = score
        return min(best, 1.0)


def scan_licenses(docs: DataFrame) -> DataFrame:
    """doc_id, n_words, `phrases` (label, word) and `notices` (label, score) of every row of `docs`.

    Defined cases: a null or empty text has no words; equal rows are each
    reported; an empty table gives no rows; other columns are ignored.
    """
    index = LicenseIndex(*document_frequencies(docs))
    phrase = T.StructType([T.StructField("label", T.StringType()), T.StructField("word", T.LongType())])
    notice = T.StructType([T.StructField("label", T.StringType()), T.StructField("score", T.DoubleType())])
    schema = T.StructType([
        docs.schema["doc_id"], T.StructField("n_words", T.LongType()),
        T.StructField("phrases", T.ArrayType(phrase)), T.StructField("notices", T.ArrayType(notice)),
    ])
    types = (pa.list_(pa.struct([("label", pa.string()), ("word", pa.int64())])), pa.list_(pa.struct([("label", pa.string()), ("score", pa.float64())])))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            found = [index.scan(text.as_py()) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array([x[0] for x in found], pa.int64()),
                pa.array([[{"label": a, "word": i} for a, i in x[1]] for x in found], types[0]),
                pa.array([[{"label": a, "score": s} for a, s in sorted(x[2].items())] for x in found], types[1]),
            ], names=schema.names)

    return docs.select("doc_id", "text").mapInArrow(scan, schema)


def find_licenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Licences named or quoted in every document."""
    found = scan_licenses(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    named, quoted = F.col("phrases.label"), F.col("notices.label")
    return found.select(
        "doc_id", "n_words", F.size("phrases").cast("long").alias("n_base"),
        F.array_min("phrases.word").alias("first_word"), F.array_max("phrases.word").alias("last_word"),
        F.array_join(F.array_sort(F.array_distinct(named)), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_union(named, quoted)), ",").alias("labels"),
        F.when(F.size("phrases") > 0, 1.0).otherwise(F.coalesce(F.array_max("notices.score"), F.lit(0.0))).alias("score"),
    )
