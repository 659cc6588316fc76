"""Phrases whose words belong together, mined with stripes.

A stripe holds, for one phrase, how often each word came next. Tasks count stripes
of their own texts, and stripes of one phrase merge by adding up word by word.
Merged stripes give the longer phrases, and show whether a phrase hardly occurs but
inside a longer one. Phrases grow by a word in each pass: only those whose first and
last words are already known to be frequent are counted. Texts are read as numbered
words there. Most phrases are rare, so a rough count, in places that several phrases
share, first tells which ones may be frequent; only these get stripes.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.batches import sliced
from ledgerline.llm.chunks import ChunkCache
from ledgerline.llm.marks import ROW_BITS, Marks, collected, marked, table_size
from ledgerline.llm.staging import staged

LONGEST = 5
LEAST_COUNT = 100
BEST = 2000
# Followers counted in a task before they are sent on, and those that one merging task gets.
HELD = 1 << 21
# The stripe of one phrase is merged in so many parts, as one word may start a good share of all phrases.
PARTS = 64
# Pieces of text in a row of numbered words.
PIECES = 100
# Phrases up to this length are roughly counted first. Longer ones hold several frequent phrases, so few of them are rare.
ROUGHLY = 3
_TIDY = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ.,;:!?\r\v\f\t", b"abcdefghijklmnopqrstuvwxyz\n\n\n\n\n\n\n\n\n ")
_BORDER = 0


def by_language(batch: pa.RecordBatch) -> Iterator[tuple[str, list[bytes]]]:
    """Per language of a (lang, text) batch, its words in lower case, with a line feed between pieces; some are empty."""
    texts: dict[str, list[str]] = {}
    for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
        if text:
            texts.setdefault(lang, []).append(text)
    for lang, held in texts.items():
        yield lang, "\n".join(held).encode().translate(_TIDY).replace(b"\n", b" \n ").split(b" ")


def extended(phrases: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Ids of the phrases that have one more word."""
    ids = (phrases ^ (phrases >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + words
    return (ids ^ (ids >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)


class WordIds(dict):
    """Language -> bounded cache from a word to its id there."""

    def __missing__(self, lang: str) -> ChunkCache:
        seed = xxhash.xxh3_64_intdigest(lang.encode())
        special = {b"\n": _BORDER, b"": 1}
        self[lang] = ChunkCache(lambda word: special[word] if word in special else xxhash.xxh3_64_intdigest(word, seed) | 2, 300_000)
        return self[lang]

    def array(self, lang: str, words: list[bytes]) -> np.ndarray:
        ids = np.fromiter(map(self[lang].__getitem__, words), "u8", len(words))
        return ids[ids != 1]


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, Counter] = {}
    names, ids = ["lang", "word", "id", "n"], WordIds()

    def counted() -> Iterator[pa.RecordBatch]:
        for lang, words in counts.items():
            words.pop(b"", None), words.pop(b"\n", None)
            held = list(words)
            yield pa.RecordBatch.from_arrays([
                pa.array([lang] * len(held), pa.string()), pa.array([word.decode() for word in held], pa.string()),
                pa.array(ids.array(lang, held).view("i8")), pa.array(words.values(), pa.int64()),
            ], names=names)
        counts.clear()

    for batch in sliced(batches):
        for lang, words in by_language(batch):
            counts.setdefault(lang, Counter()).update(words)
        if sum(map(len, counts.values())) > HELD // 8:
            yield from counted()
    yield from counted()


def followers(ids: np.ndarray, length: int, frequent: Marks) -> tuple[np.ndarray, np.ndarray]:
    """Every phrase of `length` words, as (its first words, its last word), whose two shorter phrases are marked."""
    phrases, inside = ids, ids != _BORDER
    for more in range(1, length - 1):
        phrases = extended(phrases[:-1], ids[more:])
        inside = inside[:-1] & (ids[more:] != _BORDER)
    known = inside & frequent(phrases)
    at = np.flatnonzero(known[:-1] & known[1:])
    return phrases[at], ids[at + length - 1]


def merge_stripes(phrases: np.ndarray, words: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The same stripes with each (phrase, next word) once, in order, and its counts added up."""
    if not len(phrases):
        return phrases, words, counts
    order = np.lexsort((words, phrases))
    phrases, words = phrases[order], words[order]
    first = np.flatnonzero(np.append(True, (phrases[1:] != phrases[:-1]) | (words[1:] != words[:-1])))
    return phrases[first], words[first], np.add.reduceat(counts[order], first)


def _packed(bucket: int, phrases: np.ndarray, words: np.ndarray, counts: np.ndarray) -> dict:
    """Stripes as one row: the phrases, how many words each has, and these words with their counts."""
    first = np.flatnonzero(np.append(True, phrases[1:] != phrases[:-1]))
    lengths = np.diff(np.append(first, len(phrases))).astype("u4")
    return {"bucket": bucket, "phrases": phrases[first].tobytes(), "lengths": lengths.tobytes(), "words": words.tobytes(), "counts": counts.astype("u4").tobytes()}


_STRIPES = pa.schema([("bucket", pa.int64()), *((name, pa.binary()) for name in ("phrases", "lengths", "words", "counts"))])


def _numbered(docs: DataFrame, frequent: Marks) -> DataFrame:
    """The texts as ids of their frequent words, with one border for whatever stands between these; each row starts with a border."""
    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = WordIds()
        for batch in sliced(batches):
            for lang, words in by_language(batch):
                ids = np.append(np.uint64(_BORDER), numbers.array(lang, words))
                ids[~frequent(ids)] = _BORDER
                ids = ids[np.append(True, (ids[1:] != _BORDER) | (ids[:-1] != _BORDER))]
                starts = np.flatnonzero(ids == _BORDER)[::PIECES]
                yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(np.append(starts, len(ids)).astype("i4"), ids.view("i8"))], names=["ids"])

    return docs.mapInArrow(number, "ids array<long>")


def _gathered(batches: Iterator[pa.RecordBatch], length: int, frequent: Marks, likely: Marks | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The followers in numbered texts, about `HELD` at a time; only those that make a `likely` phrase, if given."""
    held = []
    for batch in sliced(batches):
        phrases, words = followers(batch.column(0).flatten().to_numpy().view("u8"), length, frequent)
        if likely:
            kept = likely(extended(phrases, words))
            phrases, words = phrases[kept], words[kept]
        held.append((phrases, words))
        if sum(len(x) for x, _ in held) > HELD:
            yield tuple(np.concatenate(x) for x in zip(*held))
            held.clear()
    if held:
        yield tuple(np.concatenate(x) for x in zip(*held))


def likely_phrases(texts: DataFrame, length: int, frequent: Marks, least: int, size: int) -> Marks:
    """Marks for every phrase of `length` words that occurs `least` times, and for rarer ones that share a place with others."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for phrases, words in _gathered(batches, length, frequent):
            places, counts = np.unique(extended(phrases, words) & np.uint64(size - 1), return_counts=True)
            rows, first = np.unique(places // np.uint64(ROW_BITS), return_index=True)
            borders = np.append(first, len(places)).astype("i4")
            yield pa.RecordBatch.from_arrays([
                pa.array(rows.view("i8")), pa.ListArray.from_arrays(borders, (places % np.uint64(ROW_BITS)).astype("i2")),
                pa.ListArray.from_arrays(borders, np.minimum(counts, least).astype("i4")),
            ], names=["row", "places", "counts"])

    def mark(group: pa.Table) -> pa.Table:
        places, counts = (group[name].combine_chunks().flatten().to_numpy() for name in ("places", "counts"))
        enough = np.bincount(places, counts, ROW_BITS) >= least
        return pa.table({"row": group["row"][:1], "bits": [np.packbits(enough, bitorder="little").tobytes()]})

    counted = texts.mapInArrow(count, "row long, places array<short>, counts array<int>")
    return collected(counted.groupBy("row").applyInArrow(mark, "row long, bits binary"), size)


def _stripes(texts: DataFrame, length: int, frequent: Marks, likely: Marks | None, buckets: int) -> DataFrame:
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for phrases, words in _gathered(batches, length, frequent, likely):
            phrases, words, counts = merge_stripes(phrases, words, np.ones(len(phrases), "i8"))
            part = words % np.uint64(PARTS)
            bucket = extended(phrases, part) % np.uint64(buckets)
            order = np.argsort(bucket, kind="stable")
            borders = np.flatnonzero(np.diff(bucket[order])) + 1
            rows = [_packed(int(bucket[at[0]]), phrases[at], words[at], counts[at]) for at in np.split(order, borders) if len(at)]
            yield pa.RecordBatch.from_pylist(rows, _STRIPES)

    return texts.mapInArrow(count, "bucket long, phrases binary, lengths binary, words binary, counts binary")


def _frequent_followers(group: pa.Table, least: int) -> pa.Table:
    """The (phrase, next word) pairs of a bucket that occur often enough, with the id of the longer phrase."""
    phrases, lengths, words, counts = (
        np.concatenate([np.frombuffer(x.as_py(), kind) for x in group[name]]) for name, kind in (("phrases", "u8"), ("lengths", "u4"), ("words", "u8"), ("counts", "u4"))
    )
    phrases, words, counts = merge_stripes(np.repeat(phrases, lengths), words, counts.astype("i8"))
    kept = counts >= least
    phrases, words = phrases[kept], words[kept]
    return pa.table({"first_id": phrases.view("i8"), "word_id": words.view("i8"), "id": extended(phrases, words).view("i8"), "n": counts[kept]})


def _integer(column: str | Column) -> Column:
    return F.col(column).cast("decimal(38,0)") if isinstance(column, str) else column.cast("decimal(38,0)")


def collocations(docs: DataFrame, least_count: int = LEAST_COUNT, best: int = BEST, longest: int = LONGEST, contained_percent: int = 100) -> DataFrame:
    """For each language of `docs` (lang, text) its `best` phrases of 2 to `longest` words, by how much more often than by chance they occur.

    Letters A-Z count as lower case; words end at spaces and tabs, phrases never cross . , ; : ! ? or a line end.
    `a` counts the phrase and `n` all words of the language. The phrase is cut in two where that explains it best: `l`
    and `r` count the parts, and the score is 1000 * a * n / (l * r), rounded down. Phrases with fewer than `least_count` occurrences are left
    out, and so are those with `contained_percent` or more of them inside one longer phrase. Ties in score go to the higher `a`, then to
    the first phrase by bytes.

    Defined cases: a missing language is `und`; missing and empty texts hold no words; repeated rows count each; without
    frequent phrases there are no rows; other columns are ignored. Words are told apart by 64-bit hashes.
    """
    docs = docs.select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    counted = docs.mapInArrow(_count_words, "lang string, word string, id long, n long")
    words = staged(counted.groupBy("lang", "word", "id").agg(F.sum("n").alias("n")), "words")
    totals = words.groupBy("lang").agg(F.sum("n").alias("total"))
    total = words.agg(F.sum("n")).first()[0] or 0
    # With two places for `least_count` words, rare phrases seldom fill one.
    buckets, places = 1 + total // HELD, table_size(2 * total // least_count)
    frequent = staged(words.where(F.col("n") >= least_count), "frequent-words")
    level = frequent.select("lang", F.array("word").alias("words"), "id", "n")
    levels = [level]
    texts = staged(_numbered(docs, marked(frequent.select("id"))), "numbered-words")
    for length in range(2, longest + 1):
        shorter = marked(level.select("id"))
        likely = likely_phrases(texts, length, shorter, least_count, places) if length <= ROUGHLY else None
        stripes = _stripes(texts, length, shorter, likely, buckets)
        found = stripes.groupBy("bucket").applyInArrow(lambda group: _frequent_followers(group, least_count), "first_id long, word_id long, id long, n long")
        known = level.select(F.col("id").alias("first_id"), "lang", F.col("words").alias("first"))
        last = frequent.select(F.col("id").alias("word_id"), "word")
        level = staged(
            staged(found, "followers").join(known, "first_id").join(last, "word_id").select("lang", F.concat("first", F.array("word")).alias("words"), "id", "n"),
            f"phrases-of-{length}",
        )
        if level.isEmpty():
            break
        levels.append(level)

    phrases = levels[0]
    for level in levels[1:]:
        phrases = phrases.unionByName(level)
    phrases = phrases.select("lang", "words", F.array_join("words", " ").alias("phrase"), F.col("n").alias("a"))
    longer = phrases.where(F.size("words") > 2)
    inner = F.array(F.expr("slice(words, 1, size(words) - 1)"), F.expr("slice(words, 2, size(words) - 1)"))
    # What lies in a much longer phrase also lies in one that is longer by a word and at least as frequent.
    around = longer.select("lang", F.explode(inner).alias("words"), "a").groupBy("lang", F.array_join("words", " ").alias("phrase")).agg(F.max("a").alias("around"))
    candidates = phrases.where(F.size("words") > 1).join(around, ["lang", "phrase"], "left")
    candidates = candidates.where(F.coalesce(100 * F.col("around") < contained_percent * F.col("a"), F.lit(True)))

    cuts = candidates.withColumn("k", F.explode(F.expr("sequence(1, size(words) - 1)"))).select(
        "lang", "phrase", "a", "k", F.expr("array_join(slice(words, 1, k), ' ')").alias("first"), F.expr("array_join(slice(words, k + 1, size(words)), ' ')").alias("rest"),
    )
    left, right = (phrases.select("lang", F.col("phrase").alias(part), F.col("a").alias(name)) for part, name in (("first", "l"), ("rest", "r")))
    scored = cuts.join(left, ["lang", "first"]).join(right, ["lang", "rest"]).join(totals, "lang").select(
        "lang", "phrase", "a", "k", "l", "r", F.col("total").alias("n"), _integer(_integer("a") * _integer("total") * 1000).alias("over"), _integer(_integer("l") * _integer("r")).alias("under"),
    ).withColumn("score", F.expr("over div under"))
    lowest = scored.groupBy("lang", "phrase", "a", "n").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = lowest.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score").withColumn("rank", F.row_number().over(order))
    return ranked.where(F.col("rank") <= best).select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of each language of `documents`."""
    return collocations(spark.read.parquet(f"{tables_dir}/documents.parquet"))
