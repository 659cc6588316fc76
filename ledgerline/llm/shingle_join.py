"""Similarity join of documents on their word n-grams, with prefix filters under several token orders.

Put the shingles of all documents into one order, whichever it is: two documents above
the threshold then share one of their first few. The first order puts rare shingles first,
so its index holds few documents in one place, and passages that many documents share
stand too late to enter it. Only documents that agree with another one in whole parts of their shingles are indexed. Documents that meet there, and that no chain of links connects yet, must also have sketches
that differ little and share enough of their first shingles under every other order before their whole
shingle sets are compared. No link can be lost on the way.
Equal sets are compared once, as one.
"""

from __future__ import annotations

import zlib
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.batches import sliced
from ledgerline.llm.components import connected_components, local_roots
from ledgerline.llm.marks import marked
from ledgerline.llm.staging import staged

WORDS = 3
PERCENT = 90
# Orders beside the one by rarity.
ORDERS = 2
BLOCK = 256
_COLUMNS = 8192
# Shingles that are matched at a time, so that long documents don't pile up in a worker.
_TOKENS = 1 << 20
_SKETCH_BITS = 4096
# Cells that count shingles. Shingles that share one only change the order, never the result.
_CELLS = 1 << 22
_PART = 1 << 15
_COUNTS = "part int, counts binary"
_PAIRED = ["id", "digest", "component", "key", "block", "first_block", "last_block"]


def shingles(text: str | None, words: int = WORDS) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct word n-grams; a shorter text is one n-gram, one without words has none."""
    found = (text or "").encode().lower().split()
    hashed = np.fromiter(map(xxhash.xxh3_64_intdigest, found), "u8", len(found))
    length = min(words, len(found))
    grams = np.zeros(len(found) - length + 1 if length else 0, "u8")
    for i in range(length):
        grams = (grams ^ (grams >> np.uint64(29))) * np.uint64(0x9E3779B97F4A7C15) + hashed[i : i + len(grams)]
    grams.sort()
    return grams[np.append(True, grams[1:] != grams[:-1])] if length else grams


def digest(grams: np.ndarray) -> bytes | None:
    return xxhash.xxh3_128_digest(grams) if len(grams) else None


def sketch(grams: np.ndarray) -> bytes:
    """For each bit whether an odd number of shingles falls on it.

    Shared shingles cancel out, so two sketches differ in no more bits than the sets do in shingles, however large they are.
    """
    return np.packbits(np.bincount((grams >> np.uint64(40)).astype("i8") % _SKETCH_BITS, minlength=_SKETCH_BITS) & 1 == 1).tobytes()


class Prefixes:
    """The first shingles of a document under each order, as many as a threshold needs.

    Of n shingles a linked document shares at least `percent` percent, so it can lack the first n - share of any order, but
    not one more. Every shingle by which the prefixes of both are longer must be shared as well.
    """

    def __init__(self, counts: np.ndarray, percent: int, orders: int = ORDERS, seed: int = 3):
        self.counts, self.percent = counts, percent
        self.factors = np.random.default_rng(seed).integers(1, 1 << 63, orders + 1, "u8") | np.uint64(1)

    def least(self, grams: np.ndarray) -> int:
        """How many shingles of each prefix are shared with any linked document, down to the smallest that can be linked."""
        smallest = len(grams) - self._missing(len(grams))
        return self._length(smallest) - self._missing(smallest)

    def rare(self, grams: np.ndarray) -> np.ndarray:
        return self._first(grams, self.counts[cells(grams)].astype("u8") << np.uint64(32) | grams * self.factors[0] >> np.uint64(32))

    def others(self, grams: np.ndarray) -> list[np.ndarray]:
        return [self._first(grams, grams * factor) for factor in self.factors[1:]]

    def _missing(self, size: int) -> int:
        return size + self.percent * size // -100

    def _length(self, size: int) -> int:
        """A quarter more than brings linked documents together, so that one shared shingle is not enough for long texts."""
        needed = self._missing(size) + 1
        return min(size, needed + needed // 4)

    def _first(self, grams: np.ndarray, ranks: np.ndarray) -> np.ndarray:
        """The first shingles by rank, and whatever ties with the last of them."""
        length = self._length(len(grams))
        return grams if length == len(grams) else grams[ranks <= np.partition(ranks, length - 1)[length - 1]]


class Parts:
    """Digests of the parts of a document, of which linked documents have several in common.

    Linked documents differ in few shingles. Dealt to more parts than that by their hashes, the shingles of both agree in all other
    parts. The number of parts follows from a class of sizes; a link never spans more than two neighbouring classes, so a
    document is dealt once for its own class and once for the next.
    """

    def __init__(self, percent: int):
        self.percent, self.starts = percent, [1]
        while self.starts[-1] < 1 << 40:
            start = self.starts[-1]
            self.starts.append(max(start + 1, start * 21 // 20, 100 * (start - 1) // percent + 1))

    def dealt(self, grams: np.ndarray) -> list[tuple[np.ndarray, int]]:
        """For both classes the digests of the parts that hold shingles, and how many of them any linked document shares."""
        own = bisect_right(self.starts, len(grams)) - 1
        return [self._digests(grams, size) for size in (own, own + 1)]

    def _digests(self, grams: np.ndarray, size: int) -> tuple[np.ndarray, int]:
        differing = 2 * (self.starts[size + 1] - 1) * (100 - self.percent) // (100 + self.percent)
        # A quarter more, so that a part or two in common is not enough for long texts.
        count = differing + 1 + differing // 4
        part = (grams >> np.uint64(32)) * np.uint64(count) >> np.uint64(32)
        first = np.flatnonzero(np.append(True, part[1:] != part[:-1]))
        digests = (np.add.reduceat(grams, first) ^ np.uint64(size)) * np.uint64(0x9E3779B97F4A7C15)
        # Parts that are empty in both documents agree as well.
        return digests ^ (digests >> np.uint64(32)), len(first) - differing


def cells(grams: np.ndarray) -> np.ndarray:
    return (grams & np.uint64(_CELLS - 1)).astype("i8")


def _packed(sums: dict[int, np.ndarray]) -> pa.RecordBatch:
    counts = pa.array([zlib.compress(x, 1) for x in sums.values()], pa.binary())
    return pa.RecordBatch.from_arrays([pa.array(sums, pa.int32()), counts], names=["part", "counts"])


def _added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    sums: dict[int, np.ndarray] = {}
    for batch in batches:
        for part, counts in zip(batch.column(0).to_pylist(), batch.column(1)):
            sums[part] = sums.get(part, np.uint32(0)) + np.frombuffer(zlib.decompress(counts.as_py()), "u4")
    yield _packed(sums)


def shingle_counts(parts: DataFrame) -> np.ndarray:
    """The counts of all tasks added up on the executors; 16 MB at any size of the corpus."""
    counts = np.zeros((_CELLS // _PART, _PART), "u4")
    for row in parts.mapInArrow(_added, _COUNTS).repartition("part").mapInArrow(_added, _COUNTS).toLocalIterator():
        counts[row["part"]] = np.frombuffer(zlib.decompress(row["counts"]), "u4")
    return counts.ravel()


def _shared(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """How many tokens each of the sorted sets `left` shares with each of `right`."""
    parts = 1 + sum(map(len, sets)) // _TOKENS
    edges = np.array([(i << 64) // parts for i in range(1, parts)], "u8")
    cuts = [[0, *np.searchsorted(x, edges), len(x)] for x in sets]
    return sum(_shared_part([x[cut[i] : cut[i + 1]] for x, cut in zip(sets, cuts)], left, right) for i in range(parts))


def _shared_part(sets: list[np.ndarray], left: np.ndarray, right: np.ndarray) -> np.ndarray:
    _, places, counts = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    # A token that only one set has can't be shared.
    column = np.where(counts > 1, np.cumsum(counts > 1) - 1, -1)[places]
    row = np.repeat(np.arange(len(sets)), [len(x) for x in sets])[column >= 0]
    column = column[column >= 0]
    by_column = np.argsort(column, kind="stable")
    row, column = row[by_column], column[by_column]
    shared = np.zeros((len(left), len(right)), "f4")
    for start in range(0, int((counts > 1).sum()), _COLUMNS):
        a, b = np.searchsorted(column, (start, start + _COLUMNS))
        held = np.zeros((len(sets), min(_COLUMNS, int(column[b - 1]) - start + 1)), "f4")
        held[row[a:b], column[a:b] - start] = 1
        shared += held[left] @ held[right].T
    return shared


def _sides(group: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Places of the documents of both blocks; of one block twice, if it is compared with itself."""
    block = group["block"].to_numpy()
    return np.flatnonzero(block == group["first_block"][0].as_py()), np.flatnonzero(block == group["last_block"][0].as_py())


def _apart(group: pa.Table, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    component = group["component"].to_numpy()
    return component[left][:, None] != component[right]


def _taken(group: pa.Table, met: np.ndarray, left: np.ndarray, right: np.ndarray) -> pa.Table:
    """The documents of the pairs `met`, without the columns that were compared."""
    kept = np.union1d(left[met.any(axis=1)], right[met.any(axis=0)])
    return group.select(_PAIRED).take(pa.array(kept, pa.int64()))


def _alike(group: pa.Table, percent: int) -> pa.Table:
    """The documents whose sketch is close enough to one of another component."""
    left, right = _sides(group)
    met, sizes = _apart(group, left, right), group["size"].to_numpy()
    if met.any():
        bits = np.unpackbits(np.frombuffer(b"".join(group["sketch"].to_pylist()), "u1").reshape(len(sizes), -1), axis=1).astype("f4")
        odd = bits.sum(axis=1)
        differing = odd[left][:, None] + odd[right] - 2 * (bits[left] @ bits[right].T)
        met &= (100 + percent) * differing.astype("f8") <= (100 - percent) * (sizes[left][:, None] + sizes[right])
    return _taken(group, met, left, right)


def _candidates(group: pa.Table) -> pa.Table:
    """The documents that share enough with one of another component under every order."""
    left, right = _sides(group)
    least = group["least"].to_numpy()
    needed = np.minimum(least[left][:, None], least[right])
    met = _apart(group, left, right)
    for order in zip(*group["prefixes"].to_pylist()):
        met &= _shared([np.frombuffer(x, "u8") for x in order], left, right) >= needed
    return _taken(group, met, left, right)


def _linked(group: pa.Table, percent: int) -> pa.Table:
    """(a, b) for the linked documents of two blocks: each with the smallest id that links reach."""
    ids, (left, right) = group["id"].to_numpy(), _sides(group)
    sets = [np.frombuffer(x.as_py(), "u8") for x in group["shingles"]]
    sizes = np.array([len(x) for x in sets])
    shared = _shared(sets, left, right)
    a, b = np.nonzero(100 * shared.astype("f8") >= percent * (sizes[left][:, None] + sizes[right] - shared))
    a, b = left[a], right[b]
    roots = local_roots(ids, a[ids[a] != ids[b]], b[ids[a] != ids[b]])
    kept = roots != ids
    return pa.table({"a": ids[kept], "b": roots[kept]})


def _compared_once(paired: DataFrame) -> DataFrame:
    """Leaves out pairs of blocks in which the very same documents are compared as in another one.

    Long documents meet in hundreds of places, and most of these differ only in documents that have been filtered out.
    """
    pair = ["key", "first_block", "last_block"]
    side = F.xxhash64("id", "digest", F.col("block") == F.col("first_block"), F.col("block") == F.col("last_block"))
    groups = paired.groupBy(*pair).agg(F.count("*").alias("n"), F.bit_xor(side).alias("members"))
    first = groups.groupBy("n", "members").agg(F.min(F.struct(*pair)).alias("pair")).select("pair.*")
    return paired.join(first, pair, "left_semi")


def _links(paired: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between components, among documents dealt to pairs of blocks: filtered on sketches and prefixes, then verified on whole sets."""
    document, pair = ["id", "digest"], ["key", "first_block", "last_block"]
    paired = paired.withColumns({"first_block": F.least("block", "other"), "last_block": F.greatest("block", "other")}).select(_PAIRED)
    alike = paired.join(sets.select(*document, "size", "sketch"), document).groupBy(*pair).applyInArrow(lambda group: _alike(group, percent), paired.schema)
    candidates = _compared_once(staged(alike, "alike-documents")).join(sets.select(*document, "least", "prefixes"), document).groupBy(*pair).applyInArrow(_candidates, paired.schema)
    whole = _compared_once(staged(candidates, "candidate-documents")).join(sets.select(*document, "shingles"), document)
    return staged(whole.groupBy(*pair).applyInArrow(lambda group: _linked(group, percent), "a long, b long").distinct(), "document-links")


def _document_links(met: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links that connect all similar documents among those that met (id, digest, key, n).

    Near copies meet in many places. So each document is first compared in its fullest place only, and there with one block
    of it. Then come the places where documents are still unconnected, with all their blocks.
    """
    blocks = F.ceil(F.col("n") / BLOCK)
    met = met.withColumn("blocks", blocks).withColumn("block", F.pmod(F.xxhash64("digest"), blocks))
    every = F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)
    fullest = met.groupBy("id", "digest").agg(F.max(F.struct("n", "key")).alias("place")).select("place.key").distinct()
    fullest = staged(fullest, "fullest-places")
    first = met.join(fullest, "key", "left_semi").withColumn("other", F.explode(F.when(F.col("block") == 0, every).otherwise(F.array(F.lit(0).cast("long")))))
    links = _links(first.withColumn("component", F.col("id")), sets, percent)
    components = staged(connected_components(links), "first-components")
    placed = met.join(components, "id", "left").withColumn("component", F.coalesce("component", "id"))
    open_places = placed.groupBy("key").agg((F.min("component") < F.max("component")).alias("open"), F.max("blocks").alias("most")).where("open")
    open_places = open_places.join(fullest.withColumn("compared", F.lit(True)), "key", "left").where("most > 1 or compared is null")
    rest = placed.join(open_places.select("key"), "key", "left_semi").withColumn("other", F.explode(every))
    return components.select(F.col("id").alias("a"), F.col("component").alias("b")).unionByName(_links(rest, sets, percent))


def similar_documents(docs: DataFrame, words: int = WORDS, percent: int = PERCENT, orders: int = ORDERS) -> DataFrame:
    """doc_id, n_shingles and component_id for every row of `docs` (doc_id, text).

    Documents link when their sets of `words`-word shingles share `percent`
    percent of their union or more; component_id is the smallest doc_id that
    links reach. `orders` orders filter candidates beside the order by rarity.

    Defined cases: a document without words has no shingles and links with nothing; equal rows are each
    reported; rows with one id count as one document; a row without an id takes the component of an equal text, if
    there is one; an empty table gives no rows; other columns are ignored.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["doc_id", "n_shingles", "digest", "part", "counts"]
        counts = np.zeros(_CELLS, "u4")
        for batch in sliced(batches):
            sets = [shingles(text.as_py(), words) for text in batch.column(1)]
            for grams in sets:
                counts[cells(grams)] += 1
            sizes, digests = pa.array([len(x) for x in sets], pa.int64()), pa.array([digest(x) for x in sets], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), sizes, digests, pa.nulls(len(sets), pa.int32()), pa.nulls(len(sets), pa.binary())], names=names)
        if counts.any():
            packed = _packed(dict(enumerate(counts.reshape(-1, _PART))))
            empty = [pa.nulls(packed.num_rows, kind) for kind in (pa.int64(), pa.int64(), pa.binary())]
            yield pa.RecordBatch.from_arrays([*empty, *packed.columns], names=names)

    described = staged(rows.mapInArrow(describe, f"doc_id long, n_shingles long, digest binary, {_COUNTS}"), "shingled-documents")
    prefixes = Prefixes(shingle_counts(described.where("part is not null").select("part", "counts")), percent, orders)
    described = described.where("part is null").drop("part", "counts")
    firsts = staged(described.where("doc_id is not null and digest is not null").groupBy("digest").agg(F.min("doc_id").alias("id")), "distinct-texts")
    first, parts = marked(firsts.select("id")), Parts(percent)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            sets = [shingles(text.as_py(), words) for text in batch.column(1).filter(pa.array(first(batch.column(0).to_numpy())))]
            found = [digests for x in sets if len(x) for digests, _ in parts.dealt(x)]
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate([np.zeros(0, "u8"), *found]).view("i8"))], names=["id"])

    dealt = rows.where("doc_id is not null").mapInArrow(deal, "id long").groupBy("id").count()
    agreed = marked(staged(dealt.where("count > 1").select("id"), "shared-parts"))

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            batch = batch.filter(pa.array(first(batch.column(0).to_numpy())))
            sets = [shingles(text.as_py(), words) for text in batch.column(1)]
            near = [len(x) > 0 and any(agreed(digests).sum() >= shared for digests, shared in parts.dealt(x)) for x in sets]
            batch, sets = batch.filter(pa.array(near, pa.bool_())), [x for x, kept in zip(sets, near) if kept]
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array([digest(x) for x in sets], pa.binary()),
                pa.array([prefixes.least(x) for x in sets], pa.int64()),
                pa.array([prefixes.rare(x).view("i8") for x in sets], pa.list_(pa.int64())),
            ], names=["id", "digest", "least", "places"])

    indexed = rows.where("doc_id is not null").mapInArrow(index, "id long, digest binary, least long, places array<long>")
    distinct = staged(indexed.groupBy("digest", "least", "places").agg(F.min("id").alias("id")), "distinct-documents")
    # Most places hold one document. Tasks leave them out before anything else than the places is shuffled.
    places = distinct.select(F.explode("places").alias("id")).groupBy("id").count()
    several = marked(staged(places.where("count > 1").select("id"), "shared-places"))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            keys = batch.column(3).flatten().to_numpy()
            row, kept = np.repeat(np.arange(batch.num_rows), batch.column(3).value_lengths()), several(keys)
            documents = batch.select([0, 1, 2]).take(pa.array(row[kept], pa.int64()))
            yield pa.RecordBatch.from_arrays([*documents.columns, pa.array(keys[kept], pa.int64())], names=["id", "digest", "least", "key"])

    placed = distinct.select("id", "digest", "least", "places").mapInArrow(place, "id long, digest binary, least long, key long")
    # Places where the very same documents meet are one.
    shared = placed.groupBy("key").agg(F.count("*").alias("n"), F.bit_xor(F.xxhash64("digest")).alias("members")).where("n > 1")
    shared = shared.groupBy("n", "members").agg(F.min("key").alias("key"), F.count("*").alias("places"))
    met = staged(placed.join(shared.select("key", "n", "places"), "key"), "met-documents")
    # A document that shares fewer places with all others together has no link.
    enough = met.groupBy("id", "digest").agg((F.sum("places") >= F.max("least")).alias("enough")).where("enough")
    met = staged(met.select("id", "digest", "key", "n").join(enough.select("id", "digest"), ["id", "digest"]), "likely-documents")
    wanted = marked(met.select("id").distinct())

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            batch = batch.filter(pa.array(wanted(batch.column(0).to_numpy())))
            sets = [x for x in ((i, shingles(text.as_py(), words)) for i, text in zip(batch.column(0).to_pylist(), batch.column(1))) if len(x[1])]
            yield pa.RecordBatch.from_arrays([
                pa.array([i for i, _ in sets], pa.int64()), pa.array([digest(x) for _, x in sets], pa.binary()),
                pa.array([x.tobytes() for _, x in sets], pa.binary()), pa.array([len(x) for _, x in sets], pa.int64()),
                pa.array([sketch(x) for _, x in sets], pa.binary()), pa.array([prefixes.least(x) for _, x in sets], pa.int64()),
                pa.array([[first.tobytes() for first in prefixes.others(x)] for _, x in sets], pa.list_(pa.binary())),
            ], names=["id", "digest", "shingles", "size", "sketch", "least", "prefixes"])

    sets = rows.where("doc_id is not null").mapInArrow(compare, "id long, digest binary, shingles binary, size long, sketch binary, least long, prefixes array<binary>")
    components = connected_components(_document_links(met, staged(sets, "compared-documents"), percent))
    named = firsts.join(components, "id", "left").select("digest", F.coalesce("component", "id").alias("component_id"))
    return described.join(named, "digest", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")
    )


def without_near_copies(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """`docs` with one document of every group of similar ones: the one with the smallest id, once.

    Documents without words, and those without an id, all stay. Where one id stands for different texts,
    each text counts as a document of its own, and goes after those with an id to themselves.
    """
    text = F.xxhash64("text")
    shared = docs.where("doc_id is not null").groupBy("doc_id").agg((F.min(text) != F.max(text)).alias("_shared"))
    shared = staged(shared.where("_shared"), "shared-ids")
    # From 2^62 on, beyond the ids in use.
    own = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 2).bitwiseOR(F.lit(1 << 62))
    docs_by_row = docs.join(shared, "doc_id", "left").withColumn("_row", F.when(F.col("_shared"), own).otherwise(F.col("doc_id").cast("long")))
    found = similar_documents(docs_by_row.select(F.col("_row").alias("doc_id"), "text"), words, percent).withColumnRenamed("doc_id", "_row")
    copies = found.where("_row is not null").groupBy("_row").agg(
        F.max(F.col("component_id") != F.col("_row")).alias("_dropped"), (F.count_if(F.col("n_shingles") > 0) > 1).alias("_repeated")
    )
    copies = staged(copies.where("_dropped or _repeated"), "copied-documents")
    wanted = marked(copies.select(F.col("_row").alias("id")))

    @F.pandas_udf("boolean")
    def copied(rows: pd.Series) -> pd.Series:
        return pd.Series(wanted(rows.to_numpy("i8")))

    # Only documents that may have copies are shuffled.
    marks = docs_by_row.withColumn("_copied", F.col("_row").isNotNull() & copied(F.coalesce("_row", F.lit(0))))
    judged = marks.where("_copied").join(copies, "_row", "left").where("_dropped is null or not _dropped")
    once = judged.where("_repeated").dropDuplicates(["_row"])
    others = judged.where("_repeated is null or not _repeated")
    return marks.where("not _copied").select(docs.columns).unionByName(others.select(docs.columns)).unionByName(once.select(docs.columns))


def join_similar_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of documents whose three-word shingles agree to 90 percent or more."""
    return similar_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"))
