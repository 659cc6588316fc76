"""Language identification by compression.

A text compresses best against a dictionary of its own language. Each language's
dictionary is plain text from a bounded sample of labelled documents; a document
gets the language whose dictionary leaves the fewest bytes, and is rejected
when the runner-up is nearly as good. Short texts are deflated with fixed codes, which
pay for matches of a few letters already.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.llm.batches import sliced

UNDETERMINED = "und"
# The sample: so many documents a language, of which each gives so many characters at most.
SAMPLE_DOCUMENTS = 100
SAMPLE_CHARACTERS = 1500
# Texts are compressed in blocks, so that the dictionary counts as much at the end of a long text as at its start.
BLOCK_BYTES = 4096
# A document is rejected if the second language needs less than this share of bytes more.
LEAST_MARGIN = 0.005
# The first level whose matches are short enough to tell syllables apart.
LEVEL = 5
# Below so many bytes, zstd finds too little to shorten, and all languages would give the same size.
SHORT_BYTES = 256
DEFLATE_WINDOW = 32768
# A dictionary that saves less than this share of bytes doesn't know the text's language.
LEAST_SAVED = 0.02

_NO_LETTERS = re.compile(r"[\W\d_]+")


def letters(text: str) -> str:
    """The words in lower case, with a space for all that stands between them; nothing if there is no letter."""
    found = _NO_LETTERS.sub(" ", text.lower())
    return found if any(map(str.isalpha, found)) else ""


def language_samples(labelled: DataFrame, documents: int = SAMPLE_DOCUMENTS, characters: int = SAMPLE_CHARACTERS) -> dict[str, bytes]:
    """Sample text by language, from rows (doc_id, text, lang); rows without language or text don't count.

    Ids are drawn by their hash, from the small columns alone; only the drawn documents' texts are read.
    """
    drawn = Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id")
    labelled = labelled.where("lang is not null and text is not null")
    ids = labelled.select("lang", "doc_id").withColumn("nth", F.row_number().over(drawn)).where(F.col("nth") <= documents)
    texts = (
        labelled.join(F.broadcast(ids.select("lang", "doc_id").distinct()), ["lang", "doc_id"], "left_semi")
        .select("lang", "doc_id", F.substring("text", 1, characters).alias("text"))
        .withColumn("nth", F.row_number().over(drawn)).where(F.col("nth") <= documents)
    )
    samples: dict[str, list[str]] = {}
    for row in texts.orderBy("lang", "nth").collect():
        samples.setdefault(row.lang, []).append(row.text)
    return {lang: letters("\n".join(rows)).encode() for lang, rows in samples.items()}


class Classifier:
    def __init__(self, samples: dict[str, bytes]):
        self.languages = sorted(samples)
        texts = [*[samples[x] for x in self.languages], b""]
        # The last of each has no sample: what it leaves tells whether the others know a text at all.
        self.compressors = [
            zstandard.ZstdCompressor(level=LEVEL, dict_data=self._dictionary(x), write_content_size=False) for x in texts
        ]
        self.deflaters = [
            zlib.compressobj(9, zlib.DEFLATED, -15, 9, zlib.Z_FIXED, x[-DEFLATE_WINDOW:].ljust(1)) for x in texts
        ]

    @staticmethod
    def _dictionary(text: bytes) -> zstandard.ZstdCompressionDict:
        made = zstandard.ZstdCompressionDict(text.ljust(8), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        made.precompute_compress(level=LEVEL)
        return made

    def _size(self, data: bytes, language: int) -> int:
        """Bytes that the dictionary at this place leaves of a text."""
        if len(data) < SHORT_BYTES:
            deflater = self.deflaters[language].copy()
            return len(deflater.compress(data)) + len(deflater.flush())
        blocks = (data[i : i + BLOCK_BYTES] for i in range(0, len(data), BLOCK_BYTES))
        return sum(len(self.compressors[language].compress(b)) for b in blocks)

    def classify(self, text: str | None) -> tuple[str, float, float]:
        """(language, score, margin): the margin is the share of bytes that the next language needs more."""
        data = letters(text or "").encode()
        if not data.strip() or not self.languages:
            return UNDETERMINED, 0.0, 0.0
        ranked = sorted((self._size(data, i), x) for i, x in enumerate(self.languages))
        margin = ranked[1][0] / ranked[0][0] - 1 if len(ranked) > 1 else 1.0
        # From 0 for equal sizes towards 1 for a clear lead.
        return ranked[0][1], margin / (margin + 0.05), margin

    def unknown(self, text: str | None) -> bool:
        """Whether a text has letters, but none of the dictionaries helps to compress it."""
        data = letters(text or "").encode()
        if not data.strip():
            return False
        most = (1 - LEAST_SAVED) * self._size(data, -1)
        return all(self._size(data, i) > most for i in range(len(self.languages)))


@lru_cache(maxsize=2)
def _classifier(samples: tuple[tuple[str, bytes], ...]) -> Classifier:
    return Classifier(dict(samples))


def identify_languages(docs: DataFrame, samples: dict[str, bytes], least_margin: float = LEAST_MARGIN) -> DataFrame:
    """`docs` with lang_pred, score (0 to 1), rejected and unknown, which replace columns of these names.

    `unknown` marks the rejected texts that do have letters, but in none of the sampled languages,
    as opposed to those that two languages fit equally well.

    Defined cases: a null text, or one without letters, is undetermined and
    rejected; equal sizes go to the first language by name and are rejected; equal
    rows are each classified; an empty table gives no rows.
    """
    made = [T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType()), T.StructField("rejected", T.BooleanType()), T.StructField("unknown", T.BooleanType())]
    kept = docs.drop(*[f.name for f in made])
    model = tuple(sorted(samples.items()))

    def classify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        classifier = _classifier(model)
        for batch in sliced(batches):
            texts = batch.column("text")
            found = [classifier.classify(text.as_py()) for text in texts]
            rejected = [x[0] == UNDETERMINED or x[2] < least_margin for x in found]
            columns = [
                pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64()),
                pa.array(rejected, pa.bool_()),
                pa.array([r and classifier.unknown(text.as_py()) for r, text in zip(rejected, texts)], pa.bool_()),
            ]
            yield pa.RecordBatch.from_arrays([*batch.columns, *columns], names=[*batch.schema.names, *[f.name for f in made]])

    return kept.mapInArrow(classify, T.StructType([*kept.schema, *made]))


def held_out() -> Column:
    """A quarter of the ids, never used to learn from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2


def identify_document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned from the labelled documents that aren't held out."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    samples = language_samples(docs.where(~F.coalesce(held_out(), F.lit(False))))
    return identify_languages(docs.select("doc_id", "text"), samples).select(
        "doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "lang_pred", "score", "rejected"
    )
