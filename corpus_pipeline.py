"""Prepares documents for language-model training, stage by stage.

Language identification drops documents of no clear language, the similarity join
keeps one document of each group of near copies, personal data is masked, and what is
left is packed into training sequences. Every stage takes the table that the one
before has written, so a lost executor never costs more than one stage.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.bpe import RANKS_FILE
from ledgerline.llm.language import identify_languages, language_samples
from ledgerline.llm.packing import pack_documents
from ledgerline.llm.personal_data import SpanClassifier, mask_personal_data, vote_counts
from ledgerline.llm.shingle_join import without_near_copies
from ledgerline.llm.staging import staged


def keep_clear_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents without letters and those that two languages fit equally well.

    Documents in a language that no label teaches stay; without any labels, that is all that have letters.
    """
    # Columns of the classifier's names are set aside.
    names = {name: f"own {name}" for name in ("lang_pred", "score", "rejected", "unknown") if name in docs.columns}
    judged = identify_languages(docs.withColumnsRenamed(names), language_samples(docs))
    kept = judged.where(~F.col("rejected") | F.col("unknown"))
    return kept.select([F.col(f"`{names.get(name, name)}`").alias(name) for name in docs.columns])


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps one document of each group that shares 80 percent of its five-word shingles."""
    return without_near_copies(docs)


def mask_private_spans(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces personal data by its kind; n_chars, where there is one, follows the new text."""
    masked = mask_personal_data(docs, SpanClassifier(vote_counts(docs)))
    if "n_chars" not in docs.columns:
        return masked
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of training sequences with their token ids, mixing the sources by their size."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE))


STAGES = [
    ("language identification", keep_clear_languages),
    ("near-copy removal", drop_near_copies),
    ("personal data masking", mask_private_spans),
    ("sequence packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Packed sequences of all documents in `sf_dir`; every stage's table is written below the checkpoint folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
