"""Leaked credentials, with the parts of one credential linked to each other.

A password next to its key word, a cloud access key and a long hex string are
reported wherever they stand. A user name, an endpoint or a bare random-looking
string means little alone, so these weak parts are reported only when the other
parts of a credential stand near them in the same text. All of the work is
column expressions and joins of the (small) tables of found parts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm.staging import staged

# kind -> pattern; the parts that count on their own, in the order in which they are listed
STRONG = {
    "assign": r"""((?i)password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]{16,}",
    "hex": r"[0-9a-f]{24,}",
}
SHORTEST_ASSIGNED = 6

# kind -> pattern; the parts that count only near the others
WEAK = {
    "identity": r"""(?i)(?<![a-z])(?:client_id|account_id|user_?name|login)["']?\x20{0,4}[:=]\x20{0,4}["']?[a-z0-9._@-]{3,64}""",
    "opaque": r"(?<![A-Za-z0-9+/=_-])(?=[a-z+/]{0,39}[A-Z0-9])(?=[A-Z0-9+/]{0,39}[a-z])[A-Za-z0-9+/]{40}(?![A-Za-z0-9+/=_-])",
    "endpoint": r"""(?:https?|ftp|jdbc:[a-z]{2,12}|postgres|mysql|redis|amqp|mongodb)://[^\s"'<>]{4,}""",
}

# what each weak kind needs near it: one part of every group
NEEDS = {
    "identity": (("assign", "hex", "opaque"),),
    "opaque": (("access", "identity"),),
    "endpoint": (("access", "identity"), ("assign", "hex", "opaque")),
}

# code points between parts that may belong to one credential
REACH = 200

_BLOCK = 256
_SPAN = "array<struct<start:bigint,kind:string,end:bigint>>"


def _running_totals(values: Column) -> Column:
    """Inclusive running totals of an array, block by block, so that long arrays aren't copied for every element."""
    def totals(xs: Column) -> Column:
        return F.aggregate(
            xs, F.array().cast("array<bigint>"),
            lambda acc, x: F.array_append(acc, F.coalesce(F.try_element_at(acc, F.lit(-1)), F.lit(0)) + x),
        )

    blocks = F.transform(
        F.sequence(F.lit(0), F.floor((F.size(values) - 1) / _BLOCK)),
        lambda b: totals(F.slice(values, b * _BLOCK + 1, F.lit(_BLOCK))),
    )
    ends = totals(F.transform(blocks, lambda b: F.element_at(b, -1)))
    shifted = F.zip_with(
        blocks, ends, lambda block, end: F.transform(block, lambda x: x + end - F.element_at(block, -1))
    )
    return F.flatten(shifted)


def _spans(text: Column, hits: Column, kind: str, pattern: str) -> Column:
    """Where the hits of a pattern stand, in code points: the text between hits gives the distances."""
    gaps = F.split(text, pattern, -1)
    steps = F.zip_with(
        F.slice(gaps, F.lit(1), F.size(hits)), hits, lambda gap, hit: (F.length(gap) + F.length(hit)).cast("bigint")
    )
    spans = F.zip_with(
        _running_totals(steps), hits,
        lambda end, hit: F.struct((end - F.length(hit)).alias("start"), F.lit(kind).alias("kind"), end.alias("end")),
    )
    return F.when(F.size(hits) > 0, spans).otherwise(F.array()).cast(_SPAN)


def _long_enough(text: Column, spans: Column) -> Column:
    """Assignments whose value has the least length; a shorter one has used up its text all the same."""
    value = F.regexp_extract_all(text, F.lit(STRONG["assign"]), F.lit(2))
    kept = F.filter(
        F.arrays_zip(spans.alias("span"), value.alias("value")), lambda x: F.length(x["value"]) >= SHORTEST_ASSIGNED
    )
    return F.when(F.size(spans) > 0, F.transform(kept, lambda x: x["span"])).otherwise(spans)


def credential_parts(docs: DataFrame) -> DataFrame:
    """One row per document with the arrays `strong` and `weak` of (start, kind, end), code points, end exclusive."""
    patterns = STRONG | WEAK
    found = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    found = found.select(
        "*", *[F.regexp_extract_all("text", F.lit(p), F.lit(0)).alias(f"{k}_hits") for k, p in patterns.items()]
    )
    found = found.select(
        "doc_id", "text", *[_spans(F.col("text"), F.col(f"{k}_hits"), k, p).alias(k) for k, p in patterns.items()]
    )
    assign = _long_enough(F.col("text"), F.col("assign"))
    return found.select(
        F.monotonically_increasing_id().alias("row_id"), "doc_id",
        F.concat(assign, *list(STRONG)[1:]).alias("strong"), F.concat(*WEAK).alias("weak"),
    )


def linked_parts(parts: DataFrame, reach: int = REACH) -> DataFrame:
    """row_id and span of each weak part that has what it needs within `reach` code points.

    An interval join per document: parts meet in cells of `reach` code points. A weak part is
    filed in every cell it touches, since what completes it may follow a long one's end; each is kept once.
    Parts that overlap don't complete each other: they are one text read in two ways.
    """
    candidates = parts.where((F.size("weak") > 0) & (F.size("strong") + F.size("weak") > 1))
    every = candidates.select("row_id", F.explode(F.concat("strong", "weak")).alias("span"))
    near = every.select(
        "row_id", F.col("span.kind").alias("near_kind"), F.col("span.start").alias("near_start"),
        F.col("span.end").alias("near_end"),
        F.explode(F.sequence(F.floor((F.col("span.start") - reach) / reach), F.floor((F.col("span.end") + reach) / reach))).alias("cell"),
    )
    linked = []
    for kind, groups in NEEDS.items():
        kept = every.where(F.col("span.kind") == kind)
        for group in groups:
            close = near.where(F.col("near_kind").isin(*group))
            # Filed anew for each group, whose parts may stand at opposite ends of a long span.
            filed = kept.withColumn("cell", F.explode(F.sequence(F.floor(F.col("span.start") / reach), F.floor(F.col("span.end") / reach))))
            kept = filed.join(
                close,
                (filed["row_id"] == close["row_id"]) & (filed["cell"] == close["cell"])
                & (close["near_start"] <= filed["span.end"] + reach) & (close["near_end"] + reach >= filed["span.start"])
                & ((close["near_start"] >= filed["span.end"]) | (close["near_end"] <= filed["span.start"])),
                "left_semi",
            ).select("row_id", "span").distinct()
        linked.append(kept)
    return linked[0].unionByName(linked[1]).unionByName(linked[2])


def scan_secrets(docs: DataFrame, reach: int = REACH) -> DataFrame:
    """doc_id, `strong` and `linked` spans (start, kind, end) for every row of `docs`.

    Defined cases: a null or empty text has no spans; equal rows are each
    reported; an empty table gives no rows; other columns are ignored.
    """
    parts = staged(credential_parts(docs), "credential-parts")
    linked = linked_parts(parts, reach).groupBy("row_id").agg(F.collect_list("span").alias("linked"))
    return parts.join(linked, "row_id", "left").select(
        "doc_id", "strong", F.coalesce("linked", F.array().cast(_SPAN)).alias("linked")
    )


def _listed(spans: Column) -> Column:
    """kind:start:end of the spans by start, then kind in the order of the patterns."""
    rank = F.create_map(*[F.lit(x) for pair in ((k, i) for i, k in enumerate(STRONG | WEAK)) for x in pair])
    ordered = F.array_sort(
        F.transform(spans, lambda s: F.struct(s["start"], rank[s["kind"]].alias("rank"), s["end"], s["kind"]))
    )
    return F.array_join(F.transform(ordered, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def find_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets in all documents: counts by kind, a digest of the strong spans and the list of all spans."""
    found = scan_secrets(spark.read.parquet(f"{tables_dir}/documents.parquet"))

    def count(kind: str) -> Column:
        return F.size(F.filter("strong", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *map(count, STRONG), F.sha2(_listed(F.col("strong")), 256).alias("base_sha256"),
        _listed(F.concat("strong", "linked")).alias("spans"), F.size("linked").cast("long").alias("n_linked"),
    )
