"""Personal data in texts, with a span classifier trained without labelled spans.

Mail addresses, IP addresses, payment cards and international phone numbers are
found by their form. Weaker candidates (local phone numbers, identity numbers, names after
a title) need judgement: labelers for form, word lists, context and surroundings
vote on every candidate of the corpus, expectation-maximisation estimates how far
each labeler can be trusted, and a logistic classifier learns from the result.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.llm.batches import sliced

STRONG_KINDS = ("email", "ip", "card", "phone")
WEAK_KINDS = ("local_phone", "identity_number", "person")

_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_WEAK = {
    "local_phone": re.compile(r"(?<![\w.+(-])(?:\([0-9]{3}\) ?|[0-9]{3}[ .-])[0-9]{3}[ .-][0-9]{4}(?![\w-])"),
    "identity_number": re.compile(r"(?<![\w.-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])"),
    "person": re.compile(r"\b(?:Mr|Mrs|Ms|Dr|Prof)\.? [A-Z][a-z]{1,20}(?: [A-Z][a-z]{1,20})?"),
}
_DIGITS = re.compile(r"[0-9]")

# Common given names, and words that stand before personal data or before other numbers.
_GIVEN_NAMES = frozenset("Anna Carlos David Elena Emma Hans Jean John Juan Laura Maria Marie Mary Michael Paul Peter Pierre Robert Sarah Thomas".split())
_CUES = re.compile(r"\b(?:call|contact|phone|tel|mobile|fax|mail|reach|ssn|social|born|name|card|dear|signed)\b", re.I)
_COUNTER_CUES = re.compile(r"\b(?:version|order|invoice|total|page|isbn|part|model|build|sku|ratio)\b", re.I)
_CONTEXT = 40


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Each `@` with the characters of a local part before it and a domain behind it; linear in the text."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL_PART:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def _luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def strong_spans(text: str) -> list[tuple[int, str, int]]:
    """(start, kind, end) of what its form alone shows, by start, then kind as listed."""
    found = [(s, 0, e) for s, e in _emails(text)]
    if _DIGITS.search(text):
        found += [(m.start(), 1, m.end()) for m in _IP.finditer(text) if all(int(p[-4:]) <= 255 and len(p.lstrip("0")) < 4 for p in m[0].split("."))]
        for kind, pattern, least, most in ((2, _CARD, 12, 19), (3, _PHONE, 9, 15)):
            for m in pattern.finditer(text):
                if m.end() - m.start() >= least:
                    digits = "".join(_DIGITS.findall(m[0]))
                    if least <= len(digits) <= most and (kind == 3 or _luhn(digits)):
                        found.append((m.start(), kind, m.end()))
    return [(s, STRONG_KINDS[k], e) for s, k, e in sorted(found)]


def weak_spans(text: str, strong: list[tuple[int, str, int]]) -> list[tuple[int, str, int]]:
    """Candidates that need judgement and don't touch a strong span."""
    found = sorted((m.start(), kind, m.end()) for kind, pattern in _WEAK.items() for m in pattern.finditer(text))
    kept, rest = [], iter([*strong, (len(text) + 1, "", len(text) + 1)])
    other = next(rest)
    for start, kind, end in found:
        while other[2] <= start:
            other = next(rest)
        if other[0] >= end and (not kept or kept[-1][2] <= start):
            kept.append((start, kind, end))
    return kept


def votes(text: str, start: int, kind: str, end: int) -> tuple[int, ...]:
    """One vote of each labeler: 1 for personal, -1 against, 0 for no opinion."""
    span, before, after = text[start:end], text[max(0, start - _CONTEXT) : start], text[end : end + _CONTEXT]
    digits = "".join(_DIGITS.findall(span))
    if kind in STRONG_KINDS:
        form = 1
    elif kind == "identity_number":
        form = -1 if digits[:3] in ("000", "666") or digits[0] == "9" or digits[3:5] == "00" or digits[5:] == "0000" else 1
    elif kind == "local_phone":
        form = 1 if digits[0] > "1" and digits[3] > "1" else -1
    else:
        form = 0
    known = 1 if kind == "person" and any(w in _GIVEN_NAMES for w in span.split()) else -1 if len(set(digits)) == 1 else 0
    context = 1 if _CUES.search(before) else -1 if _COUNTER_CUES.search(before) else 0
    crowded = -1 if len(_DIGITS.findall(before + after)) > _CONTEXT else 0
    return form, known, context, crowded


def vote_counts(docs: DataFrame) -> list[tuple[str, tuple[int, ...], int]]:
    """How often each kind has each combination of votes, over all texts: at most 7 kinds x 3^4 rows."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Counter()
        for batch in sliced(batches):
            for value in batch.column(0):
                text = value.as_py() or ""
                strong = strong_spans(text)
                found.update((kind, votes(text, s, kind, e)) for s, kind, e in [*strong, *weak_spans(text, strong)])
        rows = [{"kind": kind, "votes": list(v), "n": n} for (kind, v), n in found.items()]
        yield pa.RecordBatch.from_pylist(rows, schema=pa.schema([("kind", pa.string()), ("votes", pa.list_(pa.int32())), ("n", pa.int64())]))

    counts = docs.select("text").mapInArrow(count, "kind string, votes array<int>, n long").groupBy("kind", "votes").agg(F.sum("n").alias("n"))
    return sorted((r.kind, tuple(r.votes), r.n) for r in counts.collect())


def estimated_truth(cast: np.ndarray, counts: np.ndarray, steps: int = 50) -> np.ndarray:
    """For each combination of votes the chance of personal data, by expectation-maximisation.

    Each labeler has a chance of every vote under either truth, counted with a
    little smoothing; the first guess is the plain majority.
    """
    chance = 1 / (1 + np.exp(-cast.sum(axis=1).astype(float)))
    for _ in range(steps):
        weights = np.stack([counts * (1 - chance), counts * chance])
        log_odds = np.log((weights[1].sum() + 1) / (weights[0].sum() + 1))
        for labeler in cast.T:
            share = np.stack([(weights * (labeler == vote)).sum(axis=1) + 1 for vote in (-1, 0, 1)], axis=1)
            share /= share.sum(axis=1, keepdims=True)
            log_odds = log_odds + np.log(share[1] / share[0])[labeler + 1]
        chance = 1 / (1 + np.exp(-np.clip(log_odds, -30, 30)))
    return chance


class SpanClassifier:
    """Logistic regression on kind and votes, fitted to the estimated truth of every candidate."""

    def __init__(self, counted: list[tuple[str, tuple[int, ...], int]]):
        self.chances: dict[tuple[str, tuple[int, ...]], float] = {}
        if counted:
            cast, counts = np.array([v for _, v, _ in counted]), np.array([n for *_, n in counted], float)
            truth = estimated_truth(cast, counts)
            inputs = np.array([self.features(kind, v) for kind, v, _ in counted])
            weights, share = np.zeros(inputs.shape[1]), counts / counts.sum()
            for _ in range(100):
                guess = 1 / (1 + np.exp(-inputs @ weights))
                slope = inputs.T @ (share * (guess - truth)) + 1e-4 * weights
                curve = (inputs.T * (share * guess * (1 - guess))) @ inputs + 1e-4 * np.eye(len(weights))
                weights -= np.clip(np.linalg.solve(curve, slope), -1, 1)
            self.weights = weights
        else:
            self.weights = np.zeros(len(self.features("", (0, 0, 0, 0))))

    @staticmethod
    def features(kind: str, cast: tuple[int, ...]) -> list[float]:
        return [1.0, *(float(kind == k) for k in WEAK_KINDS), *(float(v == side) for v in cast for side in (-1, 1))]

    def accepts(self, kind: str, cast: tuple[int, ...]) -> bool:
        return float(np.dot(self.features(kind, cast), self.weights)) > 0

    def spans(self, text: str) -> tuple[list, list]:
        """Strong spans, and those weak ones that the classifier accepts."""
        strong = strong_spans(text)
        return strong, [x for x in weak_spans(text, strong) if self.accepts(x[1], votes(text, *x))]


def find_personal_data(docs: DataFrame, classifier: SpanClassifier) -> DataFrame:
    """doc_id, `strong` and `judged` spans (start, kind, end; code points, end exclusive) of every row.

    Defined cases: a null or empty text has no spans; equal rows are each
    reported; an empty table gives no rows; other columns are ignored.
    """
    span = "array<struct<start:bigint,kind:string,end:bigint>>"
    arrow_span = pa.list_(pa.struct([("start", pa.int64()), ("kind", pa.string()), ("end", pa.int64())]))
    schema = docs.select("doc_id", F.lit(None).cast(span).alias("strong"), F.lit(None).cast(span).alias("judged")).schema

    def listed(spans):
        return [{"start": s, "kind": k, "end": e} for s, k, e in spans]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            found = [classifier.spans(text.as_py() or "") for text in batch.column(1)]
            columns = [pa.array([listed(x[i]) for x in found], arrow_span) for i in (0, 1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["doc_id", "strong", "judged"])

    return docs.select("doc_id", "text").mapInArrow(scan, schema)


def masked_text(text: str | None, classifier: SpanClassifier) -> str | None:
    """The text with every span replaced by its kind in angle brackets; overlapping spans become one."""
    if not text:
        return text
    parts, end = [], 0
    for start, kind, stop in sorted(sum(classifier.spans(text), [])):
        if start >= end:
            parts += [text[end:start], f"<{kind.upper()}>"]
        end = max(end, stop)
    return "".join([*parts, text[end:]])


def mask_personal_data(docs: DataFrame, classifier: SpanClassifier) -> DataFrame:
    """`docs` with personal data masked in `text`; the other columns and all rows stay as they are."""
    def mask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in sliced(batches):
            at = batch.schema.get_field_index("text")
            masked = pa.array([masked_text(text.as_py(), classifier) for text in batch.column(at)], pa.string())
            yield batch.set_column(at, "text", masked)

    return docs.mapInArrow(mask, docs.schema)


def _listed(spans):
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _count(kind: str):
    return F.size(F.filter("strong", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")


def find_document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in all documents: counts, a digest of the strong spans and the list of all spans."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    found = find_personal_data(docs, SpanClassifier(vote_counts(docs)))
    every = F.array_sort(F.concat("strong", "judged"), lambda a, b: (a["start"] - b["start"]).cast("int"))
    return found.select(
        "doc_id", *map(_count, STRONG_KINDS), F.sha2(_listed(F.col("strong")), 256).alias("base_sha256"),
        _listed(every).alias("spans"), F.size("judged").cast("long").alias("n_judged"),
    )
