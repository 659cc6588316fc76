"""Fallback decoder for spans Spark's strict JSON parser rejects.

Runs as an Arrow-batched pandas UDF and only sees rows whose argument is not
NULL; callers pass NULL for rows already decoded by Spark. It tries the standard
JSON decoder (which accepts NaN, Infinity and duplicate keys, the last one
winning), then a Python literal made of strings, numbers, booleans, None, lists,
tuples, dicts and sets. It never evaluates code. The value comes back as strict
JSON text so Spark can validate it with its own variant functions.
"""

from __future__ import annotations

import ast
import json
import math

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

DECODED = T.StructType(
    [
        T.StructField("decoded_by", T.StringType()),
        T.StructField("top_type", T.StringType()),
        T.StructField("value_json", T.StringType()),
    ]
)


def kind_of(value) -> str:
    if isinstance(value, dict):
        return "object"
    if isinstance(value, (list, tuple)):
        return "array"
    if isinstance(value, (set, frozenset)):
        return "set"
    if isinstance(value, (str, bytes)):
        return "string"
    if isinstance(value, bool):
        return "boolean"
    if isinstance(value, (int, float, complex)):
        return "number"
    if value is None:
        return "null"
    return "unknown"


def to_plain(value):
    """A value JSON can hold: tuples and sets become lists, bytes text, non-finite numbers null."""
    if isinstance(value, dict):
        return {k if isinstance(k, str) else str(k): to_plain(v) for k, v in value.items()}
    if isinstance(value, (list, tuple, set, frozenset)):
        return [to_plain(v) for v in value]
    if isinstance(value, bytes):
        return value.decode("utf-8", "replace")
    if isinstance(value, float) and not math.isfinite(value):
        return None
    if isinstance(value, complex):
        return None
    return value


def decode_text(text: str | None):
    """(decoded_by, top_type, value_json) for one span, or None when it does not decode."""
    if text is None:
        return None
    try:
        value, by = json.loads(text), "json"
    except (ValueError, RecursionError):
        try:
            value, by = ast.literal_eval(text), "literal"
        except (ValueError, SyntaxError, TypeError, MemoryError, RecursionError):
            return None
    kind = kind_of(value)
    if kind == "unknown":
        return None
    try:
        # ASCII with escapes: a decoded lone surrogate (from a `\ud800` escape) cannot
        # travel back to the JVM as raw text, but its escape can.
        encoded = json.dumps(to_plain(value), allow_nan=False, ensure_ascii=True)
    except (ValueError, TypeError, RecursionError):
        encoded = None
    return by, kind, encoded


@F.pandas_udf(DECODED)
def _decode_batch(texts: pd.Series) -> pd.DataFrame:
    out = [decode_text(t) if isinstance(t, str) else None for t in texts]
    return pd.DataFrame(
        {
            "decoded_by": [o[0] if o else None for o in out],
            "top_type": [o[1] if o else None for o in out],
            "value_json": [o[2] if o else None for o in out],
        }
    )


# Marked nondeterministic so the optimizer neither duplicates the UDF into
# filters pushed down from above nor merges projections across it; the decode
# itself is a pure function of its input.
_decode_fenced = _decode_batch.asNondeterministic()


def decode_fallback(text: Column) -> Column:
    """Struct (decoded_by, top_type, value_json); all NULL when the text does not decode."""
    return _decode_fenced(text)
