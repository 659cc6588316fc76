"""Column rules that turn a model's free-text answer into a decodable span."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SPACE = " \t\n\r\x0b\f"


def trim_space(text: Column) -> Column:
    """Removes leading and trailing spaces, tabs and line breaks (plain `trim` removes only spaces)."""
    return F.btrim(text, F.lit(_SPACE))


def strip_code_fence(text: Column) -> Column:
    """Trim; if the text opens with three backticks, drop every backtick at both ends,
    then a leading `json` tag in any case, trimming again after the tag."""
    cleaned = trim_space(text)
    unfenced = F.regexp_replace(cleaned, "^`+|`+$", "")
    untagged = F.when(F.lower(F.substring(unfenced, 1, 4)) == "json", trim_space(F.substring(unfenced, F.lit(5), F.length(unfenced))))
    return F.when(cleaned.startswith("```"), F.coalesce(untagged, unfenced)).otherwise(cleaned)


def extract_object_span(text: Column) -> Column:
    """From the first `{` to the last `}` that follows it, across lines; else the text unchanged.

    The leading `^[^{]*` anchor makes the match linear: the engine tries one start only.
    """
    span = F.regexp_extract(text, r"(?s)^[^{]*(\{.*\})", 1)
    return F.when(text.isNull(), F.lit(None)).otherwise(F.coalesce(F.nullif(span, F.lit("")), text))


def default_text(text: Column, default: str) -> Column:
    """Supplies `default` for a NULL text; empty and white-space-only texts are kept."""
    return F.coalesce(text, F.lit(default))
