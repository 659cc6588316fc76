"""Strict JSON decoding with Spark's variant type.

`try_parse_json` stops after the first value and ignores what follows it, so a
text is decoded inside square brackets: it is exactly one JSON value only when
the bracketed text is an array of exactly one element. The decoded value is kept
in that one-element array (a "boxed" value) and fields are read by path under
`$[0]`, which avoids copying the object out of the array for every row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# JSON's own white space: space, tab, line feed, carriage return.
JSON_SPACE = "[ \\t\\n\\r]"

INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")
NUMBER_PATTERN = "^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL.*)$"

ROOT = "$[0]"


def child(path: str, key: str) -> str:
    escaped = key.replace("\\", "\\\\").replace("'", "\\'")
    return f"{path}['{escaped}']"


def box(text: Column) -> Column:
    """Parses `[text]`; NULL when that is not valid JSON."""
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))


def json_value(text: Column) -> Column:
    """The boxed value of `text` when the whole text is one JSON value, else NULL."""
    return strict_value(text, box(text))


def strict_value(text: Column, boxed: Column) -> Column:
    """`boxed`, the parse of `[text]`, when the whole text is one JSON value, else NULL.

    Inside `[...]` a text can still close the bracket itself (`{..}] junk`), and
    the parser would stop there. Such a text holds a `]`, and it cannot also
    parse as the value of `{"v": ...}`, where a stray `]` is an error; only texts
    holding a `]` pay for that second parse. Pass `boxed` as a column computed
    in an earlier projection to parse each text once.
    """
    # `[text]` holds an element unless the text is blank; a second element means two values.
    single = text.rlike(r"[^ \t\n\r]") & F.try_variant_get(boxed, "$[1]", "variant").isNull()
    in_object = F.try_parse_json(F.concat(F.lit('{"v":'), text, F.lit("}"))).isNotNull()
    whole = F.when(F.instr(text, "]") > 0, in_object).otherwise(F.lit(True))
    return F.when(boxed.isNotNull() & single & whole, boxed)


def json_object(text: Column) -> Column:
    """The boxed value of `text` when, apart from JSON white space, it is exactly one JSON object."""
    return strict_object(text, box(text))


def strict_object(text: Column, boxed: Column) -> Column:
    """`boxed`, the parse of `[text]`, when the text is exactly one JSON object, else NULL."""
    # A text that is exactly one JSON value is an object when it opens with a brace;
    # testing the text avoids walking the decoded object's fields.
    return F.when(text.rlike(r"^[ \t\n\r]*\{"), strict_value(text, boxed))


def decoded_once(value: Column) -> Column:
    """`value`, computed once per row even when later filters read fields of it.

    Catalyst pushes a filter below the projection that decodes a line and inlines
    the decode into the filter, where common subexpressions are not shared, so
    every field test would re-parse the text. A nondeterministic identity is a
    projection filters cannot be pushed through; apply raw-column filters (such
    as a dataset or line range) before decoding so they still reach the scan.
    """
    return F.when(F.spark_partition_id() >= 0, value)


def at(boxed: Column, path: str) -> Column:
    """The variant at `path`, or NULL when absent."""
    return F.try_variant_get(boxed, path, "variant")


def kind(schema: Column) -> Column:
    """object, array, string, number, boolean or null (JSON null) for a variant schema string."""
    return (
        F.when(schema.startswith("OBJECT"), F.lit("object"))
        .when(schema.startswith("ARRAY"), F.lit("array"))
        .when(schema == "STRING", F.lit("string"))
        .when(schema.rlike(NUMBER_PATTERN), F.lit("number"))
        .when(schema == "BOOLEAN", F.lit("boolean"))
        .when(schema == "VOID", F.lit("null"))
    )


def value_kind(boxed: Column) -> Column:
    """Kind of the boxed value; NULL for NULL."""
    return kind(F.regexp_extract(F.schema_of_variant(boxed), r"(?s)^ARRAY<(.*)>$", 1))


def is_object_at(boxed: Column, path: str = ROOT) -> Column:
    return F.coalesce(F.schema_of_variant(at(boxed, path)).startswith("OBJECT"), F.lit(False))


def string_at(boxed: Column, path: str) -> Column:
    """A JSON string at `path`; numbers, booleans, nulls and nesting give NULL."""
    v = at(boxed, path)
    return F.when(F.schema_of_variant(v) == "STRING", F.try_variant_get(v, "$", "string"))


def integer_at(boxed: Column, path: str) -> Column:
    """A JSON integer at `path` as bigint; 2.5, "2" and out-of-range numbers give NULL."""
    v = at(boxed, path)
    return F.when(F.schema_of_variant(v).isin(*INTEGER_TYPES), F.try_variant_get(v, "$", "bigint"))


def number_at(boxed: Column, path: str) -> Column:
    """Any JSON number at `path` as double; quoted numbers give NULL."""
    v = at(boxed, path)
    return F.when(F.schema_of_variant(v).rlike(NUMBER_PATTERN), F.try_variant_get(v, "$", "double"))


def fields_struct(boxed: Column, keys: tuple[str, ...]) -> Column:
    """The values under `keys` of a boxed object as a struct of variants, in one lookup.

    Key matching is exact; an absent key gives NULL and a JSON null gives a
    variant whose kind is `null`.
    """
    ddl = ",".join(f"`{k}`:variant" for k in keys)
    return F.try_variant_get(boxed, ROOT, f"struct<{ddl}>")


def string_value(v: Column) -> Column:
    """A variant that holds a JSON string, as a string; other kinds give NULL."""
    return F.when(F.schema_of_variant(v) == "STRING", F.try_variant_get(v, "$", "string"))


def integer_value(v: Column) -> Column:
    """A variant that holds a JSON integer, as bigint; 2.5, "2" and out-of-range numbers give NULL."""
    return F.when(F.schema_of_variant(v).isin(*INTEGER_TYPES), F.try_variant_get(v, "$", "bigint"))


def number_value(v: Column) -> Column:
    """A variant that holds any JSON number, as double; quoted numbers give NULL."""
    return F.when(F.schema_of_variant(v).rlike(NUMBER_PATTERN), F.try_variant_get(v, "$", "double"))


def string_field(boxed: Column, key: str) -> Column:
    return string_at(boxed, child(ROOT, key))


def integer_field(boxed: Column, key: str) -> Column:
    return integer_at(boxed, child(ROOT, key))


def number_field(boxed: Column, key: str) -> Column:
    return number_at(boxed, child(ROOT, key))
