"""Run inspection: raw previews, output listings and states, stored metrics, asset
inventories and the context rows the assistant is given.

Every per-dataset collection here is bounded before it is gathered: previews
keep at most n lines per file (each line adds at least its line feed), part
lists keep the first k names. The joins are all on dataset_id between tables of
one row per dataset, which adaptive execution broadcasts by measured size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions import json as J
from ledgerline.functions.responses import default_text
from ledgerline.operators.inference import summary_prompt_column
from ledgerline.schemas import DEFAULT_QUESTION, PREFLIGHT_PREVIEW_CHARS, QUESTION_PREVIEW_CHARS, SUMMARY_HEADING

METRIC_FIELDS = ("input_rows", "curated_rows", "high_value_orders", "total_revenue")


def _ordered_join(pairs: Column, sep: str = "") -> Column:
    """Concatenates the `text` of (order, text) structs in ascending order."""
    return F.array_join(F.transform(F.array_sort(pairs), lambda x: x["text"]), sep)


def raw_text_preview(order_lines: DataFrame, n_chars: int = QUESTION_PREVIEW_CHARS) -> DataFrame:
    """First `n_chars` code points of each dataset's first raw file (least path, binary order).

    A file's text is its lines in order, each followed by a line feed, so only
    lines 1..n_chars can reach the preview; the filter on line_no reaches the
    Parquet scan and bounds every gathered group to n_chars lines.
    """
    files = order_lines.select("dataset_id", "file_path").distinct()
    first = files.groupBy("dataset_id").agg(F.min("file_path").alias("path"))
    head = order_lines.where(F.col("line_no") <= n_chars).select(
        F.col("file_path").alias("path"), "line_no", F.concat(F.substring("line", 1, n_chars), F.lit("\n")).alias("text")
    )
    gathered = (
        first.join(head, "path")
        .groupBy("dataset_id", "path")
        .agg(F.collect_list(F.struct(F.col("line_no").alias("order"), "text")).alias("_lines"))
    )
    return gathered.select(
        "dataset_id", "path", F.substring(_ordered_join(F.col("_lines")), 1, n_chars).alias("preview")
    )


def preflight_preview(order_lines: DataFrame) -> DataFrame:
    return raw_text_preview(order_lines, PREFLIGHT_PREVIEW_CHARS)


def is_listed_part(file_name: Column, size_bytes: Column) -> Column:
    """A non-empty `part-*.parquet` file directly in the folder (case matters)."""
    return (
        (F.instr(file_name, "/") == 0)
        & file_name.startswith("part-")
        & file_name.endswith(".parquet")
        & (size_bytes > 0)
    )


def list_output_parts(output_files: DataFrame) -> DataFrame:
    return output_files.where(is_listed_part(F.col("file_name"), F.col("size_bytes"))).select(
        "dataset_id", "file_name", "path", "size_bytes"
    )


def first_parts(parts: DataFrame, k: int = 5) -> DataFrame:
    """First k part names per dataset in binary order.

    `row_number() <= k` lets Spark keep only k rows per dataset on each task
    before the shuffle, so a folder with many parts sends k names per task.
    """
    w = Window.partitionBy("dataset_id").orderBy("file_name")
    return (
        parts.select("dataset_id", "file_name", F.row_number().over(w).cast("int").alias("rank"))
        .where(F.col("rank") <= k)
        .select("dataset_id", "rank", "file_name")
    )


def output_status(datasets: DataFrame, parts: DataFrame, k: int = 5) -> DataFrame:
    """missing / no_parts / ready per registered dataset, with the part count and first names."""
    counts = parts.groupBy("dataset_id").agg(F.count(F.lit(1)).alias("parts"))
    names = (
        first_parts(parts, k)
        .groupBy("dataset_id")
        .agg(F.collect_list(F.struct(F.col("rank").alias("order"), F.col("file_name").alias("text"))).alias("_f"))
        .select("dataset_id", F.transform(F.array_sort("_f"), lambda x: x["text"]).alias("names"))
    )
    joined = datasets.select("dataset_id", "output_exists").join(counts, "dataset_id", "left").join(
        names, "dataset_id", "left"
    )
    parts_n = F.coalesce(F.col("parts"), F.lit(0)).cast("long")
    state = (
        F.when(~F.col("output_exists"), F.lit("missing"))
        .when(parts_n == 0, F.lit("no_parts"))
        .otherwise(F.lit("ready"))
    )
    return joined.select(
        "dataset_id",
        state.alias("state"),
        parts_n.alias("parts"),
        F.when(state == "ready", F.col("names")).alias("first_parts"),
    )


def read_metrics_files(metric_files: DataFrame) -> DataFrame:
    """Typed fields of each stored metrics document; `parse_ok` marks exactly one JSON object."""
    body = F.col("body")
    parsed = metric_files.select("path", "dataset_id", "written_at", "body", J.decoded_once(J.box(body)).alias("_boxed"))
    staged = parsed.select(
        "path", "dataset_id", "written_at", J.decoded_once(J.strict_object(body, F.col("_boxed"))).alias("_o")
    )
    o = F.col("_o")
    return staged.select(
        "path",
        "dataset_id",
        "written_at",
        o.isNotNull().alias("parse_ok"),
        J.integer_field(o, "input_rows").alias("input_rows"),
        J.integer_field(o, "curated_rows").alias("curated_rows"),
        J.integer_field(o, "high_value_orders").alias("high_value_orders"),
        J.number_field(o, "total_revenue").alias("total_revenue"),
        J.string_field(o, "output_path").alias("output_path"),
    )


def latest_metrics(datasets: DataFrame, metrics: DataFrame) -> DataFrame:
    """Each registered dataset's stored metrics (greatest written_at, then path), or has_metrics false."""
    fields = ("parse_ok", "written_at", *METRIC_FIELDS, "output_path")
    order = F.struct("written_at", "path")
    latest = metrics.groupBy("dataset_id").agg(
        F.max_by(F.struct(*fields), order).alias("_m")
    )
    joined = datasets.select("dataset_id").join(latest, "dataset_id", "left")
    return joined.select(
        "dataset_id",
        F.col("_m").isNotNull().alias("has_metrics"),
        *[F.col(f"_m.{f}").alias(f) for f in fields],
    )


def describe_assets(assets: DataFrame) -> DataFrame:
    """`- label: location` lines in ascending position, joined by line feeds."""
    line = F.concat(F.lit("- "), F.col("label"), F.lit(": "), F.coalesce(F.col("location"), F.lit("")))
    return (
        assets.groupBy("dataset_id")
        .agg(
            F.collect_list(F.struct(F.col("position").alias("order"), line.alias("text"))).alias("_l"),
            F.count(F.lit(1)).cast("int").alias("lines"),
        )
        .select("dataset_id", _ordered_join(F.col("_l"), "\n").alias("inventory"), "lines")
    )


def question_prompts(questions: DataFrame, default: str = DEFAULT_QUESTION) -> DataFrame:
    return questions.select("question_id", "dataset_id", default_text(F.col("question"), default).alias("prompt"))


def question_context(questions: DataFrame, previews: DataFrame, inventories: DataFrame,
                     latest: DataFrame) -> DataFrame:
    """Each question with its dataset's preview, inventory and stored metrics (NULL when absent)."""
    q = question_prompts(questions)
    joined = (
        q.join(previews.select("dataset_id", "preview"), "dataset_id", "left")
        .join(inventories.select("dataset_id", "inventory"), "dataset_id", "left")
        .join(latest.select("dataset_id", "has_metrics", *METRIC_FIELDS), "dataset_id", "left")
    )
    return joined.select(
        "question_id",
        "dataset_id",
        "prompt",
        "preview",
        "inventory",
        F.coalesce(F.col("has_metrics"), F.lit(False)).alias("has_metrics"),
        *METRIC_FIELDS,
    )


def run_summary_context(status: DataFrame, latest: DataFrame, previews: DataFrame) -> DataFrame:
    joined = status.join(latest.select("dataset_id", "has_metrics", *METRIC_FIELDS), "dataset_id", "left").join(
        previews.select("dataset_id", "preview"), "dataset_id", "left"
    )
    return joined.select("dataset_id", "state", "parts", "first_parts", "has_metrics", *METRIC_FIELDS, "preview")


def summary_prompts(notes: DataFrame, context: DataFrame | None = None) -> DataFrame:
    """Heading line, then the pre-flight note (empty when none); with `context`, then the run's facts."""
    if context is None:
        base = notes.select("dataset_id", F.coalesce(F.col("note"), F.lit("")).alias("note"))
        return base.select("dataset_id", F.concat(F.lit(SUMMARY_HEADING), F.col("note")).alias("prompt"))
    joined = context.join(notes.select("dataset_id", "note"), "dataset_id", "left")
    return joined.select("dataset_id", summary_prompt_column().alias("prompt"))


def metrics_drift(latest: DataFrame, actual: DataFrame) -> DataFrame:
    """Stored against recomputed metrics for datasets whose stored document reads.

    Counts must be equal (a missing stored count never matches) and revenues
    both NULL or within half a cent. Datasets without raw lines count as zero.
    """
    stored = latest.where(F.col("parse_ok")).select(
        "dataset_id", *[F.col(f).alias(f"stored_{f}") for f in METRIC_FIELDS]
    )
    fresh = actual.select("dataset_id", *[F.col(f).alias(f"actual_{f}") for f in METRIC_FIELDS])
    j = stored.join(fresh, "dataset_id", "left")
    cols, same = [], F.lit(True)
    for f in ("input_rows", "curated_rows", "high_value_orders"):
        s_col, a_col = F.col(f"stored_{f}"), F.coalesce(F.col(f"actual_{f}"), F.lit(0)).cast("long")
        cols += [s_col.alias(f"stored_{f}"), a_col.alias(f"actual_{f}")]
        same = same & F.coalesce(s_col == a_col, F.lit(False))
    sr, ar = F.col("stored_total_revenue"), F.col("actual_total_revenue")
    revenue_same = (sr.isNull() & ar.isNull()) | F.coalesce(F.abs(sr - ar) <= F.lit(0.005), F.lit(False))
    return j.select("dataset_id", *cols, sr.alias("stored_total_revenue"), ar.alias("actual_total_revenue"),
                    (same & revenue_same).alias("matches"))


def merge_metrics(store: DataFrame, fresh: DataFrame) -> DataFrame:
    """Recomputed records replace stored ones by dataset_id; the rest are kept as stored.

    Merging the same fresh records again gives the same table.
    """
    fields = (*METRIC_FIELDS, "output_path")
    s = store.select("dataset_id", *[F.col(f).alias(f"s_{f}") for f in fields])
    n = fresh.select("dataset_id", F.lit(True).alias("_new"), *[F.col(f).alias(f"n_{f}") for f in fields])
    j = s.join(n, "dataset_id", "full")
    new = F.coalesce(F.col("_new"), F.lit(False))
    return j.select(
        "dataset_id",
        F.when(new, F.lit("recomputed")).otherwise(F.lit("stored")).alias("source"),
        *[F.when(new, F.col(f"n_{f}")).otherwise(F.col(f"s_{f}")).alias(f) for f in fields],
    )


_WRITE_ID = r"^part-\d+-(.+?)-c\d+\..+$"


def output_folder_hygiene(datasets: DataFrame, output_files: DataFrame) -> DataFrame:
    """Leftovers of interrupted or overlapping writes per existing curated folder."""
    name, size = F.col("file_name"), F.col("size_bytes")
    direct = F.instr(name, "/") == 0
    listed = is_listed_part(name, size)
    last_segment = F.element_at(F.split(name, "/"), -1)
    write_id = F.when(
        listed,
        F.when(name.rlike(_WRITE_ID), F.concat(F.lit("id:"), F.regexp_extract(name, _WRITE_ID, 1))).otherwise(
            F.concat(F.lit("name:"), name)
        ),
    )
    per = output_files.groupBy("dataset_id").agg(
        F.count(F.lit(1)).alias("files"),
        F.count_if(listed).alias("parts"),
        F.count_if(direct & name.startswith("part-") & name.endswith(".parquet") & (size == 0)).alias("empty_parts"),
        F.count_if(last_segment.startswith(".") & last_segment.endswith(".crc")).alias("checksums"),
        F.count_if(name.startswith("_temporary/")).alias("temporary_files"),
        F.bool_or(name == "_SUCCESS").alias("has_success"),
        F.count_distinct(write_id).alias("write_ids"),
    )
    existing = datasets.where(F.col("output_exists")).select("dataset_id")
    j = existing.join(per, "dataset_id", "left")
    zero = F.lit(0).cast("long")
    return j.select(
        "dataset_id",
        *[F.coalesce(F.col(c), zero).alias(c) for c in ("files", "parts", "empty_parts", "checksums", "temporary_files")],
        F.coalesce(F.col("has_success"), F.lit(False)).alias("has_success"),
        F.coalesce(F.col("write_ids"), zero).alias("write_ids"),
    )
