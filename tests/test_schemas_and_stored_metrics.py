"""Inferred types, and stored metrics as files and over time, on small inputs made up for the tests."""

import datetime as dt
import json
import os
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from ledgerline.operators.metrics_store import load_metrics_root, metrics_history
from ledgerline.plans import orders
from ledgerline.sources.files import list_files, part_footers, write_documents


def implied(values):
    """The type of some decoded JSON values, by the rules of the report."""
    values = [v for v in values if v is not None]
    kinds = {"number" if type(v) in (int, float) else type(v).__name__ for v in values}
    if len(kinds) != 1:
        return "string"
    kind = kinds.pop()
    if kind == "number":
        return "double" if any(isinstance(v, float) for v in values) else "bigint"
    if kind == "list":
        return f"array<{implied([x for v in values for x in v])}>"
    if kind == "dict":
        return "struct<" + ",".join(f"{k}:{implied([v.get(k) for v in values])}" for k in sorted({k for v in values for k in v})) + ">"
    return {"bool": "boolean", "str": "string"}[kind]


def summary(objects):
    keys = {k for o in objects for k in o}
    return {k: (implied([o.get(k) for o in objects]), sum(k in o for o in objects), sum(k in o and o[k] is None for o in objects)) for k in keys}


def test_types_of_stored_lines(spark, sf):
    lines = [r.line for r in spark.read.parquet(f"{sf}/order_lines.parquet").select("line").collect()]
    objects = []
    for line in lines:
        try:
            objects.append(json.loads(line))
        except ValueError:
            continue
    expected = summary([o for o in objects if isinstance(o, dict)])
    assert {r.column_name: (r.column_type, r.objects, r.null_values) for r in orders.raw_order_schema(spark, sf).collect()} == expected


def test_metrics_are_loaded_from_their_folders(spark, scratch):
    document = {"input_rows": 5, "curated_rows": 4, "high_value_orders": 1, "total_revenue": None, "output_path": "/o"}
    bodies = {
        "001": json.dumps(document, indent=2), "1": json.dumps(document | {"input_rows": 2.5}), "2025-01-01": json.dumps(document)[:-1], "empty": "", "a b+c%20": "[1]",
        "two": json.dumps(document) * 2,
    }
    for name, body in bodies.items():
        folder = Path(scratch, "root", name)
        folder.mkdir(parents=True)
        (folder / "metrics.json").write_text(body)
        (folder / "other.json").write_text("{}")
    os.makedirs(f"{scratch}/root/without")
    rows = {r.dataset_id: tuple(r)[1:] for r in load_metrics_root(spark, f"{scratch}/root").collect()}
    unread = (False, None, None, None, None, None)
    assert rows == {
        "001": (True, 5, 4, 1, None, "/o"), "1": (True, None, 4, 1, None, "/o"), "2025-01-01": unread, "empty": unread, "a b+c%20": unread, "two": unread,
    }


def test_documents_are_stored_as_they_are(spark, scratch):
    texts = {f"{scratch}/{name}/metrics.json": text for name, text in (("001", '{"é": 1}\n'), ("1", ""), ("a b", "x\r\ny"))}
    write_documents(spark.createDataFrame(list(texts.items()), "path string, body string"))
    assert {path: Path(path).read_bytes().decode() for path in texts} == texts


def test_history_passes_over_unreadable_documents(spark):
    day = dt.datetime(2025, 3, 1)
    log = [
        ("p1", "a", day, {"curated_rows": 10, "total_revenue": 5.0}), ("p3", "a", day, {"curated_rows": 7}), ("p2", "a", day, {"curated_rows": 12, "total_revenue": 6.5}),
        *((f"q{i}", "a", day + dt.timedelta(hours=30 * i), None) for i in range(1, 4)),
        ("r", "a", day + dt.timedelta(days=9), {"curated_rows": 9, "total_revenue": 1.0}), ("s", "A", day + dt.timedelta(days=9), {"curated_rows": 1}),
    ]
    rows = [(path, dataset, time, "{" if body is None else json.dumps(body)) for path, dataset, time, body in log]
    history = metrics_history(spark.createDataFrame(rows, "path string, dataset_id string, written_at timestamp, body string"))
    previous = {r.path: (r.previous_path, r.curated_rows_change, r.total_revenue_change) for r in history.collect()}
    assert previous == {
        "p1": (None, None, None), "p2": ("p1", 2, 1.5), "p3": ("p2", -5, None), "q1": ("p3", None, None), "q2": ("p3", None, None), "q3": ("p3", None, None),
        "r": ("p3", 2, None), "s": (None, None, None),
    }


def test_footers_count_rows_of_readable_files(spark, scratch):
    for name, rows in (("part-1.parquet", 7), ("part-2.parquet", 0)):
        pq.write_table(pa.table({"x": pa.array(range(rows), pa.int64())}), f"{scratch}/{name}")
    Path(scratch, "part-3.parquet").write_bytes(Path(scratch, "part-1.parquet").read_bytes()[:-9])
    Path(scratch, "part-4.parquet").write_bytes(b"")
    files = list_files(spark, f"{scratch}/part-*")
    assert files.count() == 4
    assert {(os.path.basename(r.path), r.row_count) for r in part_footers(spark, files).collect()} == {("part-1.parquet", 7), ("part-2.parquet", 0)}
