"""Curation rules on small hand-built order lines, including odd ones."""

import json
import os
from decimal import ROUND_HALF_UP, Decimal

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from ledgerline.operators import analytics as A
from ledgerline.operators import metrics as M
from ledgerline.operators import orders as O

# Orders made up for the test: two below the high-value mark, one right at it, two above.
SAMPLE = [
    {"order_id": f"K-{i}", "customer_id": f"buyer {i}", "order_ts": f"2025-03-0{i}T0{i}:30:00Z", "product": "lamp",
     "status": status, "quantity": quantity, "unit_price": price}
    for i, (status, quantity, price) in enumerate(
        [("shipped", 4, 12.25), ("Returned", 1, 310.4), ("shipped", 10, 10.0), ("open", 3, 33.33), ("open", 6, 51.5)], 1
    )
]


def order(**kw):
    base = {"order_id": "E-1", "customer_id": "C-9", "order_ts": "2025-01-02T00:00:00", "product": "p",
            "status": "complete", "quantity": 1, "unit_price": 10.0}
    base.update(kw)
    return json.dumps({k: v for k, v in base.items() if v is not ...})


def lines_df(spark, lines, dataset="ds"):
    rows = [(dataset, "/raw/f.jsonl", i + 1, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "dataset_id string, file_path string, line_no long, line string")


def test_sample_orders(spark):
    df = lines_df(spark, [json.dumps(o) for o in SAMPLE] + [""])
    m = M.curation_metrics(df, "/out").first()
    assert (m.input_rows, m.curated_rows, m.high_value_orders, m.total_revenue) == (5, 5, 3, 868.39)
    got = {r.order_id: (r.status, r.gross_revenue, r.is_high_value) for r in O.curate_orders(df).collect()}
    assert got["K-1"] == ("SHIPPED", 49.0, False)
    assert got["K-3"] == ("SHIPPED", 100.0, True)


def test_edge_orders(spark):
    cases = [
        order(order_id="null-cust", customer_id=None),
        order(order_id="no-cust", customer_id=...),
        order(order_id="empty-cust", customer_id=""),
        '{"order_id": "truncated", "customer_id": "C-1", "ord',
        "   ",
        order(order_id="dup"),
        order(order_id="dup"),
        order(order_id="extra", channel="web", meta={"a": 1}),
        order(order_id="exact100", quantity=2, unit_price=50.0),
        order(order_id="rounds-up", quantity=1, unit_price=99.996),
        order(order_id="half", quantity=1, unit_price=1.005),
        order(order_id="negative", quantity=-2, unit_price=60.0),
        order(order_id="null-qty", quantity=None),
        order(order_id="frac-qty", quantity=2.5),
        order(order_id="quoted-qty", quantity="2"),
        order(order_id="quoted-price", unit_price="49.50"),
        order(order_id="bad-ts", order_ts="not-a-date"),
        order(order_id="feb30", order_ts="2024-02-30T00:00:00"),
        order(order_id="offset", order_ts="2024-03-01T10:00:00+02:00"),
        order(order_id="date-only", order_ts="2024-03-01"),
        order(order_id="slashes", order_ts="2024/03/01 10:00:00"),
        order(order_id="padded", status=" Pending "),
        order(order_id="german", status="straße"),
        "{'order_id': 'single-quoted'}",
        order(order_id="trailing") + " extra",
        order(order_id="closes") + "] {}",
    ]
    df = lines_df(spark, cases)
    m = M.curation_metrics(df).first()
    assert m.input_rows == len(cases) - 1
    assert m.high_value_orders <= m.curated_rows <= m.input_rows
    cur = {r.order_id: r for r in O.curate_orders(df).collect()}
    assert "null-cust" not in cur and "no-cust" not in cur and "empty-cust" in cur
    assert sum(1 for r in O.curate_orders(df).collect() if r.order_id == "dup") == 2
    assert (cur["exact100"].gross_revenue, cur["exact100"].is_high_value) == (100.0, True)
    assert (cur["rounds-up"].gross_revenue, cur["rounds-up"].is_high_value) == (100.0, False)
    assert cur["half"].gross_revenue == 1.01
    assert (cur["negative"].gross_revenue, cur["negative"].is_high_value) == (-120.0, False)
    for name in ("null-qty", "frac-qty", "quoted-qty"):
        assert cur[name].quantity is None and cur[name].gross_revenue is None and cur[name].is_high_value is None
    assert cur["quoted-price"].unit_price is None
    assert cur["bad-ts"].order_ts is None and cur["feb30"].order_ts is None and cur["slashes"].order_ts is None
    assert cur["offset"].order_ts.isoformat() == "2024-03-01T08:00:00"
    assert cur["date-only"].order_ts.isoformat() == "2024-03-01T00:00:00"
    assert cur["padded"].status == " PENDING "
    assert cur["german"].status == "STRASSE"
    bad = {r.line for r in O.quarantine_malformed_lines(df).collect()}
    assert len(bad) == 4 and all("truncated" in b or "'" in b or "extra" in b or "] {}" in b for b in bad)


def test_no_customer_gives_null_revenue(spark):
    df = lines_df(spark, [order(customer_id=None), order(customer_id=None)])
    m = M.curation_metrics(df).first()
    assert (m.input_rows, m.curated_rows, m.high_value_orders, m.total_revenue) == (2, 0, 0, None)


@settings(max_examples=6, deadline=None)
@given(st.lists(st.tuples(st.integers(-5, 50), st.floats(-10, 300, allow_nan=False), st.booleans()),
                min_size=0, max_size=30),
       st.integers(1, 6))
def test_metric_laws_and_partitioning(spark, items, parts):
    lines = [order(order_id=f"o{i}", quantity=q, unit_price=round(p, 3), customer_id=("C" if c else None))
             for i, (q, p, c) in enumerate(items)]
    df = lines_df(spark, lines)
    a = M.curation_metrics(df).first()
    b = M.curation_metrics(df.repartition(parts)).first()
    assert a == b
    assert a.high_value_orders <= a.curated_rows <= a.input_rows == len(items)
    kept = [float(Decimal(repr(q * round(p, 3))).quantize(Decimal("0.01"), ROUND_HALF_UP)) for q, p, c in items if c]
    if kept:
        assert abs(a.total_revenue - sum(kept)) < 1e-6
    else:
        assert a.total_revenue is None
    assert df.where(F.lit(True)).count() == len(items)


def test_file_previews_match_table_previews(spark, scratch):
    from ledgerline.operators import inspection as I
    from ledgerline.sources.files import raw_file_previews

    rows = []
    # Made-up raw files for the test: multi-byte text and a file longer than the preview.
    contents = {"ds-a/b.jsonl": ["é" * 700, "ü" * 900], "ds-a/a.jsonl": ["short"], "ds-b/x.jsonl": ["漢字" * 1000]}
    for rel, lines in contents.items():
        path = os.path.join(scratch, rel)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8") as fh:
            fh.write("".join(line + "\n" for line in lines))
        for i, line in enumerate(lines):
            rows.append((rel.split("/")[0], path, i + 1, line))
    datasets = spark.createDataFrame([("ds-a", os.path.join(scratch, "ds-a")), ("ds-b", os.path.join(scratch, "ds-b")),
                                      ("ds-c", os.path.join(scratch, "ds-c"))], "dataset_id string, input_path string")
    got = {r.dataset_id: (r.path, r.preview) for r in raw_file_previews(spark, datasets, 1200).collect()}
    lines = spark.createDataFrame(rows, "dataset_id string, file_path string, line_no long, line string")
    want = {r.dataset_id: (r.path, r.preview) for r in I.raw_text_preview(lines, 1200).collect()}
    assert got == want
    assert len(got["ds-b"][1]) == 1200 and got["ds-a"][1] == "short\n"


def test_read_orders_json_and_single_metrics(spark, scratch):
    from ledgerline.operators.metrics import curated_rows, high_value_orders, input_rows, total_revenue
    from ledgerline.sources.files import read_orders_json

    raw = os.path.join(scratch, "raw")
    os.makedirs(raw)
    lines = [json.dumps(o) for o in SAMPLE] + ["", "{broken", order(customer_id=None, quantity=2.5)]
    with open(os.path.join(raw, "a.jsonl"), "w", encoding="utf-8") as fh:
        fh.write("\n".join(lines) + "\n")
    declared = read_orders_json(spark, raw)
    assert declared.count() == 7 and declared.where("quantity is null").count() == 2
    inferred = read_orders_json(spark, raw, schema=None)
    assert "quantity" in inferred.columns
    cur = O.curated_columns(O.curate(O.drop_null_customers(declared)))
    assert cur.columns == list(O.CURATED_COLUMNS)
    assert input_rows(declared).first()[0] == 7
    assert curated_rows(cur).first()[0] == 5
    assert high_value_orders(cur).first()[0] == 3
    assert total_revenue(cur).first()[0] == 868.39


def test_latest_order_versions_rules(spark):
    rows = [
        ("ds-a", "/raw/a/f1.jsonl", 1, order(order_id="o1", order_ts="2025-01-01T00:00:00Z")),
        ("ds-a", "/raw/a/f1.jsonl", 2, order(order_id="o1", order_ts="2025-01-02T00:00:00Z", quantity=5)),
        # An unparseable time ranks below every parsed one, even in a greater position.
        ("ds-b", "/raw/b/f2.jsonl", 1, order(order_id="o1", order_ts="not-a-date")),
        # Equal times: the greater (dataset_id, file_path, line_no) wins.
        ("ds-a", "/raw/a/f1.jsonl", 3, order(order_id="o2", order_ts="2025-01-01")),
        ("ds-b", "/raw/b/f2.jsonl", 2, order(order_id="o2", order_ts="2025-01-01T00:00:00+00:00", quantity=7)),
        # No order id: each row is kept on its own.
        ("ds-a", "/raw/a/f1.jsonl", 4, order(order_id=None)),
        ("ds-a", "/raw/a/f1.jsonl", 5, order(order_id=...)),
        # No customer, and a line that is not JSON: curation drops both.
        ("ds-a", "/raw/a/f1.jsonl", 6, order(order_id="o3", customer_id=None)),
        ("ds-a", "/raw/a/f1.jsonl", 7, "{not json"),
    ]
    lines = spark.createDataFrame(rows, "dataset_id string, file_path string, line_no long, line string")
    curated = O.curate(O.parse_order_lines(lines), keep=O.LINE_KEYS)
    got = sorted(
        (r.order_id or "", r.dataset_id, r.line_no, r.quantity, r.copies)
        for r in A.latest_order_versions(curated).collect()
    )
    assert got == [
        ("", "ds-a", 4, 1, 1),
        ("", "ds-a", 5, 1, 1),
        ("o1", "ds-a", 2, 5, 3),
        ("o2", "ds-b", 2, 7, 2),
    ]


def test_large_revenue_late_times_and_empty_customers(spark):
    lines = [order(quantity=1, unit_price=1e40, customer_id=""), order(unit_price=5.0, customer_id="a"),
             order(order_ts="2025-01-01T00:00:00Z\n", customer_id="b"), order(order_ts="2400-01-01T23:59:59.999999Z", customer_id="b")]
    df = lines_df(spark, lines)
    assert M.curation_metrics(df).first().total_revenue == 1e40
    curated = O.curate(O.parse_order_lines(df), keep=O.LINE_KEYS)
    days = {str(r.order_date) for r in A.revenue_by_day(curated).collect()}
    assert days == {"2025-01-02", "None", "2400-01-01"}
    assert A.approx_distinct_customers(curated).first().approx_customers == 3
