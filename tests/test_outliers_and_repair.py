"""Outlying orders and the choice of outputs to repair, on small inputs made up for the tests."""

import json
import os
import statistics
from pathlib import Path

from ledgerline.operators.analytics import outlier_orders
from ledgerline.operators.orders import curate, parse_order_lines
from ledgerline.plans import orders
from ledgerline.plans.repair import damaged_outputs, repair_outputs


def test_outliers_lie_beyond_the_exact_median(spark):
    prices = {"lamp": [1.0, 2.0, 2.01, 100.25, 100.26, -100.26, 0.0], "desk": [-5.0, 0.0], "Lamp": [3.0, 151.0], None: [9999.0], "pen": [0.01, 0.5, 0.51]}
    rows = [
        ("d", "f", 10 * i + j, json.dumps({"order_id": "o", "customer_id": "c", "product": product, "quantity": 1, "unit_price": price}))
        for i, (product, listed) in enumerate(prices.items()) for j, price in enumerate(listed)
    ]
    lines = spark.createDataFrame(rows, "dataset_id string, file_path string, line_no long, line string")
    # The median of lamp is 2.01, and 50 times that is 100.5; of pen 0.5.
    assert {(r.product, r.gross_revenue) for r in outlier_orders(lines, 49).collect()} == {("lamp", 100.25), ("lamp", 100.26), ("lamp", -100.26)}
    assert outlier_orders(lines, 50).count() == 0
    exact = spark.createDataFrame([("d", "f", n, json.dumps({"customer_id": "c", "product": "p", "quantity": 1, "unit_price": p})) for n, p in enumerate([0.1, 0.1, 0.1, 0.7, 0.71])], lines.schema)
    assert [r.gross_revenue for r in outlier_orders(exact, 7).collect()] == [0.71]


def test_outliers_of_stored_orders(spark, sf):
    rows = curate(parse_order_lines(spark.read.parquet(f"{sf}/order_lines.parquet")), keep=("file_path", "line_no")).collect()
    by_product = {}
    for r in rows:
        if r.product is not None and (r.gross_revenue or 0) > 0:
            by_product.setdefault(r.product, []).append(r.gross_revenue)
    typical = {product: statistics.median(values) for product, values in by_product.items()}
    expected = {(r.file_path, r.line_no): typical[r.product] for r in rows if r.gross_revenue is not None and r.product in typical and abs(r.gross_revenue) > 50 * typical[r.product]}
    assert {(r.file_path, r.line_no): r.typical_revenue for r in orders.outlier_orders(spark, sf).collect()} == expected and expected


def test_only_damaged_outputs_are_curated_again(spark, scratch):
    names = ("missing", "no_parts", "unreadable", "no_metrics", "mismatch", "sound", "no_raw")
    datasets = spark.createDataFrame(
        [(n, f"{scratch}/raw/{n}", f"{scratch}/out/{n}", f"{scratch}/metrics/{n}.json", n not in ("missing", "no_raw")) for n in names],
        "dataset_id string, input_path string, output_path string, metrics_path string, output_exists boolean",
    )
    status = spark.createDataFrame([(n, {"missing": "missing", "no_raw": "missing", "no_parts": "no_parts"}.get(n, "ready")) for n in names], "dataset_id string, state string")
    rows = [("no_parts", 0, None, None), ("unreadable", 1, 5, False), ("no_metrics", 0, None, None), ("mismatch", 0, 5, False), ("sound", 0, 5, True)]
    reconciliation = spark.createDataFrame(rows, "dataset_id string, unreadable_parts long, stored_curated_rows long, matches boolean")
    for name in names[:-1]:
        os.makedirs(f"{scratch}/raw/{name}")
        os.makedirs(f"{scratch}/out/{name}")
        Path(scratch, "raw", name, "a.json").write_text('{"customer_id": "c", "quantity": 2, "unit_price": 3.5}\n')
        Path(scratch, "out", name, "kept").write_text("earlier")
    report = repair_outputs(spark, datasets, damaged_outputs(datasets, status, reconciliation), f"{scratch}/events").collect()
    assert {r.dataset_id: (r.reason, r.state, r.curated_rows, r.total_revenue) for r in report} == {
        "no_raw": ("missing", "FAIL", None, None), **{n: (n, "COMPLETE", 1, 7.0) for n in names[:5]},
    }
    assert {n for n in names if os.path.exists(f"{scratch}/out/{n}/kept")} == {"sound"}
    assert not os.path.exists(f"{scratch}/metrics/sound.json") and os.path.exists(f"{scratch}/metrics/mismatch.json")
