"""Many datasets are curated together: the number of writes doesn't grow with them, and one at fault doesn't stop the others."""

import os

import pytest
from ledgerline.plans.repair import repair_outputs
from ledgerline.sources import files


@pytest.fixture()
def single_writes(monkeypatch):
    """The output folders that were written one by one."""
    written, write = [], files.write_curated_parquet
    monkeypatch.setattr(files, "write_curated_parquet", lambda curated, path: (written.append(path), write(curated, path)))
    return written


def made_up_datasets(spark, scratch, names):
    """Datasets made up for the test, with one more order each, and an earlier output."""
    for n, name in enumerate(names, 1):
        for folder in ("raw", "out"):
            os.makedirs(f"{scratch}/{folder}/{name}")
        with open(f"{scratch}/raw/{name}/a.json", "w") as raw:
            raw.write('{"customer_id": "c", "quantity": 2, "unit_price": 3.5}\n' * n)
        with open(f"{scratch}/out/{name}/part-earlier.parquet", "w") as earlier:
            earlier.write("not Parquet")
    return spark.createDataFrame(
        [(n, f"{scratch}/raw/{n}", f"{scratch}/out/{n}", f"{scratch}/metrics/{n}.json", True) for n in names],
        "dataset_id string, input_path string, output_path string, metrics_path string, output_exists boolean",
    )


def stored(spark, scratch, names):
    assert all(os.path.exists(f"{scratch}/out/{n}/_SUCCESS") and os.path.exists(f"{scratch}/metrics/{n}.json") for n in names)
    return [spark.read.parquet(f"{scratch}/out/{n}").count() for n in names]


def test_damaged_outputs_are_repaired_in_one_write(spark, scratch, single_writes):
    datasets = made_up_datasets(spark, scratch, ["a", "b", "c"])
    damaged = spark.createDataFrame([("a", "mismatch"), ("c", "unreadable")], "dataset_id string, reason string")
    report = repair_outputs(spark, datasets, damaged, f"{scratch}/events").collect()
    assert {r.dataset_id: (r.state, r.curated_rows) for r in report} == {"a": ("COMPLETE", 1), "c": ("COMPLETE", 3)}
    assert stored(spark, scratch, ["a", "c"]) == [1, 3] and single_writes == []
    assert os.listdir(f"{scratch}/out/b") == ["part-earlier.parquet"]


def test_many_folders_are_listed_in_few_tasks(spark, scratch):
    few = 4 * spark.sparkContext.defaultParallelism
    datasets = made_up_datasets(spark, scratch, [f"d{i}" for i in range(few + 10)])
    spark.sparkContext.setJobGroup("listing", "reads of many folders")
    files.read_order_files(spark, [r.input_path for r in datasets.collect()])
    tracker = spark.sparkContext.statusTracker()
    stages = [tracker.getStageInfo(s) for job in tracker.getJobIdsForGroup("listing") for s in tracker.getJobInfo(job).stageIds]
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert max(stage.numTasks for stage in stages) <= few
