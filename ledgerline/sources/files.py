"""Raw JSON Lines order files in, curated Parquet and metrics documents out."""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from itertools import groupby
from operator import itemgetter
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.operators.orders import RAW_FIELD_NAMES, decode_lines
from ledgerline.schemas import LINEAGE_EVENT_SCHEMA, METRICS_SCHEMA, RAW_ORDER_SCHEMA


@contextmanager
def few_listing_tasks(spark: SparkSession) -> Iterator[None]:
    """Has Spark list many folders in a few tasks for each core; by default every folder is a task of its own."""
    setting = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(min(int(before), 4 * spark.sparkContext.defaultParallelism)))
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def read_order_files(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the JSON Lines files directly in `path` (a folder, or several), with the file each came from.

    Lines are kept as text; the declared raw schema is applied by the strict
    decoder in `operators.orders`, which also tells malformed lines from blank ones.
    """
    with few_listing_tasks(spark):
        lines = spark.read.format("text").option("lineSep", "\n").load(path)
    return lines.select(F.col("_metadata.file_path").alias("file_path"), F.col("value").alias("line"))


def existing_paths(spark: SparkSession, paths: list[str]) -> list[str]:
    """The paths that exist, checked with the cluster file system client (metadata only)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    hadoop_path = jvm.org.apache.hadoop.fs.Path
    return [p for p in paths if hadoop_path(p).getFileSystem(conf).exists(hadoop_path(p))]


def read_orders_json(spark: SparkSession, path: str, schema: T.StructType | None = RAW_ORDER_SCHEMA) -> DataFrame:
    """Raw orders from JSON Lines files: one row per non-blank line.

    With the declared raw schema (the default) lines are decoded strictly: a
    line that is not one JSON object gives NULL fields, and a value of the wrong
    JSON type nulls only its field. `schema=None` infers types from the data
    with Spark's JSON reader; any other schema is applied by that reader.
    """
    if schema is None:
        return spark.read.option("recursiveFileLookup", "true").json(path)
    if schema != RAW_ORDER_SCHEMA:
        return spark.read.schema(schema).option("recursiveFileLookup", "true").json(path)
    decoded = decode_lines(read_order_files(spark, path), keep=("file_path",))
    return decoded.where(~F.col("blank")).select("file_path", *RAW_FIELD_NAMES)


def write_team_queues(queue: DataFrame, path: str) -> None:
    """Replaces the queue table, one folder per route, so each handler reads only its own tickets."""
    queue.write.mode("overwrite").partitionBy("route").parquet(path)


def parent_folder(file_path):
    """Folder of a file's URI as plain text, without a `file:` scheme prefix."""
    decoded = F.url_decode(F.replace(F.regexp_replace(file_path, "/[^/]*$", ""), F.lit("+"), F.lit("%2B")))
    return F.regexp_replace(decoded, "^file:(//)?", "")


def qualified_folders(spark: SparkSession, paths: list[str]) -> DataFrame:
    """(path, folder): each path beside the form in which `parent_folder` gives it, with the default file system's name."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    hadoop_path = jvm.org.apache.hadoop.fs.Path
    found = [hadoop_path(p) for p in paths]
    folders = [re.sub("^file:(//)?", "", p.getFileSystem(conf).makeQualified(p).toString()) for p in found]
    return spark.createDataFrame(list(zip(paths, folders)), "path string, folder string")


def folders_of(lines: DataFrame) -> set[str]:
    """The folders, named as by `parent_folder`, of all files that `lines` reads, empty ones included; no file is read."""
    return {re.sub("^file:(//)?", "", unquote(name.rsplit("/", 1)[0])) for name in lines.inputFiles()}


def write_curated_parquet(curated: DataFrame, path: str) -> None:
    """Replaces the whole output folder with the curated rows."""
    curated.write.mode("overwrite").parquet(path)


def write_curated_folders(curated: DataFrame, folders: list[str], threads: int = 8) -> None:
    """Replaces many output folders in one write; the last column, `folder`, is the place of a row's folder in `folders`.

    The folders are the partitions of a table that is dropped afterwards, each at a location of its own. Those without rows end
    up empty, and none gets a success marker. All must be in the checkpoint folder's file system.
    """
    spark = curated.sparkSession
    hadoop_path, conf = spark.sparkContext._jvm.org.apache.hadoop.fs.Path, spark.sparkContext._jsc.hadoopConfiguration()

    def make(path: str) -> None:
        folder = hadoop_path(path)
        folder.getFileSystem(conf).mkdirs(folder)

    with ThreadPoolExecutor(threads) as pool:
        list(pool.map(make, folders))
    table = f"ledgerline_{uuid.uuid4().hex}"
    curated.limit(0).write.partitionBy("folder").option("path", scratch_folder(spark, "curated-folders")).saveAsTable(table)
    try:
        places = [path.replace("\\", "\\\\").replace("'", "\\'") for path in folders]
        for start in range(0, len(places), 1000):
            added = (f"PARTITION (folder = {start + i}) LOCATION '{path}'" for i, path in enumerate(places[start : start + 1000]))
            spark.sql(f"ALTER TABLE {table} ADD {' '.join(added)}")
        curated.write.option("partitionOverwriteMode", "static").mode("overwrite").insertInto(table)
    finally:
        spark.sql(f"DROP TABLE {table}")


def metrics_document(record: dict) -> str:
    """One indented JSON object with the five metrics keys; NULL revenue is written as null."""
    return json.dumps({k: record.get(k) for k in METRICS_SCHEMA.fieldNames()}, indent=2)


def write_metrics_document(spark: SparkSession, record: dict, path: str) -> None:
    """Stores one run's metrics as a JSON document at `path`, replacing an earlier one.

    The record is a single aggregate row, so it is written from the driver.
    """
    write_document(spark, metrics_document(record), path)


def write_document(spark: SparkSession, text: str, path: str) -> None:
    """Stores a small text at `path` with the cluster's file system client, which creates parent folders as needed."""
    jvm = spark.sparkContext._jvm
    target = jvm.org.apache.hadoop.fs.Path(path)
    fs = target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    out = fs.create(target, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()


def write_documents(documents: DataFrame) -> None:
    """Stores each small text of `documents` (path, body) in a file of its own; the executors write them side by side."""

    def write(rows) -> None:
        for row in rows:
            fs, local = _file_system(row.path)
            fs.create_dir(local.rsplit("/", 1)[0])
            with fs.open_output_stream(local, compression=None) as out:
                out.write(row.body.encode())

    documents.select("path", "body").repartition(documents.sparkSession.sparkContext.defaultParallelism).foreachPartition(write)


def write_new_documents(spark: SparkSession, documents: dict[str, str]) -> set[str]:
    """Stores small texts by path from the executors, and returns the paths stored.

    Left out are documents that the executors can't write, and those with a checksum file of an earlier
    version, which only the cluster's file system client keeps true: `write_document` is for them.
    """
    import pyarrow as pa

    if not documents:
        return set()

    def write(batches):
        for batch in batches:
            stored = []
            for path, body in zip(batch["path"].to_pylist(), batch["body"].to_pylist()):
                try:
                    fs, local = _file_system(path)
                    folder, name = local.rsplit("/", 1)
                    if fs.get_file_info(f"{folder}/.{name}.crc").type.name != "NotFound":
                        continue
                    fs.create_dir(folder)
                    with fs.open_output_stream(local, compression=None) as out:
                        out.write(body.encode())
                    stored.append(path)
                except (OSError, ValueError):
                    continue
            yield pa.RecordBatch.from_pydict({"path": pa.array(stored, pa.string())})

    rows = spark.createDataFrame(list(documents.items()), "path string, body string")
    return {row.path for row in rows.repartition(spark.sparkContext.defaultParallelism).mapInArrow(write, "path string").collect()}


def write_line_files(lines: DataFrame) -> None:
    """Stores `lines` (path, position, line) as one text file for each path, its lines by position; the executors write them side by side."""

    def write(batches):
        current, out = None, None
        for batch in batches:
            for path, rows in groupby(zip(batch["path"].to_pylist(), batch["line"].to_pylist()), itemgetter(0)):
                if path != current:
                    if out:
                        out.close()
                    fs, local = _file_system(path)
                    fs.create_dir(local.rsplit("/", 1)[0])
                    current, out = path, fs.open_output_stream(local, compression=None)
                out.write("".join(f"{line or ''}\n" for _, line in rows).encode())
        if out:
            out.close()
        yield from ()

    ordered = lines.select("path", "position", "line").repartition("path").sortWithinPartitions("path", "position")
    ordered.mapInArrow(write, "path string").write.format("noop").mode("overwrite").save()


def read_metrics_json(spark: SparkSession, path: str) -> DataFrame:
    """Stored metrics documents (indented or single-line JSON objects) anywhere under `path`, one row each.

    dataset_id is the name of the folder that holds the document, as exact text.
    """
    reader = spark.read.schema(METRICS_SCHEMA).option("multiLine", "true").option("recursiveFileLookup", "true")
    folder = F.regexp_extract(parent_folder(F.col("_metadata.file_path")), "([^/]+)$", 1)
    return reader.json(path).select(folder.alias("dataset_id"), *METRICS_SCHEMA.fieldNames())


def write_lineage_events(spark: SparkSession, events: list[dict], path: str) -> None:
    """Adds lineage events below `path`, one JSON object a line."""
    lines = spark.createDataFrame([(json.dumps(event),) for event in events], "value string")
    lines.write.mode("append").text(path)


def read_lineage_events(spark: SparkSession, path: str) -> DataFrame:
    """The lineage events that curation runs have stored below `path`, in the lineage event table's shape."""
    return spark.read.schema(LINEAGE_EVENT_SCHEMA).json(path)


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder, taken from `spark.checkpoint.dir` when the context has none yet."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def checkpointed(df: DataFrame) -> DataFrame:
    """Materializes `df` with a reliable checkpoint, which survives lost executors and cuts the plan."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def scratch_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder under the session's checkpoint directory, for tables a job writes and reads back."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder every executor can reach")
    return f"{root.rstrip('/')}/ledgerline-{purpose}-{uuid.uuid4().hex}"


def delete_own_folder(spark: SparkSession, path: str) -> None:
    """Removes a scratch folder this run created with `scratch_folder`."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)


def scan_output_folders(spark: SparkSession, datasets: DataFrame) -> DataFrame:
    """Rows shaped like the output file listing, read from the datasets' curated folders.

    Uses the `binaryFile` source with only path, length and modification time
    selected, so file contents are never read; listing runs on the cluster when
    there are many folders. Missing folders are skipped. Spark's file sources
    leave out hidden names (starting with `_` or `.`, such as `_SUCCESS` and
    checksums) and zero-length files, so this listing suits the output state
    of a folder, not an audit of its leftovers.
    """
    folders = datasets.where(F.col("output_exists")).select("dataset_id", "output_path")
    paths = [r.output_path for r in folders.select("output_path").distinct().collect()]
    present = existing_paths(spark, paths)
    schema = "path string, dataset_id string, file_name string, size_bytes long, modified_at timestamp"
    if not present:
        return spark.createDataFrame([], schema)
    with few_listing_tasks(spark):
        listing = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(present)
    found = listing.select(
        F.regexp_replace(F.col("path"), "^file:(//)?", "").alias("path"),
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").alias("modified_at"),
    )
    roots = folders.select("dataset_id", F.regexp_replace("output_path", "/+$", "").alias("_root"))
    # Each file meets its dataset by the name of one of the folders above it.
    names = F.split("path", "/")
    above = F.transform(F.sequence(F.lit(1), F.size(names) - 1), lambda depth: F.array_join(F.slice(names, 1, depth), "/"))
    j = found.withColumn("_root", F.explode(above)).join(roots, "_root")
    return j.select(
        "path",
        "dataset_id",
        F.expr("substring(path, length(_root) + 2)").alias("file_name"),
        "size_bytes",
        "modified_at",
    )


def list_files(spark: SparkSession, pattern: str) -> DataFrame:
    """(path) of the files that match a pattern, empty ones included; only names are read.

    Paths have the form in which `parent_folder` gives folders.
    """
    jvm = spark.sparkContext._jvm
    glob = jvm.org.apache.hadoop.fs.Path(pattern)
    found = glob.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(glob)
    return spark.createDataFrame([(re.sub("^file:(//)?", "", x.getPath().toString()),) for x in found or ()], "path string")


def _file_system(path: str):
    """An executor's client for a file, and the file's name there."""
    import pyarrow.fs as pafs

    if path.startswith(("file:", "/")):
        return pafs.LocalFileSystem(), re.sub("^(file:)?/*", "/", path)
    return pafs.FileSystem.from_uri(path)


def part_footers(spark: SparkSession, files: DataFrame) -> DataFrame:
    """(path, row_count) of each Parquet file in `files` (path), from its footer alone; files without a readable one are left out."""
    import pandas as pd
    import pyarrow as pa
    import pyarrow.parquet as pq

    def rows(path: str) -> int | None:
        fs, local = _file_system(path)
        try:
            with fs.open_input_file(local) as file:
                return pq.read_metadata(file).num_rows
        except (pa.ArrowException, OSError):
            return None

    def read(batches):
        for pdf in batches:
            found = pd.DataFrame({"path": pdf["path"], "row_count": pd.array([rows(p) for p in pdf["path"]], "Int64")})
            yield found[found["row_count"].notna()]

    return files.select("path").repartition(spark.sparkContext.defaultParallelism).mapInPandas(read, "path string, row_count long")


def _read_head(path: str, n_chars: int) -> str:
    """The first `n_chars` code points of a UTF-8 file, reading at most 4 bytes per character."""
    fs, local = _file_system(path)
    with fs.open_input_stream(local) as fh:
        data = fh.read(4 * n_chars)
    return data.decode("utf-8", errors="ignore")[:n_chars]


def raw_file_previews(spark: SparkSession, datasets: DataFrame, n_chars: int) -> DataFrame:
    """First `n_chars` characters of each dataset's first raw file (least path), read from the files.

    Files are listed without reading them; each chosen file is then read on an
    executor only as far as the preview needs, so a large file costs a few
    kilobytes. Datasets whose folder is missing or empty give no row.
    """
    import pandas as pd

    folders = datasets.select("dataset_id", F.regexp_replace("input_path", "/+$", "").alias("folder"))
    present = existing_paths(spark, [r.folder for r in folders.select("folder").distinct().collect()])
    schema = "dataset_id string, path string, preview string"
    if not present:
        return spark.createDataFrame([], schema)
    with few_listing_tasks(spark):
        files = spark.read.format("binaryFile").load(present)
    listing = files.select(F.col("path").alias("uri"), parent_folder(F.col("path")).alias("folder"))
    first = listing.join(folders, "folder").groupBy("dataset_id").agg(F.min("uri").alias("uri"))

    def read(batches):
        for pdf in batches:
            yield pd.DataFrame({
                "dataset_id": pdf["dataset_id"],
                "path": [u[len("file:"):] if u.startswith("file:") else u for u in pdf["uri"]],
                "preview": [_read_head(u, n_chars) for u in pdf["uri"]],
            })

    return first.mapInPandas(read, schema)
