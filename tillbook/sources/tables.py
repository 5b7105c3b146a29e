"""Reading and writing tables as Parquet directories.

Tables are addressed as ``<base>/<name>.parquet``. A stored table is a folder of
data directories and a list of its versions: each version names the directories
that hold its rows. A new version is listed only when its rows are completely
written, so a failed or interrupted run leaves the previous one readable, and
readers never see a half-written table. Rows can be appended without touching
those already stored. A version may carry a small ``state``, such as the cursor up
to which a source has been read: rows and cursor are then stored in one step.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

VERSIONS = "_versions"

#: Data directories written since this process started. Only these are ever deleted.
_WRITTEN: set[str] = set()


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read a landed table by name (a Parquet file or directory)."""
    return spark.read.parquet(table_path(base, name))


def input_files(spark: SparkSession, path: str) -> DataFrame:
    """(path, length, modificationTime) of every file below ``path``; no content is read."""
    return (spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(path)
            .select("path", "length", "modificationTime"))


def input_signature(spark: SparkSession, path: str) -> tuple:
    """A few numbers that change when any file below ``path`` is added, removed or rewritten."""
    return tuple(input_files(spark, path).agg(
        F.count("*"), F.sum("length"), F.max("modificationTime").cast("long"),
        F.bit_xor(F.xxhash64("path", "length", "modificationTime"))).first())


def _fs(spark: SparkSession, path: str):
    jvm = spark._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark._jsc.hadoopConfiguration()), jpath


def _read_text(spark: SparkSession, path: str) -> str | None:
    fs, jpath = _fs(spark, path)
    if not fs.exists(jpath):
        return None
    stream = fs.open(jpath)
    try:
        return spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
    finally:
        stream.close()


def _write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small file that appears under its name only when it is complete."""
    fs, jpath = _fs(spark, path)
    _, part = _fs(spark, f"{path}-{uuid.uuid4().hex}.part")
    out = fs.create(part, True)
    try:
        out.write(bytearray(text.encode("utf-8")))
    finally:
        out.close()
    if not fs.rename(part, jpath):
        raise OSError(f"cannot write {path}")


def _names(spark: SparkSession, folder: str) -> list[str]:
    fs, jpath = _fs(spark, folder)
    if not fs.exists(jpath):
        return []
    return sorted(n for n in (s.getPath().getName() for s in fs.listStatus(jpath)) if n.isdigit())


def _write_rows(df: DataFrame, root: str) -> str:
    path = f"{root.rstrip('/')}/v-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    _WRITTEN.add(path)
    return path


def _list_version(spark: SparkSession, root: str, directories: list[str], state: dict | None) -> None:
    log = f"{root.rstrip('/')}/{VERSIONS}"
    last = max(map(int, _names(spark, log)), default=0)
    _write_text(spark, f"{log}/{last + 1:020d}", json.dumps({"directories": directories, "state": state or {}}))


def _version(spark: SparkSession, root: str, name: str | None = None) -> dict:
    log = f"{root.rstrip('/')}/{VERSIONS}"
    name = name or (_names(spark, log) or [None])[-1]
    return json.loads(_read_text(spark, f"{log}/{name}")) if name else {"directories": [], "state": {}}


def directories(spark: SparkSession, root: str) -> list[str]:
    """The data directories of the current version of a stored table; none if there is no version."""
    return _version(spark, root)["directories"]


def stored_state(spark: SparkSession, root: str) -> dict:
    """What the current version of a stored table was given as its ``state``."""
    return _version(spark, root)["state"]


def publish(df: DataFrame, root: str, state: dict | None = None) -> str:
    """Write ``df`` as a new version of the table at ``root`` and make it current.

    Returns the data directory. Earlier versions stay on disk until
    ``delete_superseded`` is called.
    """
    path = _write_rows(df, root)
    _list_version(df.sparkSession, root, [path], state)
    return path


def append(df: DataFrame, root: str, state: dict | None = None) -> str:
    """Add rows to the table at ``root``; columns that are new to it read NULL on earlier rows."""
    before = directories(df.sparkSession, root)
    path = _write_rows(df, root)
    _list_version(df.sparkSession, root, [*before, path], state)
    return path


def read_published(spark: SparkSession, root: str) -> DataFrame:
    """The current version of a stored table."""
    parts = directories(spark, root)
    if not parts:
        raise FileNotFoundError(f"no published version under {root}")
    # Only appended rows can bring columns that others lack.
    return spark.read.option("mergeSchema", str(len(parts) > 1).lower()).parquet(*parts)


def is_published(spark: SparkSession, root: str) -> bool:
    return bool(directories(spark, root))


def delete_superseded(spark: SparkSession, root: str) -> list[str]:
    """Delete the data directories that only earlier versions of a table name.

    Only directories that this process wrote are deleted. Those of earlier runs
    are returned, for whoever looks after the storage. DataFrames that still
    read an earlier version fail afterwards.
    """
    log = f"{root.rstrip('/')}/{VERSIONS}"
    named = {d for name in _names(spark, log) for d in _version(spark, root, name)["directories"]}
    old = sorted(named - set(directories(spark, root)))
    for path in old:
        if path in _WRITTEN:
            fs, jpath = _fs(spark, path)
            fs.delete(jpath, True)
    return [path for path in old if path not in _WRITTEN and _fs(spark, path)[0].exists(_fs(spark, path)[1])]


BATCH_MARKERS = "_batches"
EMPTY_BATCH = "-"
#: Batch directories are partitions by this name, so that their rows can be partitioned further.
BATCH_PARTITION = "_written_in"


def commit_batch(df: DataFrame, root: str, batch_id: int, partition_by: Sequence[str] = ()) -> bool:
    """Append one micro-batch's rows to the table at ``root`` exactly once.

    The rows go to a fresh directory and a marker naming it is written last. A
    batch whose marker already exists (a retry after a failure past the commit)
    is skipped, and a retry of an uncommitted batch writes a new directory, so
    half-written output is never read. Returns False when the batch was skipped.
    """
    spark = df.sparkSession
    marker = f"{root.rstrip('/')}/{BATCH_MARKERS}/{batch_id:020d}"
    if _read_text(spark, marker) is not None:
        return False
    if df.isEmpty():
        _write_text(spark, marker, EMPTY_BATCH)
        return True
    target = f"{root.rstrip('/')}/{BATCH_PARTITION}={batch_id:020d}-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").partitionBy(*partition_by).parquet(target)
    _write_text(spark, marker, target)
    return True


def committed_batches(spark: SparkSession, root: str) -> list[str]:
    """Directories of the committed batches of a table, in batch order."""
    log = f"{root.rstrip('/')}/{BATCH_MARKERS}"
    paths = [_read_text(spark, f"{log}/{name}") for name in _names(spark, log)]
    return [p for p in paths if p != EMPTY_BATCH]


def read_batches(spark: SparkSession, root: str, schema=None) -> DataFrame:
    """All committed batches of a table as one DataFrame. With ``schema``, no file is
    opened before its rows are read; otherwise the schemas are merged by name."""
    paths = committed_batches(spark, root)
    if not paths:
        if schema is None:
            raise FileNotFoundError(f"no committed batch under {root}")
        return spark.createDataFrame([], schema)
    reader = spark.read.schema(schema) if schema else spark.read.option("mergeSchema", "true")
    return reader.option("basePath", root).parquet(*paths).drop(BATCH_PARTITION)
