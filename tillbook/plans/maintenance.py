"""Keeping stored tables small and quick to read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.plans.refresh import TABLES
from tillbook.sources.tables import (
    delete_superseded, directories, input_files, is_published, publish, read_published, stored_state,
)

#: Files of about this size are written; smaller ones than SMALL are merged.
FILE_BYTES, SMALL = 128 << 20, 32 << 20


def data_files(spark: SparkSession, path: str) -> DataFrame:
    """(path, length) of all files that hold rows of a stored table, of whatever version."""
    return input_files(spark, path).where("path like '%.parquet'").select("path", "length")


def tidy_table(spark: SparkSession, path: str) -> None:
    """Merge the small files of a stored table and delete its superseded versions.

    The merged version becomes current only when it is complete. A table that has at
    most one small file is not written again. Each new file is put together by one task
    from whole pieces of the old ones, without a shuffle.
    """
    sizes = F.count_if(F.col("length") < SMALL), F.coalesce(F.sum("length"), F.lit(0))
    now = [data_files(spark, d).agg(*sizes).first() for d in directories(spark, path)]  # one per append since the last merge
    if sum(small for small, _ in now) > 1:
        files = max(1, sum(size for _, size in now) // FILE_BYTES)
        publish(read_published(spark, path).coalesce(files), path, state=stored_state(spark, path))
    delete_superseded(spark, path)


def tidy_tables(spark: SparkSession, root: str) -> DataFrame:
    """Tidy the daily job's tables below ``root``: rows, and files and bytes before and after, per table."""
    out = []
    for table in TABLES:
        path = f"{root}/{table}"
        if is_published(spark, path):
            total = F.count("*"), F.coalesce(F.sum("length"), F.lit(0))
            before = data_files(spark, path).agg(*total).first()
            tidy_table(spark, path)
            after = data_files(spark, path).agg(*total).first()
            out.append((table, read_published(spark, path).count(), before[0], after[0], before[1], after[1]))
    return spark.createDataFrame(out, "table_name string, row_count bigint, files_before bigint, files_after bigint, "
                                      "bytes_before bigint, bytes_after bigint")
