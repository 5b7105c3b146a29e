"""Helpers shared by the corpus operators: reading tables, cutting lineage, white space."""

from __future__ import annotations

import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillbook.session import checkpoint_root

#: The six characters that separate words and are stripped from lines.
WHITE = " \t\n\x0b\f\r"
#: One or more of them, as a regular expression of the JVM.
WHITE_RUN = r"[\x20\x09-\x0D]+"


def corpus_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


_WRITTEN: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once below the shared checkpoint folder and read it back.

    Later steps start from the files, so a lost executor repeats only its own
    tasks and no step runs twice because two others use it.
    """
    path = f"{checkpoint_root(df.sparkSession)}/{label}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    back = df.sparkSession.read.schema(df.schema).parquet(path)
    _WRITTEN[back] = path
    return back


def discard(df: DataFrame) -> None:
    """Delete the files of a DataFrame that ``stored`` returned, once nothing reads it any more."""
    path = df.sparkSession._jvm.org.apache.hadoop.fs.Path(_WRITTEN.pop(df))
    path.getFileSystem(df.sparkSession._jsc.hadoopConfiguration()).delete(path, True)


def whole_rows(docs: DataFrame, **own: Column) -> DataFrame:
    """``docs`` as one struct column ``row`` beside the columns an operator works on,
    so that no column of the caller's can clash with them. ``select('row.*')`` undoes it."""
    return docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("row"),
                       *[column.alias(name) for name, column in own.items()])
