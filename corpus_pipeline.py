"""The corpus pipeline: from raw documents to packed training sequences.

Each stage takes the session, the documents that the stage before kept, and the
folder of the corpus tables. What a stage returns is written as Parquet and
read again for the next one, so a lost executor repeats no earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillbook.llm.lines import without_seen_lines
from tillbook.llm.nearcopies import one_of_each_class
from tillbook.llm.packing import packed_pieces
from tillbook.llm.quality import keep_good_documents
from tillbook.llm.secrets import mask_secrets
from tillbook.llm.shared import corpus_table, stored

STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", without_seen_lines),
    ("near-duplicates", one_of_each_class),
    ("secrets", mask_secrets),
    ("packing", packed_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table of a folder and return the packed pieces."""
    docs = corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
