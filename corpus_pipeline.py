"""From raw documents to packed training sequences.

Documents that fail the quality rules go, one of each class of near copies
stays, passages that an earlier document holds are cut, sources are repeated to
their target weights, and the rest is packed into sequences of 1024 tokens.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from footfold.llm.mixing import balance_sources
from footfold.llm.near_copies import keep_one_of_each
from footfold.llm.packing import pack_corpus
from footfold.llm.passages import cut_passages
from footfold.llm.quality import keep_good
from footfold.plans.storage import write_partitioned
from footfold.sources.tables import read_table

STAGES = [
    ("quality rules", keep_good),
    ("near copies", keep_one_of_each),
    ("repeated passages", cut_passages),
    ("source weights", balance_sources),
    ("packing", pack_corpus),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each one's result is written and read again."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = write_partitioned(spark, stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
