"""Turn raw documents into a training set: clean, deduplicate, decontaminate, mix.

``run(spark, folder)`` reads ``documents`` and ``benchmark`` below ``folder``.
Each stage's result is written to the shared work folder and read again by the
next, so a lost executor costs a part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cropwater.llm.decontaminate import drop_contaminated
from cropwater.llm.line_dedup import drop_duplicate_lines
from cropwater.llm.mixing import mix
from cropwater.llm.quality import clean
from cropwater.llm.simhash import drop_near_duplicates
from cropwater.llm.tables import read_table, stored


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop failing lines and documents."""
    return clean(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one of all near-duplicate lines."""
    return drop_duplicate_lines(docs)


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def drop_benchmark_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark passage."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat and order documents by the sources' target weights; ``block`` and ``place`` give the order."""
    return mix(docs).select("doc.*", "epoch", "block", "place")


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_documents),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
