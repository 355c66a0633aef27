"""Prepares a text corpus for training: from raw documents to token files.

Each stage works on all documents that the one before has kept, written as
Parquet in between.

1. toxicity: documents that score as toxic go.
2. near_duplicates: one document of each group of near-duplicates stays.
3. decontamination: documents that hold benchmark passages go.
4. mixture: documents are repeated or left out until sources reach their target
   weights, and put in training order.
5. token_files: the texts are encoded in that order; the result has a row for
   each document in the files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from footfall.llm import decontaminate, mixture, near_duplicates, token_files, toxicity
from footfall.llm.tables import BENCHMARK, DOCUMENTS, LABELS, read_table, stored, written_order


def reject_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return toxicity.drop_toxic(docs, read_table(spark, sf_dir, LABELS))


def keep_one_copy(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return near_duplicates.keep_one_of_each(docs)


def reject_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return decontaminate.drop_contaminated(docs, read_table(spark, sf_dir, BENCHMARK))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return mixture.mix(docs)


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return token_files.write_and_digest(docs, order=written_order())


STAGES = [
    ("toxicity", reject_toxic),
    ("near_duplicates", keep_one_copy),
    ("decontamination", reject_contaminated),
    ("mixture", mix_sources),
    ("token_files", write_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``."""
    docs = read_table(spark, sf_dir, DOCUMENTS)
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline_{name}")
    return STAGES[-1][1](spark, docs, sf_dir)
