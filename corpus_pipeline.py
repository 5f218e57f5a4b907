"""From raw documents to training tokens, in five stages.

Each stage takes the documents that the one before it left, decides about all of
them, and hands on those that stay; the last turns them into piece ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vitrina.llm import decontaminate, jaccard, lines, toxicity, unigram
from vitrina.llm.tables import read_table, stored


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a passage that the toxicity model rejects."""
    labels = read_table(spark, sf_dir, "labels").where(~toxicity.held_out())
    return toxicity.drop_toxic(docs, toxicity.fit(docs, labels))


def remove_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep each longer line in the first document that holds it.

    A document of which four fifths stand in earlier ones goes: without those lines
    the next stage could no longer tell that it is a near copy. Null and empty texts stay.
    """
    return lines.drop_repeated_lines(docs, least_left=0.2)


def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group that shares four fifths of its five-word n-grams."""
    groups = jaccard.similar_groups(docs, words=5, percent=80)
    return docs.join(groups.where("component_id <> doc_id").select("doc_id"), "doc_id", "left_anti").select(docs.columns)


def remove_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item, exact or lightly edited."""
    return decontaminate.drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Turn the texts into piece ids, each decoded again as a check."""
    return unigram.encode_checked(docs, unigram.default_codec())


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_repeated_lines),
    ("near_duplicates", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_passages),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the documents in ``sf_dir``, each written before the next one reads it."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), f"pipeline-{name}")
    return STAGES[-1][1](spark, docs, sf_dir)
