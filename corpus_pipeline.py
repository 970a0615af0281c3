"""Corpus preprocessing pipeline: two quality filters, deduplication and sequence packing.

Each stage takes the Spark session, the previous stage's output and the input table directory.
The filters return rows unchanged, including extra columns. The first stage drops null and empty
texts, the third collapses duplicate rows, and empty input yields empty output at every stage.
"""

from pyspark.sql import DataFrame, SparkSession

from vacantia.llm import jaccard_join, quality_classifier, quality_rules
from vacantia.llm.partenum import PartEnum
from vacantia.llm.queries import pack_documents, read
from vacantia.sources.scratch import stage


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by the quality rules, using thresholds tuned on the labelled data."""
    return quality_rules.filter_by_rules(docs, read(spark, sf_dir, "labels"))


def apply_quality_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep documents classified as high quality, or all of them if there are no positive labels."""
    return quality_classifier.filter_by_quality(
        docs, read(spark, sf_dir, "labels").filter("quality = 1")
    )


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (Jaccard >= 0.8 on five-word shingles)."""
    return jaccard_join.drop_near_duplicates(docs, PartEnum(width=5, percent=80))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk to a position in a training sequence."""
    return pack_documents(docs)


STAGES = [
    ("quality_rules", apply_quality_rules),
    ("quality_classifier", apply_quality_classifier),
    ("near_duplicates", drop_near_duplicates),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materialising each result as Parquet on shared storage."""
    docs = read(spark, sf_dir, "documents")
    for _, transform in STAGES:
        docs = stage(transform(spark, docs, sf_dir))
    return docs
