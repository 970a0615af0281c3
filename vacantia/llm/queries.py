"""Queries that run the corpus operators with production settings on a Parquet table directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    concat,
    crc32,
    length,
    lit,
    size,
    sort_array,
)

from vacantia.llm import (
    html_extraction,
    jaccard_join,
    license_scan,
    packing,
    piece_codec,
    quality_classifier,
    quality_rules,
    toxicity,
)
from vacantia.llm.neighbours import VectorIndex
from vacantia.llm.partenum import PartEnum
from vacantia.llm.piece_table import Vocabulary
from vacantia.llm.token_pieces import tokenize_into_pieces

SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 1


def read(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read ``<data_dir>/<table>.parquet`` without enforcing a schema."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to ``TOKENIZER_DIR``."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise RuntimeError(f"Set TOKENIZER_DIR to the folder that holds {name}.")
    return os.path.join(directory, name)


def _in_fold(fold: int, n_folds: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def _predicted() -> Column:
    return (col("score") >= 0.5).cast("int").alias("predicted")


def _label_list(labels: Column) -> Column:
    return array_join(sort_array(array_distinct(labels)), ",")


def quality_scores_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality. Labels of the ``held_out`` third are not used in training."""
    documents = read(spark, data_dir, "documents")
    held_out = _in_fold(1, 3)
    trusted = read(spark, data_dir, "labels").filter(~held_out & (col("quality") == 1))
    score = quality_classifier.fit(documents, trusted).score("text")
    scored = documents.select(
        "doc_id", held_out.alias("held_out"), score.alias("score")
    )
    return scored.select("*", _predicted())


def main_text_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's main text and its length in code points."""
    texts = html_extraction.extract_main_text(read(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", length("text").cast("long"))


def toxicity_scores_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity. Labels of the ``held_out`` fifth are not used in training."""
    documents = read(spark, data_dir, "documents")
    held_out = _in_fold(0, 5)
    model = toxicity.fit(documents, read(spark, data_dir, "labels").filter(~held_out))
    scored = documents.select("doc_id", model.assess("text").alias("found"))
    return scored.select("doc_id", "found.*").select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        _predicted(),
        size("passages").alias("n_passages"),
    )


def license_scan_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licences, positions of the three base names and highest confidence."""
    documents = read(spark, data_dir, "documents")
    scanned = documents.select(
        "doc_id", license_scan.scan_licenses("text").alias("found")
    )
    base_matches = F.filter("found.matches", lambda match: match.kind == "base")
    return scanned.select(
        "doc_id",
        "found.n_words",
        size(base_matches).cast("long").alias("n_base"),
        array_min(base_matches.start).alias("first_word"),
        array_max(base_matches.start).alias("last_word"),
        _label_list(base_matches.label).alias("base_labels"),
        _label_list(concat(base_matches.label, "found.detections.label")).alias(
            "labels"
        ),
        coalesce(array_max("found.detections.confidence"), lit(0.0)).alias("score"),
    )


def jaccard_components_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at 90% Jaccard similarity over three-word shingles."""
    documents = read(spark, data_dir, "documents")
    return jaccard_join.find_components(documents, PartEnum(width=3, percent=90))


def pack_documents(documents: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Return a sequence packing manifest: each piece's position, with a checksum instead of ids."""
    tokenizer = tokenizer_file("word_bpe_49k.json", tokenizer_dir)
    pieces = tokenize_into_pieces(
        documents, tokenizer, SEQUENCE_TOKENS, END_OF_DOCUMENT
    )
    return packing.pack(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def packed_pieces_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each document piece after packing into 4,096-token sequences."""
    return pack_documents(read(spark, data_dir, "documents"))


def quality_rules_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's counts and rule results, with cutoffs calibrated per language."""
    documents, labels = (
        read(spark, data_dir, table) for table in ("documents", "labels")
    )
    return quality_rules.evaluate_rules(documents, labels).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        _label_list(col("failed_rules")).alias("failed_rules"),
    )


def nearest_neighbours_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Search all vectors for the 20 nearest neighbours of each one whose id is divisible by 20."""
    embeddings = read(spark, data_dir, "embeddings")
    return VectorIndex.build(embeddings).search(
        embeddings.filter("vec_id % 20 = 0"), k=20
    )


def piece_round_trip_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they decode to the original text."""
    vocabulary = Vocabulary.load(tokenizer_file("piece_bpe_32k.model"))
    encoded = piece_codec.encode(read(spark, data_dir, "documents"), vocabulary)
    n_tokens = size("ids").cast("long").alias("n_tokens")
    return encoded.select("doc_id", n_tokens, "ids", "round_trip")
