"""Cluster similar roles by posting text, without using the agency-assigned categories."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import IDF, Normalizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from vacantia.models.text import POSTING_TEXT_COLUMNS, vectorize_posting
from vacantia.operators.features import prepare_postings
from vacantia.sources.scratch import checkpoint
from vacantia.sources.tables import read_postings, repartition_by_size

# Every task holds the dense centroids, so use fewer dimensions than the classifiers do.
_DIMENSIONS = 2**12

# K-means caches each partition's vectors as one block, roughly the size of the source text.
_TEXT_BYTES_PER_TASK = 2**26


def cluster_roles(
    postings: DataFrame, n_clusters: int = 20, iterations: int = 10, seed: int = 0
) -> DataFrame:
    """Assign each posting a ``cluster_id`` using k-means on L2-normalised TF-IDF vectors."""
    output_cols = ("job_id", "job_category")
    df = repartition_by_size(
        prepare_postings(postings, *output_cols, *POSTING_TEXT_COLUMNS),
        _TEXT_BYTES_PER_TASK,
    )
    counts = checkpoint(
        df.select(*output_cols, vectorize_posting(_DIMENSIONS).alias("features"))
    )
    if counts.isEmpty():
        return counts.select(*output_cols, lit(0).alias("cluster_id"))

    tfidf = IDF(inputCol="features", outputCol="weights").fit(counts).transform(counts)
    vectors = Normalizer(inputCol="weights", outputCol="direction").transform(tfidf)
    k_means = KMeans(
        featuresCol="direction",
        predictionCol="cluster_id",
        k=n_clusters,
        initMode="random",
        solver="row",
        maxIter=iterations,
        seed=seed,
    )
    return k_means.fit(vectors).transform(vectors).select(*output_cols, "cluster_id")


def role_clusters_query(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each posting to one of twenty role clusters."""
    return cluster_roles(read_postings(spark, data_dir))
