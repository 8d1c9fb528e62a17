"""Default settings for the corpus operators, and helpers that fit their models on a folder of tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from zonesift.llm.byte_network import ByteNetwork
from zonesift.llm.mixing import plan_mix
from zonesift.llm.quality_classifier import (
    fit_classifier,
    is_held_out,
    sample_training_data,
)
from zonesift.llm.quality_rules import LikelihoodRatios
from zonesift.operators.joins import broadcast_if_small, skew_join

SHARDS = 16
CONTEXT_TOKENS = 1024
END_ID = 2
MIN_SCORE = 0.5

SOURCE_WEIGHTS = (3, 1, 2)
WORD_BUDGET = 1.5
MAX_COPIES = 2


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the table ``<name>.parquet`` from a folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def fit_likelihood_ratios(
    spark: SparkSession, folder: str, corpus: DataFrame
) -> LikelihoodRatios:
    """Fit likelihood ratios between the documents labeled high quality in the folder and the full corpus."""
    labels = read_table(spark, folder, "labels")
    trusted = broadcast_if_small(
        labels.filter("quality = 1").select("doc_id", "quality").distinct(), labels
    )
    return LikelihoodRatios.fit(
        skew_join(corpus.select("doc_id", "text"), trusted, "doc_id"),
        isnotnull("quality"),
    )


def train_quality_classifier(spark: SparkSession, folder: str) -> ByteNetwork:
    """Train the quality classifier on the folder's labels, excluding the held-out set."""
    labels = read_table(spark, folder, "labels").filter(~is_held_out())
    return fit_classifier(
        sample_training_data(read_table(spark, folder, "documents"), labels)
    )


def build_mix_plan(documents: DataFrame) -> DataFrame:
    """Plan a training mix of 1.5 times the corpus word count, using each document at most twice."""
    return plan_mix(documents, SOURCE_WEIGHTS, WORD_BUDGET, MAX_COPIES)
