"""Convert raw documents to training tokens: rule filtering, classifier filtering, deduplication, mixing and encoding.

Each stage takes the Spark session, the previous stage's output, and the input table directory, which provides the
labelled training data for the two filters. Every stage returns empty output for empty input and passes extra columns
through unchanged, even if their names conflict with columns that its operator uses internally.

Run it as ``spark-submit corpus_pipeline.py TABLES OUTPUT``.
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, size, struct

from zonesift.llm import bpe, recipe
from zonesift.llm.jaccard_join import drop_near_duplicates, cluster_near_duplicates
from zonesift.llm.mixing import apply_mix
from zonesift.llm.quality_classifier import score_quality
from zonesift.llm.quality_rules import apply_quality_rules
from zonesift.llm.rows import short_lived_shuffles, unnest_row
from zonesift.llm.vocabulary import Vocabulary
from zonesift.session import build_session
from zonesift.sources.scratch import materialize


def _pack_original_row(docs: DataFrame) -> DataFrame:
    """Pack the input columns into a ``row`` struct so that columns added by a stage cannot overwrite them."""
    return docs.select("text", struct("*").alias("row"))


def filter_by_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the documents whose full text passes the quality rules.

    Null and empty texts are dropped. The threshold is inclusive, and duplicates of a passing row are kept. Rows with a
    null id are evaluated like any other.
    """
    evaluated_df = apply_quality_rules(
        _pack_original_row(docs), recipe.fit_likelihood_ratios(spark, sf_dir, docs)
    )
    return evaluated_df.filter("kept").select("row.*")


def filter_by_classifier(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Return the documents whose quality classifier score, computed on the full text, meets the threshold.

    Null text is scored as an empty string. The threshold is inclusive, and duplicates of a passing row are kept.
    Only the text is scored, so other columns may be null.
    """
    scored_df = score_quality(
        _pack_original_row(docs), recipe.train_quality_classifier(spark, sf_dir)
    )
    return scored_df.filter(col("score") >= recipe.MIN_SCORE).select("row.*")


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each cluster of exact and near duplicates, comparing full texts.

    Rows with null or empty text or a null id never match and are kept. The similarity threshold is inclusive. When
    rows share an id, the one that sorts first as JSON is kept.
    """
    return drop_near_duplicates(docs, cluster_near_duplicates(docs))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample whole documents according to the mix plan, emitting each zero, one or two times.

    A null source is treated as its own source, and null or empty text counts as zero words. Rows with the same id,
    source and text (null-safe) are sampled together, at most twice each. Sampling is hash-based, so ties are broken
    deterministically.
    """
    return apply_mix(docs, recipe.build_mix_plan(docs))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace the full text with token ``ids``, ``n_tokens`` and a ``round_trip`` flag for lossless decoding.

    Null or empty text produces no token ids. All rows are kept, including duplicates. Only input columns with those
    three names are overwritten.
    """
    derived_columns = {
        "n_tokens": size("ids").cast("long"),
        "round_trip": expr("decoded = coalesce(text, '')"),
    }
    encoded_df = bpe.round_trip(
        _pack_original_row(docs), Vocabulary.load()
    ).withColumns(derived_columns)
    return unnest_row(encoded_df, "ids", *derived_columns).drop("text")


STAGES = [
    ("quality_rules", filter_by_rules),
    ("quality_classifier", filter_by_classifier),
    ("near_duplicates", deduplicate),
    ("source_mix", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet for the next stage."""
    docs = recipe.read_table(spark, sf_dir, "documents")
    with short_lived_shuffles(spark):
        for name, stage in STAGES:
            docs = materialize(stage(spark, docs, sf_dir), name)
    return docs


if __name__ == "__main__":
    parser = ArgumentParser(description=__doc__)
    parser.add_argument(
        "tables", help="the folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="a new folder for the encoded documents")
    arguments = parser.parse_args()
    run(build_session("corpus-pipeline"), arguments.tables).write.parquet(
        arguments.output
    )
