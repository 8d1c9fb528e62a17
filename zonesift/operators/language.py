"""Table-driven language detection."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, explode, sha2, unhex

from zonesift.functions.pages import word_tokens
from zonesift.operators.dedup import first_per_key
from zonesift.operators.joins import skew_join

UNDETERMINED = "und"
FULL_WEIGHT = 1_000_000

Tokenizer = Callable[[str], Column]


def build_language_profiles(
    labelled_texts: DataFrame, tokenize: Tokenizer = word_tokens, min_texts: int = 2
) -> DataFrame:
    """Weight each token per language by that language's share of the token's document frequency.

    Takes ``text`` and ``language``; returns ``lang``, ``token``, ``texts`` and ``weight``, which is
    ``FULL_WEIGHT`` for a token unique to one language. Integer weights keep ties exact and results reproducible.
    """
    documents = (
        labelled_texts.filter("language IS NOT NULL")
        .selectExpr("text", "language AS lang")
        .distinct()
    )
    tokens = documents.select("lang", explode(tokenize("text")).alias("token"))
    counts = tokens.groupBy("lang", "token").agg(count("*").alias("texts"))
    totals = counts.withColumn(
        "all_texts", F.sum("texts").over(Window.partitionBy("token"))
    )
    weight_expr = f"{FULL_WEIGHT} * texts DIV all_texts AS weight"
    return totals.filter(col("texts") >= min_texts).selectExpr(
        "lang", "token", "texts", weight_expr
    )


def with_detected_language(
    df: DataFrame, profiles: DataFrame, tokenize: Tokenizer = word_tokens
) -> DataFrame:
    """Add ``detected``, the language with the highest total token weight for ``text``, or null if no token matches.

    Each distinct text is scored once, and its tokens are keyed by a digest rather than the full text.
    """
    digest = unhex(sha2("text", 256)).alias("_digest")
    tokens = (
        df.select("text")
        .distinct()
        .select(digest, "text")
        .select("_digest", explode(tokenize("text")))
    )
    weighted_tokens = skew_join(
        tokens.toDF("_digest", "token"), profiles, "token", how="inner"
    )
    scores = weighted_tokens.groupBy("_digest", "lang").agg(
        F.sum("weight").alias("score")
    )
    predictions = first_per_key(scores, ["_digest"], desc("score"), "lang").selectExpr(
        "_digest", "lang AS detected"
    )
    return skew_join(df.select("*", digest), predictions, "_digest").drop("_digest")
