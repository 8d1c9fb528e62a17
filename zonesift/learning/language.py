"""Train and apply a page language classifier using stored language service responses as labels."""

import logging

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_union,
    coalesce,
    collect_set,
    concat,
    isnotnull,
    lit,
    regexp_extract_all,
    regexp_replace,
    transform,
)

from zonesift.functions.markup import NO_DESCRIPTION, NO_TITLE
from zonesift.functions.pages import word_tokens
from zonesift.learning.features import is_held_out
from zonesift.operators.language import (
    UNDETERMINED,
    build_language_profiles,
    with_detected_language,
)
from zonesift.operators.pages import distinct_pages
from zonesift.sources.parquet import write_parquet
from zonesift.sources.scratch import materialize

logger = logging.getLogger(__name__)

_PLACEHOLDER_PATTERN = (
    rf"\A(?:{NO_TITLE.lower()}|none)(?= )|(?<= )(?:{NO_DESCRIPTION.lower()}|none)\z"
)


def language_clues(text: str) -> Column:
    """Extract word features, plus suffixes and non-ASCII letters to handle unseen words. Placeholders are ignored."""
    cleaned = regexp_replace(text, _PLACEHOLDER_PATTERN, "")
    ngrams = (
        regexp_extract_all(cleaned, lit(p), 0)
        for p in (r"(?<=\p{L})\p{L}{3}(?!\p{L})", r"[\p{L}&&[^a-z]]")
    )
    return array_union(
        word_tokens(cleaned),
        transform(concat(*ngrams), lambda gram: concat(lit("-"), gram)),
    )


def held_out_accuracy(translations: DataFrame, model: DataFrame) -> DataFrame:
    """Return one row with the labelled holdout text count and accuracy. Any of a text's labels counts as correct."""
    holdout = translations.filter(is_held_out("text") & isnotnull("language"))
    texts = holdout.groupBy("text").agg(collect_set("language").alias("labels"))
    return with_detected_language(texts, model, language_clues).selectExpr(
        "count(*) AS texts",
        "try_divide(count_if(array_contains(labels, detected)), count(*)) AS accuracy",
    )


def detect_page_language(fetches: DataFrame, model: DataFrame) -> DataFrame:
    """Predict each page's language with a trained model. ``held_out`` marks texts excluded from training."""
    pages = materialize(distinct_pages(fetches, "domain", "text"), "pages")
    return with_detected_language(pages, model, language_clues).select(
        "fetch_id",
        "domain",
        is_held_out("text").alias("held_out"),
        coalesce("detected", lit(UNDETERMINED)).alias("language"),
    )


def learn_page_language(
    fetches: DataFrame, translations: DataFrame, output: str
) -> DataFrame:
    """Train a language classifier, save it and its holdout accuracy, and label every page with the saved model."""
    profiles = build_language_profiles(
        translations.filter(~is_held_out("text")), language_clues, min_texts=1
    )
    model = write_parquet(profiles, f"{output}/model")
    metrics = write_parquet(held_out_accuracy(translations, model), f"{output}/quality")
    logger.info("held-out quality of %s: %s", output, metrics.first().asDict())
    return detect_page_language(fetches, model)
