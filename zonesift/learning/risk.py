"""Train and apply classifiers for parked and malicious domains."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from zonesift.functions.pages import NOT_PARKED
from zonesift.learning import classifier
from zonesift.learning.features import feed_features, is_held_out, profile_features
from zonesift.operators.dedup import current_profiles, latest_per_key
from zonesift.operators.enrichment import flag_listed
from zonesift.operators.feed import filter_nonempty_domains
from zonesift.operators.lookups import extract_threat_domains
from zonesift.operators.pages import latest_pages
from zonesift.operators.suffixes import SuffixRules
from zonesift.sources.parquet import write_parquet
from zonesift.sources.scratch import materialize

logger = logging.getLogger(__name__)


def _featurize_profiles(profiles: DataFrame) -> DataFrame:
    return current_profiles(profiles).select(
        "domain", profile_features().alias("traits")
    )


def _featurize_feed(feed: DataFrame) -> DataFrame:
    latest = latest_per_key(
        filter_nonempty_domains(feed), ["domain"], "feed_date", "row_id"
    )
    return latest.select("domain", feed_features().alias("traits"))


def _train_and_evaluate(examples: DataFrame, output: str) -> DataFrame:
    """Train and save a model, write the saved model's scores and holdout metrics, and return the scores."""
    examples = materialize(
        examples.withColumn("held_out", is_held_out("domain")), "examples"
    )
    model = write_parquet(
        classifier.train(examples.filter("label IS NOT NULL AND NOT held_out")),
        f"{output}/model",
    )
    scores = write_parquet(classifier.score(examples, model), f"{output}/scores")
    metrics = write_parquet(
        classifier.compute_roc_auc(scores.filter("held_out")), f"{output}/quality"
    )
    logger.info("held-out quality of %s: %s", output, metrics.first().asDict())
    return scores


def learn_parking(profiles: DataFrame, fetches: DataFrame, output: str) -> DataFrame:
    """Train a parking classifier on DNS profiles labelled from crawled home pages, and score every profiled domain.

    The label comes from the domain's latest page with HTTP status 200, and is null if there is no such page.
    """
    pages = latest_pages(fetches.filter("http_status = 200"), "parked")
    labels = pages.select("domain", (col("parked") != NOT_PARKED).alias("label"))
    return _train_and_evaluate(
        _featurize_profiles(profiles).join(labels, "domain", "left"), output
    )


def score_parking(profiles: DataFrame, model: DataFrame, output: str) -> DataFrame:
    """Score profiled domains with a trained parking model, overwriting ``output``."""
    return write_parquet(classifier.score(_featurize_profiles(profiles), model), output)


def learn_threats(
    feed: DataFrame, hosts: DataFrame, suffixes: SuffixRules, output: str
) -> DataFrame:
    """Train a threat classifier on feed rows labelled from the threat lists, and score every domain in the feed.

    Scores depend only on the domain name and its latest feed row, so they are available before any scan or crawl.
    """
    return _train_and_evaluate(
        flag_listed(
            _featurize_feed(feed), label=extract_threat_domains(hosts, suffixes)
        ),
        output,
    )


def score_threats(feed: DataFrame, model: DataFrame, output: str) -> DataFrame:
    """Score the domains in new feed rows with a trained threat model, overwriting ``output``."""
    return write_parquet(classifier.score(_featurize_feed(feed), model), output)
