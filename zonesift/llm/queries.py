"""Queries that run the corpus operators with default settings on a folder of ``<name>.parquet`` tables.

The tables are ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality), ``pages`` (page_id, url, html)
and ``embeddings`` (vec_id, embedding, label).
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, sha2, when

from zonesift.llm import bpe
from zonesift.llm.divergence import audit_divergence
from zonesift.llm.embedding_dedup import cluster_embeddings
from zonesift.llm.html_text import extract_text
from zonesift.llm.jaccard_join import cluster_near_duplicates
from zonesift.llm.licenses import scan_licenses, summarize_licenses
from zonesift.llm.mixing import expand_plan_to_rows
from zonesift.llm.piece_model import PieceModel
from zonesift.llm.quality_classifier import is_held_out, score_quality
from zonesift.llm.quality_rules import apply_quality_rules
from zonesift.llm.recipe import (
    CONTEXT_TOKENS,
    END_ID,
    MIN_SCORE,
    SHARDS,
    build_mix_plan,
    train_quality_classifier,
    read_table,
    fit_likelihood_ratios,
)
from zonesift.llm.sharding import assign_shards, stored_size_bytes
from zonesift.llm.text import text_or_empty
from zonesift.llm.token_alignment import align_tokens
from zonesift.llm.token_counts import count_tokens
from zonesift.llm.token_shards import write_token_shards
from zonesift.llm.vocabulary import Vocabulary
from zonesift.sources.scratch import create_scratch_dir


def page_main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract the main content of each page as plain text."""
    pages = extract_text(read_table(spark, folder, "pages"))
    return pages.selectExpr("page_id", "url", "text", "bigint(length(text)) AS n_chars")


BYTE_BALANCED_SHARDS_SQL = f"""
WITH sized AS (SELECT doc_id, coalesce(strlen(text), 0) + 1 AS size FROM documents),
summed AS (
    SELECT *, sum(size) OVER (ORDER BY doc_id NULLS FIRST, size ROWS UNBOUNDED PRECEDING) AS through FROM sized
),
cut AS (SELECT *, ((2 * through - size) * {SHARDS} // (2 * sum(size) OVER ()))::INTEGER AS shard FROM summed)
SELECT doc_id, size, shard, row_number() OVER (PARTITION BY shard ORDER BY through) - 1 AS slot FROM cut
"""


def document_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Build a manifest that assigns documents, ordered by id, to shards of roughly equal byte size."""
    checksum = crc32(text_or_empty("text").cast("binary")).alias("text_crc32")
    entries = read_table(spark, folder, "documents").select(
        "doc_id", stored_size_bytes().alias("size"), checksum
    )
    return assign_shards(entries, SHARDS, size=col("size")).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard",
    )


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the quality rules."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    return apply_quality_rules(
        documents, fit_likelihood_ratios(spark, folder, documents)
    ).drop("text")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return the number of words each document contributes to the training mix."""
    mix_plan = expand_plan_to_rows(
        build_mix_plan(read_table(spark, folder, "documents"))
    )
    return mix_plan.selectExpr(
        "doc_id", "size", "source_size", "target", "copies * size AS taken", "copies"
    )


def embedding_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return each embedding's near-duplicate cluster and whether it is the representative to keep."""
    return cluster_embeddings(read_table(spark, folder, "embeddings"))


NEAR_DUPLICATE_CLASSES_SQL = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
),
sets AS (
    SELECT doc_id, IF(words = [], [], list_distinct(list_transform(
        list_zip(words, words[2:], words[3:], words[4:], words[5:])[:greatest(len(words) - 4, 1)],
        lambda run: concat_ws(' ', run[1], run[2], run[3], run[4], run[5])
    ))) AS shingles
    FROM worded
),
members AS (SELECT DISTINCT doc_id, size, shingle FROM (
    SELECT doc_id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets
)),
links AS (
    SELECT one.doc_id AS src, other.doc_id AS dst
    FROM members one JOIN members other ON one.shingle = other.shingle AND one.doc_id != other.doc_id
    GROUP BY one.doc_id, other.doc_id, one.size, other.size
    HAVING 100 * count(*) >= 80 * (one.size + other.size - count(*))
),
reached AS (
    SELECT src, dst FROM links UNION SELECT reached.src, links.dst FROM reached JOIN links ON links.src = reached.dst
)
SELECT doc_id, len(shingles) AS n_shingles,
    least(doc_id, (SELECT min(dst) FROM reached WHERE src = doc_id)) AS component_id
FROM sets
"""


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's cluster of exact and near duplicates."""
    return cluster_near_duplicates(read_table(spark, folder, "documents"))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's token count and whether it exceeds the context length."""
    counts = count_tokens(read_table(spark, folder, "documents"), Vocabulary.load())
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def license_findings(spark: SparkSession, folder: str) -> DataFrame:
    """Return the licenses mentioned in each document."""
    return summarize_licenses(scan_licenses(read_table(spark, folder, "documents")))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's predicted quality score and whether its label was held out from training."""
    scored = score_quality(
        read_table(spark, folder, "documents"), train_quality_classifier(spark, folder)
    )
    predicted = (col("score") >= MIN_SCORE).cast("int")
    return scored.select(
        "doc_id", is_held_out().alias("held_out"), "score", predicted.alias("predicted")
    )


def token_round_trips(spark: SparkSession, folder: str) -> DataFrame:
    """Return digests of each document's token ids and of the decoded text."""
    return bpe.round_trip(
        read_table(spark, folder, "documents"), Vocabulary.load()
    ).selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(concat_ws(',', CAST(ids AS array<string>)), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def stored_token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Write all documents to token shards, and read back each one's start offset, token count and checksum."""
    documents = read_table(spark, folder, "documents")
    shards = write_token_shards(
        documents, Vocabulary.load(), create_scratch_dir(spark, "tokens"), END_ID
    )
    return shards.documents(packed=True).selectExpr(
        "doc_id",
        "start",
        "octet_length(ids) DIV 4 AS n_tokens",
        "crc32(ids) AS ids_crc32",
    )


def token_alignment_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Align each document's tokens across the two vocabularies, and score its links by corpus frequency."""

    def digest(groups: Column) -> Column:
        return when(groups == "", "").otherwise(sha2(groups, 256))

    alignment = align_tokens(
        read_table(spark, folder, "documents"),
        Vocabulary.load(),
        PieceModel.load(),
        digest,
    )
    return alignment.scored_documents().selectExpr(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups AS groups_sha256",
    )


SOURCE_DIVERGENCE_SQL = r"""
WITH texts AS (
    SELECT row_number() OVER () AS document, coalesce(lang, '') AS lang, coalesce(source, '') AS source,
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
),
occurrences AS (
    SELECT document, lang, source, unnest(regexp_extract_all(text, '[^\x00-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM texts
),
vocabulary AS (
    SELECT lang, term, 1 + 1000000000 * (count(*) + 2) // sum(count(*) + 2) OVER (PARTITION BY lang) AS q
    FROM occurrences GROUP BY lang, term HAVING count(DISTINCT document) >= 10
),
groups AS (SELECT DISTINCT lang, source FROM texts),
counts AS (
    SELECT lang, source, term, q, count(document) AS n
    FROM groups JOIN vocabulary USING (lang) LEFT JOIN occurrences USING (lang, source, term) GROUP BY ALL
),
shares AS (SELECT *, 1 + 1000000000 * (n + 2) // sum(n + 2) OVER (PARTITION BY lang, source) AS p FROM counts),
items AS (
    SELECT own.lang, own.source, 'pair' AS part, other.source AS item,
        coalesce(sum((x.p - y.p) * (x.p - y.p) // (x.p + y.p)), 0)::BIGINT AS value
    FROM groups own JOIN groups other ON other.lang = own.lang AND other.source != own.source
    LEFT JOIN shares x ON x.lang = own.lang AND x.source = own.source
    LEFT JOIN shares y ON y.lang = own.lang AND y.source = other.source AND y.term = x.term
    GROUP BY ALL
    UNION ALL
    SELECT lang, source, 'term', term, ((p - q) * (p - q) // (p + q))::BIGINT FROM shares WHERE n > 0 AND p > q
)
SELECT *, (row_number() OVER (PARTITION BY lang, source, part ORDER BY value DESC, item))::INTEGER AS rank
FROM items QUALIFY part = 'pair' OR rank <= 10
"""


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """Return the pairwise divergence of sources within each language, and each source's ten most distinctive terms."""
    return audit_divergence(read_table(spark, folder, "documents"))
