"""Count tokens per document without materializing token ids.

A pre-token always splits into the same BPE pieces, and pre-tokens repeat heavily in a corpus. Each distinct pre-token
is therefore tokenized only once, and a document's token count is the sum of frequency * pieces over its pre-tokens.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    expr,
    floor,
    inline,
    log2,
    monotonically_increasing_id,
    octet_length,
)

from zonesift.llm.arrays import as_lists, coalesce_batches, item_lengths
from zonesift.llm.bpe import pieces_of
from zonesift.llm.pre_tokens import PreTokenizer, pre_tokenizer
from zonesift.llm.rows import short_lived_shuffles
from zonesift.llm.text import text_or_empty
from zonesift.llm.vocabulary import Vocabulary
from zonesift.operators.joins import skew_join
from zonesift.sources.scratch import materialize

_MAX_COMMON_LENGTH = 64
# Batch sizes for counting (in pre-tokens) and for tokenizing (in bytes of distinct pre-tokens).
_COUNT_BATCH_SIZE = 500_000
_TOKENIZE_BATCH_SIZE = 1 << 20


def count_pre_token_pieces(documents: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Return each distinct ``pre_token`` in the corpus with its ``occurrences`` and number of BPE ``pieces``."""
    splitter = pre_tokenizer(vocabulary.special_ids)

    def count_pre_tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in splitter.loads((batch[0] for batch in batches), _COUNT_BATCH_SIZE):
            pre_tokens, counts = texts.values.value_counts().flatten()
            yield pa.record_batch(
                {"pre_token": pre_tokens.cast(pa.string()), "times": counts}
            )

    @arrow_udf("int")
    def count_pieces(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for pre_tokens in coalesce_batches(batches, _TOKENIZE_BATCH_SIZE):
            yield pieces_of(pre_tokens, vocabulary).value_lengths()

    partial_counts = documents.select(text_or_empty("text").alias("text")).mapInArrow(
        count_pre_tokens, "pre_token string, times long"
    )
    total_counts = partial_counts.groupBy("pre_token").agg(
        F.sum("times").alias("occurrences")
    )
    return total_counts.withColumn("pieces", count_pieces("pre_token"))


def _most_common_pre_tokens(piece_counts: DataFrame, limit: int) -> pa.Table:
    """Collect at most ``limit`` of the most frequent short pre-tokens, using a power-of-two frequency cutoff."""
    short_pre_tokens = piece_counts.filter(
        octet_length("pre_token") <= _MAX_COMMON_LENGTH
    )
    frequency_bucket = floor(log2("occurrences"))
    top_buckets, running_total = [], 0
    for bucket, count in sorted(
        short_pre_tokens.groupBy(frequency_bucket).count().collect(), reverse=True
    ):
        running_total += count
        if running_total <= limit:
            top_buckets.append(bucket)
    return (
        short_pre_tokens.filter(frequency_bucket.isin(top_buckets))
        .select("pre_token", "pieces")
        .toArrow()
        .combine_chunks()
    )


def _count_common_tokens(
    text: Column, splitter: PreTokenizer, common_lookup: pa.Table
) -> Column:
    """Return a struct of the token count for a text's ``common`` pre-tokens and the frequencies of its ``rare`` ones."""

    @arrow_udf(
        "struct<common: long, rare: array<struct<pre_token: string, times: long>>>"
    )
    def join_frequencies(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in splitter.loads(batches, _COUNT_BATCH_SIZE):
            encoded = texts.values.dictionary_encode()
            doc_indices = np.repeat(np.arange(len(texts)), item_lengths(texts))
            packed_keys, frequencies = np.unique(
                doc_indices << 32 | encoded.indices.to_numpy(), return_counts=True
            )
            doc_indices = packed_keys >> 32
            codes = packed_keys & 0xFFFFFFFF

            dictionary = encoded.dictionary.cast(pa.string())
            lookup_indices = pc.index_in(
                dictionary, common_lookup["pre_token"].cast(pa.string())
            )
            piece_counts = (
                common_lookup["pieces"]
                .take(lookup_indices)
                .fill_null(0)
                .to_numpy()[codes]
            )
            common_counts = np.bincount(
                doc_indices, frequencies * piece_counts, len(texts)
            ).astype(np.int64)
            is_rare = piece_counts == 0
            rare_entries = pa.StructArray.from_arrays(
                [dictionary.take(codes[is_rare]), frequencies[is_rare]],
                ["pre_token", "times"],
            )
            rare_by_doc = as_lists(
                doc_indices[is_rare].searchsorted(np.arange(len(texts) + 1)),
                rare_entries,
            )
            yield pa.StructArray.from_arrays(
                [common_counts, rare_by_doc], ["common", "rare"]
            )

    return join_frequencies(text)


def count_tokens(
    documents: DataFrame, vocabulary: Vocabulary, common_limit: int = 1 << 18
) -> DataFrame:
    """Return ``doc_id``, ``n_bytes`` and ``n_tokens`` for each row's full ``text``. Counts match ``bpe.encode``.

    Frequencies are joined to piece counts in two steps. The most common pre-tokens would be hot keys, so they use
    a map-side join (at most ``common_limit`` pre-tokens of up to 64 bytes each). The rest use a shuffle join.
    The limit does not affect the result.

    Null or empty text has zero tokens. Each row is counted independently, even if its id is null or duplicated, and
    empty input returns no rows. Other columns are ignored regardless of their names.
    """
    text = text_or_empty("text")
    with short_lived_shuffles(documents.sparkSession):
        piece_counts = materialize(
            count_pre_token_pieces(documents, vocabulary), "pieces"
        )
        partial_counts = _count_common_tokens(
            text,
            pre_tokenizer(vocabulary.special_ids),
            _most_common_pre_tokens(piece_counts, common_limit),
        )
        doc_stats = documents.select(
            "doc_id",
            octet_length(text).cast("long").alias("n_bytes"),
            partial_counts.alias("sums"),
        )
        keyed_stats = materialize(
            doc_stats.withColumn("row", monotonically_increasing_id()), "frequencies"
        )

    rare_pre_tokens = skew_join(
        keyed_stats.select("row", inline("sums.rare")),
        piece_counts,
        "pre_token",
        how="inner",
    )
    rare_counts = rare_pre_tokens.groupBy("row").agg(
        expr("sum(times * pieces) AS rare")
    )
    totals = keyed_stats.join(rare_counts, "row", "left")
    return totals.selectExpr(
        "doc_id", "n_bytes", "sums.common + coalesce(rare, 0) AS n_tokens"
    )
