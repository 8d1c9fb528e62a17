"""Quality rules: count-based heuristics, and the likelihood ratio of a text between trusted texts and the raw corpus.

Two kinds of byte n-grams are hashed into a fixed number of buckets each: edge n-grams (a word's suffix, and its
boundary with the previous word), and piece n-grams (the word split into two-byte chunks). Counting each kind
gives one multinomial for the trusted texts and one for the corpus (Xie et al., 2023), and so a mean log ratio
over a text's n-grams. The score is the minimum of the two means, so that clean edges cannot compensate for noise
inside words, or vice versa. Everything runs in the JVM, and only the bucket counts are shuffled.

Edge n-grams capture inflection, case, punctuation and stray symbols, and are shared across similar texts. Word
bigrams are mostly unique to one text, so its duplicates would inflate their raw counts and make it look untrusted.
"""

import json
import math
from dataclasses import dataclass
from string import whitespace
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    call_function,
    col,
    concat,
    concat_ws,
    count_if,
    crc32,
    explode,
    expr,
    flatten,
    from_json,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    ltrim,
    regexp_count,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    when,
    xxhash64,
    zip_with,
)

from zonesift.functions.values import with_pushdown_barrier
from zonesift.llm.rows import unnest_row
from zonesift.llm.text import let, text_or_empty, split_words

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
SYMBOL = "[#*$%&|<>]"
# A text fails if its n-grams are on average less than half as likely among the trusted texts as in the corpus.
MIN_LOG_RATIO = math.log(0.5)


def _as_bytes(words: Column) -> Column:
    """Cast words to binary, so that slicing needs no character counting and hashing ignores collation."""
    return words.cast("array<binary>")


def _word_buckets(
    prev_word: Column, word: Column, bits: int, reach: int
) -> list[Column]:
    """Return the hash buckets of a word's suffix and boundary n-grams. ``prev_word`` is empty for the first word."""
    suffix = crc32(substring(word, -reach - 1, reach + 1))
    boundary = (
        crc32(substring(prev_word, -reach, reach))
        - crc32(substring(word, 1, reach)) * 3
    )
    return [hashed.bitwiseAND((1 << bits) - 1) for hashed in (suffix, boundary)]


def _piece_count(word: Column) -> Column:
    return shiftright(length(word) + 1, 1)


def _piece_bucket(word: Column, index: Column, bits: int) -> Column:
    """Return the hash bucket of the two-byte piece at a 1-based index. The last piece may be a single byte."""
    return crc32(substring(word, 2 * index - 1, 2)).bitwiseAND((1 << bits) - 1)


def _compute_log_ratios(
    counts: list[tuple[int, int, int]], bits: int, prior: float, blend: float
) -> tuple[int, ...]:
    """Compute each bucket's log ratio in thousandths from (bucket, raw count, trusted count) rows."""
    trusted_fraction = sum(trusted for _, _, trusted in counts) / max(
        sum(raw for _, raw, _ in counts), 1
    )
    thousandths = [0] * (1 << bits)
    for bucket, raw, trusted in counts:
        ratio = (trusted + prior) / (raw * trusted_fraction + prior)
        thousandths[bucket] = round(1000 * math.log((1 - blend) * ratio + blend))
    return tuple(thousandths)


@dataclass(frozen=True)
class LikelihoodRatios:
    """Log-likelihood ratios of the trusted texts to the raw corpus, for each of 2^``bits`` hash buckets.

    Ratios are stored as integer thousandths, so their sums are exact. A boundary n-gram takes ``reach`` bytes of each
    word, and a suffix one more. A reach beyond the longest word gives word unigrams and bigrams, which select by topic.
    ``thousandths`` holds the edge ratios; if ``piece_thousandths`` is empty, only edges are scored.
    """

    bits: int
    thousandths: tuple[int, ...]
    reach: int = 1
    piece_thousandths: tuple[int, ...] = ()

    @classmethod
    def fit(
        cls,
        corpus: DataFrame,
        is_trusted: Column,
        bits: int = 16,
        prior: float = 5.0,
        blend: float = 0.02,
        reach: int = 1,
    ) -> Self:
        """Fit the ratios in one pass by counting ``text`` n-grams over all rows and over the ``is_trusted`` rows.

        ``prior`` is a pseudocount added to each trusted count, and proportionally to each raw count, to smooth
        sparse buckets. ``blend`` is the weight of the raw multinomial mixed into the trusted one, so that the penalty
        for an n-gram absent from trusted texts does not grow with the corpus. With no trusted words, all log ratios
        are 0. Texts are not deduplicated before counting.
        """
        tokenized = corpus.select(
            is_trusted.alias("trusted"),
            with_pushdown_barrier(_as_bytes(split_words(text_or_empty("text")))),
        )
        words = tokenized.toDF("trusted", "words").selectExpr(
            "*", "posexplode(words) AS (place, word)"
        )
        word, index = col("word"), col("number")
        suffix, boundary = _word_buckets(
            expr("nvl(get(words, place - 1), X'')"), word, bits, reach
        )
        with_edges = words.select(
            "trusted", word, suffix.alias("ending"), boundary.alias("seam")
        )
        # Indices -1 and 0 are the two edge n-grams; pieces start at 1.
        exploded = with_edges.withColumn(
            "number", explode(sequence(lit(-1), _piece_count(word)))
        )
        edge_bucket = expr("IF(number = 0, ending, seam)")
        bucket = when(index > 0, _piece_bucket(word, index, bits)).otherwise(
            edge_bucket
        )
        ngrams = exploded.select(
            "trusted", (index > 0).alias("is_piece"), bucket.alias("bucket")
        )
        # Safe to collect: one row per bucket, regardless of corpus size.
        counts = (
            ngrams.groupBy("is_piece", "bucket")
            .agg(F.count("*"), count_if("trusted"))
            .collect()
        )
        edges, pieces = (
            [row[1:] for row in counts if row.is_piece == is_piece]
            for is_piece in (False, True)
        )
        return cls(
            bits,
            _compute_log_ratios(edges, bits, prior, blend),
            reach,
            _compute_log_ratios(pieces, bits, prior, blend),
        )

    def mean_log_ratio(self, words: Column) -> Column:
        """Return the minimum of the edge and piece means for a precomputed array of binary words, or 0 if empty."""
        edge_mean = self._mean_of_edges(words)
        return (
            least(edge_mean, self._mean_of_pieces(words))
            if self.piece_thousandths
            else edge_mean
        )

    def _mean_of_pieces(self, words: Column) -> Column:
        lookup = from_json(lit(json.dumps(self.piece_thousandths)), "array<long>")

        def add_word_score(total: Column, word: Column) -> Column:
            indices = sequence(lit(1), _piece_count(word), lit(1))
            return aggregate(
                indices,
                total,
                lambda acc, i: acc + lookup[_piece_bucket(word, i, self.bits)],
            )

        num_pieces = aggregate(
            words, lit(0), lambda acc, word: acc + _piece_count(word)
        )
        return (
            aggregate(words, lit(0).cast("long"), add_word_score)
            / greatest(num_pieces, lit(1))
            / 1000
        )

    def _mean_of_edges(self, words: Column) -> Column:
        lookup = from_json(lit(json.dumps(self.thousandths)), "array<long>")

        def score_word(prev_word: Column, word: Column) -> Column:
            suffix, boundary = _word_buckets(prev_word, word, self.bits, self.reach)
            return lookup[suffix] + lookup[boundary]

        prev_words = F.slice(concat(array(lit(b"")), words), 1, size(words))
        total = aggregate(
            zip_with(prev_words, words, score_word),
            lit(0).cast("long"),
            lambda acc, x: acc + x,
        )
        return total / greatest(size(words), lit(1)) / 2 / 1000


def _sorted_trigram_keys(words: Column) -> Column:
    """Return sorted keys, one per word trigram, with its hash in the high 32 bits and its start index in the low 32."""

    def pack_key(last_word: Column, start: Column) -> Column:
        return shiftleft(
            xxhash64(get(words, start), get(words, start + 1), last_word), 32
        ).bitwiseOR(start)

    return sort_array(transform(F.slice(words, 3, size(words)), pack_key))


def _count_repeated_words(words: Column, keys: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once in the text.

    Equal trigrams are adjacent in the sorted ``keys``. Only the few with matching hashes are compared as strings.
    """

    def pair_if_same_hash(key: Column, next_key: Column) -> Column:
        return call_function(
            "if", key.bitwiseOR(0xFFFFFFFF) >= next_key, array(key, next_key), lit(None)
        )

    def resolve_trigram(key: Column) -> Column:
        start = key.bitwiseAND(0xFFFFFFFF).cast("int")
        trigram = concat_ws(" ", words[start], words[start + 1], words[start + 2])
        return struct(trigram.alias("run"), start.alias("start"))

    def count_covered_words(trigrams: Column) -> Column:
        def is_duplicate(trigram: Column, index: Column) -> Column:
            return trigram["run"].isin(
                get(trigrams, index - 1)["run"], get(trigrams, index + 1)["run"]
            )

        spans = transform(
            F.filter(trigrams, is_duplicate)["start"],
            lambda start: array(start, start + 1, start + 2),
        )
        return size(array_distinct(flatten(spans)))

    candidates = flatten(
        array_compact(zip_with(keys, F.slice(keys, 2, size(keys)), pair_if_same_hash))
    )
    return let(
        sort_array(transform(array_distinct(candidates), resolve_trigram)),
        count_covered_words,
    )


def _count_duplicate_lines(text: Column) -> Column:
    non_blank_lines = F.filter(
        split(text, "\n"), lambda line: ltrim(line, lit(whitespace)) != ""
    )
    return let(non_blank_lines, lambda lines: size(lines) - size(array_distinct(lines)))


def _compute_quality_metrics(
    documents: DataFrame, ratios: LikelihoodRatios
) -> DataFrame:
    """Return each input row as a ``row`` struct with its metrics. Arrays used several times are computed once."""
    text, words, encoded = map(col, ("text", "words", "encoded"))
    prepared = (
        documents.select(struct("*").alias("row"), text_or_empty("text").alias("text"))
        .withColumn("words", split_words(text))
        .withColumn("encoded", _as_bytes(words))
        .withColumn("windows", _sorted_trigram_keys(encoded))
    )
    counts = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": regexp_count(text, lit(SYMBOL)),
        "n_dup_lines": _count_duplicate_lines(text),
        "n_repeat_words": _count_repeated_words(words, col("windows")),
    }
    fields = [count.cast("long").alias(name) for name, count in counts.items()]
    # Emit the metrics through a generator, so that a downstream filter on the pass/fail flags does not recompute them.
    metrics = inline(
        array(struct(*fields, ratios.mean_log_ratio(encoded).alias("log_ratio")))
    )
    return prepared.select("row", metrics)


def apply_quality_rules(
    documents: DataFrame, ratios: LikelihoodRatios, min_log_ratio: float = MIN_LOG_RATIO
) -> DataFrame:
    """Add quality metrics and pass/fail flags for each row's full ``text``.

    The metrics are ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate an
    earlier one), ``n_repeat_words`` (words in a repeated trigram) and ``log_ratio``. ``base_failed`` is set if a text
    has fewer than 50 words, or if more than half of them are repeated. Any other text is ``kept`` if its
    log ratio is at least ``min_log_ratio`` (inclusive).

    A null or empty text scores 0 on every metric and fails. Identical texts get identical results, no rows are dropped,
    and empty input gives empty output. Existing columns named like the new ones are replaced; all others are preserved.
    """
    with_metrics = _compute_quality_metrics(documents, ratios)
    failed = expr(
        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    )
    flagged = with_metrics.withColumns(
        {"base_failed": failed, "kept": ~failed & (col("log_ratio") >= min_log_ratio)}
    )
    return unnest_row(flagged, *flagged.columns[1:])
