"""License notice detection using phrase matching and an exact containment join between text blocks and templates.

Text blocks and template sentences are represented as sets of word bigrams (tokens). A block matches a sentence if it
contains a given percentage of the sentence's tokens. The join uses prefix filtering (Xiao et al., 2008): with tokens
sorted by ascending corpus frequency, a matching pair must share a token in their prefixes, so only prefixes are joined.
A text matches a license if its sentence matches cover the same percentage of the whole template. Everything runs in
the JVM, and the texts are read once and never shuffled.
"""

import json
import re
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from itertools import pairwise
from operator import and_
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    array_min,
    broadcast,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    expr,
    flatten,
    from_json,
    get,
    inline,
    lit,
    monotonically_increasing_id,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
)

from zonesift.functions.values import ColumnOrName
from zonesift.llm.license_texts import NOTICES, PHRASES
from zonesift.llm.text import let, map_adjacent_pairs, text_or_empty, split_words
from zonesift.sources.scratch import materialize

# Matches runs of digits, lowercase ASCII letters and non-ASCII characters.
WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"

# Split after a line that ends a sentence or at a blank line, so that a line-wrapped notice stays in one block.
BLOCK_END = r"[.!?][ \t\r]*+\n|\n[ \t\r]*+\n"
# Split templates at every possible block boundary, so a copied sentence falls within one block regardless of wrapping.
SENTENCE_END = r"[.!?][ \t\r\n]|\n[ \t\r]*+\n"

Templates = Sequence[tuple[str, list[set[str]]]]


def split_text_blocks(text: ColumnOrName = "text") -> Column:
    """Split a text into blocks, dropping the delimiters. A match's ``block`` is an index into this array."""
    return split(text_or_empty(text), BLOCK_END)


def tokenize_template(template: str) -> list[set[str]]:
    """Return the distinct bigrams of each template sentence that has any, tokenized the same way as text blocks."""
    sentences = (
        re.findall(WORD, sentence)
        for sentence in re.split(SENTENCE_END, template.encode().lower().decode())
    )
    return [
        {" ".join(pair) for pair in pairwise(words)}
        for words in sentences
        if len(words) > 1
    ]


def _find_phrase_positions(words: Column, phrases: Mapping[str, str]) -> Column:
    """Return the ``start`` index and ``label`` of every phrase occurrence in ``words``."""

    def find_occurrences(phrase: str, label: str, starts: Column) -> Column:
        def matches_at(start: Column) -> Column:
            return reduce(
                and_,
                (
                    get(words, start + offset) == word
                    for offset, word in enumerate(phrase.split())
                ),
            )

        match_starts = F.filter(starts, matches_at)
        return transform(
            match_starts,
            lambda start: struct(start.alias("start"), lit(label).alias("label")),
        )

    first_words = [phrase.split()[0] for phrase in phrases]
    candidate_starts = array_compact(
        transform(words, lambda word, start: when(word.isin(first_words), start))
    )
    return let(
        candidate_starts,
        lambda starts: concat(
            *(find_occurrences(*item, starts) for item in phrases.items())
        ),
    )


def _extract_text_features(
    documents: DataFrame, phrases: Mapping[str, str], vocabulary: Iterable[str]
) -> DataFrame:
    """Extract word counts, phrase positions and block tokens. Only tokens that occur in a template are needed."""
    vocab_tokens = sorted(vocabulary)

    def tokenize_block(words: Column, block_index: Column) -> Column:
        bigrams = map_adjacent_pairs(
            words, lambda left, right: concat_ws(" ", left, right)
        )
        tokens = array_distinct(
            F.filter(bigrams, lambda token: token.isin(vocab_tokens))
        )
        return struct(block_index.alias("block"), tokens.alias("tokens"))

    def build_features(blocks: Column) -> Column:
        return struct(
            aggregate(
                blocks, lit(0).cast("long"), lambda acc, words: acc + size(words)
            ).alias("n_words"),
            let(
                flatten(blocks), lambda words: _find_phrase_positions(words, phrases)
            ).alias("places"),
            F.filter(
                transform(blocks, tokenize_block),
                lambda block: size(block["tokens"]) > 0,
            ).alias("blocks"),
        )

    blocks = transform(
        split_text_blocks(),
        lambda block: split_words(
            translate(block, ascii_uppercase, ascii_lowercase), WORD
        ),
    )
    return documents.select("doc_id", inline(transform(array(blocks), build_features)))


def _build_vocabulary(templates: Templates) -> set[str]:
    return {
        token for _, sentences in templates for tokens in sentences for token in tokens
    }


def _match_sentences(
    blocks: DataFrame, templates: Templates, percent: int
) -> DataFrame:
    """Return all matching block-sentence pairs, possibly with duplicates, and their token overlap (``in_common``)."""
    # The sizes of the counts, ranks and prefix index are bounded by the number of template tokens.
    counts = dict(
        blocks.select(explode("tokens").alias("token"))
        .groupBy("token")
        .count()
        .collect()
    )
    vocabulary = _build_vocabulary(templates)
    ranks = {
        token: rank
        for rank, token in enumerate(
            sorted(vocabulary, key=lambda t: (counts.get(t, 0), t))
        )
    }
    entries = [
        {
            "template": template_index,
            "label": label,
            "whole": sum(map(len, sentences)),
            "sentence": sentence_index,
        }
        | {
            "wanted": sorted(map(ranks.get, tokens)),
            "needed": -(-percent * len(tokens) // 100),
        }
        for template_index, (label, sentences) in enumerate(templates)
        for sentence_index, tokens in enumerate(sentences)
    ]
    fields = "template: int, label: string, whole: int, sentence: int, wanted: array<int>, needed: int"
    entries_col = from_json(lit(json.dumps(entries)), f"array<struct<{fields}>>")
    template_prefix = expr(
        "posexplode(slice(wanted, 1, size(wanted) - needed + 1)) AS (wanted_at, rank)"
    )
    index = (
        blocks.sparkSession.range(1, numPartitions=1)
        .select(inline(entries_col))
        .select("*", template_prefix)
    )

    min_overlap = min(entry["needed"] for entry in entries)
    eligible_blocks = blocks.filter(size("tokens") >= min_overlap)
    rank_map = from_json(lit(json.dumps(ranks)), "map<string, int>")
    token_ranks = sort_array(transform("tokens", lambda token: rank_map[token]))
    ranked_blocks = eligible_blocks.select("row", "block", token_ranks.alias("held"))
    block_prefix = expr(
        f"posexplode(slice(held, 1, size(held) - {min_overlap} + 1)) AS (held_at, rank)"
    )

    length_filter = expr("size(held) >= needed")
    positional_filter = expr(
        "least(size(held) - held_at, size(wanted) - wanted_at) >= needed"
    )
    candidates = ranked_blocks.select("*", block_prefix).join(broadcast(index), "rank")
    overlap = size(array_intersect("held", "wanted"))
    verified = candidates.filter(
        length_filter & positional_filter & (overlap >= col("needed"))
    )
    return verified.withColumn("in_common", overlap)


def _match_templates(sentence_matches: DataFrame, percent: int) -> DataFrame:
    """Collect ``matches`` per ``row`` for templates with enough coverage, scoring each sentence by its best block."""
    hit_sql = "struct(block, sentence, in_common / size(wanted) AS containment)"
    group_keys = ("row", "template", "label", "whole")
    sentences = sentence_matches.groupBy(*group_keys, "sentence").agg(
        F.max("in_common").alias("in_common"), expr(f"collect_set({hit_sql}) AS found")
    )
    templates = sentences.groupBy(*group_keys).agg(
        F.sum("in_common").alias("in_common"),
        expr("flatten(collect_list(found)) AS found"),
    )
    covered = templates.filter(f"100 * in_common >= {percent} * whole")
    match_sql = "struct(one.block, template, one.sentence, label, one.containment, in_common / whole AS coverage)"
    return covered.groupBy("row").agg(
        expr(f"flatten(collect_list(transform(found, one -> {match_sql}))) AS matches")
    )


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[tuple[str, str]] = NOTICES,
    phrases: Mapping[str, str] = PHRASES,
    percent: int = 80,
) -> DataFrame:
    """Find all license mentions in each row's full ``text``, ignoring ASCII case.

    ``phrases`` maps lowercase phrases to labels. ``templates`` holds (label, text) pairs with texts of any length.
    A template sentence matches a block that contains at least ``percent`` percent of its bigrams. Sentence matches are
    reported only if together they cover the same percentage of the whole template.

    Returns ``doc_id``, ``n_words`` and two sorted arrays. ``places`` holds the ``start`` word index and ``label`` of
    each phrase occurrence. ``matches`` holds each match's ``block`` (an index into ``split_text_blocks``),
    ``template``, ``sentence``, ``label``, sentence ``containment`` and template ``coverage``. Word, block, template
    and sentence indices are zero-based.

    Tied templates are all reported. A null or empty text has zero words and two empty arrays. Each input row produces
    one output row, even if its id is null or duplicated, and empty input returns no rows. Other columns are ignored,
    regardless of their names.
    """
    tokenized = [(label, tokenize_template(text)) for label, text in templates]
    if not (
        phrases
        and tokenized
        and all(sentences for _, sentences in tokenized)
        and 0 < percent <= 100
    ):
        raise ValueError(
            "a scan needs phrases, templates of at least two words, and a percentage above 0"
        )
    features = _extract_text_features(documents, phrases, _build_vocabulary(tokenized))
    indexed = materialize(
        features.withColumn("row", monotonically_increasing_id()), "notices"
    )

    matches = _match_templates(
        _match_sentences(indexed.select("row", inline("blocks")), tokenized, percent),
        percent,
    )
    return indexed.join(matches, "row", "left").selectExpr(
        "doc_id",
        "n_words",
        "sort_array(places) AS places",
        "sort_array(coalesce(matches, array())) AS matches",
    )


def _join_distinct_labels(labels: Column) -> Column:
    return array_join(sort_array(array_distinct(labels)), ",")


def summarize_licenses(scan_results: DataFrame) -> DataFrame:
    """Summarize each row of ``scan_licenses`` output as scalar columns.

    Returns ``doc_id``, ``n_words``, ``n_base`` (number of phrase occurrences), ``first_word`` and ``last_word``
    (their minimum and maximum start index, or null), ``base_labels`` (phrase labels), ``labels`` (phrase and template
    labels) and ``score`` (highest template coverage, or 0). Both label columns are sorted and comma-separated.
    """
    return scan_results.select(
        "doc_id",
        "n_words",
        size("places").cast("long").alias("n_base"),
        array_min("places.start").cast("long").alias("first_word"),
        array_max("places.start").cast("long").alias("last_word"),
        _join_distinct_labels(col("places.label")).alias("base_labels"),
        _join_distinct_labels(concat("places.label", "matches.label")).alias("labels"),
        coalesce(array_max("matches.coverage"), lit(0.0)).alias("score"),
    )
