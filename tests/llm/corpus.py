"""Small test corpora. All texts are synthetic, and some are intentionally corrupted."""

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from tests.support import make_df

_SYLLABLES = "an ber co del en fi gor hu is ju ka lem mo nu or pa qui ré st tü".split()
_FUNCTION_WORDS = "the of and to in a is that".split()

# Each function turns the words of a clean text into low-quality text.
TEXT_CORRUPTORS = (
    lambda words: " ".join(word + "#$%&*"[len(word) % 5] * 3 for word in words),
    lambda words: " ".join(f"{word.upper()}!!" for word in words),
    lambda words: " | ".join(word for word in words if len(word) > 4),
)


def generate_prose(seed: int, num_words: int = 120) -> str:
    """Generate clean text with sentences and line breaks. Each seed produces a different text."""
    rng = random.Random(seed)

    def generate_word() -> str:
        synthetic_word = "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3)))
        return rng.choice(_FUNCTION_WORDS) if rng.random() < 0.4 else synthetic_word

    return "".join(
        generate_word() + rng.choices([" ", ", ", ". ", ".\n"], [40, 3, 3, 1])[0]
        for _ in range(num_words)
    ).strip()


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


# Covers nulls in every column, empty and very long texts, duplicate rows, and a duplicate id.
EDGE_CASE_DOCUMENTS = [
    (9001, None, "a"),
    (9002, "", "a"),
    (9003, " \t\n\r", None),
    (9004, "one", "b"),
    (None, generate_prose(1), "b"),
    (None, None, None),
    (9005, generate_prose(2), "a"),
    (9005, generate_prose(2), "a"),
    (9006, generate_prose(3), None),
    (9006, generate_prose(4), "b"),
    (9007, generate_prose(5, 60_000), "b"),
    (9008, "x" * 100_000, "a"),
    (9009, "Non breaking ÉCOLE 漢字 😀 \x00 K", "c"),
]


def table(spark: SparkSession, schema_ddl: str, rows: Iterable) -> DataFrame:
    """Create a DataFrame from a DDL schema string and rows."""
    return make_df(spark, StructType.fromDDL(schema_ddl), rows)


def make_documents_df(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text, source)`` tuples."""
    return table(spark, "doc_id long, text string, source string", rows)


def make_document_rows(texts: Iterable[str | None]) -> list[tuple]:
    """Build document rows with sequential ids starting at 0 and a single source."""
    return [(doc_id, text, "a") for doc_id, text in enumerate(texts)]


def with_conflicting_columns(df: DataFrame, column_names: str) -> DataFrame:
    """Add string columns that conflict with an operator's internal columns, plus one whose name needs quoting."""
    return df.withColumns(
        {name: lit("theirs") for name in [*column_names.split(), "odd name.x"]}
    )


def reference_connected_components(
    node_ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node id to the lowest id in its connected component."""
    components = {node_id: {node_id} for node_id in node_ids}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components.update(dict.fromkeys(merged, merged))
    return {node_id: min(component) for node_id, component in components.items()}
