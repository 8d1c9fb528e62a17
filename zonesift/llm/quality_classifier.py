"""Text quality classifier: train a byte-level network on a bounded sample of labelled texts, then score every text."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    avg,
    broadcast,
    col,
    crc32,
    isnotnull,
    length,
    xxhash64,
)
from pyspark.sql.types import DoubleType

from zonesift.functions.values import is_true
from zonesift.llm.arrays import split_batches
from zonesift.llm.byte_network import ByteNetwork, train
from zonesift.llm.text import text_or_empty
from zonesift.sources.scratch import materialize

_SCORE_BATCH_SIZE = 2 << 20


def is_held_out(id_col: str = "doc_id") -> Column:
    """Return whether a document is in the deterministic one-third holdout set. False for a null id."""
    return is_true(crc32(col(id_col).cast("string").cast("binary")) % 3 == 1)


def _text_bytes() -> Column:
    return text_or_empty("text").cast("binary")


def sample_training_data(
    documents: DataFrame,
    labels: DataFrame,
    label_col: str = "quality",
    max_rows: int = 4096,
    max_bytes: int = 64 << 20,
) -> DataFrame:
    """Sample full texts labelled 0 or 1 by id hash, limited to ``max_rows`` rows and ``max_bytes`` total bytes.

    The inputs are joined on ``doc_id``. Null labels, labels with a null id and conflicting labels are dropped. If an id
    has multiple texts, the one that sorts first is used. Null text is treated as empty.
    """
    labels_by_doc = labels.filter(
        col(label_col).isin(0, 1) & isnotnull("doc_id")
    ).groupBy("doc_id")
    consistent_labels = labels_by_doc.agg(avg(label_col).alias("label")).filter(
        "label IN (0, 1)"
    )
    sample_order = (xxhash64("doc_id"), "doc_id")
    sampled_labels = broadcast(consistent_labels.orderBy(*sample_order).limit(max_rows))
    texts = documents.select("doc_id", _text_bytes().alias("bytes")).join(
        sampled_labels, "doc_id"
    )
    examples = materialize(
        texts.groupBy("doc_id", "label").agg(F.min("bytes").alias("bytes")), "examples"
    )
    # Run the single-partition window over lengths only, since the sampled texts may far exceed the byte budget.
    lengths = examples.select("doc_id", length("bytes").alias("length")).filter(
        col("length") <= max_bytes
    )
    running_totals = lengths.withColumn(
        "spent", F.sum("length").over(Window.orderBy(*sample_order))
    )
    within_budget = broadcast(running_totals.filter(col("spent") <= max_bytes))
    return examples.join(within_budget, "doc_id", "left_semi").select("bytes", "label")


def fit_classifier(sample: DataFrame, steps: int = 300, seed: int = 0) -> ByteNetwork:
    """Train a classifier on the output of ``sample_training_data``, using only the text as input.

    Training runs in a single Spark task on one core, since multithreading only adds contention on matrices this small.
    Unless both classes are present, all texts get the same score (0.5 if the sample is empty).
    """

    def fit(examples: pa.Table) -> pa.Table:
        examples = examples.sort_by([("bytes", "ascending"), ("label", "ascending")])
        network = train(
            examples["bytes"].to_pylist(), examples["label"].to_numpy(), steps, seed
        )
        return pa.table(
            {name: [values.ravel()] for name, values in network._asdict().items()}
        )

    untrained = train([], np.array([]), steps, seed)
    fitted = sample.groupBy().applyInArrow(
        fit, ", ".join(f"{name} array<double>" for name in ByteNetwork._fields)
    )
    (flat_params,) = fitted.collect() or [untrained]
    return ByteNetwork(
        *(
            np.reshape(values, ref.shape)
            for values, ref in zip(flat_params, untrained, strict=True)
        )
    )


def score_quality(
    documents: DataFrame, network: ByteNetwork, score_col: str = "score"
) -> DataFrame:
    """Add ``score_col`` with the predicted probability of label 1, computed from each row's full ``text``.

    Null text is scored as empty, and identical texts get identical scores. All rows are returned, and empty input stays
    empty. An existing ``score_col`` column is overwritten; all other columns are preserved.
    """

    @arrow_udf(DoubleType())
    def predict_proba(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in split_batches(batches, _SCORE_BATCH_SIZE):
            yield pa.array(network.probabilities(texts.to_pylist()))

    return documents.withColumn(score_col, predict_proba(_text_bytes()))
