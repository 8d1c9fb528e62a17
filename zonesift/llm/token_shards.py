"""Store a tokenized corpus as shard files that can be queried without being fully decoded.

Each shard is a single file: a wavelet matrix of token ids, followed by a compressed Arrow stream of document ids and
lengths. Documents are range-partitioned by id in one shuffle, and each task splits its partition into shards of
bounded size. A Parquet manifest, written last, lists the shards and their start positions in the corpus.
"""

import sys
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from zonesift.llm.arrays import (
    as_lists,
    array_from_bytes,
    item_lengths,
    offsets_of,
    split_batches,
    rebatch_rows,
    run_starts,
)
from zonesift.llm.rows import short_lived_shuffles
from zonesift.llm.spaced_words import (
    BATCH_BYTES,
    WORD_BATCH_SIZE,
    WordEncoder,
    dictionary_encode_words,
    expand_sequences,
)
from zonesift.llm.text import text_or_empty
from zonesift.llm.vocabulary import Vocabulary
from zonesift.llm.wavelet_matrix import WaveletMatrix, write_matrix
from zonesift.operators.joins import skew_join
from zonesift.sources.files import is_complete, resolve_arrow_filesystem, qualify_path
from zonesift.sources.scratch import materialize

SHARD_TOKENS = 1 << 24

_MANIFEST_SCHEMA = (
    "file string, start long, n_tokens long, n_documents long, n_bytes long"
)
_BATCH_ROWS = 1 << 18
_HANDED_ON_AT_ONCE = 1 << 19
# Bucket width, in tokens, for the range join that maps positions to shards.
_CHUNK_SIZE = 1 << 20


class _Shard(NamedTuple):
    """An open shard. ``start`` is its position in the corpus, and ``offsets`` holds its document boundaries."""

    start: int
    matrix: WaveletMatrix
    doc_ids: pa.Array
    offsets: np.ndarray


@contextmanager
def _open_shard(path: str, start: int) -> Iterator[_Shard]:
    file_system, fs_path = resolve_arrow_filesystem(path)
    with file_system.open_input_file(fs_path) as file:
        matrix = WaveletMatrix(file)
        doc_metadata = pa.ipc.open_stream(
            file.read_at(file.size() - matrix.end, matrix.end)
        ).read_next_batch()
        yield _Shard(
            start,
            matrix,
            doc_metadata["doc_id"],
            offsets_of(doc_metadata["n_tokens"].to_numpy()),
        )


def _write_shard(path: str, doc_metadata: pa.RecordBatch, ids: np.ndarray) -> int:
    """Write a shard and return its size in bytes. Renaming a hidden temp file keeps task retries idempotent."""
    file_system, target_path = resolve_arrow_filesystem(path)
    folder = target_path.rpartition("/")[0]
    temp_path = f"{folder}/.{uuid.uuid4().hex}"
    file_system.create_dir(folder)
    with file_system.open_output_stream(temp_path) as file:
        write_matrix(file, ids)
        buffer = pa.BufferOutputStream()
        with pa.ipc.new_stream(
            buffer,
            doc_metadata.schema,
            options=pa.ipc.IpcWriteOptions(compression="zstd"),
        ) as stream:
            stream.write_batch(doc_metadata)
        file.write(buffer.getvalue())
        size = file.tell()
    file_system.move(temp_path, target_path)
    return size


def _encode_batches(
    batches: Iterable[pa.RecordBatch],
    encoder: WordEncoder,
    end_id: int,
    words_per_batch: int,
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Yield batches of document metadata (``doc_id``, ``n_tokens``) with their concatenated token ids."""
    id_dtype = np.min_scalar_type(max(len(encoder.vocabulary.tokens) - 1, end_id))
    for batch in rebatch_rows(batches, BATCH_BYTES, _BATCH_ROWS):
        texts, words = dictionary_encode_words(batch["text"])
        word_ids, row_offset = encoder.ids(words), 0
        for chunk in split_batches([texts], words_per_batch):
            ids = expand_sequences(chunk, word_ids)
            doc_metadata = {
                "doc_id": batch["doc_id"].slice(row_offset, len(chunk)),
                "n_tokens": item_lengths(ids) + 1,
            }
            yield pa.record_batch(doc_metadata), np.insert(
                ids.values.to_numpy().astype(id_dtype), ids.offsets[1:], end_id
            )
            row_offset += len(chunk)


def _group_into_shards(
    encoded: Iterable[tuple], shard_tokens: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    metadata_batches = []
    id_batches = []
    buffered_tokens = 0
    for doc_metadata, ids in encoded:
        metadata_batches.append(doc_metadata)
        id_batches.append(ids)
        buffered_tokens += len(ids)
        if buffered_tokens >= shard_tokens:
            shard = (pa.concat_batches(metadata_batches), np.concatenate(id_batches))
            metadata_batches = []
            id_batches = []
            buffered_tokens = 0
            yield shard
    if buffered_tokens:
        yield pa.concat_batches(metadata_batches), np.concatenate(id_batches)


@dataclass(frozen=True)
class TokenShards:
    """Reader for the output of ``write_token_shards``. Positions are zero-based token offsets in the whole corpus."""

    spark: SparkSession
    folder: str

    @property
    def manifest(self) -> DataFrame:
        """One row per shard, with its ``file``, ``start``, ``n_tokens``, ``n_documents`` and ``n_bytes``."""
        if not is_complete(self.spark, f"{self.folder}/manifest"):
            raise FileNotFoundError(f"{self.folder} holds no finished token shards")
        return self.spark.read.schema(_MANIFEST_SCHEMA).parquet(
            f"{self.folder}/manifest"
        )

    def _from_each_shard(
        self,
        shard_fn: Callable[[_Shard], Iterable[dict]],
        schema: str,
        shard_filter: str = "true",
    ) -> DataFrame:
        folder = qualify_path(self.spark, self.folder)

        def scan_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for entry in (entry for batch in batches for entry in batch.to_pylist()):
                with _open_shard(f"{folder}/{entry['file']}", entry["start"]) as shard:
                    yield from map(pa.record_batch, shard_fn(shard))

        num_partitions = int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        return (
            self.manifest.filter(shard_filter)
            .select("file", "start")
            .repartition(num_partitions)
            .mapInArrow(scan_shards, schema)
        )

    def documents(self, packed: bool = False) -> DataFrame:
        """Return each document's ``doc_id``, ``start`` and ``ids`` (an array, or little-endian int32 bytes if packed)."""

        def decode_documents(shard: _Shard) -> Iterator[dict]:
            ids = shard.matrix.decode()
            offsets = shard.offsets
            for first, end in pairwise(
                [*run_starts(offsets[:-1] // _HANDED_ON_AT_ONCE), len(shard.doc_ids)]
            ):
                batch_ids = ids[offsets[first] : offsets[end]].astype("<i4")
                batch_offsets = offsets[first : end + 1] - offsets[first]
                ids_column = (
                    array_from_bytes(
                        batch_ids, 4 * batch_offsets, pa.large_binary()
                    ).cast("binary")
                    if packed
                    else as_lists(batch_offsets, batch_ids)
                )
                yield {
                    "doc_id": shard.doc_ids[first:end],
                    "start": shard.start + offsets[first:end],
                    "ids": ids_column,
                }

        return self._from_each_shard(
            decode_documents,
            f"doc_id long, start long, ids {'binary' if packed else 'array<int>'}",
        )

    def count(
        self, tokens: Sequence[int], start: int = 0, end: int = sys.maxsize
    ) -> DataFrame:
        """Count the ``occurrences`` of each distinct requested ``token`` in the position range ``[start, end)``.

        This costs two rank queries per bit plane in each shard that overlaps the range. Other shards are not opened.
        """
        token_ids = np.unique(np.array(tokens, np.int64))

        def count_in_shard(shard: _Shard) -> Iterator[dict]:
            yield {
                "token": token_ids,
                "occurrences": shard.matrix.count(
                    token_ids, start - shard.start, end - shard.start
                ),
            }

        overlap_filter = f"start < {end:d} AND start + n_tokens > {start:d}"
        counts = self._from_each_shard(
            count_in_shard, "token long, occurrences long", overlap_filter
        )
        zero_counts = self.spark.createDataFrame(
            pa.table({"token": token_ids, "occurrences": np.zeros_like(token_ids)})
        )
        return (
            counts.union(zero_counts)
            .groupBy("token")
            .agg(F.sum("occurrences").alias("occurrences"))
        )

    def occurrences(self, token: int, *next_tokens: int) -> DataFrame:
        """Return every ``position`` of a token, with the ``doc_id`` and the ``offset`` within that document.

        Any ``next_tokens`` must immediately follow it in the same document. Overlapping matches are all returned.
        """

        def find_matches(shard: _Shard) -> Iterator[dict]:
            matches = shard.matrix.find(np.array([token, *next_tokens]))
            for positions in np.split(
                matches, range(_HANDED_ON_AT_ONCE, len(matches), _HANDED_ON_AT_ONCE)
            ):
                doc_indices = shard.offsets.searchsorted(positions, side="right") - 1
                is_within_doc = (
                    positions + len(next_tokens) < shard.offsets[doc_indices + 1]
                )
                positions = positions[is_within_doc]
                doc_indices = doc_indices[is_within_doc]
                offsets = positions - shard.offsets[doc_indices]
                yield {
                    "position": shard.start + positions,
                    "doc_id": shard.doc_ids.take(doc_indices),
                    "offset": offsets,
                }

        return self._from_each_shard(
            find_matches, "position long, doc_id long, offset long"
        )

    def access(self, positions: DataFrame) -> DataFrame:
        """Return the ``token`` at each distinct in-bounds ``position``, opening only the shards that contain one."""
        folder = qualify_path(self.spark, self.folder)

        def look_up_tokens(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for first, end in pairwise(
                    [*run_starts(batch["start"].to_numpy()), len(batch)]
                ):
                    requested = batch["position"][first:end].to_numpy()
                    with _open_shard(
                        f"{folder}/{batch['file'][first]}",
                        batch["start"][first].as_py(),
                    ) as shard:
                        yield pa.record_batch(
                            {
                                "position": requested,
                                "token": shard.matrix.access(requested - shard.start),
                            }
                        )

        buckets_expr = f"explode(sequence(start DIV {_CHUNK_SIZE}, (start + n_tokens - 1) DIV {_CHUNK_SIZE})) AS stretch"
        requested = positions.select(col("position").cast("long")).distinct()
        requested = requested.withColumn("stretch", expr(f"position DIV {_CHUNK_SIZE}"))
        candidates = skew_join(
            requested,
            self.manifest.selectExpr("*", buckets_expr),
            "stretch",
            how="inner",
        )
        matched = candidates.filter(
            "position BETWEEN start AND start + n_tokens - 1"
        ).select("file", "start", "position")
        return matched.sortWithinPartitions("position").mapInArrow(
            look_up_tokens, "position long, token long"
        )


def write_token_shards(
    documents: DataFrame,
    vocabulary: Vocabulary,
    folder: str,
    end_id: int,
    shard_tokens: int = SHARD_TOKENS,
) -> TokenShards:
    """Tokenize each full ``text``, append ``end_id``, and write the token ids to shards ordered by ``doc_id``.

    The ids match the ``tokenizers`` library without added tokens. Documents are never split across shards, however
    long, and a shard is closed soon after it reaches ``shard_tokens``. Writing to a folder with completed shards raises
    an error, but partial output from a failed job can be overwritten. Tasks access the folder through PyArrow.

    Null or empty text encodes to just ``end_id``. Null ids sort first. Rows with the same id, including exact
    duplicates, are all written, ordered by text hash. Empty input produces no shards. Other columns are ignored
    regardless of their names.
    """
    spark = documents.sparkSession
    encoder = WordEncoder.of(vocabulary)
    if shard_tokens < 1 or not 0 <= end_id < 1 << 31:
        raise ValueError(
            "a shard needs room for a token, and the end id must be a non-negative 32-bit integer"
        )
    if is_complete(spark, f"{folder}/manifest"):
        raise FileExistsError(f"{folder} already holds token shards")
    output_path = qualify_path(spark, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partition_id = TaskContext.get().partitionId()
        token_offset = 0
        encoded = _encode_batches(
            batches, encoder, end_id, min(WORD_BATCH_SIZE, shard_tokens // 16 + 1)
        )
        for shard_index, (doc_metadata, ids) in enumerate(
            _group_into_shards(encoded, shard_tokens)
        ):
            filename = f"shard-{partition_id:06d}-{shard_index:04d}.wmx"
            size = _write_shard(f"{output_path}/{filename}", doc_metadata, ids)
            entry = dict(
                task=partition_id,
                file=filename,
                before=token_offset,
                n_tokens=len(ids),
                n_documents=len(doc_metadata),
                n_bytes=size,
            )
            yield pa.RecordBatch.from_pylist([entry])
            token_offset += len(ids)

    # Including the input partition id lets a large group of duplicate rows be split across range partitions.
    sort_keys = ("doc_id", "digest", "origin")
    keyed_docs = documents.selectExpr(
        "bigint(doc_id) AS doc_id",
        "text",
        "xxhash64(text) AS digest",
        "spark_partition_id() AS origin",
    )
    sorted_docs = keyed_docs.repartitionByRange(*sort_keys).sortWithinPartitions(
        *sort_keys
    )
    texts = sorted_docs.select("doc_id", text_or_empty("text").alias("text"))
    schema = "task long, file string, before long, n_tokens long, n_documents long, n_bytes long"
    with short_lived_shuffles(spark):
        shards = materialize(texts.mapInArrow(write_partition, schema), "shards")

    # The unpartitioned window is safe because its input has only one row per task.
    totals = shards.groupBy("task").agg(F.sum("n_tokens").alias("total"))
    offsets = totals.select(
        "task",
        (F.sum("total").over(Window.orderBy("task")) - col("total")).alias("offset"),
    )
    manifest = shards.join(offsets, "task").withColumn("start", expr("offset + before"))
    manifest.drop("task", "offset", "before").write.mode("overwrite").parquet(
        f"{folder}/manifest"
    )
    return TokenShards(spark, folder)
