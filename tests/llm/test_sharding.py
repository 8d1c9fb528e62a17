import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    make_document_rows,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import (
    assert_matches_sql,
    sample_data_dir,
    connect_duckdb,
    fail_first_attempt,
    collect_rows,
    settings,
    read_table_rows,
)
from zonesift.llm.queries import BYTE_BALANCED_SHARDS_SQL, document_shards
from zonesift.llm.sharding import assign_shards, write_shards


def size(text: str | None) -> int:
    return len((text or "").encode()) + 1


def reference_shards(rows: list[tuple], shards: int) -> list[tuple]:
    total_bytes = sum(size(row[1]) for row in rows)
    byte_offset = 0
    shard_row_counts = Counter()
    assignments = []
    for doc_id, text, _ in sorted(
        rows, key=lambda row: (row[0] is not None, row[0], size(row[1]))
    ):
        shard = (2 * byte_offset + size(text)) * shards // (2 * total_bytes)
        assignments.append((shard, shard_row_counts[shard], doc_id, size(text)))
        shard_row_counts[shard] += 1
        byte_offset += size(text)
    return assignments


def collect_shard_assignments(sharded_df) -> list[tuple]:
    return [
        (*assignment, size(text))
        for *assignment, text in collect_rows(
            sharded_df, "shard", "slot", "doc_id", "text"
        )
    ]


@pytest.mark.parametrize("partitions", ["1", "7"])
def test_edge_case_shards_match_cumulative_sum_reference(spark, partitions):
    rows = (
        make_document_rows(generate_prose(seed, 10 * seed) for seed in range(100))
        + EDGE_CASE_DOCUMENTS
    )
    documents_df = with_conflicting_columns(
        fail_first_attempt(make_documents_df(spark, rows)),
        "row key size range position shard",
    )
    with settings(spark, {"spark.sql.shuffle.partitions": partitions}):
        sharded_df = assign_shards(documents_df, 5)
        assert collect_shard_assignments(sharded_df) == reference_shards(rows, 5)
    assert sharded_df.columns == [*documents_df.drop("shard").columns, "shard", "slot"]


def test_duplicate_rows_are_split_evenly_across_shards(spark):
    sharded_df = assign_shards(make_documents_df(spark, [(1, "same", "a")] * 900), 3)
    assert collect_rows(sharded_df, "shard", "slot") == [
        (shard, slot) for shard in range(3) for slot in range(300)
    ]


def test_sums_beyond_a_petabyte_do_not_overflow(spark):
    sharded_df = assign_shards(spark.range(4), 1 << 20, ["id"], lit(1 << 50))
    assert collect_rows(sharded_df, "shard") == [(step << 17,) for step in (1, 3, 5, 7)]


def test_empty_input_yields_no_shards(spark):
    assert assign_shards(make_documents_df(spark, []), 4).collect() == []


def test_writes_one_sorted_file_per_small_shard(spark, tmp_path):
    write_shards(
        assign_shards(
            make_documents_df(spark, make_document_rows(["text"] * 40)[::-1]), 4
        ),
        str(tmp_path / "shards"),
    )
    files = sorted((tmp_path / "shards").glob("shard=*/*.parquet"))
    doc_ids_per_file = [pq.read_table(file)["doc_id"].to_pylist() for file in files]
    assert doc_ids_per_file == [
        [*range(start, start + 10)] for start in (0, 10, 20, 30)
    ]


def test_large_shard_is_written_in_order_by_multiple_tasks(spark, tmp_path):
    sharded_df = assign_shards(
        make_documents_df(spark, make_document_rows(["text"] * 400)[::-1]), 1
    )
    multi_partition_conf = {
        "spark.sql.shuffle.partitions": "5",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, multi_partition_conf):
        write_shards(sharded_df, str(tmp_path / "shards"))
    files = sorted((tmp_path / "shards").glob("shard=0/*.parquet"))
    assert len(files) == 5
    assert [
        doc_id for file in files for doc_id in pq.read_table(file)["doc_id"].to_pylist()
    ] == [*range(400)]


def test_sample_data_manifest_matches_reference_sql_and_checksums(spark):
    data_dir = sample_data_dir("sf0.01")
    manifest_df = document_shards(spark, data_dir)
    assert_matches_sql(
        manifest_df["doc_id", "size", "shard", "slot"],
        connect_duckdb(data_dir),
        BYTE_BALANCED_SHARDS_SQL,
    )
    checksums = [
        (row["doc_id"], zlib.crc32(row["text"].encode()))
        for row in read_table_rows(data_dir, "documents")
    ]
    assert collect_rows(manifest_df, "doc_id", "text_crc32") == checksums
