"""Tests for Arrow IPC stream files: the write commit protocol and parallel reads of file splits."""

import time
from concurrent.futures import ThreadPoolExecutor
from datetime import datetime

import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql.functions import spark_partition_id

from tests.support import (
    assert_same_rows,
    list_data_files,
    fail_first_attempt,
    make_df,
    measuring,
    collect_rows,
    settings,
)
from zonesift.schemas import parse_schema
from zonesift.sources.arrow import (
    ArrowShardSink,
    build_split_index,
    read_arrow_shards,
    write_arrow_shards,
)
from zonesift.sources.arrow_splits import plan_splits, read_split
from zonesift.sources.parquet import write_parquet

SCAN_SCHEMA = parse_schema("domain country_dm ip_int refresh_date")
SAMPLE_TIMESTAMP = datetime(2024, 3, 10, 2, 30, 0, 123456)


def serialize_batches(
    batches: list[pa.RecordBatch], new_writer=pa.ipc.new_stream, **options
) -> bytes:
    sink = pa.BufferOutputStream()
    with new_writer(
        sink, batches[0].schema, options=pa.ipc.IpcWriteOptions(**options)
    ) as writer:
        for batch in batches:
            writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def make_batches(num_batches: int, batch_size: int = 50) -> list[pa.RecordBatch]:
    id_ranges = [
        range(start, start + batch_size)
        for start in range(0, num_batches * batch_size, batch_size)
    ]
    return [
        pa.record_batch({"domain": [f"{n}.test" for n in ids], "ip_int": [*ids]})
        for ids in id_ranges
    ]


def read_in_splits(content: bytes, split_bytes: int) -> list[list[dict]]:
    file = pa.BufferReader(content)
    splits = plan_splits(file, split_bytes, "the file")
    return [
        [row for batch in read_split(file, ranges) for row in batch.to_pylist()]
        for ranges in splits
    ]


def test_shards_round_trip_with_task_retries_and_overwrite_existing_data(
    spark, tmp_path
):
    scans = [("a/1", "x.test", "", 2**32 - 1, SAMPLE_TIMESTAMP)] * 2 + [
        ("b", "y.test", "None", None, None)
    ]
    write_arrow_shards(
        make_df(spark, "shard domain", [("old", "gone.test")] * 20),
        str(tmp_path),
        SCAN_SCHEMA,
    )
    df = fail_first_attempt(
        make_df(spark, f"shard {' '.join(SCAN_SCHEMA.names)}", scans)
    )
    output_dir = tmp_path / write_arrow_shards(df, str(tmp_path), SCAN_SCHEMA)
    assert_same_rows(read_arrow_shards(spark, str(tmp_path), SCAN_SCHEMA), scans)
    assert {file.suffix or file.name for file in output_dir.iterdir()} == {
        ".arrow",
        ".json",
        "_COMPLETE",
    }
    for file in output_dir.glob("*.arrow"):
        schema = pa.ipc.open_stream(file).schema
        assert (schema.names, schema.field("refresh_date").type) == (
            SCAN_SCHEMA.names,
            pa.timestamp("ns"),
        )


@pytest.mark.parametrize("earlier", [[], [("old", "kept.test")]])
def test_job_failure_after_some_tasks_finish_leaves_no_partial_output(
    spark, tmp_path, earlier
):
    def fail_after_file_is_staged(batches):
        yield from batches
        for _ in range(600 if TaskContext.get().partitionId() else 0):
            if any(
                file.read_bytes().endswith(b"\xff" * 4 + b"\0" * 4)
                for file in tmp_path.glob("*/_drafts*/*")
            ):
                raise OSError("failed after another task had written")
            time.sleep(0.1)

    if earlier:
        write_arrow_shards(
            make_df(spark, "shard domain", earlier), str(tmp_path), SCAN_SCHEMA
        )
    files_before = {file for file in tmp_path.rglob("*") if file.is_file()}
    df = spark.range(2, numPartitions=2).selectExpr(
        "'new' AS shard", "string(id) AS domain"
    )
    with pytest.raises(Exception, match="failed after another task had written"):
        write_arrow_shards(
            df.mapInArrow(fail_after_file_is_staged, df.schema),
            str(tmp_path),
            SCAN_SCHEMA,
        )
    assert {file for file in tmp_path.rglob("*") if file.is_file()} == files_before
    assert (
        collect_rows(
            read_arrow_shards(spark, str(tmp_path), SCAN_SCHEMA), "shard", "domain"
        )
        == earlier
    )


def test_only_committed_task_attempt_is_published_and_failed_commit_is_rolled_back(
    tmp_path, monkeypatch
):
    monkeypatch.setattr(
        TaskContext, "get", lambda: type("Task", (), {"partitionId": lambda: 0})
    )
    for output_dir, should_fail in (
        (tmp_path / "committed", False),
        (tmp_path / "aborted", True),
    ):
        writer = ArrowShardSink({"path": output_dir.as_uri()}).writer(
            parse_schema("shard domain"), overwrite=False
        )
        _, retry = (
            writer.write(
                iter([pa.record_batch({"shard": ["a", "b"], "domain": [n, n]})])
            )
            for n in "12"
        )
        if should_fail:
            (output_dir / [*retry.names][-1]).unlink()
            with pytest.raises(FileNotFoundError):
                writer.commit([retry])
            writer.abort([retry, None])
            assert not any(output_dir.iterdir())
        else:
            writer.commit([retry])
            published = [
                pa.ipc.open_stream(file).read_all().to_pydict()
                for file in output_dir.rglob("*.arrow")
            ]
            assert published == [{"domain": ["2"]}] * 2


def test_sink_rejects_existing_directory(tmp_path):
    with pytest.raises(FileExistsError):
        ArrowShardSink({"path": tmp_path.as_uri()}).writer(
            parse_schema("shard domain"), overwrite=True
        )


@pytest.mark.parametrize(
    "options", [{"compression": "gzip"}, {"maxRecordsPerFile": "0"}], ids=str
)
def test_invalid_options_are_rejected_before_creating_output(tmp_path, options):
    with pytest.raises(ValueError, match="must be"):
        ArrowShardSink({"path": (tmp_path / "new").as_uri(), **options}).writer(
            SCAN_SCHEMA, overwrite=False
        )
    assert not any(tmp_path.iterdir())


def test_read_rejects_partially_committed_output(spark, tmp_path, monkeypatch):
    writer = ArrowShardSink({"path": (tmp_path / "new").as_uri()}).writer(
        parse_schema("shard domain"), overwrite=False
    )
    with monkeypatch.context() as patch:
        patch.setattr(
            TaskContext, "get", lambda: type("Task", (), {"partitionId": lambda: 0})
        )
        commit_message = writer.write(
            iter(
                [pa.record_batch({"shard": ["a", "b"], "domain": ["x.test", "y.test"]})]
            )
        )
    (tmp_path / "new" / [*commit_message.names][-1]).unlink()
    with pytest.raises(FileNotFoundError):
        writer.commit([commit_message])
    assert len([*tmp_path.rglob("*.arrow")]) == 1
    with pytest.raises(ValueError, match="is incomplete"):
        read_arrow_shards(spark, str(tmp_path / "new"), SCAN_SCHEMA)


def test_read_rejects_export_with_truncated_or_missing_file(spark, tmp_path):
    write_arrow_shards(
        make_df(spark, "shard domain", [("a", "x.test"), ("b", "y.test")]),
        str(tmp_path),
        SCAN_SCHEMA,
    )
    file = min(tmp_path.rglob("*.arrow"))
    (_, schema_end), _ = next(
        plan_splits(pa.BufferReader(file.read_bytes()), 1, file.name)
    )
    file.write_bytes(file.read_bytes()[:schema_end])
    assert not pa.ipc.open_stream(file).read_all()
    with pytest.raises(ValueError, match=file.name):
        read_arrow_shards(spark, str(tmp_path), SCAN_SCHEMA)
    file.unlink()
    with pytest.raises(ValueError, match=file.name):
        read_arrow_shards(spark, str(tmp_path), SCAN_SCHEMA)


def test_shard_rolls_over_to_new_file_at_row_limit(spark, tmp_path):
    df = spark.range(23, numPartitions=1).selectExpr(
        "IF(id < 20, 'a', NULL) AS shard", "id AS ip_int"
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        write_arrow_shards(df, str(tmp_path), SCAN_SCHEMA, max_rows_per_file=10)
    assert [
        len(pa.ipc.open_stream(file).read_all())
        for file in sorted(tmp_path.rglob("*.arrow"))
    ] == [3, 10, 10]
    stored_df = read_arrow_shards(spark, str(tmp_path), SCAN_SCHEMA).selectExpr(
        "shard = 'a'", "ip_int"
    )
    assert_same_rows(stored_df, [(i < 20, i) for i in range(23)])


def test_compressed_files_are_smaller_and_splittable(spark, tmp_path):
    df = spark.range(30_000, numPartitions=1).selectExpr(
        "'a' AS shard", "repeat('x', 60) AS domain", "id AS ip_int"
    )
    sizes = {}
    for codec in (None, "lz4", "zstd"):
        output_dir = write_arrow_shards(df, str(tmp_path), SCAN_SCHEMA, codec)
        sizes[codec] = sum(
            file.stat().st_size for file in (tmp_path / output_dir).glob("*.arrow")
        )
    assert max(sizes["lz4"], sizes["zstd"]) < sizes[None] / 4
    assert build_split_index(spark, str(tmp_path), split_bytes=1).count() == 3
    assert_same_rows(
        read_arrow_shards(
            spark, str(tmp_path), parse_schema("domain ip_int"), split_bytes=1
        ),
        df,
    )


def test_read_split_decodes_only_selected_columns():
    batch = pa.record_batch(
        {
            "kind": pa.array(["a", "b"]).dictionary_encode(),
            "ip_int": [1, 2],
            "domain": ["x", "y"],
        }
    )
    file = pa.BufferReader(serialize_batches([batch], compression="zstd"))
    (ranges,) = plan_splits(file, 1, "the file")
    assert [*read_split(file, ranges, lambda name: name == "ip_int")] == [
        batch.select(["ip_int"])
    ]
    assert sum(map(len, read_split(file, ranges, lambda name: False))) == 2


def test_write_succeeds_from_non_main_thread(spark, tmp_path):
    with ThreadPoolExecutor(1) as pool:
        pool.submit(
            write_arrow_shards,
            make_df(spark, "domain", ["a.test"]),
            str(tmp_path),
            SCAN_SCHEMA,
        ).result()
    assert collect_rows(
        read_arrow_shards(spark, str(tmp_path), SCAN_SCHEMA), "domain"
    ) == [("a.test",)]


def test_empty_write_overwrites_existing_data(spark, tmp_path):
    for rows in ([("old", "gone.test")], []):
        write_arrow_shards(
            make_df(spark, "shard domain", rows), str(tmp_path), SCAN_SCHEMA
        )
    assert read_arrow_shards(spark, str(tmp_path), SCAN_SCHEMA).isEmpty()


def test_external_shards_are_conformed_to_schema(spark, tmp_path):
    timestamps = pa.array(
        [pa.scalar(SAMPLE_TIMESTAMP, pa.timestamp("ns")).value + 789, None],
        pa.timestamp("ns"),
    )
    table = pa.table(
        {"refresh_date": timestamps, "country-dm": ["XA", None], "extra": [1, 2]}
    )
    (tmp_path / "box 7%.arrow").write_bytes(
        serialize_batches(table.to_batches(max_chunksize=1))
    )
    shards_df = read_arrow_shards(spark, str(tmp_path), SCAN_SCHEMA)
    assert collect_rows(shards_df) == [
        ("box 7%", None, None, None, None),
        ("box 7%", None, "XA", None, SAMPLE_TIMESTAMP),
    ]


def test_single_file_is_converted_in_parallel_and_only_split_index_is_shuffled(
    spark, tmp_path
):
    (tmp_path / "one.arrow").write_bytes(serialize_batches(make_batches(40)))
    with settings(spark, {"spark.sql.shuffle.partitions": "4"}), measuring(
        spark
    ) as metrics:
        df = read_arrow_shards(
            spark, str(tmp_path / "one.arrow"), SCAN_SCHEMA, split_bytes=5000
        )
        stored_df = write_parquet(
            df.withColumn("task", spark_partition_id()), str(tmp_path / "parquet")
        )
    assert len(list_data_files(tmp_path)) == 4
    assert (
        max(row["count"] for row in stored_df.groupBy("task").count().collect())
        < 2000 / 2
    )
    assert (
        metrics["rows_shuffled"]
        == build_split_index(spark, str(tmp_path), split_bytes=5000).count()
        < 40
    )
    assert_same_rows(
        stored_df.select("shard", "domain", "ip_int"),
        [("one", f"{n}.test", n) for n in range(2000)],
    )


@pytest.mark.parametrize("split_bytes", [1, 3000, 1 << 30])
@pytest.mark.parametrize(
    "options",
    [
        {},
        {"compression": "zstd"},
        {"use_legacy_format": True},
        {"new_writer": pa.ipc.new_file},
    ],
    ids=str,
)
def test_splits_cover_each_row_exactly_once_across_ipc_formats(options, split_bytes):
    batches = make_batches(10)
    batches.insert(3, batches[0][:0])
    splits = read_in_splits(serialize_batches(batches, **options), split_bytes)
    assert sum(splits, []) == pa.Table.from_batches(batches).to_pylist()
    assert (len(splits) == 1) == (split_bytes == 1 << 30)


@pytest.mark.parametrize("deltas", [False, True])
def test_split_includes_dictionaries_active_at_its_start(deltas):
    def make_dictionary_array(letters: str) -> pa.Array:
        return pa.DictionaryArray.from_arrays(
            pa.array([0, len(letters) - 1], pa.int32()), [*letters]
        )

    dictionary_pairs = zip(
        ["a", "ab", "abc", "x", "xy", "xy"],
        ["p", "p", "q", "qr", "qr", "s"],
        strict=True,
    )
    batches = [
        pa.record_batch(
            {"one": make_dictionary_array(a), "other": make_dictionary_array(b)}
        )
        for a, b in dictionary_pairs
    ]
    splits = read_in_splits(
        serialize_batches(batches, emit_dictionary_deltas=deltas), split_bytes=1
    )
    assert splits == [batch.to_pylist() for batch in batches]


def test_reads_header_larger_than_read_buffer():
    wide_batch = pa.record_batch({f"column_{i}": [i] for i in range(500)})
    assert (
        read_in_splits(serialize_batches([wide_batch, wide_batch]), split_bytes=1)
        == [wide_batch.to_pylist()] * 2
    )


def test_accepts_missing_end_of_stream_marker_but_rejects_malformed_streams():
    content = serialize_batches(make_batches(2))
    assert len(read_in_splits(content[:-8], split_bytes=1)) == 2
    # Intentionally malformed files.
    for malformed in (
        content[:-9],
        content[:-1200],
        content[:10],
        b"",
        b"no stream at all",
        content[:-8] + content,
    ):
        with pytest.raises(ValueError, match="the file is"):
            read_in_splits(malformed, split_bytes=1)
