"""Test the table store, service client and file readers. Addresses, keys and payloads are synthetic; no network is used."""

import io
import json
import random
import urllib.error
import urllib.request
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from parcelstar.concurrency import run_concurrently
from parcelstar.scratch import (
    removing_scratch_tables,
    materialize_as_parquet,
    get_shared_folder,
)
from parcelstar.sources.formats import CSV
from parcelstar.sources.json_arrays import read_array_objects
from parcelstar.sources.json_files import (
    read_record_arrays,
    read_record_lines,
    write_record_lines,
)
from parcelstar.sources.store import TableStore
from tests.building import day, make_df, records, collect_sorted, settings


def test_scratch_folder_is_under_configured_checkpoint_dir(spark):
    assert spark.conf.get("spark.checkpoint.dir") in get_shared_folder(spark)


def test_job_removes_only_its_own_scratch_tables(spark):
    existing_df = materialize_as_parquet(spark.range(1))
    with removing_scratch_tables():
        job_files = materialize_as_parquet(spark.range(1)).inputFiles()
    assert job_files and not any(
        Path(file.removeprefix("file:")).exists() for file in job_files
    )
    assert existing_df.count() == materialize_as_parquet(spark.range(1)).count() == 1


def test_get_shared_folder_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(
        master="yarn", getCheckpointDir=lambda: None, setCheckpointDir=pytest.fail
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_run_concurrently_propagates_exceptions(spark):
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)


def test_written_tables_are_invisible_until_committed(spark, store):
    store.publish("a", spark.range(1))
    uncommitted = store.write_all({"a": spark.range(2), "b": spark.range(3)})
    assert {
        name: df.count()
        for name, df in TableStore(spark, store.root).read_all().items()
    } == {"a": 1}
    old_folders = store.folders(store.tables["a"])
    store.commit(uncommitted)
    assert {
        name: df.count()
        for name, df in TableStore(spark, store.root).read_all().items()
    } == {"a": 2, "b": 3}
    assert store.superseded_folders() == old_folders


def test_commit_from_stale_writer_is_rejected(spark, store):
    stale_store = TableStore(spark, store.root)
    store.publish("a", spark.range(1))
    with pytest.raises(FileExistsError):
        stale_store.publish("a", spark.range(2))
    assert TableStore(spark, store.root).read("a").count() == 1


def test_partition_overwrite_preserves_other_partitions(spark, store):
    def overwrite_partitions(rows, partitions):
        store.commit(
            {"t": store.write_parts("t", make_df(spark, "p string, n int", rows), "p")},
            partitions,
        )

    overwrite_partitions([("a", 1), ("b", 2), ("c", 3)], {"a", "b", "c"})
    overwrite_partitions([("a", 4)], {"a", "b"})
    assert collect_sorted(store.read("t")) == [("a", 4), ("c", 3)]
    assert collect_sorted(store.read("t", ["c"])) == [("c", 3)]


def test_commit_batch_appends_to_unpartitioned_table(spark, store):
    store.publish("log", spark.range(2))
    store.publish("state", spark.range(2))
    store.commit_batch(0, {"log": spark.range(1)})
    assert {name: df.count() for name, df in store.read_all().items()} == {
        "log": 3,
        "state": 2,
    }


def test_commit_batch_compacts_parts_and_applied_batch_ids(spark, store):
    for batch_id in [*range(9, 17), *range(9), 20]:
        store.commit_batch(
            batch_id, {"log": spark.range(batch_id, batch_id + 1, numPartitions=1)}
        )
    assert collect_sorted(store.read("log")) == list(zip([*range(17), 20]))
    assert len(store.tables["log"].parts) == 4 and list(store.notes.values()) == [
        [[0, 16], [20, 20]]
    ]
    assert [store.has_applied(batch_id) for batch_id in (0, 16, 17, 20)] == [
        True,
        True,
        False,
        True,
    ]


def test_csv_is_quoted_only_where_needed(spark, store):
    df = make_df(
        spark,
        "a string, b string, c string, d string, e double",
        [(" x ", 'a"b,', "", None, 1.0)],
    )
    (folder,) = store.folders(store.write("t", df.coalesce(1), file_format=CSV))
    (file,) = Path(folder.removeprefix("file:")).glob("*.csv")
    assert file.read_text() == 'a,b,c,d,e\n x ,"a""b,",,,1.0\n'


def test_json_lines_round_trip_is_lossless(spark, tmp_path):
    records_df = records(
        spark,
        {
            "zip_code": "00123",
            "features": '{"a": tr',
            "names": [None, ""],
            "latitude": 0.1 + 0.2,
            "county": "a\nb",
        },
        {
            "tax_assessment": {
                "2021": {"value": None},
                "2022": None,
                "2023": {"value": 7.0},
            },
            "names": None,
        },
        {},
    )
    write_record_lines(records_df, str(tmp_path / "lines"))
    assert collect_sorted(
        read_record_lines(spark, str(tmp_path / "lines"))
    ) == collect_sorted(records_df)


def test_compressed_json_lines_are_split_into_files_for_parallel_reads(spark, tmp_path):
    folder = tmp_path / "lines"
    write_record_lines(
        spark.range(120_000, numPartitions=1).toDF("record_no"),
        str(folder),
        compressed=True,
    )
    assert len(list(folder.glob("part-*.json.gz"))) == 3
    assert (
        read_record_lines(spark, str(folder)).select("record_no").distinct().count()
        == 120_000
    )


def test_json_arrays_are_read_in_file_order(spark, tmp_path):
    (tmp_path / "b.json").write_text(json.dumps([{"id": "third", "zipCode": "00123"}]))
    (tmp_path / "a.json").write_text(
        json.dumps([{"id": "first"}, "stray", {"id": "second", "zipCode": 1}], indent=4)
    )
    records_df = read_record_arrays(spark, str(tmp_path))
    assert [
        row[1:]
        for row in collect_sorted(records_df, "record_no", "property_id", "zip_code")
    ] == [
        ("first", None),
        ("second", None),
        ("third", "00123"),
    ]


def test_json_array_file_can_exceed_variant_size_limit(spark, tmp_path):
    (tmp_path / "a.json").write_text(json.dumps([{"unknown": "x" * (1 << 20)}] * 140))
    assert read_record_arrays(spark, str(tmp_path)).count() == 140


@pytest.mark.parametrize("content", ['[{"id": "cut off', '{"error": "no"}'])
def test_read_record_arrays_raises_on_invalid_json_array(spark, tmp_path, content):
    (tmp_path / "a.json").write_text(content)
    with pytest.raises(Exception, match="Not a JSON array"):
        read_record_arrays(spark, str(tmp_path)).collect()


def test_block_read_returns_all_array_objects_in_order(spark, tmp_path):
    rng = random.Random(2)

    def random_text():
        return "".join(rng.choices('{}[]"\\,é ', k=rng.choice([0, 3, 3, 150])))

    elements = [
        rng.choice(
            [
                {random_text(): [{"a": random_text()}]},
                {"b": random_text()},
                {},
                random_text(),
                [{}],
                1,
            ]
        )
        for _ in range(60)
    ]
    arrays = [
        [random_text(), *elements],
        [{}],
        ["no objects", random_text() * 9],
        elements[:9],
    ]
    for file_index, array in enumerate(arrays):
        (tmp_path / f"{file_index}.json").write_text(
            json.dumps(array, indent=file_index or None, ensure_ascii=False)
        )
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 120}):
        actual = collect_sorted(
            read_array_objects(spark, str(tmp_path), 12),
            "file_id",
            "index",
            F.to_json("record"),
        )
    assert [
        (file_id, index, json.loads(record)) for file_id, index, record in actual
    ] == [
        (file_id, *indexed_object)
        for file_id, array in enumerate(arrays, 1)
        for indexed_object in enumerate(
            element for element in array if isinstance(element, dict)
        )
    ]


@pytest.mark.parametrize("content", ['[{}, {"id": "cut', "[{}, 1{}]", "[{}]{"])
def test_block_read_raises_on_malformed_json_array(spark, tmp_path, content):
    (tmp_path / "a.json").write_text(content)
    with pytest.raises(Exception, match="Not a JSON array"):
        read_array_objects(spark, str(tmp_path), max_whole_bytes=0).count()
