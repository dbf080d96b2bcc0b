"""Test warehouse tables, scratch storage and landing file readers."""

from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import isnull, when

from tests.helpers import assert_same_rows, make_df, unreadable
from tillstar.session import materialize, scratch_path, run_concurrently
from tillstar.sources import warehouse
from tillstar.sources.files import Location
from tillstar.sources.landing import Landing
from tillstar.sources.warehouse import MissingTable, Table

ID_VALUE_SCHEMA = "id bigint, value string"


@pytest.fixture
def table(spark, tmp_path):
    return Table(spark, str(tmp_path / "table"))


def test_replacing_table_from_itself_preserves_reader_snapshot(spark, table):
    assert table.replace(spark.range(3)) == 3
    snapshot_df = table.read()
    table.replace(snapshot_df.selectExpr("id + 10 AS id"))
    assert_same_rows(table.read(), [(10,), (11,), (12,)])
    assert_same_rows(snapshot_df, [(0,), (1,), (2,)])
    assert [Path(folder).name for folder in table.unused_folders()] == [
        Path(snapshot_df.inputFiles()[0]).parents[1].name
    ]


def test_failed_write_commits_no_rows_or_watermarks(spark, table):
    failing_df = spark.range(0, 100, numPartitions=4).selectExpr(
        "if(id < 99, id, raise_error('disk on fire')) AS id"
    )
    with pytest.raises(Exception, match="disk on fire"):
        table.replace(failing_df)
    with pytest.raises(MissingTable):
        table.read()

    table.append(spark.range(2), high_water="id", batch=0)
    with pytest.raises(Exception, match="disk on fire"):
        table.append(failing_df, high_water="id", batch=1)
    with pytest.raises(ValueError, match="Expected 6 rows"):
        table.replace(spark.range(5), expected_rows=6)
    assert_same_rows(table.read(), [(0,), (1,)])
    assert table.marks() == {"id": "1", "batch": 0}


def test_high_water_mark_never_decreases(spark, table):
    for id_range, expected_mark in [
        ((0, 0), None),
        ((0, 10), "9"),
        ((10, 101), "100"),
        ((20, 30), "100"),
        ((0, 0), "100"),
    ]:
        table.append(spark.range(*id_range), high_water="id")
        assert table.marks()["id"] == expected_mark
    assert table.compact() == 111 and table.marks()["id"] == "100"


@pytest.mark.parametrize("keys_per_range", [1, 2**22])
def test_upsert_inserts_updates_and_deletes_for_any_key_range_size(
    spark, table, monkeypatch, keys_per_range
):
    monkeypatch.setattr(warehouse, "KEYS_PER_RANGE", keys_per_range)
    expected, boundary_batch = {}, {-(2**63): "e", 2**63 - 1: "e"}
    batches = [
        {1: "a", 2: "a", 9: None},
        {None: "b"},
        {1: None},
        {1: "c"},
        {2: None, None: "d"},
        {},
        {None: None},
    ]
    for batch in [*batches, {1: None}, boundary_batch, boundary_batch | {0: "f"}]:
        changes_df = make_df(spark, ID_VALUE_SCHEMA, batch.items()).withColumn(
            "_change", when(isnull("value"), "DELETE")
        )
        assert table.upsert(changes_df, ["id"]) == len(batch)
        expected = {key: value for key, value in (expected | batch).items() if value}
        assert_same_rows(table.read(), expected.items())
        assert_same_rows(
            table.matching(changes_df.select("id")),
            [row for row in batch.items() if row[1]],
        )


def test_upsert_reads_and_rewrites_only_affected_key_ranges(spark, table, monkeypatch):
    monkeypatch.setattr(warehouse, "KEYS_PER_RANGE", 500)
    table.upsert(spark.range(10_000).selectExpr("id", "'old' AS value"), ["id"])
    files_before = set(table.read().inputFiles())
    batch_df = make_df(spark, ID_VALUE_SCHEMA, [(5000, "new")])
    (affected_file,) = set(table.matching(batch_df.select("id")).inputFiles())
    unaffected_files = files_before - {affected_file}
    assert len(unaffected_files) > 10

    with unreadable(unaffected_files):
        table.upsert(batch_df, ["id"])
        assert_same_rows(table.matching(batch_df.select("id")), batch_df)

    assert files_before - set(table.read().inputFiles()) == {affected_file}
    assert_same_rows(table.read().groupBy("value").count(), [("old", 9999), ("new", 1)])
    assert (
        str(Path(affected_file.removeprefix("file://")).parent)
        in table.unused_folders()
    )


def test_upsert_creates_ranges_for_new_keys(spark, table, monkeypatch):
    monkeypatch.setattr(warehouse, "KEYS_PER_RANGE", 500)
    table.replace(spark.range(10), key="id")
    table.upsert(spark.range(5, 5000), ["id"])
    assert table.pieces() > 5 and table.read().count() == 5000


def test_concurrent_appends_are_serialized(spark, table):
    run_concurrently(
        spark,
        [partial(table.append, spark.range(start, start + 1)) for start in range(8)],
    )
    assert_same_rows(table.read(), spark.range(8))


def test_append_rejects_schema_mismatch(spark, table):
    table.append(make_df(spark, ID_VALUE_SCHEMA, [(1, "a")]))
    with pytest.raises(ValueError, match="do not have the columns"):
        table.append(make_df(spark, "id bigint, value bigint", [(1, 2)]))


def test_upsert_and_compaction_preserve_schema_and_partitioning(spark, table):
    table.replace(
        make_df(spark, ID_VALUE_SCHEMA, [(1, "a"), (-1, "b")]), partition_by=["id"]
    )
    table.upsert(make_df(spark, ID_VALUE_SCHEMA, [(2, "a")]), ["value"])
    table.compact()
    assert table.read().dtypes == [("id", "bigint"), ("value", "string")]
    assert {Path(file).parent.name for file in table.read().inputFiles()} == {
        "id=-1",
        "id=2",
    }


def test_creating_existing_manifest_version_fails(spark, tmp_path):
    manifest = Location(spark, str(tmp_path / "1.json"))
    manifest.create(b"first")
    with pytest.raises(FileExistsError):
        manifest.create(b"second")
    assert Location(spark, str(tmp_path)).read_last("*.json") == "first"


def test_materialize_writes_to_checkpoint_dir(spark):
    assert all(
        spark.conf.get("spark.checkpoint.dir") in file
        for file in materialize(spark.range(3)).inputFiles()
    )


@pytest.mark.parametrize(
    "master", ["yarn", "spark://example:7077", "local-cluster[2,1,1024]"]
)
def test_scratch_path_requires_checkpoint_dir_on_cluster(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch_path(session, "step")


@pytest.mark.parametrize("file_format", ["json", "orc", "csv"])
def test_landing_reads_non_parquet_formats(spark, messy_dir, tmp_path, file_format):
    order_items_df = Landing(spark, messy_dir).read("order_items")
    options = {"header": "true"}
    order_items_df.write.options(**options).save(
        str(tmp_path / f"raw_order_items.{file_format}"), file_format
    )
    landing = Landing(spark, str(tmp_path), file_format, options)
    assert landing.has("order_items") and not landing.has("orders")
    assert_same_rows(landing.read("order_items"), order_items_df)
