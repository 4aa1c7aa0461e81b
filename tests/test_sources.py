"""Tests for landing directories, the zone file, stored tables and the catalog. Malformed lines are synthetic."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrameWriter

from flagfall.operators.zones import DuplicateZoneError
from flagfall.session import create_local_df
from flagfall.sources.bronze import LandingZone
from flagfall.sources.files import Location
from flagfall.sources.journal import Journal, PartitionOverwrite
from flagfall.sources.tables import PartitionedTable, SummaryTable
from flagfall.sources.zone_file import read_zones
from flagfall.workspace import (
    materialize,
    materialize_and_clean_up,
    scratch,
    shared_root,
)
from tests.compare import assert_same_rows, collect_tuples
from tests.samples import (
    Stopped,
    data_files,
    day,
    create_raw_df,
    ride,
    stop_after,
    table,
)

COLUMNS = {"name": "string", "pickup_date": "date"}

# Maps each raw input line to its expected parsed (vendorid, extra) values.
JSON_LINE_CASES = {
    '{"extra": " 1\\u00e9", "vendorid": "2"}': ("2", " 1é"),
    '{"vendorid": 2, "extra": { "a" : [1, true] }}': ("2", '{"a":[1,true]}'),
    '{"vendorid": "1", "vendorid": "3", "extra": "1", "extra": null}': ("3", None),
    '{"VendorID": "1", "other": {"vendorid": "4"}, "extra": "5"}\r': (None, "5"),
    '{"vendorid": "2", "extra": "1': (None, None),
    '{"vendorid": "2"} trailing': (None, None),
    '{"vendorid": "2"},{"vendorid": "3"}': (None, None),
    '[{"vendorid": "2"}]': (None, None),
    "{'vendorid': '2'}": (None, None),
    "null": (None, None),
    '{"vendorid":"1"},null],"closed":true} junk': (None, None),
    '{"vendorid":"1"},null],"more":[1': (None, None),
    '{"vendorid": 1e400, "extra": 0.0001}': ("1e400", "0.0001"),
    '{"vendorid" : -0, "extra": [12345678.90, "a\\": 1.0,"]}': (
        "-0",
        '[12345678.90,"a\\": 1.0,"]',
    ),
    '{"vendorid": 01, "extra": 1.5}': (None, None),
}


def rows(spark, *values):
    return create_local_df(spark, values, COLUMNS)


def test_line_parses_as_single_json_object_or_null_row(spark, tmp_path):
    landing_zone = LandingZone(spark, tmp_path)
    landing_zone.land_lines(
        table(
            spark, "bronze_lines", [(7, line) for line in [*JSON_LINE_CASES, "", " \t"]]
        )
    )
    assert_same_rows(
        landing_zone.read().select("run_id", "vendorid", "extra"),
        [(7, *parsed) for parsed in JSON_LINE_CASES.values()],
    )


def test_reingesting_batch_overwrites_only_its_directory(spark, tmp_path):
    landing_zone = LandingZone(spark, tmp_path)
    assert landing_zone.read().isEmpty()
    landing_zone.land_records(
        create_raw_df(spark, [ride(run_id=1), ride(run_id=2), ride(run_id=3)])
    )
    landing_zone.land_records(
        create_raw_df(spark, [ride(run_id=2, vendorid=6, extra=None)]), run_ids=[3]
    )
    assert sorted(path.name for path in tmp_path.iterdir()) == [
        "_replaced",
        "api_data_1",
        "api_data_2",
        "api_data_3",
    ]
    assert_same_rows(
        landing_zone.read().select("run_id", "vendorid"), [(1, "2"), (2, "6")]
    )
    assert '"extra"' not in "".join(
        path.read_text() for path in tmp_path.glob("api_data_2/part-*")
    )


@pytest.mark.parametrize(("renames", "vendor"), [(0, "2"), (1, "6"), (2, "6")])
def test_interrupted_reingestion_is_atomic(
    spark, tmp_path, monkeypatch, renames, vendor
):
    landing_zone = LandingZone(spark, tmp_path)
    landing_zone.land_records(create_raw_df(spark, [ride()]))
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(Location, "move_to", stop_after(renames, Location.move_to))
        landing_zone.land_records(create_raw_df(spark, [ride(vendorid=6)]))
    assert collect_tuples(LandingZone(spark, tmp_path).read().select("vendorid")) == [
        (vendor,)
    ]


def test_zone_file_columns_are_resolved_by_header(spark, tmp_path):
    path = tmp_path / "zones.csv"
    path.write_text(
        'Zone,note,LocationID,Borough\n" A, ""B""\nC",x, 1.0 ,N/A\n,x,tbd,Île \n',
        encoding="utf-8",
    )
    assert_same_rows(
        read_zones(spark, str(path)).rows,
        [(1, "N/A", ' A, "B"\nC'), (None, "Île ", None)],
    )


def test_zone_file_with_duplicate_id_is_rejected(spark, tmp_path):
    path = tmp_path / "zones.csv"
    path.write_text("LocationID,Borough,Zone\n12,A,B\n12.0,A,C\n")
    with pytest.raises(DuplicateZoneError, match="12"):
        read_zones(spark, str(path))


def test_write_overwrites_only_partitions_present_in_input(spark, tmp_path):
    target_table = PartitionedTable(spark, tmp_path / "table", COLUMNS)
    target_table.write(rows(spark, ("a", day(0)), ("b", day(1)), ("c", None)))
    unchanged_files = data_files(target_table.path) - data_files(
        target_table.path, str(day(0))
    )
    target_table.write(rows(spark, ("new", day(0))))
    assert_same_rows(target_table.read(), [("new", day(0)), ("b", day(1)), ("c", None)])
    assert_same_rows(target_table.read_partitions({None, day(5)}), [("c", None)])
    assert len(unchanged_files) == 2 and unchanged_files < data_files(target_table.path)


def test_summary_table_is_overwritten_with_single_file(spark, tmp_path):
    summary = SummaryTable(spark, tmp_path, COLUMNS)
    summary.write(rows(spark, ("old", None)))
    summary.write(rows(spark, ("a", None), ("b", None)).repartition(2))
    assert_same_rows(summary.read(), [("a", None), ("b", None)])
    assert len(list(tmp_path.glob("*.parquet"))) == 1


@pytest.mark.parametrize(
    ("renames", "is_applied"), [(0, False), (1, True), (2, True), (3, True)]
)
def test_interrupted_move_between_tables_is_atomic(
    spark, tmp_path, monkeypatch, renames, is_applied
):
    source, target = (
        PartitionedTable(spark, tmp_path / name, COLUMNS)
        for name in ("source", "target")
    )
    source.write(rows(spark, ("a", day(0))))
    journal = Journal(spark, tmp_path / "journal", {"source": source, "target": target})
    overwrites = {
        "source": PartitionOverwrite([day(0)], rows(spark)),
        "target": PartitionOverwrite([day(0)], source.read()),
    }
    with monkeypatch.context() as patch, pytest.raises(Stopped):
        patch.setattr(Location, "move_to", stop_after(renames, Location.move_to))
        journal.replace("move", overwrites)

    assert journal.has_done("move") == is_applied
    assert (source.read().count(), target.read().count()) == (
        (0, 1) if is_applied else (1, 0)
    )


def test_skewed_partition_is_written_by_multiple_tasks(spark, tmp_path, settings):
    settings("spark.sql.adaptive.advisoryPartitionSizeInBytes", 1000)
    target_table = PartitionedTable(spark, tmp_path / "table", COLUMNS)
    skewed_df = rows(
        spark, *((str(index), day(0)) for index in range(3000)), ("rare", day(1))
    )
    journal = Journal(spark, tmp_path / "journal", {"table": target_table})
    journal.replace("fill", {"table": PartitionOverwrite([day(0), day(1)], skewed_df)})
    large_partition_tasks, small_partition_tasks = (
        {
            file.name.split("-")[1]
            for file in data_files(target_table.path, str(day(days)))
        }
        for days in (0, 1)
    )
    assert len(large_partition_tasks) >= 3 and len(small_partition_tasks) == 1


def test_journal_writes_rows_once_and_deletes_only_its_own_files(
    spark, tmp_path, monkeypatch
):
    target_table = PartitionedTable(spark, tmp_path / "table", COLUMNS)
    target_table.write(rows(spark, ("by another job", day(0))))
    (external_file,) = data_files(target_table.path)
    write_calls = []
    original_write = DataFrameWriter.parquet
    monkeypatch.setattr(
        DataFrameWriter,
        "parquet",
        lambda *args: write_calls.append(original_write(*args)),
    )
    journal = Journal(spark, tmp_path / "journal", {"table": target_table})
    for name in ("first", "second"):
        journal.replace(
            name, {"table": PartitionOverwrite([day(0)], rows(spark, (name, day(0))))}
        )
    assert len(write_calls) == 2 and collect_tuples(target_table.read()) == [
        ("second", day(0))
    ]
    assert [file.name for file in (tmp_path / "journal").rglob("*.parquet")] == [
        external_file.name
    ]


def test_result_is_readable_after_intermediate_tables_are_deleted(spark):
    intermediate_dfs = []

    def compute():
        intermediate_dfs.append(materialize(spark.range(3)))
        return intermediate_dfs[0].filter("id > 0")

    assert materialize_and_clean_up(compute).count() == 2
    assert not any(
        Location(spark, file).exists() for file in intermediate_dfs[0].inputFiles()
    )


def test_materialize_writes_to_shared_directory(spark):
    files = materialize(spark.range(3)).inputFiles()
    assert files and all(
        shared_root(spark).removeprefix("file:") in file for file in files
    )


def test_shared_root_raises_on_cluster_without_checkpoint_directory():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_root(SimpleNamespace(sparkContext=context, conf={}))


def test_scratch_removes_only_its_own_directory(spark, tmp_path):
    (tmp_path / "kept").touch()
    with scratch(spark, str(tmp_path)) as scratch_dir:
        Path(scratch_dir.path, "work").touch()
    with pytest.raises(FileExistsError), Location(spark, tmp_path).temporary():
        pass
    assert [path.name for path in tmp_path.iterdir()] == ["kept"]
