"""Tests for the table store, scratch storage, CSV I/O and database. All file contents are synthetic."""

import csv
import re
from dataclasses import replace
from datetime import datetime
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F
from pyspark.sql.functions import concat, lit, raise_error, spark_partition_id

from intake_analytics.concurrency import run_concurrently
from intake_analytics.operators.upsert import read_affected_rows, upsert
from intake_analytics.schemas import DOUBLE, INT, LONG, STRING, TIMESTAMP, schema
from intake_analytics.sources import scratch
from intake_analytics.sources.csv_export import CsvExport
from intake_analytics.sources.database import (
    SETTINGS_PREFIX,
    Database,
    DatabaseUnreachableError,
)
from intake_analytics.sources.deliveries import Delivery, DeliveryError
from intake_analytics.sources.store import Table, IncompleteWriteError
from tests.compare import assert_same_rows
from tests.helpers import (
    FailingStore,
    PlannedFailure,
    create_df,
    get_physical_plan,
    collect_rows,
    settings,
    write_lines,
)

NOTES_TABLE = Table(
    "layer", "notes", schema(text=STRING, part=INT), partition_by="part"
)
PAIRS_SCHEMA = schema(id=STRING, name=STRING)


@pytest.fixture
def notes(spark):
    return lambda *rows: create_df(spark, rows, NOTES_TABLE.schema)


def test_missing_table_raises_on_read_but_not_on_read_or_empty(store):
    assert store.read_or_empty(NOTES_TABLE).dtypes == [
        ("text", "string"),
        ("part", "int"),
    ]
    with pytest.raises(AnalysisException):
        store.read(NOTES_TABLE)


def test_replace_overwrites_entire_table(store, notes):
    store.replace(NOTES_TABLE, notes(("old", 1), ("old", 2)))
    assert store.replace(NOTES_TABLE, notes(("new", 2))) == 1
    assert collect_rows(store.read(NOTES_TABLE)) == [("new", 2)]


def test_failed_replace_preserves_existing_rows(spark, store, notes):
    failing_df = spark.range(1).select(raise_error("broken").cast("string"), lit(1))
    for target in (store, Database.embedded(spark)):
        target.replace(NOTES_TABLE, notes(("old", 1)))
        with pytest.raises(Exception, match="broken"):
            target.replace(NOTES_TABLE, failing_df.toDF("text", "part"))
        assert collect_rows(target.read(NOTES_TABLE)) == [("old", 1)]
        target.replace(
            NOTES_TABLE, target.read(NOTES_TABLE).withColumn("text", lit("new"))
        )
        assert collect_rows(target.read(NOTES_TABLE)) == [("new", 1)]
    assert len(list(Path(store.root).rglob("*.parquet"))) == 1


def test_compaction_is_transparent_to_readers(store, notes, monkeypatch):
    monkeypatch.setattr(
        "intake_analytics.sources.store.BATCHES_BEFORE_COMPACTION", (2, 9)
    )
    table = replace(
        NOTES_TABLE,
        merge=lambda rows: rows.groupBy("part").agg(F.max("text").alias("text")),
    )
    for text in "acb":
        upsert(store, table, notes((text, 1), (text, None)))
    store.append(table, notes(("of a batch that failed", 1)), batch_id=7)
    with pytest.raises(PlannedFailure):
        FailingStore(store, table).compact(table, next_batch_id=7)
    store.compact(table, next_batch_id=7)
    assert_same_rows(store.read(table).collect(), [("c", 1), ("c", None)])
    assert len(list(Path(store.root).rglob("*.parquet"))) == 2


def test_read_affected_rows_prunes_partitions_and_avoids_shuffle(store, notes):
    store.append(
        NOTES_TABLE, notes(("a", 1), ("b", 1), ("c", 2), (None, None)), batch_id=0
    )
    changes_df = notes(("a", 1), (None, None), ("new", 3))
    affected_df = read_affected_rows(
        store, NOTES_TABLE, changes_df, ["text"], batch_id=1
    )
    assert_same_rows(affected_df.collect(), [("a", 1), (None, None)])
    plan = get_physical_plan(affected_df)
    assert "hashpartitioning" not in plan and re.search(
        r"PartitionFilters: [^\]]*cast\(part", plan
    )


def test_replace_partitions_overwrites_or_clears_only_target_partitions(store, notes):
    store.replace(NOTES_TABLE, notes(("old", 1), ("old", 2), ("old", 3), ("old", None)))
    store.replace_partitions(NOTES_TABLE, notes(("new", 2), ("new", None)), values=[3])
    assert_same_rows(
        store.read(NOTES_TABLE).collect(), [("old", 1), ("new", 2), ("new", None)]
    )


def test_append_with_same_batch_id_overwrites_batch(store, notes):
    for text, batch_id in [
        ("a", None),
        ("a", None),
        ("first try", 4),
        ("second try", 4),
    ]:
        store.append(NOTES_TABLE, notes((text, 1)), batch_id)
    assert_same_rows(
        store.read(NOTES_TABLE).collect(), [("a", 1), ("a", 1), ("second try", 1)]
    )
    assert collect_rows(store.read_batch(NOTES_TABLE, 4)) == [("second try", 1)]
    assert collect_rows(store.read_other_batches(NOTES_TABLE, 4)) == [
        ("a", 1),
        ("a", 1),
    ]


def shout(rows):
    return rows.filter("text != 'drop'").withColumn("text", concat("text", lit("!")))


def test_rewrite_changes_only_target_partitions(store, notes):
    store.replace(NOTES_TABLE, notes(("a", 1), ("drop", 2), ("b", 3)))
    store.rewrite_partitions(NOTES_TABLE, [1, 2], shout)
    assert_same_rows(store.read(NOTES_TABLE).collect(), [("a!", 1), ("b", 3)])
    assert not list(Path(store.root, "drafts").rglob("*.parquet"))


def test_rewrite_failure_before_commit_leaves_table_unchanged(store, notes):
    store.replace(NOTES_TABLE, notes(("a", 1)))
    with pytest.raises(PlannedFailure):
        FailingStore(store, NOTES_TABLE, nth=1).rewrite_partitions(
            NOTES_TABLE, [1], shout
        )
    assert collect_rows(store.read(NOTES_TABLE)) == [("a", 1)]


def test_recover_completes_interrupted_rewrite(store, notes):
    store.replace(NOTES_TABLE, notes(("a", 1), ("drop", 2), ("b", 3)))
    with pytest.raises(PlannedFailure):
        FailingStore(store, NOTES_TABLE, nth=2).rewrite_partitions(
            NOTES_TABLE, [1, 2], shout
        )
    with pytest.raises(IncompleteWriteError):
        store.read(NOTES_TABLE)
    store.replace_partitions(NOTES_TABLE, notes(), values=[1])
    store.recover(NOTES_TABLE)
    assert_same_rows(store.read(NOTES_TABLE).collect(), [("a!", 1), ("b", 3)])


def make_stub_session(master, checkpoint_dir):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(
        conf={scratch.CHECKPOINT_SETTING: checkpoint_dir}, sparkContext=context
    )


def test_scratch_root_requires_checkpoint_dir_on_cluster():
    assert (
        scratch.get_scratch_root(make_stub_session("yarn", "hdfs:///shared"))
        == "hdfs:///shared"
    )
    with pytest.raises(ValueError, match=scratch.CHECKPOINT_SETTING):
        scratch.get_scratch_root(make_stub_session("yarn", None))


def test_scratch_scope_cleans_up_only_its_own_tables_across_threads(spark):
    def create_scratch_file():
        return Path(urlparse(scratch.materialize(spark.range(3)).inputFiles()[0]).path)

    existing_file = create_scratch_file()
    with scratch.scratch_scope(spark):
        scoped_files = [
            create_scratch_file(),
            *run_concurrently(spark, create_scratch_file, create_scratch_file),
        ]
        assert all(file.exists() for file in scoped_files)
    assert not any(file.exists() for file in scoped_files)
    assert existing_file.exists() and create_scratch_file().exists()


def test_run_concurrently_waits_for_all_steps_before_raising(spark, store, notes):
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 // 0, lambda: store.replace(NOTES_TABLE, notes(("a", 1)))
        )
    assert collect_rows(store.read(NOTES_TABLE)) == [("a", 1)]


def test_delivery_parses_each_file_using_its_own_header(spark, tmp_path):
    write_lines(
        tmp_path / "a.csv", "id,name", "1,one", "", "2", "id,name", "3,x,y", '4,"open'
    )
    reordered = ['"name",build,id,name', '"f,""ive",7.1,5,no']
    write_lines(tmp_path / "sub/b.csv", *reordered, line_end="\r\n")
    write_lines(tmp_path / "c.csv", "ID,other", "6,six")
    write_lines(tmp_path / "d.csv", "", "id,name")
    delivery = Delivery.from_folder(spark, str(tmp_path), PAIRS_SCHEMA)
    assert_same_rows(
        delivery.texts().drop("file").collect(),
        [
            ("1", "one", {}),
            ("2", None, {}),
            ("id", "name", {}),
            ("5", 'f,"ive', {"build": "7.1"}),
        ],
    )
    rejected = [
        (Path(file).name, *rest) for file, *rest in delivery.rejected_lines().collect()
    ]
    assert_same_rows(
        rejected,
        [
            ("a.csv", "more fields than the header", "3,x,y"),
            ("a.csv", "broken quoting", '4,"open'),
            *(("c.csv", "file lacks id,name", line) for line in ("ID,other", "6,six")),
            *(("d.csv", "file lacks id,name", line) for line in ("", "id,name")),
        ],
    )


def test_large_file_is_split_into_partitions_sharing_one_header(spark, tmp_path):
    lines = [f"name {number},{number}" for number in range(3000)]
    path = write_lines(tmp_path / "large.csv", "name,id", *lines)
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 4096}):
        raw_df = Delivery.from_folder(spark, path, PAIRS_SCHEMA).texts()
        assert raw_df.select(spark_partition_id()).distinct().count() > 5
        assert sorted(int(row.id) for row in raw_df.collect()) == list(range(3000))


@pytest.mark.parametrize("name", ["absent", "."])
def test_missing_or_empty_delivery_raises(spark, tmp_path, name):
    with pytest.raises(DeliveryError, match="No delivery"):
        Delivery.from_folder(spark, str(tmp_path / name), PAIRS_SCHEMA)


@pytest.mark.parametrize("single_file", [False, True])
def test_export_writes_sorted_standard_csv_and_round_trips(
    spark, tmp_path, single_file
):
    names = [" padded ", 'a "quote"', "a,b", "two\nlines", "cr\rlf\r\n", "back\\"]
    names += ["#é\U0001f372", "NA"]
    rows = [
        *((f"{number:03}", name) for number, name in enumerate(names * 20)),
        (None, None),
    ]
    export = CsvExport("pairs", PAIRS_SCHEMA)
    unrelated_file = Path(write_lines(tmp_path / "keep.txt", "mine"))
    export.write(create_df(spark, [("stale", "row")], PAIRS_SCHEMA), str(tmp_path))
    with settings(spark, {"spark.sql.adaptive.enabled": False}):
        export.write(
            create_df(spark, rows[::-1], PAIRS_SCHEMA),
            str(tmp_path),
            ["id"],
            single_file,
        )

    files = sorted(tmp_path.glob("pairs/*.csv"))
    exported_rows = []
    assert (len(files) == 1) == single_file and unrelated_file.exists()
    for file in files:
        with file.open(newline="", encoding="utf-8") as stream:
            header, *records = csv.reader(stream)
        assert header == PAIRS_SCHEMA.names
        exported_rows += [
            tuple(value or None for value in record) for record in records
        ]
    assert exported_rows == rows
    numbered_rows = sorted(collect_rows(export.read_in_order(spark, str(tmp_path))))
    assert numbered_rows == [(position, *row) for position, row in enumerate(rows, 1)]


def test_database_round_trip_preserves_values_and_types(spark):
    table = Table(
        "raw", "things", schema(n=LONG, text=STRING, amount=DOUBLE, time=TIMESTAMP)
    )
    rows = [
        (1, "", 0.1, datetime(2024, 3, 10, 2, 30)),
        (2**62, " Long é\U0001f372 " * 5000, -1e-7, None),
        (None, None, None, None),
    ]
    database = Database.embedded(spark)
    for _ in range(2):
        database.replace(table, create_df(spark, rows, table.schema))
    for stored_df in (database.read(table), database.read(table, split_on="n")):
        assert stored_df.schema == table.schema
        assert_same_rows(stored_df.collect(), rows)


def test_database_replace_reloads_when_task_retry_inserts_duplicates(
    spark, notes, monkeypatch
):
    original_jdbc = DataFrameWriter.jdbc

    def write_twice(writer, url, table, mode, options):
        monkeypatch.undo()
        original_jdbc(writer, url, table, mode, options)
        original_jdbc(writer, url, table, "append", options)

    monkeypatch.setattr(DataFrameWriter, "jdbc", write_twice)
    database = Database.embedded(spark)
    database.replace(NOTES_TABLE, notes(("a", -1), ("b", 2)))
    assert_same_rows(
        database.read(NOTES_TABLE, split_on="part").collect(), [("a", -1), ("b", 2)]
    )


def test_database_loads_jdbc_driver_from_session_jars(spark, notes):
    if not spark.conf.get("spark.jars", None):
        pytest.skip("building the driver's jar takes a Java compiler")
    database = Database(
        spark, "jdbc:derby-forwarded:notes", {"driver": "ForwardingDriver"}
    )
    for text in ("old", "new"):
        database.replace(NOTES_TABLE, notes((text, 1)))
    assert collect_rows(database.read(NOTES_TABLE)) == [("new", 1)]


def test_unreachable_database_raises_before_writing(spark, notes):
    with pytest.raises(DatabaseUnreachableError):
        Database(spark, "jdbc:derby:memory:absent").replace(
            NOTES_TABLE, notes(("a", 1))
        )


def test_database_can_be_configured_from_spark_conf(spark, notes):
    assert Database.from_settings(spark) is None
    spark.conf.set(f"{SETTINGS_PREFIX}url", "jdbc:derby:memory:named;create=true")
    try:
        Database.from_settings(spark).replace(NOTES_TABLE, notes(("a", 1)))
        assert collect_rows(Database.from_settings(spark).read(NOTES_TABLE)) == [
            ("a", 1)
        ]
    finally:
        spark.conf.unset(f"{SETTINGS_PREFIX}url")


def test_embedded_database_is_rejected_on_cluster():
    with pytest.raises(ValueError, match="executors can reach"):
        Database.embedded(make_stub_session("yarn", "hdfs:///shared"))
