"""Tests for reading from files, the catalog and JDBC, and for publishing results."""

from __future__ import annotations

from datetime import date, datetime
from decimal import Decimal
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from keywarden import (
    AuditError,
    CatalogDatabase,
    Export,
    ForeignKey,
    ParquetDatabase,
    ResultStore,
    TableKeys,
    audit_catalog,
    audit_exports,
)
from keywarden.session import run_concurrently
from keywarden.sources.scratch import scratch_scope, get_shared_folder, stage
from keywarden.sources.tables import scan_table
from keywarden.sources.text import read_lines
from tests.helpers import to_multiset, make_df, settings

# Synthetic edge-case strings that are often corrupted during serialization.
TEXTS = [
    None,
    "",
    " ",
    " a ",
    "NULL",
    "\\N",
    '"',
    '""',
    "a,b",
    "\\",
    '\\"',
    "a\nb",
    "a\r\nb",
    "\r",
]
TEXTS += ["\n", "#x", "😀", "\0x", "\ufeffx", "x" * 30_000]

PARENT = TableKeys("parent", ("code",))
CHILD = TableKeys("child", ("id",), (ForeignKey("code", "parent", "code"),))


def make_parent_child_tables(spark):
    child_rows = [(1, "a"), (2, "a  "), (30, ""), (None, None)]
    return {
        "parent": make_df(spark, "code string", ["a", "a ", "A", "", None]),
        "child": make_df(spark, "id int, code string", child_rows),
    }


PARENT_CHILD_REPORT = to_multiset(
    [("parent", 20.0, 0.0, "N"), ("child", 25.0, 50.0, "N")]
)


@pytest.mark.parametrize("file_format", ["csv", "json", "orc", "parquet"])
def test_export_round_trip_is_lossless(spark, tmp_path, file_format):
    typed_values = (
        datetime(2025, 3, 9, 2, 30, 0, 123456),
        date(2025, 1, 2),
        Decimal("-0.10"),
    )
    rows = [(text, i, *typed_values, text) for i, text in enumerate(TEXTS)]
    schema = "first string, n bigint, at timestamp_ntz, day date, amount decimal(12,2), last string"
    df = make_df(spark, schema, [*rows, (None,) * 6])
    export = Export(str(tmp_path / "table"), file_format, df.schema)
    export.write(df)
    assert to_multiset(export.read(spark).select(*df.columns)) == to_multiset(df)


@pytest.mark.parametrize(
    ("layout", "values"),
    [("k int", [1, None, 2]), ("k string", [*TEXTS, "\\\\N", "N", None])],
)
def test_single_column_csv_preserves_nulls(spark, tmp_path, layout, values):
    df = make_df(spark, layout, values)
    export = Export(str(tmp_path / "table"), "csv", df.schema)
    export.write(df)
    assert to_multiset(export.read(spark)) == to_multiset(
        (value, None) for value in values
    )


def test_malformed_records_are_quarantined_and_excluded_from_counts(
    spark, tmp_path, store
):
    # Synthetic input files containing malformed records.
    (tmp_path / "a.csv").write_text(
        'id,note\n1,"two\nlines"\nx,bad number\n2\n3,too,many\n1,\n'
    )
    (tmp_path / "b.json").write_text(
        '{"id": 1}\n{"id": "x"}\n{"id": 2\n{"note": "no key"}\n'
    )
    schema = StructType.fromDDL("id int, note string")
    exports = {
        "a": Export(str(tmp_path / "a.csv"), "csv", schema),
        "b": Export(str(tmp_path / "b.json"), "json", schema),
    }
    report = audit_exports(
        exports, [TableKeys(name, ("id",)) for name in exports], store
    )
    assert to_multiset(report) == to_multiset(
        [("a", 2, 50.0, 0.0, "N"), ("b", 2, 50.0, 0.0, "N")]
    )
    assert to_multiset(store.latest("a_quarantine")) == to_multiset(
        [["x,bad number"], ["2"], ["3,too,many"]]
    )
    assert to_multiset(store.latest("b_quarantine")) == to_multiset(
        [['{"id": "x"}'], ['{"id": 2']]
    )


def test_csv_with_swapped_columns_is_rejected(spark, tmp_path):
    (tmp_path / "rows.csv").write_text("k,id\n1,2\n")
    export = Export(str(tmp_path), "csv", StructType.fromDDL("id int, k int"))
    with pytest.raises(Exception, match="header does not conform"):
        export.read(spark).collect()


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    lines_by_file = {
        "one": [f"line {i}\r" * (i % 3) for i in range(200)],
        "two": ["", "x"],
    }
    for name, lines in lines_by_file.items():
        (tmp_path / name).write_bytes("".join(f"{line}\n" for line in lines).encode())
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 300}):
        actual = [
            (Path(name).name, *rest)
            for name, *rest in read_lines(spark, tmp_path).collect()
        ]
    assert to_multiset(actual) == to_multiset(
        (name, *line)
        for name, lines in lines_by_file.items()
        for line in enumerate(lines, start=1)
    )


def test_parquet_table_suffix_is_optional(spark, tmp_path):
    for dir_name in ("plain", "named.parquet", "_temporary"):
        spark.range(2).write.parquet(str(tmp_path / dir_name))
    database = ParquetDatabase(spark, tmp_path)
    assert {name: df.count() for name, df in database.items()} == {
        "named": 2,
        "plain": 2,
    }


def test_table_lookup_is_case_insensitive_unless_ambiguous(spark):
    database = {
        "Trips": spark.range(1),
        "TRIPS": spark.range(2),
        "Stops": spark.range(3),
    }
    assert scan_table(spark, database, "stops").count() == 3
    assert scan_table(spark, database, "TRIPS").count() == 2
    with pytest.raises(AuditError, match="TRIPS, Trips"):
        scan_table(spark, database, "trips")


def test_catalog_report_is_created_then_replaced(spark, store):
    spark.sql("CREATE DATABASE shop")
    for name, df in make_parent_child_tables(spark).items():
        df.write.saveAsTable(f"shop.{name}")
    database = CatalogDatabase(spark, "shop")
    assert (
        to_multiset(audit_catalog(database, [PARENT, CHILD], store))
        == PARENT_CHILD_REPORT
    )
    audit_catalog(database, [PARENT], store, threshold=0.2)
    assert to_multiset(spark.sql("SELECT * FROM shop.QM")) == to_multiset(
        [("parent", 20.0, 0.0, "Y")]
    )
    with pytest.raises(AuditError, match="not made by an audit"):
        database.point_at("parent", store.location("QM"))


def test_history_is_read_from_recent_manifests_only(spark, store, monkeypatch):
    monkeypatch.setattr("keywarden.sources.store.MAX_PARTS", 2)
    for version in range(6):
        with store.draft() as draft:
            draft.write("rows", spark.range(version, version + 1, numPartitions=1))
            store.carry_history(draft, "rows")
    for old_manifest in sorted(Path(store.path, "published").glob("0*"))[:4]:
        old_manifest.write_text("damaged on purpose")
    assert to_multiset(ResultStore(spark, store.path).history("rows")) == to_multiset(
        zip(range(6))
    )


def test_history_compaction_merges_only_small_parts(spark, store, monkeypatch):
    monkeypatch.setattr("keywarden.sources.store.MAX_PARTS", 3)
    monkeypatch.setattr("keywarden.sources.store.SMALL_PART_BYTES", 10_000)
    sizes = [2, 9_000, 0, 2, 1, 3, 8_000, 2, 2, 1]
    written_files = []
    for size in sizes:
        with store.draft() as draft:
            written_files += draft.write(
                "rows", spark.range(size, numPartitions=1)
            ).inputFiles()
            store.carry_history(draft, "rows")
    history = ResultStore(spark, store.path).history("rows")
    assert to_multiset(history) == to_multiset(
        (i,) for size in sizes for i in range(size)
    )
    files = set(history.inputFiles())
    assert len(files) == 4 and files > {
        written_files[1],
        written_files[6],
        written_files[9],
    }


def test_notes_are_read_from_recent_manifests_only(spark, store, monkeypatch):
    monkeypatch.setattr("keywarden.sources.store.MAX_PARTS", 2)
    for version in range(6):
        with store.draft() as draft:
            draft.notes["number"] = version
            store.carry_notes(draft, "number")
    for old_manifest in sorted(Path(store.path, "published").glob("0*"))[:4]:
        old_manifest.write_text("damaged on purpose")
    assert list(ResultStore(spark, store.path).notes("number")) == [5, 4, 3, 2, 1, 0]


def test_failed_draft_leaves_no_files(spark, store):
    with pytest.raises(ZeroDivisionError), store.draft() as draft:
        draft.write("rows", spark.range(3))
        draft.notes["share"] = 1 / 0
    assert list(Path(store.path, "versions").iterdir()) == []


def test_store_publishes_versions_atomically(spark, store):
    store.publish({"a": spark.range(1), "b": spark.range(1)})
    with pytest.raises(RuntimeError), store.draft() as draft:
        draft.write("a", spark.range(5, 6))
        raise RuntimeError("stopped halfway")
    store.publish({"a": spark.range(1, 2)})
    reader = ResultStore(spark, store.path)
    assert to_multiset(reader.latest("a")) == to_multiset([[1]])
    assert to_multiset(reader.latest("a", back=1)) == to_multiset([[0]])
    assert to_multiset(reader.history("a")) == to_multiset([[0], [1]])
    assert to_multiset(reader.latest("b")) == to_multiset([[0]])
    with pytest.raises(KeyError):
        reader.history("c")


def test_new_reader_finds_latest_version(spark, store):
    for version in range(12):
        shared_reader_refs = [ResultStore(spark, store.path)] * 8
        assert (
            run_concurrently(spark, ResultStore.version_count, shared_reader_refs)
            == [version] * 8
        )
        with store.draft() as draft:
            draft.notes["number"] = version
    assert list(ResultStore(spark, store.path).notes("number")) == list(
        range(11, -1, -1)
    )


def test_compacted_table_supersedes_earlier_parts(spark, store, monkeypatch):
    monkeypatch.setattr("keywarden.sources.store.MAX_PARTS", 3)
    for value in (1, 2, 3, 4):
        store.publish({"a": spark.range(value, value + 1)})
        store.compact("a", lambda df: df.agg(F.sum("id").alias("id")))
    assert to_multiset(ResultStore(spark, store.path).history("a")) == to_multiset(
        [[6], [4]]
    )


def test_store_detects_concurrent_writer(spark, store):
    with pytest.raises(RuntimeError, match="another writer"), store.draft():
        ResultStore(spark, store.path).publish({"a": spark.range(1)})


def test_routing_creates_empty_target_tables(spark, store):
    with store.draft() as draft:
        df = spark.range(2).withColumn("why", lit(""))
        draft.route(df, to=lit("good"), tables={"good": ["id"], "bad": ["id", "why"]})
    assert to_multiset(store.latest("good")) == to_multiset([[0], [1]])
    assert (
        store.latest("bad").columns == ["id", "why"] and store.latest("bad").isEmpty()
    )


def test_draft_routing_is_thread_safe(spark, store):
    table_names = [f"t{i}" for i in range(8)]
    with store.draft() as draft:
        df = spark.range(100)
        run_concurrently(
            spark, lambda name: draft.route(df, lit(name), {name: ["id"]}), table_names
        )
    assert [store.latest(name).count() for name in table_names] == [100] * 8


def test_staged_tables_use_shared_folder_and_are_deleted_on_scope_exit(spark):
    outer_staged = stage(spark.range(1))
    with scratch_scope():
        staged = stage(spark.range(4), highest=F.max("id"))
        assert staged.folder.path.startswith(spark.conf.get("spark.checkpoint.dir"))
        assert (staged.row_count, staged.measures, staged.rows.count()) == (
            4,
            {"highest": 3},
            4,
        )
    assert (
        Path(outer_staged.folder.path).exists()
        and not Path(staged.folder.path).exists()
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
