"""Tests for validating declarations against catalogs: nulls, duplicates, skew and shuffle volume."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import least, lit

from keywarden.operators import estate
from keywarden.operators.grouping import distinct_for_join
from tests.helpers import to_multiset, make_df, settings, work_done

COLUMN_ID_SCHEMA = "db_name string, table_name string, column_name string"
DECLARATIONS_SCHEMA = (
    f"{COLUMN_ID_SCHEMA}, role string, parent_table string, parent_column string"
)
CATALOG_SCHEMA = f"{COLUMN_ID_SCHEMA}, data_type string"

NO_BROADCASTS = {"spark.sql.autoBroadcastJoinThreshold": -1}


@pytest.fixture(scope="module")
def odd_estate(spark):
    declaration_rows = [
        *[("d", "c", "x", "fk", "p", "k")] * 4,
        ("d", "C", "X", "fk", "P", "K"),
        ("d", "c", "x", "pk", None, None),
        ("d", "c", "x", "fk", "c", "untyped"),
        ("d", "c", "gone", "fk", "p", "k"),
        ("d", "p", "k", "fk", "p", "k"),
        ("d", "p", None, None, None, None),
        ("D", "p", None, None, None, None),
        (None, "c", "x", "fk", "p", "k"),
    ]
    catalog_rows = [
        *[("d", "p", "k", "text")] * 4,
        ("d", "P", "K", "BIGINT"),
        ("d", "c", "x", "integer"),
        ("d", "c", "X", "Integer"),
        ("d", "c", "untyped", None),
        ("d", "c", None, "date"),
        (None, "c", "x", "date"),
        (None, "p", "k", "uuid"),
    ]
    return make_df(spark, DECLARATIONS_SCHEMA, declaration_rows), make_df(
        spark, CATALOG_SCHEMA, catalog_rows
    )


@pytest.fixture(scope="module")
def wide_estate(spark):
    """Return declarations and a catalog for 100 tables, each with 20 columns and five foreign keys to t0."""
    catalog_rows = [
        ("d", f"t{n // 20}", f"c{n % 20}", "text" if n else "uuid") for n in range(2000)
    ]
    declaration_rows = [
        ("d", f"t{n // 5}", f"c{n % 5}", "fk", "t0", "c0") for n in range(500)
    ]
    return make_df(spark, DECLARATIONS_SCHEMA, declaration_rows), make_df(
        spark, CATALOG_SCHEMA, catalog_rows
    )


def test_type_mismatches_with_null_and_duplicate_rows(odd_estate, as_on_a_cluster):
    declarations_df, catalog_df = odd_estate
    assert to_multiset(
        estate.fk_type_mismatches(declarations_df, catalog_df)
    ) == to_multiset(
        [
            ("d", "c", "x", "p", "k", "integer", "text", False),
            ("d", "c", "x", "p", "k", "integer", "bigint", True),
            ("d", "p", "k", "p", "k", "text", "bigint", False),
            ("d", "p", "k", "p", "k", "bigint", "text", False),
        ]
    )
    assert estate.fk_type_mismatches(declarations_df.limit(0), catalog_df).isEmpty()
    assert estate.fk_type_mismatches(declarations_df, catalog_df.limit(0)).isEmpty()


def test_type_mismatch_check_shuffles_catalog_once(spark, wide_estate):
    with settings(spark, NO_BROADCASTS), work_done(spark) as metrics:
        assert len(estate.fk_type_mismatches(*wide_estate).collect()) == 499
    assert metrics["shuffled"] // 2000 == 1


def test_skewed_rows_are_deduplicated_before_shuffle(spark):
    skewed_df = spark.range(100_000).select(
        least("id", lit(99)).alias("k"), lit("a").alias("v")
    )
    with work_done(spark) as metrics:
        assert to_multiset(distinct_for_join(skewed_df, ["k"])) == to_multiset(
            (k, "a") for k in range(100)
        )
    assert 100 <= metrics["shuffled"] < 1000


def test_resolve_keys_with_null_and_duplicate_rows(odd_estate, as_on_a_cluster):
    declarations_df, catalog_df = odd_estate
    expected = [
        ("d", "c", "x", "fk", "p", "k", "ok"),
        ("d", "c", "x", "pk", None, None, "ok"),
        ("d", "c", "x", "fk", "c", "untyped", "ok"),
        ("d", "c", "gone", "fk", "p", "k", "missing_column"),
        ("d", "p", "k", "fk", "p", "k", "ok"),
        ("d", "p", None, None, None, None, "ok"),
        ("D", "p", None, None, None, None, "missing_table"),
        (None, "c", "x", "fk", "p", "k", "missing_table"),
    ]
    assert to_multiset(estate.resolve_keys(declarations_df, catalog_df)) == to_multiset(
        expected
    )
    assert to_multiset(
        estate.resolve_keys(declarations_df, catalog_df.limit(0))
    ) == to_multiset((*row[:-1], "missing_table") for row in expected)
    assert estate.resolve_keys(declarations_df.limit(0), catalog_df).isEmpty()


def test_declarations_matching_catalog_are_shuffled_once(spark, wide_estate):
    with settings(spark, NO_BROADCASTS), work_done(spark) as metrics:
        assert to_multiset(estate.resolve_keys(*wide_estate).select("status")) == {
            ("ok",): 500
        }
    assert (metrics["shuffled"] - 2000) // 500 == 1
