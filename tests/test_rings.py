"""Check purge, cascade and extract on cyclic foreign keys against row-by-row implementations."""

from __future__ import annotations

import pytest
from pyspark.sql.functions import col

from keywarden import ForeignKey, TableKeys
from keywarden.model import topological_generations
from keywarden.plans.cascade import cascade_delete
from keywarden.plans.extract import extract_subset
from keywarden.plans.purge import purge
from tests.helpers import to_multiset, make_df

TO_STAFF = ForeignKey("boss", "staff", "id")
TO_TEAM = ForeignKey("team", "teams", "id")
SCHEMA = [
    TableKeys("tasks", ("id",), (TO_STAFF, TO_TEAM)),
    TableKeys("staff", ("id",), (TO_STAFF, TO_TEAM)),
    TableKeys("teams", ("id",), (TO_STAFF,)),
]
COLUMNS = ("row_id", "id", "boss", "team")

# Team 1 and its lead form a cycle. The leads of teams 3 and 4 each belong to the previous team.
KEYS = {
    "teams": [(1, 10, None), (2, 99, None), (3, 20, None), (4, 30, None)],
    "staff": [
        (10, None, 1),
        (20, 10, 2),
        (30, None, 3),
        (40, 10, 4),
        (41, 40, 1),
        (41, 10, 1),
    ],
    "tasks": [(1, 10, 1), (2, 41, 1), (3, 40, 1), (None, 10, 4)],
}
ROWS = {
    (name, row_id): dict(zip(COLUMNS, (row_id, *keys)))
    for name, rows in KEYS.items()
    for row_id, keys in enumerate(rows)
}


def resolve_references(row_key, candidates=ROWS):
    """Return the set of matching parent rows for each non-null foreign key of a row."""
    (table,) = (table for table in SCHEMA if table.name == row_key[0])
    return [
        {
            other
            for other in candidates
            if other[0] == fk.parent and ROWS[other]["id"] == value
        }
        for fk in table.foreign_keys
        if (value := ROWS[row_key][fk.column]) is not None
    ]


@pytest.fixture
def tables(spark):
    schema = ", ".join(f"{name} int" for name in COLUMNS)
    return {
        name: make_df(
            spark, schema, [(row_id, *keys) for row_id, keys in enumerate(rows)]
        )
        for name, rows in KEYS.items()
    }


def test_cyclic_tables_form_one_component_ordered_before_their_children():
    tasks, staff, teams = SCHEMA
    assert topological_generations(SCHEMA) == [[[staff, teams]], [[tasks]]]


def test_purge(tables, store):
    expected = set(ROWS) - {("staff", 5), ("tasks", 3)}
    while orphans := {
        row_key
        for row_key in expected
        if not all(resolve_references(row_key, expected))
    }:
        expected -= orphans
    purge(tables, SCHEMA, store, optional=["staff.boss"])
    actual = {
        (name, row.row_id) for name in KEYS for row in store.latest(name).collect()
    }
    assert actual == expected == {("teams", 0), ("staff", 0), ("tasks", 0)}


def test_cascade(tables):
    delete_depths, depth = {("teams", 1): 0}, 1
    while to_delete := [
        row_key
        for row_key in ROWS.keys() - delete_depths
        if any(
            parents and parents <= delete_depths.keys()
            for parents in resolve_references(row_key)
        )
    ]:
        delete_depths |= dict.fromkeys(to_delete, depth)
        depth += 1
    result_df = cascade_delete(tables, SCHEMA, "teams", col("id") == 2)
    assert depth > 5 and to_multiset(result_df) == to_multiset(
        (*row_key, depth) for row_key, depth in delete_depths.items()
    )


def test_extract(tables, store):
    expected = {("tasks", 2)}
    while (
        frontier := {
            p
            for row_key in expected
            for parents in resolve_references(row_key)
            for p in parents
        }
        - expected
    ):
        expected |= frontier
    result_df = extract_subset(tables, SCHEMA, {"tasks": col("id") == 3}, store)
    assert ("teams", 1) in expected and to_multiset(result_df) == to_multiset(expected)
