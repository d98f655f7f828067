"""Cross-check the key declarations and catalogs of many databases at once.

These operators read metadata only. They take ``declarations`` as returned by ``parse_declarations``
and a ``catalog`` of ``table_name``, ``column_name`` and ``data_type``. ``by`` names the columns
that identify a database; pass ``()`` for a single database. Table and column names are
case-insensitive and are returned in lower case, and duplicates count once.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    col,
    count,
    count_if,
    explode,
    from_json,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_extract,
    when,
    zeroifnull,
)

from keywarden.functions.columns import union_all
from keywarden.functions.types import same_sql_family
from keywarden.model import Tables
from keywarden.operators.graph import longest_path_lengths, shortest_paths
from keywarden.operators.grouping import distinct_for_join
from keywarden.operators.skew import with_reliable_size, skew_join
from keywarden.sources.scratch import stage

DATABASE = ("db_name",)

_COLUMN = ("table_name", "column_name")
_TARGET = ("parent_table", "parent_column")


def _lowercase_identifiers(df: DataFrame) -> DataFrame:
    names = [name for name in (*_COLUMN, *_TARGET, "data_type") if name in df.columns]
    return df.withColumns({name: lower(name) for name in names})


def _rename_to_target(df: DataFrame) -> DataFrame:
    return df.withColumnsRenamed(dict(zip(_COLUMN, _TARGET)))


def declared_keys(declarations: DataFrame, by: Sequence[str] = DATABASE) -> DataFrame:
    """Deduplicate the declarations. A row with a null ``role`` only declares its table."""
    column_key = [*by, *_COLUMN]
    return distinct_for_join(
        _lowercase_identifiers(declarations).select(*column_key, "role", *_TARGET),
        column_key,
    )


def distinct_catalog_columns(
    catalog: DataFrame, by: Sequence[str] = DATABASE
) -> DataFrame:
    """Return the distinct columns listed in a catalog export."""
    return _lowercase_identifiers(catalog).select(*by, *_COLUMN).distinct()


def catalog_columns(spark: SparkSession, tables: Tables) -> DataFrame:
    """Build a catalog of live tables using only their schemas."""
    column_metadata = [
        [name, field.name, str(ordinal), field.dataType.simpleString()]
        for name, df in tables.items()
        for ordinal, field in enumerate(df.schema, start=1)
    ]
    exploded = spark.tvf.explode(
        from_json(lit(json.dumps(column_metadata)), "array<array<string>>")
    )
    catalog = exploded.selectExpr("col[0]", "col[1]", "int(col[2])", "col[3]")
    return _lowercase_identifiers(catalog.toDF(*_COLUMN, "ordinal", "data_type"))


def mark_key_columns(
    catalog: DataFrame, declarations: DataFrame, by: Sequence[str] = DATABASE
) -> DataFrame:
    """Add ``is_pk`` and ``is_fk`` to catalog rows, true if any declaration assigns that role."""
    roles = (
        _lowercase_identifiers(declarations)
        .groupBy(*by, *_COLUMN)
        .agg(
            *(bool_or(col("role") == role).alias(f"is_{role}") for role in ("pk", "fk"))
        )
    )
    return (
        _lowercase_identifiers(catalog)
        .join(roles, [*by, *_COLUMN], "left")
        .fillna(False, ["is_pk", "is_fk"])
    )


def resolve_keys(
    declarations: DataFrame, catalog: DataFrame, by: Sequence[str] = DATABASE
) -> DataFrame:
    """Return distinct declarations with a ``status``: 'ok', 'missing_column' or 'missing_table'."""
    table_key = [*by, "table_name"]
    existing_columns = distinct_catalog_columns(catalog, by)
    tables = (
        existing_columns.select(*table_key)
        .distinct()
        .withColumn("_has_table", lit(True))
    )
    joined = declared_keys(declarations, by).join(
        existing_columns.withColumn("_has_column", lit(True)), [*by, *_COLUMN], "left"
    )
    # A matched column implies that its table exists, so only unmatched rows need the second join.
    joined = stage(joined).rows
    has_column = col("_has_column").isNotNull()
    matched = joined.filter(has_column).withColumn("status", lit("ok"))
    status = (
        when(col("_has_table").isNull(), "missing_table")
        .when(col("role").isNull(), "ok")
        .otherwise("missing_column")
    )
    unmatched = skew_join(joined.filter(~has_column), tables, table_key).withColumn(
        "status", status
    )
    return union_all([matched, unmatched]).drop("_has_table", "_has_column")


def validate_fk_targets(resolved: DataFrame, by: Sequence[str] = DATABASE) -> DataFrame:
    """Validate the target of each foreign key that :func:`resolve_keys` marked 'ok'.

    ``status`` is 'ok' if the target is an existing primary-key column, even in a composite key.
    Otherwise it is 'invalid_target' and ``reason`` is 'undeclared_parent', 'not_a_key' or
    'missing_target'. ``parent_key_size`` counts the parent's existing primary-key columns.
    """
    is_pk = col("role") == "pk"
    exists = col("status") == "ok"
    foreign_keys = resolved.filter((col("role") == "fk") & exists).select(
        *by, *_COLUMN, *_TARGET
    )
    parents = resolved.groupBy(*by, "table_name").agg(
        count_if(is_pk & exists).alias("_size")
    )
    targets = resolved.filter(is_pk).select(*by, *_COLUMN, exists.alias("_exists"))
    joined = skew_join(foreign_keys, _rename_to_target(parents), [*by, "parent_table"])
    joined = skew_join(
        joined, _rename_to_target(targets), [*by, *_TARGET], like=foreign_keys
    )
    reason = (
        when(col("_size").isNull(), "undeclared_parent")
        .when(col("_exists").isNull(), "not_a_key")
        .when(~col("_exists"), "missing_target")
    )
    return joined.select(
        *foreign_keys.columns,
        when(reason.isNull(), "ok").otherwise("invalid_target").alias("status"),
        reason.alias("reason"),
        zeroifnull("_size").cast("int").alias("parent_key_size"),
    )


def renamed_columns(
    resolved: DataFrame,
    declared_columns: DataFrame,
    catalog: DataFrame,
    by: Sequence[str] = DATABASE,
) -> DataFrame:
    """Suggest a likely new name for each column that :func:`resolve_keys` reports as missing.

    ``candidates`` counts the table's undeclared columns whose name differs only by a one-word
    prefix or suffix, as in ``new_plan_id`` or ``plan_id_v2``. The first in sort order is the
    ``suggestion``. ``declared_columns`` holds every column in the declarations, with or without a
    role. These coexisted with the missing column, so they are excluded as candidates.
    """
    table_key = [*by, "table_name"]
    column_key = [*by, *_COLUMN]
    name = col("column_name")
    missing = (
        resolved.filter(col("status") == "missing_column")
        .select(*column_key)
        .distinct()
    )
    affected_tables = with_reliable_size(missing.select(*table_key).distinct())
    existing_columns = distinct_catalog_columns(
        skew_join(_lowercase_identifiers(catalog), affected_tables, table_key, "semi"),
        by,
    )
    undeclared = existing_columns.join(
        _lowercase_identifiers(declared_columns).select(*column_key).distinct(),
        column_key,
        "anti",
    )
    base_names = [
        regexp_extract(name, pattern, 1) for pattern in ("(?s)_(.*)", "(?s)(.*)_")
    ]
    candidates = (
        undeclared.withColumn("_shorter", explode(array_distinct(array(*base_names))))
        .groupBy(*table_key, "_shorter")
        .agg(count("*").alias("candidates"), F.min(name).alias("suggestion"))
        .withColumnRenamed("_shorter", "column_name")
    )
    return missing.join(candidates, column_key, "left").fillna(0, "candidates")


def fk_type_mismatches(
    declarations: DataFrame, catalog: DataFrame, by: Sequence[str] = DATABASE
) -> DataFrame:
    """Find foreign keys whose ``child_type`` differs from their target's ``parent_type``.

    ``comparable`` is true if both are numeric or both are string types. A column with several
    types in the catalog is compared once per type, and a column without a type is skipped.
    """
    column_key = [*by, *_COLUMN]
    is_fk = col("role") == "fk"
    data_type = col("data_type")
    types = (
        _lowercase_identifiers(catalog)
        .select(*column_key, data_type)
        .filter(data_type.isNotNull())
    )
    foreign_keys = declarations.filter(is_fk)
    referenced = stage(
        foreign_keys.select(*by, *_TARGET).distinct().toDF(*column_key)
    ).rows
    # Include targets as rows with a null role, so one catalog join looks up both sides' types.
    endpoints = declared_keys(union_all([foreign_keys, referenced]), by)
    typed = stage(endpoints.join(distinct_for_join(types, column_key), column_key)).rows
    children = typed.filter(is_fk).select(
        *column_key, *_TARGET, data_type.alias("child_type")
    )
    targets = typed.filter(col("role").isNull()).select(
        *column_key, data_type.alias("parent_type")
    )
    joined = skew_join(children, _rename_to_target(targets), [*by, *_TARGET], "inner")
    child_type = col("child_type")
    parent_type = col("parent_type")
    mismatches = joined.filter(child_type != parent_type)
    return mismatches.withColumn("comparable", same_sql_family(child_type, parent_type))


def declaration_coverage(
    declarations: DataFrame,
    catalog: DataFrame,
    databases: DataFrame,
    by: Sequence[str] = DATABASE,
) -> DataFrame:
    """Count the tables in each database that an audit would cover, skip or fail to find.

    A table is keyed if one of its declared primary-key columns exists. ``databases`` lists extra
    databases to report on, such as those with no parseable declaration lines.
    """
    combined = union_all(
        [
            catalog.select(*by, *_COLUMN, lit(True).alias("listed")),
            declarations.select(
                *by,
                *_COLUMN,
                lit(True).alias("declared"),
                (col("role") == "pk").alias("keyed"),
            ),
            databases.select(*by),
        ]
    )
    flags = ("listed", "declared", "keyed")
    in_catalog, is_declared, is_keyed = map(col, flags)
    flag_aggs = [(count_if(flag) > 0).alias(flag) for flag in flags]
    per_column = _lowercase_identifiers(combined).groupBy(*by, *_COLUMN).agg(*flag_aggs)
    per_column = per_column.withColumn("keyed", is_keyed & in_catalog)
    per_table = per_column.groupBy(*by, "table_name").agg(*flag_aggs)
    return per_table.groupBy(*by).agg(
        count_if(in_catalog).alias("listed_tables"),
        count_if(is_declared).alias("declared_tables"),
        count_if(in_catalog & ~is_declared).alias("undeclared_tables"),
        count_if(is_declared & ~in_catalog).alias("absent_tables"),
        count_if(is_keyed).alias("keyed_tables"),
        count_if(is_declared & in_catalog & ~is_keyed).alias("keyless_tables"),
    )


def _reference_graph(
    declarations: DataFrame, by: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the declared tables with a ``node`` ID, and their child-to-parent edges."""
    table_key = [*by, "table_name"]
    normalized = _lowercase_identifiers(declarations)
    distinct_tables = normalized.select(*table_key).distinct()
    tables = stage(
        distinct_tables.withColumn("node", monotonically_increasing_id())
    ).rows
    parents = tables.toDF(*by, "parent_table", "next")
    references = normalized.filter(col("role") == "fk")
    edges = references.select(*table_key, "parent_table").distinct()
    edges = skew_join(edges, tables, table_key, "inner", like=references)
    edges = skew_join(edges, parents, [*by, "parent_table"], "inner", like=references)
    return tables, stage(edges.select("node", "next")).rows


def table_load_order(
    declarations: DataFrame, by: Sequence[str] = DATABASE
) -> DataFrame:
    """Compute each table's number of ``parents`` and its topological ``load_level``.

    A table's level is higher than that of all its parents. It is 0 without parents, and null for a
    table that is on a cycle or depends on one. Self-references and references to undeclared tables
    are ignored.
    """
    tables, edges = _reference_graph(declarations, by)
    edges = edges.filter(col("node") != col("next"))
    node_stats = (
        union_all([edges, longest_path_lengths(edges)])
        .groupBy("node")
        .agg(count("next").alias("parents"), F.max("steps").alias("steps"))
    )
    level = when(col("parents").isNull(), 0).otherwise(col("steps"))
    return tables.join(node_stats, "node", "left").select(
        *by,
        "table_name",
        zeroifnull("parents").cast("int").alias("parents"),
        level.cast("int").alias("load_level"),
    )


def table_dependents(
    declarations: DataFrame, by: Sequence[str] = DATABASE
) -> DataFrame:
    """Pair each table with every direct or transitive ``dependent_table`` and its hop count."""
    tables, edges = _reference_graph(declarations, by)
    paths = shortest_paths(edges)
    dependents = tables.select("node", col("table_name").alias("dependent_table"))
    joined = skew_join(paths, dependents, ["node"])
    joined = skew_join(
        joined, tables.withColumnRenamed("node", "next"), ["next"], like=paths
    )
    return joined.select(*by, "table_name", "dependent_table", col("hops").cast("int"))
