"""Multi-hop checks for broken reference chains, cycles and entities duplicated across keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    lit,
    posexplode,
    when,
)

from keywarden.functions.columns import column, columns
from keywarden.operators.entity import duplicate_key_groups, with_key_count
from keywarden.operators.graph import connected_components, cycle_members, follow_chains
from keywarden.operators.skew import with_reliable_size, skew_join
from keywarden.sources.scratch import stage


def chain_ends(
    df: DataFrame, key: str, parent_key: str, row_id: str = "row_id"
) -> DataFrame:
    """Follow ``parent_key`` to ``key`` from every row for as long as exactly one row matches.

    ``outcome`` is 'root' at a null reference, 'orphan' or 'ambiguous' where the chain breaks, and
    'cycle' if it never terminates, in which case ``hops`` and ``end_row_id`` are null.
    """
    parents = df.groupBy(column(key).alias(parent_key)).agg(
        count("*").alias("_owners"), F.min(column(row_id)).alias("_owner")
    )
    parent_count = col("_owners")
    outcome = (
        when(column(parent_key).isNull(), "root")
        .when(parent_count.isNull(), "orphan")
        .when(parent_count > 1, "ambiguous")
    )
    edges = stage(
        skew_join(
            df.select(*columns([row_id, key, parent_key])), parents, [parent_key]
        ).select(
            column(row_id).alias("node"),
            when(parent_count == 1, col("_owner")).alias("next"),
            column(key).alias("key"),
            outcome.alias("outcome"),
        )
    ).rows
    paths = follow_chains(edges)
    terminals = edges.filter(col("next").isNull()).select(
        col("node").alias("end"), "outcome"
    )
    path_outcomes = skew_join(paths, terminals, ["end"])
    return path_outcomes.join(edges.select("node", "key"), "node").select(
        col("node").alias(row_id),
        col("key").alias(key),
        coalesce("outcome", lit("cycle")).alias("outcome"),
        col("hops").cast("int").alias("hops"),
        col("end").alias("end_row_id"),
    )


def reference_cycles(
    df: DataFrame, key: str, parent_key: str, row_id: str = "row_id"
) -> DataFrame:
    """Find the rows that are on a cycle of references from ``parent_key`` to ``key``.

    ``cycle_id`` is the smallest key on the cycle. Duplicate keys are ambiguous and are excluded.
    """
    edges = (
        df.groupBy(column(key).alias("node"))
        .agg(
            count("*").alias("copies"),
            F.min(column(parent_key)).alias("next"),
            F.min(column(row_id)).alias("row"),
        )
        .filter((col("copies") == 1) & col("node").isNotNull())
    )
    members = cycle_members(edges)
    lengths = members.groupBy("cycle").agg(count("*").cast("int").alias("cycle_length"))
    return (
        skew_join(members, lengths, ["cycle"])
        .join(edges, "node")
        .select(
            col("row").alias(row_id),
            col("node").alias(key),
            col("next").alias(parent_key),
            col("cycle").alias("cycle_id"),
            "cycle_length",
        )
    )


def duplicate_clusters(
    df: DataFrame, key: str, alternate_keys: Sequence[Column], row_id: str = "row_id"
) -> DataFrame:
    """Cluster the rows that share any alternate key with another row, including transitively.

    Nulls never match. ``cluster_id`` is the cluster's smallest row ID, ``cluster_rows`` its size
    and ``cluster_keys`` its number of distinct ``key`` values. Each row is linked only to the first
    row with the same value, so a value on n rows produces n edges, not n squared.
    """
    values = array(*(alternate_key.cast("string") for alternate_key in alternate_keys))
    exploded = df.select(
        column(row_id).alias("node"), posexplode(values).alias("kind", "value")
    )
    exploded = exploded.filter(col("value").isNotNull())
    edges = with_key_count(exploded, ["kind", "value"], "inner", next=F.min("node"))
    components = connected_components(edges).toDF(row_id, "cluster_id")
    members = stage(df.select(*columns([row_id, key])).join(components, row_id)).rows
    sizes = members.groupBy("cluster_id").agg(
        count("*").alias("cluster_rows"),
        count_distinct(column(key)).alias("cluster_keys"),
    )
    return skew_join(members, sizes, ["cluster_id"])


def survivor_key_mapping(df: DataFrame, key: str, clusters: DataFrame) -> DataFrame:
    """Map each superseded key to its ``survivor``, the smallest unique key in its cluster.

    ``clusters`` comes from :func:`duplicate_clusters`. A key on several rows may represent several
    entities, so it is neither remapped nor chosen as a survivor. Remapping child rows to a survivor
    therefore never makes them orphaned or ambiguous.
    """
    members = clusters.select(column(key), "cluster_id").dropna()
    duplicate_keys = with_reliable_size(duplicate_key_groups(df, [key], "_rows"))
    unique_keys = stage(skew_join(members, duplicate_keys, [key], "anti")).rows
    mapping = with_key_count(
        unique_keys, ["cluster_id"], "inner", survivor=F.min(column(key))
    )
    return mapping.filter(column(key) != col("survivor")).select(
        column(key), "survivor"
    )
