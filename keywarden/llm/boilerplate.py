"""Remove boilerplate, defined as lines that appear on many distinct sites.

A line's distinct site count is a better signal than its frequency, since one site can repeat its
own content. Sites are counted with bounded-size HyperLogLog sketches that are built per task and
merged, so a line that appears on every page causes no skew. Exact counts are computed only for
lines whose estimate is too close to the threshold to be reliable.

Lines are split on ``\\n``, trimmed, and compared by a 64-bit hash. Blank lines are never
boilerplate. All rows with a null site count as one additional site.

A widely mirrored article looks like boilerplate and would be removed from every site. With
``mirrors_once``, documents with identical lines count toward only one of their sites. This
preserves the article so that downstream deduplication can keep one copy.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    btrim,
    col,
    collect_set,
    count_distinct,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    posexplode,
    sequence,
    size,
    split,
    transform,
    when,
    xxhash64,
    zeroifnull,
)

from keywarden.functions.columns import column, union_all
from keywarden.llm.corpus import (
    join_packed,
    materialize_result,
    let,
    unpack_with_text,
    row_key,
)
from keywarden.operators.skew import skew_join
from keywarden.sources.scratch import stage

SKETCH_BITS = 10

# An estimate is trusted if it is this many standard errors away from the threshold.
_ERROR_MARGIN_SIGMAS = 6

_WHITESPACE = " \t\x0b\x0c\r"


def find_boilerplate_lines(
    docs: DataFrame,
    min_sites: int = 5,
    site: str = "source",
    mirrors_once: bool = False,
) -> DataFrame:
    """Return ``(line_hash, sites, is_exact)`` for lines found on at least ``min_sites`` sites."""
    spark = docs.sparkSession
    return materialize_result(
        spark,
        lambda: _find_frequent_lines(_hash_pages(docs, site), min_sites, mirrors_once),
    )


def remove_boilerplate(
    docs: DataFrame,
    min_sites: int = 5,
    site: str = "source",
    mirrors_once: bool = False,
    count_as: str | None = None,
) -> DataFrame:
    """Remove the lines found by :func:`find_boilerplate_lines` from each document's ``text``.

    Other lines are unchanged, regardless of length or number. If given, ``count_as`` names a column
    for the number of lines removed. ``n_chars`` is updated when the text changes. Null text stays
    null, and text that is all boilerplate becomes empty. Every row is returned, including
    duplicates, which don't affect site counts. ``doc_id`` may be null. Empty input gives empty output.
    """

    def find_lines_to_remove() -> DataFrame:
        pages_df = _hash_pages(docs, site)
        boilerplate_df = stage(
            _find_frequent_lines(pages_df, min_sites, mirrors_once).select("line_hash")
        ).rows
        matched_df = skew_join(
            _explode_lines(pages_df, "key"), boilerplate_df, ["line_hash"], "semi"
        )
        return matched_df.groupBy("key").agg(collect_set("line_no").alias("removed"))

    joined_df = join_packed(
        docs, row_key(), materialize_result(docs.sparkSession, find_lines_to_remove)
    )
    text = col("row.text")
    removed_indices = col("removed")

    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = array_except(
            sequence(lit(0), size(lines) - 1), removed_indices
        )
        return array_join(
            transform(remaining_indices, lambda index: lines[index]), "\n"
        )

    cleaned_text = when(
        removed_indices.isNotNull(), let(split(text, "\n"), join_remaining_lines)
    )
    extra_columns = (
        {count_as: zeroifnull(array_size(removed_indices))} if count_as else {}
    )
    return unpack_with_text(joined_df, cleaned_text, **extra_columns)


def line_hash(line: Column) -> Column:
    """Return the 64-bit hash of the trimmed line, or null if it is blank."""
    trimmed = btrim(line, lit(_WHITESPACE))
    return let(trimmed, lambda value: when(value != "", xxhash64(value)))


def _hash_pages(docs: DataFrame, site: str) -> DataFrame:
    """Stage a ``(key, site, lines)`` table that contains hashes instead of text."""
    hashed_df = docs.select(
        row_key().alias("key"),
        xxhash64(column(site)).alias("site"),
        transform(split("text", "\n"), line_hash).alias("lines"),
    )
    return stage(hashed_df).rows


def _explode_lines(pages_df: DataFrame, passthrough_col: str) -> DataFrame:
    exploded_lines = posexplode("lines").alias("line_no", "line_hash")
    return pages_df.select(passthrough_col, exploded_lines).filter(
        "line_hash IS NOT NULL"
    )


def _find_frequent_lines(
    pages_df: DataFrame, min_sites: int, mirrors_once: bool
) -> DataFrame:
    if mirrors_once:
        pages_df = stage(
            pages_df.groupBy("lines").agg(F.min("site").alias("site"))
        ).rows
    margin = math.ceil(
        min_sites * _ERROR_MARGIN_SIGMAS * 1.04 / math.sqrt(2**SKETCH_BITS)
    )
    site_count = col("sites")
    occurrences_df = _explode_lines(pages_df, "site").select("line_hash", "site")
    estimates_df = stage(
        occurrences_df.groupBy("line_hash")
        .agg(hll_sketch_estimate(hll_sketch_agg("site", SKETCH_BITS)).alias("sites"))
        .filter(site_count >= min_sites - margin)
    ).rows
    is_above_margin = site_count > min_sites + margin
    exact_counts_df = (
        skew_join(
            occurrences_df, estimates_df.filter(~is_above_margin), ["line_hash"], "semi"
        )
        .groupBy("line_hash")
        .agg(count_distinct("site").alias("sites"))
        .filter(site_count >= min_sites)
    )
    approx_counts_df = estimates_df.filter(is_above_margin).withColumn(
        "is_exact", lit(False)
    )
    return union_all(
        [approx_counts_df, exact_counts_df.withColumn("is_exact", lit(True))]
    )
