"""Quality filters with adaptive per-language, per-source thresholds, using only built-in functions.

A word length that is unusual in English is normal in German, and symbols that indicate spam on one
site are markup on another. Each signal is therefore summarized in a KLL quantile sketch per
language and source, and a document fails if it is an outlier relative to its group's quartiles.
Sketches are mergeable: a source with too few documents falls back to the merged sketches for its
language, and stored sketches can be combined with those from a later crawl.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat_ws,
    count,
    get,
    greatest,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    least,
    length,
    lit,
    regexp_count,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from keywarden.functions.columns import concat_matching_names
from keywarden.llm.corpus import (
    WORD_PATTERN,
    join_packed,
    let,
    row_key,
    text_or_empty,
    unpack_rows,
    words,
)
from keywarden.operators.skew import skew_join
from keywarden.sources.scratch import stage

GROUP_COLUMNS = ["lang", "source"]

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Quartiles are exact for groups up to this size; larger groups have a rank error of about 0.3%.
SKETCH_SIZE = 1024


@dataclass(frozen=True)
class Rule:
    """An outlier check on ``signal``, a SQL expression over :func:`compute_quality_counts` output.

    High outliers fail, as do low outliers if ``also_low`` is set. ``min_spread`` is a floor on the
    interquartile range: most documents in a group may share the same value, and without a floor
    even the smallest deviation would fail.
    """

    name: str
    signal: str
    min_spread: float
    also_low: bool = False


RULES = (
    Rule("word_length", "word_chars / n_words", 0.5, also_low=True),
    Rule("symbols", "n_symbols / n_words", 0.02),
    Rule("duplicate_lines", "n_dup_lines / n_lines", 0.1),
    Rule("repetition", "n_repeat_words / n_words", 0.1),
    Rule("capitals", "n_capitals / word_chars", 0.05),
)


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    spreads: float = 4.0,
    min_docs: int = 30,
) -> DataFrame:
    """Return :func:`compute_quality_counts` output with ``failed_rules`` and a ``kept`` flag.

    A row is kept unless it is ``base_failed`` or falls outside its group's thresholds (see
    :func:`compute_thresholds`). Thresholds are inclusive. Texts are never truncated, and a null
    text has no words and fails. A null language or source is treated as a regular group. Every row
    is evaluated and counted, including duplicates, regardless of ``doc_id``. Other columns are
    ignored, and empty input produces empty output.
    """
    counts = stage(compute_quality_counts(docs)).rows
    thresholds = stage(
        compute_thresholds(build_sketches(counts, rules), rules, spreads, min_docs)
    ).rows
    violations = {
        rule.name: ~F.expr(rule.signal).between(
            col(rule.name)["low"], col(rule.name)["high"]
        )
        for rule in rules
    }
    failed_rules = when(col("base_failed"), "base").otherwise(
        concat_matching_names(violations)
    )
    return skew_join(counts, thresholds, GROUP_COLUMNS, null_safe=True).select(
        *counts.columns,
        failed_rules.alias("failed_rules"),
        (failed_rules == "").alias("kept"),
    )


def filter_by_quality(docs: DataFrame, quality_results: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` that pass :func:`evaluate_quality`, unchanged."""
    rejected_keys = stage(
        quality_results.filter(~col("kept")).select("key").distinct()
    ).rows
    return unpack_rows(
        join_packed(docs, row_key(*GROUP_COLUMNS), rejected_keys, "anti")
    )


def compute_quality_counts(docs: DataFrame) -> DataFrame:
    """Return each row's ``key``, ``doc_id``, group columns and text statistics.

    ``word_chars`` counts code points in words. ``n_dup_lines`` counts lines that contain a word and
    duplicate an earlier line. ``n_repeat_words`` counts words covered by a trigram that occurs more
    than once in the text. ``base_failed`` flags texts too short or too repetitive for any group.
    """
    text = text_or_empty()
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD_PATTERN))
    text_stats = docs.select(
        row_key(*GROUP_COLUMNS).alias("key"),
        let(words(), _word_counts).alias("words"),
        let(lines, lambda own: array(size(own), size(array_distinct(own)))).alias(
            "lines"
        ),
        regexp_count(text, lit("[#*$%&|<>]")).alias("n_symbols"),
        regexp_count(text, lit(r"\p{Lu}")).alias("n_capitals"),
    )
    count_exprs = {
        "n_words": col("words.count"),
        "word_chars": col("words.chars"),
        "n_symbols": col("n_symbols"),
        "n_dup_lines": col("lines")[0] - col("lines")[1],
        "n_repeat_words": col("words.repeated"),
        "n_lines": col("lines")[0],
        "n_capitals": col("n_capitals"),
    }
    n_words = col("n_words")
    too_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    return text_stats.select(
        "key",
        *(f"key.{name}" for name in ("doc_id", *GROUP_COLUMNS)),
        *(expr.cast("bigint").alias(name) for name, expr in count_exprs.items()),
    ).withColumn("base_failed", (n_words < MIN_WORDS) | too_repetitive)


def _word_counts(own: Column) -> Column:
    return struct(
        size(own).alias("count"),
        length(array_join(own, "")).alias("chars"),
        when(size(own) > 3, _count_repeated_words(own)).otherwise(0).alias("repeated"),
    )


def _count_repeated_words(own: Column) -> Column:
    """Count the words covered by repeated trigrams.

    Trigrams are sorted as integers, with a hash in the high bits and the position in the low bits.
    Only those with matching hashes are compared as strings.
    """

    def trigram_at(pos: Column) -> list[Column]:
        return [own[pos], own[pos + 1], own[pos + 2]]

    def encode_trigram(pos: Column) -> Column:
        return shiftleft(xxhash64(*trigram_at(pos)), 32) + pos

    def decode_trigram(code: Column) -> Column:
        pos = code.bitwiseAND(0xFFFFFFFF).cast("int")
        return struct(concat_ws(" ", *trigram_at(pos)).alias("words"), pos.alias("at"))

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts, lambda pos, i: least(pos - get(starts, i - 1), lit(3))
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    codes = transform(sequence(lit(0), size(own) - 3), encode_trigram)
    candidates = transform(
        _keep_duplicates_by_key(codes, lambda code: shiftright(code, 32)),
        decode_trigram,
    )
    return let(
        sort_array(_keep_duplicates_by_key(candidates, lambda x: x["words"])["at"]),
        count_covered_words,
    )


def _keep_duplicates_by_key(values: Column, key: Callable[[Column], Column]) -> Column:
    """Return the elements whose ``key`` is not unique. Elements must sort by that key first."""

    def keep_adjacent_duplicates(sorted_values: Column) -> Column:
        return F.filter(
            sorted_values,
            lambda value, i: (key(value) == key(get(sorted_values, i - 1)))
            | (key(value) == key(get(sorted_values, i + 1))),
        )

    return let(sort_array(values), keep_adjacent_duplicates)


def build_sketches(counts: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Return ``(lang, source, n_docs)`` and a sketch per rule, excluding ``base_failed`` rows."""
    sketch_aggs = (
        kll_sketch_agg_double(F.expr(rule.signal).cast("double"), SKETCH_SIZE).alias(
            rule.name
        )
        for rule in rules
    )
    valid_counts = counts.filter(~col("base_failed"))
    return valid_counts.groupBy(*GROUP_COLUMNS).agg(
        count("*").alias("n_docs"), *sketch_aggs
    )


def compute_thresholds(
    sketches: DataFrame,
    rules: Sequence[Rule] = RULES,
    spreads: float = 4.0,
    min_docs: int = 30,
) -> DataFrame:
    """Compute ``(low, high)`` per group and rule, ``spreads`` IQRs beyond the quartiles.

    ``sketches`` may contain :func:`build_sketches` output from several batches. A group with fewer
    than ``min_docs`` documents falls back to the thresholds for its language. If the language also
    has too few documents, the thresholds are null and reject nothing.
    """

    def rule_bounds(rule: Rule) -> Column:
        def iqr_bounds(quartiles: Column) -> Column:
            margin = spreads * greatest(
                quartiles[1] - quartiles[0], lit(rule.min_spread)
            )
            low = quartiles[0] - margin if rule.also_low else lit(float("-inf"))
            return struct(low.alias("low"), (quartiles[1] + margin).alias("high"))

        merged_sketch = kll_merge_agg_double(rule.name, SKETCH_SIZE)
        return let(
            kll_sketch_get_quantile_double(merged_sketch, lit([0.25, 0.75])), iqr_bounds
        )

    def thresholds_by(group_cols: list[str], output_col: str) -> DataFrame:
        bounds = struct(*(rule_bounds(rule).alias(rule.name) for rule in rules))
        return sketches.groupBy(group_cols).agg(
            when(F.sum("n_docs") >= min_docs, bounds).alias(output_col)
        )

    sketches = stage(sketches).rows
    lang_thresholds = stage(thresholds_by(["lang"], "shared")).rows
    joined = skew_join(
        thresholds_by(GROUP_COLUMNS, "own"),
        lang_thresholds,
        ["lang"],
        null_safe=True,
        like=sketches,
    )
    thresholds = coalesce("own", "shared")
    return joined.select(
        *GROUP_COLUMNS, *(thresholds[rule.name].alias(rule.name) for rule in rules)
    )
