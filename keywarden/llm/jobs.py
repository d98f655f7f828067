"""Predefined jobs over a directory with the tables ``documents``, ``benchmark`` and ``labels``.

Jobs that can be expressed in SQL are followed by the DuckDB reference query used to test them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, octet_length, sha2, size

from keywarden.llm.boilerplate import remove_boilerplate
from keywarden.llm.corpus import read_table, text_or_empty
from keywarden.llm.decontamination import find_leaks
from keywarden.llm.jaccard import find_similar_groups
from keywarden.llm.language import identify_language, fit_language_filters
from keywarden.llm.mixing import plan_mix
from keywarden.llm.quality import evaluate_quality
from keywarden.llm.repeats import remove_repeats
from keywarden.llm.toxicity import score_toxicity, train_toxicity

MIX_WEIGHTS = (5, 2, 1)
MIX_BUDGET_SHARE = 1.5

TOXICITY_THRESHOLD = 0.7

_WORDS_SQL = r"regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+')"


def _in_fold(fold: int, of: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words each document contributes to a mix 1.5 times the corpus size."""
    plan = plan_mix(
        read_table(spark, data_dir, "documents"), MIX_WEIGHTS, MIX_BUDGET_SHARE
    )
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return per-document statistics for removing all repeated 200-byte substrings."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    n_bytes = octet_length(text_or_empty()).cast("bigint")
    return remove_repeats(docs).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept")).alias("n_removed"),
        size("spans").cast("bigint").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find documents that contain a benchmark item, allowing one edit per ten characters."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_leaks(docs, benchmark)


def without_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that appear in five or more sources from each document's text."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    return remove_boilerplate(docs, count_as="n_removed").select(
        "doc_id", "n_removed", "text"
    )


WITHOUT_BOILERPLATE_SQL = r"""
WITH lines AS (
    SELECT doc_id, source, unnest(parts) AS line, generate_subscripts(parts, 1) AS line_no
    FROM (SELECT *, string_split(text, chr(10)) AS parts FROM documents)
), cores AS (
    SELECT *, regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS core
    FROM lines
), judged AS (
    SELECT *, core != '' AND count(DISTINCT [source]) OVER (PARTITION BY core) >= 5 AS goes
    FROM cores
)
SELECT doc_id, count(*) FILTER (goes) AS n_removed,
       coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT goes),
                left(any_value(text), 0)) AS text
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
"""


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each document's quality metrics are typical for its language and source."""
    return evaluate_quality(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "failed_rules",
    )


QUALITY_COUNTS_SQL = rf"""
WITH parts AS (
    SELECT doc_id, coalesce(text, '') AS whole, {_WORDS_SQL} AS words,
           [line FOR line IN string_split(whole, chr(10))
            IF regexp_matches(line, '[^\x20\x09-\x0D]')] AS lines
    FROM documents
), windows AS (
    SELECT doc_id, unnest(range(1, len(words) - 1)) AS place,
           unnest([words[n:n + 2] FOR n IN range(1, len(words) - 1)]) AS three
    FROM parts
), repeats AS (
    SELECT doc_id, count(DISTINCT place + step) AS covered
    FROM (FROM windows QUALIFY count(*) OVER (PARTITION BY doc_id, three) > 1), range(3) AS t(step)
    GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words,
       length(regexp_replace(whole, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(whole, '[#*$%&|<>]')) AS n_symbols,
       len(lines) - len(list_distinct(lines)) AS n_dup_lines,
       coalesce(covered, 0) AS n_repeat_words,
       n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed
FROM parts LEFT JOIN repeats USING (doc_id)
"""


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents connected by at least 80% Jaccard similarity on five-word shingles."""
    return find_similar_groups(read_table(spark, data_dir, "documents"))


NEAR_DUPLICATE_GROUPS_SQL = f"""
WITH RECURSIVE lowered AS (
    SELECT doc_id,
           translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS text
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, unnest([array_to_string(words[n:n + 4], ' ')
                                    FOR n IN range(1, greatest(len(words) - 3, 2))]) AS shingle
    FROM (SELECT doc_id, {_WORDS_SQL} AS words FROM lowered) WHERE len(words) > 0
), sized AS (
    SELECT *, count(*) OVER (PARTITION BY doc_id) AS n FROM shingles
), links AS (
    SELECT a.doc_id, b.doc_id AS other FROM sized a JOIN sized b USING (shingle)
    GROUP BY a.doc_id, b.doc_id, a.n, b.n HAVING 100 * count(*) >= 80 * (a.n + b.n - count(*))
), reached AS (
    SELECT doc_id, doc_id AS other FROM documents
    UNION SELECT reached.doc_id, links.other FROM reached JOIN links ON reached.other = links.doc_id
)
SELECT doc_id, (SELECT count(*) FROM shingles WHERE doc_id = reached.doc_id) AS n_shingles,
       min(other) AS component_id
FROM reached GROUP BY doc_id
"""


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity, holding out a third of the labels for evaluation."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    docs = docs.select("doc_id", "text")
    is_held_out = _in_fold(1, of=3)
    scored = score_toxicity(docs, train_toxicity(docs, labels.filter(~is_held_out)))
    predicted = (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    return scored.select("doc_id", is_held_out.alias("held_out"), "score", predicted)


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a fifth of the documents for evaluation."""
    docs = read_table(spark, data_dir, "documents")
    is_held_out = _in_fold(0, of=5)
    model = fit_language_filters(docs.filter(~is_held_out))
    predictions = identify_language(docs.select("doc_id", "text"), model)
    return predictions.select(
        "doc_id", is_held_out.alias("held_out"), "lang_pred", "score"
    )
