"""Build a training mix from raw documents using the operators in :mod:`keywarden.llm`.

Each stage reads the previous stage's output and is written to Parquet before the next one starts.
All stages process full texts, pass through input columns regardless of their names, and return
empty output for empty input. ``doc_id`` may be null or duplicated.
"""

from __future__ import annotations

import logging
from argparse import ArgumentParser
from functools import partial
from itertools import takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, col, xxhash64

from keywarden.llm.boilerplate import remove_boilerplate
from keywarden.llm.corpus import WORD_PATTERN, read_table
from keywarden.llm.decontamination import drop_contaminated, expand_with_long_lines
from keywarden.llm.jaccard import drop_near_duplicates
from keywarden.llm.jobs import MIX_BUDGET_SHARE, MIX_WEIGHTS
from keywarden.llm.language import filter_by_language, fit_language_filters
from keywarden.llm.mixing import apply_mix, plan_mix
from keywarden.session import build_session
from keywarden.sources.scratch import scratch_scope, stage_result
from keywarden.sources.store import ResultStore

log = logging.getLogger(__name__)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that match none of the corpus's labelled languages.

    Texts that are null, empty or contain no letters are dropped. Rows with a null ``lang`` are
    excluded from fitting but still filtered. Duplicate rows are kept or dropped together.
    """
    return filter_by_language(docs, fit_language_filters(docs))


def strip_boilerplate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines shared by many sources, and drop documents with no remaining words.

    Copies of a text count as a single source, so the deduplication stage still has one to keep.
    Null counts as its own source. Duplicate rows are preserved, and ``n_chars`` is updated when
    the text changes.
    """
    return remove_boilerplate(docs, mirrors_once=True).filter(
        col("text").rlike(WORD_PATTERN)
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove exact and near duplicates, keeping the document with the lowest ID in each group.

    Null IDs sort last, and ties are broken by the text's digest. Identical rows are reduced to one.
    Texts without words are not assigned to a group.
    """
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain an item from the ``benchmark`` table.

    Boilerplate removal has already stripped the inner lines of frequently quoted items, so a single
    long line counts as a match. Null and empty texts never match. Duplicate rows are kept or
    dropped together.
    """
    return drop_contaminated(
        docs, expand_with_long_lines(read_table(spark, sf_dir, "benchmark"))
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each document up to twice by source weight; ``copy_no`` identifies each copy.

    Null counts as its own source and sorts last. Duplicate rows count once, and texts without
    words are dropped.
    """
    return apply_mix(docs, plan_mix(docs, MIX_WEIGHTS, MIX_BUDGET_SHARE))


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", strip_boilerplate),
    ("near_duplicates", keep_one_per_group),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table and return the training mix."""
    docs = read_table(spark, sf_dir, "documents")
    previous = None
    for _, stage_fn in STAGES:
        staged = stage_result(partial(stage_fn, spark, docs, sf_dir))
        if previous:
            previous.discard()
        docs, previous = staged.rows, staged
    return docs


def run_resumably(spark: SparkSession, sf_dir: str, store: ResultStore) -> DataFrame:
    """Like :func:`run`, but checkpoint each stage's output in ``store`` under the stage name.

    A later run resumes after the last completed stage. It restarts from the beginning if an input
    file has been added, removed or rewritten.
    """
    fingerprints = [
        _get_file_fingerprint(read_table(spark, sf_dir, name))
        for name in ("documents", "benchmark")
    ]
    valid_notes = takewhile(
        lambda note: note["inputs"] == fingerprints, store.notes("stage")
    )
    completed_stages = {note["name"] for note in valid_notes}
    docs = read_table(spark, sf_dir, "documents")
    for name, stage_fn in STAGES:
        if name not in completed_stages:
            with scratch_scope(), store.draft() as draft:
                draft.write(name, stage_fn(spark, docs, sf_dir))
                draft.notes["stage"] = {"name": name, "inputs": fingerprints}
        docs = store.latest(name)
        log.info(
            "%s leaves %d documents in %s", name, docs.count(), store.location(name)
        )
    return docs


def _get_file_fingerprint(table: DataFrame) -> int | None:
    """Hash a table's file paths, sizes and modification times without reading data columns."""
    metadata = table.metadataColumn("_metadata")
    file_hash = xxhash64(
        metadata["file_path"], metadata["file_size"], metadata["file_modification_time"]
    )
    return (
        table.select(file_hash.alias("stamp"))
        .distinct()
        .agg(bit_xor("stamp"))
        .first()[0]
    )


def main() -> None:
    parser = ArgumentParser(description="Turn raw documents into a training mix.")
    parser.add_argument(
        "data", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the mix")
    parser.add_argument(
        "--stages", help="a folder to keep each stage in, and to resume from"
    )
    options = parser.parse_args()
    logging.basicConfig(format="%(message)s")
    log.setLevel(logging.INFO)
    spark = build_session("corpus-pipeline")
    if options.stages:
        mix_df = run_resumably(spark, options.data, ResultStore(spark, options.stages))
    else:
        mix_df = run(spark, options.data)
    mix_df.write.parquet(options.output)


if __name__ == "__main__":
    main()
