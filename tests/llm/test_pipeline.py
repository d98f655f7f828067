"""Test that each pipeline stage removes exactly the expected content."""

from __future__ import annotations

import pytest

import corpus_pipeline
from tests.helpers import to_multiset, make_df
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_corpus,
    make_doc_rows,
    generate_text,
    with_clashing_columns,
)

FOOTER = generate_text(501, 6)
BENCHMARK_ITEM = f"{generate_text(500, 9)}\n{FOOTER}\n{generate_text(502, 9)}"


def write_tables(spark, data_dir, docs) -> str:
    docs.write.parquet(f"{data_dir}/documents.parquet")
    benchmark = make_df(spark, "item_id bigint, text string", [(1, BENCHMARK_ITEM)])
    benchmark.write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_each_stage_drops_expected_documents(spark, tmp_path):
    rows = [
        (n, f"{generate_text(n, 150)}\n{FOOTER}", "en", f"site{n % 6}")
        for n in range(30)
    ]
    rows += [
        (40, generate_text(40, 100, "жзклмн"), None, "site0"),
        (41, FOOTER, "en", "site0"),
        (42, generate_text(1, 150), "en", "site0"),
        (43, f"{generate_text(2, 150)} and more", "en", "site0"),
        (44, f"{generate_text(44, 90)} {BENCHMARK_ITEM}", "en", "site0"),
        *(
            (50 + n, f"{generate_text(50, 150)}\n{FOOTER}", "en", f"site{n}")
            for n in range(6)
        ),
    ]
    docs = with_clashing_columns(make_corpus(spark, rows + EDGE_CASE_ROWS))
    data_dir = write_tables(spark, tmp_path, docs)
    columns = docs.columns
    dropped = {}
    for name, run_stage in corpus_pipeline.STAGES[:-1]:
        run_stage(spark, docs, data_dir).write.parquet(f"{tmp_path}/{name}")
        docs, stage_input = spark.read.parquet(f"{tmp_path}/{name}"), docs
        dropped[name] = to_multiset(stage_input.select("doc_id")) - to_multiset(
            docs.select("doc_id")
        )
        assert docs.columns == columns
    assert dropped == {
        "language_id": to_multiset(zip([40, 900, 901, 902, None])),
        "line_dedup": to_multiset(zip([41])),
        "near_duplicates": to_multiset(zip([42, 43, 51, 52, 53, 54, 55, 905])),
        "decontamination": to_multiset(zip([44])),
    }

    mix = corpus_pipeline.run(spark, data_dir)
    assert mix.columns == [*columns, "copy_no"]
    copy_counts = to_multiset(mix.select("doc_id", "text"))
    assert set(copy_counts) <= set(to_multiset(docs.select("doc_id", "text")))
    assert all(copy_counts[n, generate_text(n, 150)] == 2 for n in [*range(30), 50])


def test_resumes_after_interruption_and_restarts_on_appended_input(
    spark, tmp_path, store, monkeypatch
):
    calls = []

    def make_stage(name: str) -> tuple:
        def run_stage(spark, docs, sf_dir):
            calls.append(name)
            if len(calls) == 2:
                raise InterruptedError
            return docs.filter(docs.text != name)

        return name, run_stage

    def run_pipeline() -> list[str]:
        result = corpus_pipeline.run_resumably(spark, data_dir, store)
        return sorted(row.text for row in result.collect())

    monkeypatch.setattr(corpus_pipeline, "STAGES", [make_stage("a"), make_stage("b")])
    data_dir = write_tables(spark, tmp_path, make_corpus(spark, make_doc_rows("abc")))
    with pytest.raises(InterruptedError):
        run_pipeline()
    assert run_pipeline() == run_pipeline() == ["c"] and calls == list("abb")
    make_corpus(spark, make_doc_rows("bd")).write.parquet(
        f"{data_dir}/documents.parquet", mode="append"
    )
    assert run_pipeline() == ["c", "d"] and calls == list("abbab")


def test_empty_input(spark, tmp_path):
    assert (
        corpus_pipeline.run(
            spark, write_tables(spark, tmp_path, make_corpus(spark, []))
        ).count()
        == 0
    )
