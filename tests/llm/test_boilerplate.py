"""Test that a line is removed if and only if it appears on enough distinct sites."""

from __future__ import annotations

from keywarden.llm import jobs
from keywarden.llm.boilerplate import find_boilerplate_lines, remove_boilerplate
from tests.helpers import assert_matches_sql, to_multiset, make_df
from tests.llm.corpora import EDGE_CASE_ROWS, make_corpus, with_clashing_columns


def test_counts_distinct_sites_not_occurrences(spark, as_on_a_cluster):
    rows = [
        (1, "Menu\nown\n\nlocal\nMenu", "en", "a"),
        (2, "local\ntwo sites", "en", "a"),
        (2, "local\ntwo sites", "en", "a"),
        (3, " Menu\r\n\ntwo sites\n", "en", "b"),
        (None, "Menu", "en", None),
        (None, "\nother", "en", None),
    ]
    result = remove_boilerplate(make_corpus(spark, rows), min_sites=3, count_as="gone")
    assert to_multiset(result.select("doc_id", "text", "gone")) == to_multiset(
        [
            (1, "own\n\nlocal", 2),
            (2, "local\ntwo sites", 0),
            (2, "local\ntwo sites", 0),
            (3, "\ntwo sites\n", 1),
            (None, "", 1),
            (None, "\nother", 0),
        ]
    )


def test_site_counts_are_exact_near_high_threshold(spark):
    site_counts = [500, *range(1990, 2010), 3500]
    pages = (
        [f"line {n}" for n in site_counts if (site + 97 * n) % 4000 < n]
        for site in range(4000)
    )
    rows = [(site, "\n".join(page), "en", str(site)) for site, page in enumerate(pages)]
    lines = find_boilerplate_lines(make_corpus(spark, rows), min_sites=2000).collect()
    assert sorted(line.sites for line in lines if line.is_exact) == list(
        range(2000, 2010)
    )
    assert [3200 < line.sites < 3800 for line in lines if not line.is_exact] == [True]


def test_mirrors_once_keeps_mirrored_article_and_removes_footer(spark, as_on_a_cluster):
    sites = ["a", "b", "c", None]
    rows = [(0, "article\nfooter", "en", site) for site in sites]
    rows += [(1, f"own of {site}\nfooter", "en", site) for site in sites]
    docs = make_corpus(spark, rows)
    unique_texts = [f"own of {site}" for site in sites]
    for mirrors_once, expected_text in ((False, ""), (True, "article")):
        result = remove_boilerplate(docs, min_sites=3, mirrors_once=mirrors_once)
        assert to_multiset(result.select("text")) == to_multiset(
            zip([expected_text] * 4 + unique_texts)
        )


def test_updates_n_chars_only_when_text_changes(spark):
    rows = [
        (1, "Nav\nsüß", "a", 7),
        (2, "Nav", "b", None),
        (3, "own", "c", 99),
        (4, None, "d", 0),
    ]
    docs = make_df(
        spark, "doc_id bigint, text string, source string, n_chars bigint", rows
    )
    result = remove_boilerplate(docs, min_sites=2)
    assert result.dtypes == docs.dtypes
    assert to_multiset(result.select("doc_id", "n_chars")) == to_multiset(
        [(1, 3), (2, 0), (3, 99), (4, 0)]
    )


def test_edge_case_rows_are_unchanged(spark):
    docs = with_clashing_columns(make_corpus(spark, EDGE_CASE_ROWS))
    result = remove_boilerplate(docs, min_sites=2)
    assert result.columns == docs.columns
    assert to_multiset(result.drop("unsortable")) == to_multiset(
        docs.drop("unsortable")
    )


def test_empty_input(spark):
    assert remove_boilerplate(make_corpus(spark, [])).count() == 0


def test_job_on_sample_data(spark, sample_dir):
    result = jobs.without_boilerplate(spark, sample_dir)
    assert_matches_sql(result, sample_dir, jobs.WITHOUT_BOILERPLATE_SQL)
