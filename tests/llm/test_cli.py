"""Test the CLI commands, including with saved models. Toxic text and credentials are synthetic."""

from __future__ import annotations

from itertools import count

import pytest
from pyspark.sql.functions import length

from keywarden import ResultStore
from keywarden.llm.cli import main
from keywarden.llm.language import LanguageFilters
from keywarden.llm.models import load_model, save_model
from keywarden.llm.secret_scan import SecretModel
from keywarden.llm.tokens import TokenLedger
from tests.helpers import to_multiset, make_df
from tests.llm.corpora import make_corpus, make_doc_rows, generate_text
from tests.llm.test_secret_scan import FINDINGS_SCHEMA, generate_findings

CLEAN_TEXTS = [generate_text(seed, 80) for seed in range(40)]


@pytest.fixture
def new_path(tmp_path):
    counter = count()
    return lambda: f"{tmp_path}/{next(counter)}"


@pytest.fixture
def stored(spark, new_path):
    """Provide a function that writes a DataFrame or list of texts to Parquet and returns the path."""

    def write(data) -> str:
        if isinstance(data, list):
            data = make_corpus(spark, make_doc_rows(data)).withColumn(
                "n_chars", length("text")
            )
        data.write.parquet(path := new_path())
        return path

    return write


@pytest.fixture
def texts_after(spark, stored, new_path):
    def run(command: str, texts: list, *options: str) -> list:
        main([command, stored(texts), output_path := new_path(), *options])
        docs = spark.read.parquet(output_path)
        assert docs.columns[:5] == ["doc_id", "text", "lang", "source", "n_chars"]
        assert docs.filter("n_chars != length(text)").isEmpty()
        return [row.text for row in docs.orderBy("doc_id").collect()]

    return run


def test_text_removal_commands(texts_after):
    assert texts_after(
        "boilerplate", ["a\nb", "a"], "--site=doc_id", "--min-sites=2"
    ) == ["b", ""]
    texts_with_repeats = ["1 same 2", "3 same 4", None]
    assert texts_after("repeats", texts_with_repeats, "--min-bytes=6") == [
        "12",
        "34",
        None,
    ]


def test_document_selection_commands(spark, stored, texts_after):
    first, second = CLEAN_TEXTS[:2]
    assert texts_after("near-copies", [first, f"{first} more", second]) == [
        first,
        second,
    ]
    assert texts_after("quality", [first, "too short"]) == [first]
    benchmark_path = stored(
        make_df(spark, "item_id int, text string", [(1, first[50:150])])
    )
    assert texts_after("leaks", [first, second], "--benchmark", benchmark_path) == [
        second
    ]
    assert (
        texts_after("mix", [first], "--weights", "web=1", "--budget-share=2")
        == [first] * 2
    )


def test_saved_language_model(stored, new_path, texts_after):
    main(["train-languages", stored(CLEAN_TEXTS), model_path := new_path()])
    assert (
        texts_after(
            "languages",
            [CLEAN_TEXTS[0], generate_text(0, 80, "жзк")],
            "--model",
            model_path,
        )
        == CLEAN_TEXTS[:1]
    )


def test_saved_toxicity_model(stored, new_path, texts_after):
    toxic_texts = [
        f"{generate_text(seed, 60)} vile idiot scum" for seed in range(100, 110)
    ]
    main(
        [
            "train-toxicity",
            stored(CLEAN_TEXTS[1:] + toxic_texts[1:]),
            model_path := new_path(),
        ]
    )
    assert (
        texts_after("toxicity", [CLEAN_TEXTS[0], toxic_texts[0]], "--model", model_path)
        == CLEAN_TEXTS[:1]
    )


def test_saved_secret_model(spark, stored, new_path, texts_after):
    findings_path = stored(make_df(spark, FINDINGS_SCHEMA, generate_findings(1, 400)))
    main(
        [
            "train-secrets",
            stored(CLEAN_TEXTS),
            model_path := new_path(),
            "--findings",
            findings_path,
        ]
    )
    value = "9f3a61c07be24d58a1f06c93e7b2d845"
    actual = texts_after(
        "secrets", [f"token={value}", f"commit={value}"], "--model", model_path
    )
    assert actual == ["token=[SECRET]", f"commit={value}"]


def test_token_batches_are_idempotent(spark, stored, new_path):
    ledger_path = new_path()
    old_docs_path = stored(["one two"])
    main(["tokens", old_docs_path, ledger_path, "--batch=load"])
    main(
        [
            "tokens",
            stored(["one two three"]),
            ledger_path,
            "--batch=edit",
            "--deleted",
            old_docs_path,
        ]
    )
    main(["tokens", old_docs_path, ledger_path, "--batch=load"])
    assert to_multiset(
        TokenLedger(ResultStore(spark, ledger_path)).rollup()
    ) == to_multiset([("words", 1, 3)])


def test_rejects_overwrites_and_wrong_model_type(spark, stored, new_path):
    docs_path = stored(CLEAN_TEXTS)
    model_path = new_path()
    model = SecretModel(("word",), ("1",))
    with pytest.raises(SystemExit):
        main(["quality", docs_path, docs_path])
    save_model(spark, model, model_path)
    with pytest.raises(FileExistsError):
        save_model(spark, SecretModel((), ("0",)), model_path)
    with pytest.raises(TypeError, match="holds a SecretModel"):
        load_model(spark, model_path, LanguageFilters)
    assert load_model(spark, model_path, SecretModel) == model
