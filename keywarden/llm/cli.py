"""Apply one corpus operator to a Parquet table of documents.

Commands that filter or edit documents also output a document table, so they can be chained.
Omitted options use the operator's defaults.
"""

from __future__ import annotations

from argparse import SUPPRESS, ArgumentParser
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct

from keywarden.llm.boilerplate import remove_boilerplate
from keywarden.llm.corpus import unpack_rows
from keywarden.llm.decontamination import MatchConfig, drop_contaminated
from keywarden.llm.jaccard import SimilarityConfig, drop_near_duplicates
from keywarden.llm.jobs import TOXICITY_THRESHOLD
from keywarden.llm.language import (
    LanguageFilters,
    filter_by_language,
    fit_language_filters,
)
from keywarden.llm.mixing import apply_mix, plan_mix
from keywarden.llm.models import Model, load_model, save_model
from keywarden.llm.quality import evaluate_quality, filter_by_quality
from keywarden.llm.repeats import remove_repeats_from_text
from keywarden.llm.secret_scan import (
    SecretModel,
    common_words,
    redact_secrets,
    scan_secrets,
    train_secret_model,
)
from keywarden.llm.tokens import WORDS, TokenLedger, bpe_tokenizer, count_tokens
from keywarden.llm.toxicity import ToxicityModel, score_toxicity, train_toxicity
from keywarden.session import build_session
from keywarden.sources.filesystem import Folder
from keywarden.sources.scratch import scratch_scope
from keywarden.sources.store import ResultStore

# Arguments that hold Parquet table paths. Commands receive them as DataFrames.
_TABLES = ("docs", "benchmark", "deleted", "findings", "labels")


def _train_languages(docs: DataFrame) -> Model:
    """train a language identification model using the lang column as labels"""
    return fit_language_filters(docs)


def _train_toxicity(docs: DataFrame, **options: Any) -> Model:
    """train a toxicity classifier, with or without manual labels"""
    return train_toxicity(docs, **options)


def _train_secrets(docs: DataFrame, findings: DataFrame, **options: Any) -> Model:
    """train a classifier on reviewed findings to separate secrets from false positives"""
    return train_secret_model(findings, common_words(docs), **options)


def _filter_languages(docs: DataFrame, model: str, **options: Any) -> DataFrame:
    """keep documents written in one of the model's languages"""
    return filter_by_language(
        docs, load_model(docs.sparkSession, model, LanguageFilters), **options
    )


def _remove_boilerplate(docs: DataFrame, **options: Any) -> DataFrame:
    """remove boilerplate lines that appear on many sites"""
    return remove_boilerplate(docs, **options)


def _drop_near_duplicates(docs: DataFrame, **options: Any) -> DataFrame:
    """keep one document per group of exact and near duplicates"""
    return drop_near_duplicates(docs, SimilarityConfig(**options))


def _remove_repeats(docs: DataFrame, **options: Any) -> DataFrame:
    """remove every occurrence of duplicated passages"""
    return remove_repeats_from_text(docs, **options)


def _decontaminate(docs: DataFrame, benchmark: DataFrame, **options: Any) -> DataFrame:
    """drop documents that contain a benchmark item"""
    return drop_contaminated(docs, benchmark, MatchConfig(**options))


def _filter_quality(docs: DataFrame, **options: Any) -> DataFrame:
    """drop documents that are quality outliers for their language and source"""
    return filter_by_quality(docs, evaluate_quality(docs, **options))


def _filter_toxicity(
    docs: DataFrame, model: str, toxic_score: float = TOXICITY_THRESHOLD
) -> DataFrame:
    """drop documents that the model classifies as toxic"""
    packed_df = docs.select("text", struct("*").alias("row"))
    scored_df = score_toxicity(
        packed_df, load_model(docs.sparkSession, model, ToxicityModel)
    )
    return unpack_rows(scored_df.filter(col("score") < toxic_score))


def _redact_secrets(docs: DataFrame, model: str, **options: Any) -> DataFrame:
    """replace credentials detected by the model with a redaction marker"""
    secret_model = load_model(docs.sparkSession, model, SecretModel)
    return redact_secrets(docs, scan_secrets(docs, secret_model, **options))


def _mix_sources(
    docs: DataFrame, weights: Sequence[tuple[str, float]], **options: Any
) -> DataFrame:
    """resample documents according to their source weights"""
    weights_df = docs.sparkSession.createDataFrame(
        weights, "source string, weight double"
    )
    return apply_mix(docs, plan_mix(docs, weights_df, **options))


def _update_token_ledger(
    docs: DataFrame,
    ledger: str,
    batch: str,
    deleted: DataFrame | None = None,
    vocabularies: Sequence[str] = (),
) -> None:
    """idempotently add the documents' token counts to a ledger and show the totals"""
    spark = docs.sparkSession
    tokenizers = [WORDS, *(bpe_tokenizer(spark, path) for path in vocabularies)]
    deleted_counts = None if deleted is None else count_tokens(deleted, tokenizers)
    token_ledger = TokenLedger(ResultStore(spark, ledger))
    token_ledger.commit(batch, count_tokens(docs, tokenizers), deleted_counts)
    token_ledger.rollup().show(truncate=False)


def _parse_weight(argument: str) -> tuple[str, float]:
    source, weight = argument.rsplit("=", 1)
    return source, float(weight)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser("python -m keywarden.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, command: Callable, output_kind: str | None = "documents"
    ) -> Callable:
        help_text = command.__doc__
        subparser = subparsers.add_parser(
            name, help=help_text, description=help_text, argument_default=SUPPRESS
        )
        subparser.set_defaults(command=command)
        subparser.add_argument("docs", help="a table of doc_id, text, lang and source")
        if output_kind:
            subparser.add_argument("output", help=f"a new folder for the {output_kind}")
        return subparser.add_argument

    add_command("train-languages", _train_languages, "model")
    add_argument = add_command("languages", _filter_languages)
    add_argument("--model", required=True, help="the output of train-languages")
    add_argument("--languages", nargs="+", help="keep only these")
    add_argument(
        "--min-score",
        type=float,
        help="the share of n-grams that must be in the language",
    )

    add_argument = add_command("boilerplate", _remove_boilerplate)
    add_argument("--min-sites", type=int, help="how many sites make a line boilerplate")
    add_argument("--site", help="the column that names a document's site")
    add_argument(
        "--mirrors-once",
        action="store_true",
        help="count the copies of a text as one site",
    )

    add_argument = add_command("near-copies", _drop_near_duplicates)
    add_argument(
        "--threshold", type=float, help="the Jaccard similarity that links two texts"
    )
    add_argument("--shingle-words", type=int, help="the length of a shingle")

    add_argument = add_command("repeats", _remove_repeats)
    add_argument("--min-bytes", type=int, help="the shortest passage to cut")

    add_argument = add_command("leaks", _decontaminate)
    add_argument("--benchmark", required=True, help="a table of item_id and text")
    add_argument(
        "--error-rate", type=float, help="the edits allowed per character of an item"
    )

    add_argument = add_command("quality", _filter_quality)
    add_argument(
        "--spreads", type=float, help="how many interquartile ranges off is unusual"
    )

    add_argument = add_command("train-toxicity", _train_toxicity, "model")
    add_argument("--labels", help="a table of doc_id and toxic")
    add_argument(
        "--max-examples", type=int, help="the most texts to fit the classifier on"
    )
    add_argument = add_command("toxicity", _filter_toxicity)
    add_argument("--model", required=True, help="the output of train-toxicity")
    add_argument(
        "--toxic-score", type=float, help="the score from which a document goes"
    )

    add_argument = add_command("train-secrets", _train_secrets, "model")
    add_argument(
        "--findings",
        required=True,
        help="a table of candidate, path, before, after, is_secret",
    )
    add_argument(
        "--max-examples", type=int, help="the most findings to fit the forest on"
    )
    add_argument = add_command("secrets", _redact_secrets)
    add_argument("--model", required=True, help="the output of train-secrets")
    add_argument("--path", help="the column that says where a document is from")

    add_argument = add_command("mix", _mix_sources)
    add_argument(
        "--weights",
        required=True,
        nargs="+",
        type=_parse_weight,
        metavar="SOURCE=WEIGHT",
    )
    add_argument(
        "--budget-share",
        type=float,
        help="the size of the mix, as a share of all words",
    )
    add_argument("--max-repeats", type=int, help="how often a document may be taken")
    add_argument("--seed", type=int)

    add_argument = add_command("tokens", _update_token_ledger, output_kind=None)
    add_argument("ledger", help="the ledger's folder, new or not")
    add_argument("--batch", required=True, help="a name for this change")
    add_argument(
        "--deleted",
        help="documents to take off, such as the earlier texts of revised ones",
    )
    add_argument(
        "--vocabularies", nargs="+", help=".tiktoken files to count by, besides words"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    parser = _build_parser()
    options = vars(parser.parse_args(argv))
    command = options.pop("command")
    output = options.pop("output", None)
    spark = build_session("keywarden-corpus")
    if output is not None and Folder(spark, output).names():
        parser.error(f"{output} is not empty")
    tables = {
        name: spark.read.parquet(options[name]) for name in _TABLES if name in options
    }
    with scratch_scope():
        result = command(**options | tables)
        if isinstance(result, DataFrame):
            result.write.parquet(output, mode="append")
        elif result is not None:
            save_model(spark, result, output)
