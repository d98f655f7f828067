"""Incrementally maintained token totals by source, language and tokenizer.

Totals are additive, so every change is a signed delta: an insert adds a document's count, a delete
subtracts it, and an update does both. A batch's deltas are aggregated, added to the stored totals,
and committed atomically with the batch id. Cost scales with the batch size, not the corpus size.
"""

from __future__ import annotations

import base64
import hashlib
import logging
import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    inline,
    lit,
    regexp_count,
    struct,
    zeroifnull,
)

from keywarden.functions.columns import union_all
from keywarden.llm.corpus import WORD_PATTERN, valid_text
from keywarden.sources.store import ResultStore

log = logging.getLogger(__name__)

GROUP_COLUMNS = ["source", "lang", "tokenizer"]

# Pre-tokenization regex used by GPT-2-style byte-level BPE tokenizers.
SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

MAX_BLANK_RUN = 1 << 18

_TOTALS_SCHEMA = (
    "source string, lang string, tokenizer string, n_docs bigint, n_tokens bigint"
)


@dataclass(frozen=True)
class Tokenizer:
    """A tokenizer: ``count`` maps a text column to token counts; ``version`` keys its totals."""

    version: str
    count: Callable[[Column], Column]


WORDS = Tokenizer("words", lambda text: regexp_count(text, lit(WORD_PATTERN)))


def bpe_tokenizer(
    spark: SparkSession, path: str, pattern: str = SPLIT_PATTERN
) -> Tokenizer:
    """Load a byte-level BPE tokenizer from a ``.tiktoken`` file, needed only on the driver.

    The version combines the file name and a digest, so counts from different vocabularies are never
    summed. Special tokens are encoded as ordinary text. Whitespace runs longer than
    ``MAX_BLANK_RUN`` are tokenized in chunks of that length.
    """
    vocab_bytes = Path(path).read_bytes()
    vocab_broadcast = spark.sparkContext.broadcast(vocab_bytes)
    version = f"{Path(path).stem}@{hashlib.sha256(vocab_bytes + pattern.encode()).hexdigest()[:8]}"

    @arrow_udf("bigint")
    def count_bpe_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        entries = map(bytes.split, vocab_broadcast.value.splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in entries}
        encoding = tiktoken.Encoding(
            version, pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )
        for texts in batches:
            encoded = (
                map(encoding.encode_ordinary, _split_long_whitespace(text.as_py()))
                for text in texts
            )
            yield pa.array([sum(map(len, chunks)) for chunks in encoded], pa.int64())

    return Tokenizer(version, count_bpe_tokens)


def _split_long_whitespace(text: str) -> Iterator[str]:
    """Split the text within whitespace runs long enough to overflow the tokenizer's stack."""
    runs = re.finditer(r"\s\s+", text) if len(text) > MAX_BLANK_RUN else ()
    split_offsets = (
        offset for run in runs for offset in range(*run.span(), MAX_BLANK_RUN)[1:]
    )
    return (
        text[start:stop] for start, stop in pairwise([0, *split_offsets, len(text)])
    )


def count_tokens(docs: DataFrame, tokenizers: Sequence[Tokenizer]) -> DataFrame:
    """Return ``(doc_id, source, lang, tokenizer, n_tokens)`` per row and tokenizer, in one scan.

    Texts are never truncated. A null or empty text has zero tokens but still counts as a document.
    Rows are not deduplicated, even if they share a ``doc_id``. Other columns are ignored, and empty
    input produces empty output.
    """
    count_structs = (
        struct(
            lit(tokenizer.version).alias("tokenizer"),
            tokenizer.count(valid_text()).cast("bigint").alias("n_tokens"),
        )
        for tokenizer in tokenizers
    )
    counts_df = docs.select(
        "doc_id", "source", "lang", array(*count_structs).alias("counts")
    )
    return counts_df.select("doc_id", "source", "lang", inline("counts"))


class TokenLedger:
    """Running ``n_docs`` and ``n_tokens`` per source, language and tokenizer, null keys included."""

    def __init__(self, store: ResultStore) -> None:
        self.store = store

    def commit(
        self,
        batch_id: str,
        inserted: DataFrame | None = None,
        deleted: DataFrame | None = None,
        revised: tuple[DataFrame, DataFrame] | None = None,
    ) -> bool:
        """Idempotently apply a batch of :func:`count_tokens` rows; return False if skipped.

        ``revised`` holds the counts before and after an update, so a document can move between
        groups. An already committed batch id is skipped without reading its data. A failed batch
        changes nothing and can be retried. A batch fails if it subtracts more than a group contains.
        """
        if batch_id in self.store.notes("batch_id"):
            log.info("Batch %s is already in %s", batch_id, self.store.path)
            return False
        (before_df, after_df), n_tokens = revised or (None, None), zeroifnull(
            "n_tokens"
        )
        signed_dfs = [
            df.select(
                *GROUP_COLUMNS,
                lit(sign).alias("n_docs"),
                (sign * n_tokens).alias("n_tokens"),
            )
            for df, sign in (
                (inserted, 1),
                (deleted, -1),
                (before_df, -1),
                (after_df, 1),
            )
            if df is not None
        ]
        with self.store.draft() as draft:
            deltas_df = _sum_totals([self._nothing(), *signed_dfs]).withColumn(
                "batch_id", lit(batch_id)
            )
            totals_df = draft.write(
                "totals", _sum_totals([self.totals(), draft.write("deltas", deltas_df)])
            )
            if invalid_row := totals_df.filter("n_docs <= 0 OR n_tokens < 0").first():
                raise ValueError(
                    f"batch {batch_id} removes what was never added: {invalid_row}"
                )
            draft.notes["batch_id"] = batch_id
            self.store.carry_notes(draft, "batch_id")
            self.store.carry_history(draft, "deltas")
        return True

    def totals(self) -> DataFrame:
        """Return the current totals, one row per non-empty group."""
        return (
            self.store.latest("totals") if "totals" in self.store else self._nothing()
        )

    def deltas(self) -> DataFrame:
        """Return the deltas per ``batch_id`` and group, which sum to the totals."""
        return self.store.history("deltas")

    def rollup(self, *by: str) -> DataFrame:
        """Aggregate the totals by the given columns, always also grouping by tokenizer."""
        return _sum_totals([self.totals()], list(dict.fromkeys([*by, "tokenizer"])))

    def _nothing(self) -> DataFrame:
        null_struct = lit(None).cast(f"struct<{_TOTALS_SCHEMA}>").alias("row")
        return self.store.spark.range(0).select(null_struct).select("row.*")


def _sum_totals(
    dfs: Sequence[DataFrame], by: Sequence[str] = tuple(GROUP_COLUMNS)
) -> DataFrame:
    sum_exprs = (F.sum(name).alias(name) for name in ("n_docs", "n_tokens"))
    return (
        union_all(dfs)
        .groupBy(*by)
        .agg(*sum_exprs)
        .filter("n_docs != 0 OR n_tokens != 0")
    )
