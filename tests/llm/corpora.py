"""Small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from tests.helpers import make_df

SCHEMA = "doc_id bigint, text string, lang string, source string"

# Names that collide with the operators' internal columns.
CLASHING_COLUMNS = (
    "key",
    "row",
    "digest",
    "size",
    "count",
    "copies",
    "block",
    "it",
    "place",
    "a.b",
)


def generate_text(seed: int, num_words: int, alphabet: str = "abcdefghijklmnop") -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 8))) for _ in range(num_words)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def make_corpus(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return make_df(spark, SCHEMA, rows)


def make_doc_rows(texts: Iterable[str | None], start_id: int = 0) -> list[tuple]:
    return [(doc_id, text, "en", "web") for doc_id, text in enumerate(texts, start_id)]


def with_clashing_columns(docs: DataFrame) -> DataFrame:
    extra_columns = [lit(name).alias(name) for name in CLASHING_COLUMNS]
    return docs.select(
        "*", *extra_columns, create_map(lit(1), lit(2)).alias("unsortable")
    )


EDGE_CASE_ROWS = [
    (900, None, "en", "web"),
    (901, "", "en", "web"),
    (902, " \t\r\n\x0b\x0c", None, "web"),
    (903, generate_text(903, 30_000), "en", None),
    (904, "x" * 70_000, "en", "web"),
    (905, generate_text(905, 80), "en", "news"),
    (905, generate_text(905, 80), "en", "news"),
    (905, generate_text(906, 80), "en", "news"),
    (None, generate_text(907, 70), None, None),
    (None, None, None, None),
    (-908, "Ünï cödé 😀 \x00 İß 一二三 " * 3, "de", "web"),
]
