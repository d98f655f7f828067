"""Secret detection in documents, using a random forest to filter out false positives.

A permissive regex extracts *candidates*: assigned values and long tokens that aren't plain words.
Most are checksums, identifiers or placeholders. A random forest trained on labeled findings
distinguishes these from secrets by length, character transitions, dictionary coverage, document
path and surrounding words.

The forest is trained with Spark ML and compiled to SQL expressions, so scans use only built-in
functions and models can be stored as text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_prepend,
    coalesce,
    col,
    collect_set,
    concat,
    count_if,
    desc,
    explode,
    expr,
    greatest,
    inline,
    lit,
    lower,
    make_valid_utf8,
    regexp_count,
    regexp_extract_all,
    size,
    sort_array,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from keywarden.functions.columns import column, total
from keywarden.llm.corpus import (
    join_packed,
    hash_sample,
    let,
    unpack_with_text,
    row_key,
    valid_text,
)
from keywarden.sources.scratch import scratch_scope, stage

# Matches an optionally quoted value after "=" or ": ", or a long token that isn't just a lowercase
# or capitalized word.
CANDIDATE_PATTERN = (
    r"""(?<![\w+/-])(?:(?<==|= |=["']|[=:] ["'])[\w+/!@#$%^&*?.~-]{8,}+=*+"""
    r"|(?=[\w+/-]{16})(?![A-Za-z][a-z/-]*+(?![\w+]))[\w+/-]++=*+)"
)

# Key prefixes used by well-known providers.
PROVIDER_PREFIX = r"^(?:AKIA|ASIA|AIza|gh[opsu]_|glpat-|sk_live_|xox[abps]-|eyJ)"

# Keywords near a candidate, by category.
CONTEXT_PATTERNS = {
    "credential": "api.?key|auth|bearer|credential|passw(?:or)?d|private|pwd|secret|token",
    "identifier": "build|checksum|commit|digest|etag|hash|md5|request|revision|sha|uuid|version",
    "placeholder": "changeme|dummy|example|fake|placeholder|sample|your",
}

# Keywords in a document's path, by category.
PATH_PATTERNS = {
    "harmless": "docs?|examples?|fixtures?|lock|mocks?|samples?|tests?|vendor",
    "sensitive": "conf|config|credentials|deploy|env|prod|secrets?|settings",
}

# Words commonly used in identifiers and placeholders.
CODE_WORDS = (
    *(
        "access",
        "account",
        "change",
        "client",
        "config",
        "default",
        "dummy",
        "enter",
        "example",
    ),
    *(
        "factory",
        "handler",
        "here",
        "insert",
        "manager",
        "name",
        "password",
        "placeholder",
    ),
    *(
        "private",
        "replace",
        "request",
        "sample",
        "secret",
        "service",
        "string",
        "test",
        "token",
    ),
    *("user", "value", "your"),
)

_CONTEXT_CHARS = 40
_NEAR_CHARS = 14
_PIECE_CHARS = 4


@dataclass(frozen=True)
class SecretModel:
    """A word dictionary and each tree's prediction as SQL over the ``features`` array."""

    dictionary: tuple[str, ...]
    trees: tuple[str, ...]


def common_words(docs: DataFrame, max_words: int = 5_000) -> list[str]:
    """Return the ``max_words`` most frequent ASCII words in the corpus, for use as a dictionary.

    Words with a relative frequency below one in a million are dropped to bound the rows to rank.
    """
    pattern = rf"(?<![\w+/=-])[a-z]{{{_PIECE_CHARS},20}}+(?![\w+/=-])"
    word = explode(regexp_extract_all("text", lit(pattern), 0)).alias("word")
    with scratch_scope():
        word_counts = stage(
            docs.select(word).groupBy("word").count(), words=total("count")
        )
        frequent_words = word_counts.rows.filter(
            col("count") >= word_counts.measures["words"] / 1e6
        )
        return [
            row.word
            for row in frequent_words.orderBy(desc("count"), "word").take(max_words)
        ]


def train_secret_model(
    findings: DataFrame,
    dictionary: Sequence[str] = (),
    max_examples: int = 20_000,
    num_trees: int = 40,
    seed: int = 0,
) -> SecretModel:
    """Train a random forest on at most ``max_examples`` distinct labeled findings.

    ``findings`` has columns ``(candidate, path, before, after, is_secret)``. Rows with a null
    candidate or label are ignored. Unless both classes are present, the model classifies every
    candidate as a secret.
    """
    dictionary = (*CODE_WORDS, *dictionary)
    fields = ["candidate", "path", "before", "after", "is_secret"]
    labeled = (
        findings.select(fields).dropna(subset=["candidate", "is_secret"]).distinct()
    )
    with scratch_scope():
        label = col("is_secret").cast("double")
        sample = stage(
            hash_sample(labeled, max_examples, *fields), secrets=count_if(label > 0)
        )
        if not 0 < sample.measures["secrets"] < sample.row_count:
            return SecretModel(dictionary, ("1",))
        examples = stage(
            sample.rows.select(_build_features(dictionary), label.alias("label"))
        ).rows
        # Use a large feature subset: many features are near-constant flags, and a node that samples
        # only those cannot split.
        classifier = RandomForestClassifier(
            numTrees=num_trees, maxDepth=10, featureSubsetStrategy="0.5", seed=seed
        )
        forest = classifier.fit(
            examples.withColumn("features", array_to_vector("features"))
        )
    tree_dumps = (iter(tree.toDebugString.splitlines()[1:]) for tree in forest.trees)
    return SecretModel(dictionary, tuple(map(_tree_to_sql, tree_dumps)))


def _tree_to_sql(outline: Iterator[str]) -> str:
    """Consume the next subtree from a tree's ``toDebugString`` lines and convert it to SQL."""
    line = next(outline).strip()
    if not (split := re.fullmatch(r"If \(feature (\d+) <= (\S+)\)", line)):
        return str(round(float(line.removeprefix("Predict: "))))
    left = _tree_to_sql(outline)
    _ = next(outline)
    right = _tree_to_sql(outline)
    return (
        left
        if left == right
        else f"if(features[{split[1]}] <= {split[2]}D, {left}, {right})"
    )


def scan_secrets(
    docs: DataFrame, model: SecretModel, path: str = "source", min_score: float = 0.5
) -> DataFrame:
    """Score each candidate, returning ``(key, doc_id, start, length, preview, score, is_secret)``.

    ``start`` is a zero-based code point offset, and ``score`` is the fraction of trees that predict
    a secret. ``preview`` shows only the first few characters, so the result can be shared. ``path``
    names the column that holds the document's location.

    Texts are never truncated. Null and empty texts have no candidates, and a null path matches no
    path patterns. Rows with the same ``doc_id``, path and text are deduplicated; ``doc_id`` may be
    null. Other columns are ignored, and empty input produces empty output.
    """
    candidates = stage(
        find_candidates(docs, path).select("*", _build_features(model.dictionary))
    ).rows
    votes = array(*map(expr, model.trees))
    score = aggregate(votes, lit(0), lambda acc, vote: acc + vote) / len(model.trees)
    return candidates.withColumn("score", score).select(
        "key",
        "key.doc_id",
        "start",
        F.length("candidate").alias("length"),
        concat(F.left("candidate", lit(3)), lit("...")).alias("preview"),
        "score",
        (col("score") >= min_score).alias("is_secret"),
    )


def redact_secrets(
    docs: DataFrame, findings: DataFrame, replacement: str = "[SECRET]"
) -> DataFrame:
    """Replace each secret found by :func:`scan_secrets` with ``replacement``, keeping all rows.

    If an ``n_chars`` column is present, it is updated when the text changes.
    """
    span = struct("start", (col("start") + col("length")).alias("stop"))
    secrets_by_doc = findings.filter("is_secret").groupBy("key")
    secret_spans = stage(
        secrets_by_doc.agg(sort_array(collect_set(span)).alias("spans"))
    ).rows

    def redact(text: Column) -> Column:
        starts = array_prepend("spans.stop", 0)
        stops = concat("spans.start", array(F.length(text)))
        segments = zip_with(
            starts, stops, lambda start, stop: substring(text, start + 1, stop - start)
        )
        return array_join(segments, replacement)

    text = when(col("spans").isNotNull(), let(make_valid_utf8("row.text"), redact))
    return unpack_with_text(join_packed(docs, row_key(), secret_spans), text)


def find_candidates(docs: DataFrame, path: str = "source") -> DataFrame:
    """Extract candidates and their context as ``(key, path, start, candidate, before, after)``."""

    def with_context(gaps: Column) -> Column:
        return transform(
            "candidates",
            lambda candidate, i: struct(
                i.alias("number"),
                candidate.alias("candidate"),
                F.length(gaps[i]).alias("gap"),
                F.right(gaps[i], lit(_CONTEXT_CHARS)).alias("before"),
                F.left(gaps[i + 1], lit(_CONTEXT_CHARS)).alias("after"),
            ),
        )

    # Use explode to drop rows with no matches; a row filter would make Spark run the regex twice.
    matches = array(regexp_extract_all("text", lit(CANDIDATE_PATTERN), 0))
    nonempty_matches = explode(F.filter(matches, lambda arr: size(arr) > 0)).alias(
        "candidates"
    )
    candidates = (
        docs.select(
            row_key().alias("key"),
            column(path).alias("path"),
            valid_text().alias("text"),
        )
        .select("*", nonempty_matches)
        .select(
            "key", "path", inline(let(F.split("text", CANDIDATE_PATTERN), with_context))
        )
        .distinct()
    )
    doc_window = Window.partitionBy("key", "path").orderBy("number")
    start = F.sum(col("gap") + F.length("candidate")).over(doc_window) - F.length(
        "candidate"
    )
    return candidates.select(
        "key", "path", start.alias("start"), "candidate", "before", "after"
    )


def _build_features(dictionary: Sequence[str]) -> Column:
    candidate = col("candidate")
    length = greatest(F.length("candidate"), lit(1))
    path, before, after = (
        lower(coalesce(col(name).cast("string"), lit("")))
        for name in ("path", "before", "after")
    )

    def match_ratio(pattern: str) -> Column:
        return regexp_count(candidate, lit(pattern)) / length

    def char_ngrams(n: int) -> Column:
        return regexp_extract_all(lower(candidate), lit(f"(?=(.{{{n}}}))"), 1)

    def is_same_or_next_char(bigram: Column) -> Column:
        return (F.ascii(F.right(bigram, lit(1))) - F.ascii(bigram)).between(0, 1)

    dictionary_ngrams = sorted(
        set(re.findall(rf"(?=(\w{{{_PIECE_CHARS}}}))", " ".join(dictionary).lower()))
    )
    matched_ngrams = F.filter(
        char_ngrams(_PIECE_CHARS), lambda ngram: ngram.isin(dictionary_ngrams)
    )
    features = [
        length,
        # Transition rates: between character classes, and to the same or next character code.
        match_ratio("[a-z]+|[A-Z]+|[0-9]+|[^a-zA-Z0-9]+"),
        match_ratio("[a-zA-Z](?=[0-9])|[0-9](?=[a-zA-Z])"),
        match_ratio("[a-z][A-Z]"),
        size(F.filter(char_ngrams(2), is_same_or_next_char)) / length,
        *(
            match_ratio(char_class)
            for char_class in ("[0-9]", "[A-Z]", "[0-9a-f]", "[_-]")
        ),
        candidate.rlike(PROVIDER_PREFIX),
        size(matched_ngrams) / greatest(length - _PIECE_CHARS + 1, lit(1)),
        *(
            path.rlike(f"(?<![a-z])(?:{pattern})(?![a-z])")
            for pattern in PATH_PATTERNS.values()
        ),
        *(
            context.rlike(pattern)
            for context in (F.right(before, lit(_NEAR_CHARS)), before, after)
            for pattern in CONTEXT_PATTERNS.values()
        ),
    ]
    return array(*(feature.cast("double") for feature in features)).alias("features")
