"""A toxicity classifier trained by weak supervision.

Cheap *labeling functions* (LFs), based on lexicons and regexes, vote on whether a text is toxic. A
label model estimates their accuracies and correlations from the whole corpus. Its probabilistic
labels then train a logistic regression, which also learns terms that no LF covers.

Manual labels are optional. When provided, they add lexicons for languages and slang missing from
the built-in English ones, remove terms that prove non-toxic, and anchor the label model. A score
depends only on the text.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, lit, struct, xxhash64

from keywarden.llm.arrays import iter_batch_slices
from keywarden.llm.corpus import hash_sample, unpack_rows, valid_text
from keywarden.llm.label_model import LabelModel, fit_label_model, sigmoid
from keywarden.llm.lexicon import count_terms, learn_lexicon, count_occurrences_by_label
from keywarden.sources.scratch import scratch_scope, stage

# Limits the distinct vote patterns collected to the driver to about a million.
MAX_LABELING_FUNCTIONS = 20

# English abusive terms by category, plus polite terms. A trailing * matches any suffix.
INSULTS = (
    *("clown", "clowns", "cretin*", "dumbass*", "fool", "fools", "idiot*", "imbecil*"),
    *("jerk", "jerks", "loser*", "moron*", "stupid*"),
)
CONTEMPT = (
    *(
        "despicable",
        "disgusting",
        "filth*",
        "pathetic*",
        "repulsive",
        "scum*",
        "subhuman*",
    ),
    *("trash", "vermin", "vile", "worthless"),
)
PROFANITY = (
    "asshole*",
    "bastard*",
    "bitch*",
    "bullshit*",
    "dickhead*",
    "fuck*",
    "shit*",
)
COURTESY = (
    "appreciate",
    "grateful",
    "kindly",
    "please",
    "regards",
    "thank*",
    "welcome",
)

_CHUNK_BYTES = 1 << 21
_RIDGE = 0.05
_FIT_STEPS = 1000
_SUMMARY_FEATURES = 8

# Prior precision of an LF's seed terms, and the prior's weight in labelled occurrences.
_MIN_PRECISION = 0.9
_TRUSTED_COUNT = 4


@dataclass(frozen=True)
class Voter:
    """A rule that fires when its RE2 ``pattern`` matches or, without one, when enough ``terms`` do.

    ``sign`` is +1 for a toxic vote and -1 for a non-toxic vote. ``when_absent`` inverts the firing
    condition.
    """

    name: str
    terms: tuple[str, ...] = ()
    pattern: str | None = None
    min_hits: int = 1
    min_share: float = 0.0
    sign: int = 1
    when_absent: bool = False


LABELING_FUNCTIONS = (
    Voter("insult", INSULTS),
    Voter("contempt", CONTEMPT),
    Voter("profanity", PROFANITY),
    Voter("courtesy", COURTESY, sign=-1),
    Voter(
        "name_calling",
        pattern=r"you(?:'re| are)?(?: such)? (?:an? )?(?:idiot|moron|loser|fool)",
    ),
    Voter(
        "threat", pattern=r"(?:will|'ll|gonna|going to) (?:kill|hurt|beat|destroy) you"
    ),
    Voter(
        "death_wish", pattern=r"kill yourself|(?:hope|wish) you (?:die|rot)|drop dead"
    ),
    Voter(
        "dismissal", pattern=r"shut up|get lost|go to hell|nobody (?:likes|wants) you"
    ),
    Voter(
        "masked_swearing", pattern=r"\b(?:f[*#@]+c?k|sh[*#!1]t|b[*#!1]tch|a[*$]{2}hole)"
    ),
)


@dataclass(frozen=True)
class ToxicityModel:
    """The labeling functions, their label model, and the linear classifier trained on its labels."""

    voters: tuple[Voter, ...]
    label_model: LabelModel
    lexicon: Mapping[str, float]
    weights: np.ndarray

    def accuracies(self) -> dict[str, float]:
        """Return each labeling function's estimated accuracy when it fires."""
        estimates = self.label_model.accuracies(
            np.array([lf.sign for lf in self.voters])
        )
        return {
            lf.name: float(accuracy) for lf, accuracy in zip(self.voters, estimates)
        }


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame | None = None,
    lfs: Sequence[Voter] = LABELING_FUNCTIONS,
    max_examples: int = 20_000,
) -> ToxicityModel:
    """Train a toxicity model on ``docs``, with optional ``labels`` of ``(doc_id, toxic)``.

    The label model is fitted on votes from all rows. Lexicons and the classifier are fitted on
    samples of at most ``max_examples`` distinct texts. Labels with a null value or ``doc_id`` are
    ignored, and conflicting labels resolve to toxic. If no text is toxic, all scores are low.
    """
    texts_df = docs.select("doc_id", valid_text().alias("text"))
    with scratch_scope():
        labelled_df = (
            None if labels is None else _sample_labelled(texts_df, labels, max_examples)
        )
        learned_lexicon = {}
        if labelled_df is not None:
            lfs, confirmed_terms = _filter_terms_by_labels(lfs, labelled_df)
            learned_lexicon = learn_lexicon(labelled_df) | confirmed_terms
        seed_lexicon = dict.fromkeys(_abusive_terms(lfs), _MIN_PRECISION)
        lfs = (*lfs, *_build_lexicon_labeling_functions(seed_lexicon, learned_lexicon))
        if len(lfs) > MAX_LABELING_FUNCTIONS:
            raise ValueError(
                f"{len(lfs)} voters; the label model takes {MAX_LABELING_FUNCTIONS}"
            )

        vote_mask = _vote_bitmask(lfs).alias("ballot")
        votes_df = stage(texts_df.select(xxhash64("text").alias("id"), vote_mask)).rows
        observations_df = votes_df.select(
            "ballot", lit(None).cast("int").alias("label")
        )
        if labelled_df is not None:
            observations_df = observations_df.union(
                labelled_df.select(vote_mask, "label")
            )
        pattern_counts = observations_df.groupBy("ballot", "label").count().toArrow()
        pattern_counts = pattern_counts.sort_by(
            [("ballot", "ascending"), ("label", "ascending")]
        )
        label_model = fit_label_model(
            _unpack_votes(pattern_counts["ballot"], len(lfs)),
            pattern_counts["count"].to_numpy(),
            np.array([lf.sign for lf in lfs]),
            pattern_counts["label"].cast(pa.float64()).to_numpy(),
        )

        examples_df = _sample_weakly_labelled(
            texts_df, votes_df, label_model, max_examples
        )
        lexicon = {**learn_lexicon(examples_df), **seed_lexicon, **learned_lexicon}
        return ToxicityModel(
            lfs,
            label_model,
            lexicon,
            _fit_logistic_regression(examples_df, lexicon, lfs),
        )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` column with the probability that each row's text, as a whole, is toxic.

    Texts are never truncated, and no other column affects the score. Null text is scored as an empty
    string, and duplicate rows get the same score. An existing ``score`` column is replaced, and
    empty input produces empty output.
    """

    @arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        log_odds = np.zeros(len(texts))
        for chunk in iter_batch_slices(texts, _CHUNK_BYTES):
            rows, columns, values = _build_features(
                texts[chunk], model.lexicon, model.voters
            )
            log_odds[chunk] = np.bincount(rows, values * model.weights[columns])
        return pa.array(sigmoid(log_odds))

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for each use of the score.
    score_col = score.asNondeterministic()(valid_text())
    return unpack_rows(
        docs.select(struct("*").alias("row"), score_col.alias("it")), score=col("it")
    )


def _abusive_terms(lfs: Sequence[Voter]) -> list[str]:
    return sorted({term for lf in lfs if lf.sign > 0 for term in lf.terms})


def _filter_terms_by_labels(
    lfs: Sequence[Voter], labelled_df: DataFrame
) -> tuple[list[Voter], dict[str, float]]:
    """Return the LFs without terms the labels contradict, and the precision of confirmed terms.

    An English insult may be a harmless word in another language in the corpus.
    """
    term_counts = count_occurrences_by_label(labelled_df, _abusive_terms(lfs))
    precisions = {
        term: (n_toxic + _TRUSTED_COUNT * _MIN_PRECISION)
        / (n_toxic + n_nontoxic + _TRUSTED_COUNT)
        for term, (n_toxic, n_nontoxic) in sorted(term_counts.items())
    }
    rejected_terms = {term for term, precision in precisions.items() if precision < 0.5}
    filtered_lfs = [
        replace(
            lf, terms=tuple(term for term in lf.terms if term not in rejected_terms)
        )
        for lf in lfs
    ]
    return filtered_lfs, {
        term: precision
        for term, precision in precisions.items()
        if precision > _MIN_PRECISION
    }


def _build_lexicon_labeling_functions(
    seed_lexicon: Mapping[str, float], learned_lexicon: Mapping[str, float]
) -> list[Voter]:
    """Build LFs based on the learned terms and on the count and density of all abusive terms."""
    precise_terms = tuple(
        term
        for term, precision in learned_lexicon.items()
        if precision >= _MIN_PRECISION
    )
    abusive_terms = (*seed_lexicon, *learned_lexicon)
    return [
        Voter("learnt_term", tuple(learned_lexicon)),
        Voter("precise_learnt_term", precise_terms),
        Voter("repeated_abuse", abusive_terms, min_hits=2),
        Voter("sustained_abuse", abusive_terms, min_hits=4),
        Voter("dense_abuse", abusive_terms, min_share=0.005),
        Voter(
            "at_most_a_stray_term", abusive_terms, min_hits=2, sign=-1, when_absent=True
        ),
        Voter(
            "hardly_any_abuse",
            abusive_terms,
            min_share=0.0005,
            sign=-1,
            when_absent=True,
        ),
    ]


def _matches(texts: pa.Array, lf: Voter) -> np.ndarray:
    return pc.match_substring_regex(texts, lf.pattern, ignore_case=True).to_numpy(False)


def _vote_bitmask(lfs: Sequence[Voter]) -> Column:
    """Return a bitmask column with a bit set for each LF that fires on the text."""
    terms = sorted({term for lf in lfs for term in lf.terms})
    term_masks = [np.isin(terms, lf.terms) for lf in lfs]

    @arrow_udf("bigint")
    def apply_lfs(texts: pa.Array) -> pa.Array:
        vote_masks = np.zeros(len(texts), np.int64)
        for chunk in iter_batch_slices(texts, _CHUNK_BYTES):
            term_counts, _ = count_terms(texts[chunk], pa.array(terms, pa.string()))
            for lf_index, lf in enumerate(lfs):
                if lf.pattern:
                    is_match = _matches(texts[chunk], lf)
                else:
                    hits = term_counts.hits(term_masks[lf_index])
                    is_match = (hits >= lf.min_hits) & (
                        hits >= lf.min_share * term_counts.words
                    )
                vote_masks[chunk] |= (is_match != lf.when_absent).astype(
                    np.int64
                ) << lf_index
        return pa.array(vote_masks)

    return apply_lfs("text")


def _unpack_votes(vote_masks: pa.Array | pa.ChunkedArray, num_lfs: int) -> np.ndarray:
    return vote_masks.to_numpy()[:, None] >> np.arange(num_lfs) & 1


def _sample_labelled(
    texts_df: DataFrame, labels: DataFrame, sample_size: int
) -> DataFrame:
    """Sample manually labelled examples as ``(text, label)``, deduplicated by text."""
    valid_labels_df = labels.select(
        "doc_id", (col("toxic") > 0).cast("int").alias("label")
    ).dropna()
    sample_df = stage(hash_sample(valid_labels_df, sample_size, "doc_id", "label")).rows
    # Keep one text per id so duplicate ids cannot inflate the sample.
    by_id = texts_df.join(broadcast(sample_df), "doc_id").groupBy("doc_id")
    examples_df = by_id.agg(F.min("text").alias("text"), F.max("label").alias("label"))
    return stage(examples_df.groupBy("text").agg(F.max("label").alias("label"))).rows


def _sample_weakly_labelled(
    texts_df: DataFrame, votes_df: DataFrame, label_model: LabelModel, sample_size: int
) -> DataFrame:
    """Sample distinct texts with the label model's posterior (``chance``) and hard ``label``."""

    @arrow_udf("double")
    def posterior(vote_masks: pa.Array) -> pa.Array:
        return pa.array(
            label_model.posterior(_unpack_votes(vote_masks, len(label_model.parents)))
        )

    sample_df = stage(hash_sample(votes_df.distinct(), sample_size, "id")).rows
    examples_df = texts_df.select(xxhash64("text").alias("id"), "text").join(
        broadcast(sample_df), "id"
    )
    scored_df = stage(
        examples_df.distinct().withColumn("chance", posterior("ballot"))
    ).rows
    return scored_df.withColumn("label", (col("chance") > 0.5).cast("int"))


def _build_features(
    texts: pa.Array, lexicon: Mapping[str, float], lfs: Sequence[Voter]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build the sparse feature matrix in COO format: row indices, column indices and values."""
    term_counts, _ = count_terms(texts, pa.array(list(lexicon), pa.string()))
    precisions = np.array(list(lexicon.values()))
    hits = term_counts.hits(precisions > 0)
    precise_hits = term_counts.hits(precisions >= _MIN_PRECISION)
    summary_features = np.column_stack(
        [
            np.ones(len(texts)),
            *(
                np.log1p(x)
                for x in (hits, precise_hits, 100 * hits / (term_counts.words + 1))
            ),
            *(
                counts >= min_hits
                for counts in (hits, precise_hits)
                for min_hits in (1, 2)
            ),
            *(_matches(texts, lf) for lf in lfs if lf.pattern),
        ]
    )
    rows, columns = np.nonzero(summary_features)
    return (
        np.concatenate([term_counts.rows, rows]),
        np.concatenate([term_counts.terms, len(lexicon) + columns]),
        np.concatenate([np.log1p(term_counts.counts), summary_features[rows, columns]]),
    )


def _fit_logistic_regression(
    examples_df: DataFrame, lexicon: Mapping[str, float], lfs: Sequence[Voter]
) -> np.ndarray:
    """Fit a logistic regression to the probabilistic labels using Adam-style gradient descent."""

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_batch_slices(batch["text"], _CHUNK_BYTES):
                rows, columns, values = _build_features(
                    batch["text"][chunk], lexicon, lfs
                )
                example_cols = {
                    name: batch[name][chunk].take(rows) for name in ("id", "chance")
                }
                yield pa.record_batch(
                    {**example_cols, "column": columns, "value": values}
                )

    features = examples_df.mapInArrow(
        extract_features, "id bigint, chance double, column bigint, value double"
    )
    features = features.toArrow().sort_by(
        [("id", "ascending"), ("column", "ascending")]
    )
    ids, soft_labels, columns, values = (
        column.to_numpy() for column in features.columns
    )
    _, first_indices, rows = np.unique(ids, return_index=True, return_inverse=True)

    weights, momentum, second_moment = np.zeros(
        (3, len(lexicon) + _SUMMARY_FEATURES + len(lfs))
    )
    for step in range(_FIT_STEPS if len(rows) else 0):
        errors = (
            sigmoid(np.bincount(rows, values * weights[columns]))
            - soft_labels[first_indices]
        )
        gradient = (
            np.bincount(columns, values * errors[rows], len(weights)) + _RIDGE * weights
        )
        momentum += 0.1 * (gradient - momentum)
        second_moment += 0.01 * (gradient**2 - second_moment)
        weights -= (
            0.1 * (1 - step / _FIT_STEPS) * momentum / (np.sqrt(second_moment) + 1e-8)
        )
    return weights
