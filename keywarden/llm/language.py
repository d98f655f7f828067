"""Language identification with one Bloom filter of letter n-grams per language.

The filters share their hash functions and are stored bit-sliced: a slot holds one bit for each
language. ANDing an n-gram's slots gives the mask of all languages that contain it, at the cost of a
single lookup. The predicted language is the one whose bit is set most often, after correcting for
its filter's false positive rate.

N-grams are lowercased, lie within one word, and may include the word boundaries.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, struct

from keywarden.llm.arrays import mix64, iter_batch_slices, value_counts
from keywarden.llm.corpus import unpack_rows, valid_text
from keywarden.sources.scratch import scratch_scope, stage

UNDETERMINED = "und"

# With the default filter size, this bounds the model to 64 MB.
MAX_LANGUAGES = 512

_PROBES = 3
_POINTS_AT_ONCE = 1 << 19

# The 64-bit FNV prime.
_MULTIPLIER = np.uint64(0x100000001B3)


@dataclass(frozen=True)
class LanguageFilters:
    """``masks[p, s]`` holds the bits of slot s for languages 8p to 8p + 7, most frequent first."""

    languages: tuple[str, ...]
    orders: tuple[int, ...]
    masks: np.ndarray
    false_positive_rates: np.ndarray


def fit_language_filters(
    docs: DataFrame,
    orders: Sequence[int] = (3, 5),
    min_rate: float = 5e-6,
    min_relative_rate: float = 0.25,
    slot_bits: int = 20,
) -> LanguageFilters:
    """Build a Bloom filter per language from all rows whose ``lang`` is neither null nor ``und``.

    Real documents quote other languages, so with enough data every filter would contain every
    n-gram. An n-gram is therefore added only if it makes up at least ``min_rate`` of the language's
    n-grams, which also bounds the filter's load, and reaches ``min_relative_rate`` of its highest
    rate in any language. Texts without letters are ignored, and rows are not deduplicated.
    """
    orders = tuple(orders)

    def count_batch_ngrams(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language in batch["lang"].unique():
                texts = batch["text"].filter(pc.equal(batch["lang"], language))
                ngrams, counts = _count_ngrams(texts, orders)
                languages = pa.repeat(language, len(ngrams))
                yield pa.record_batch(
                    {"lang": languages, "gram": ngrams.view("i8"), "n": counts}
                )

    def build_filter(group: pa.Table) -> pa.Table:
        bits = np.zeros(1 << slot_bits, bool)
        for slots in _iter_probe_slots(
            group["gram"].to_numpy().view(np.uint64), slot_bits
        ):
            bits[slots] = True
        return pa.table(
            {"lang": group["lang"][:1], "bits": [np.packbits(bits).tobytes()]}
        )

    labelled = docs.filter(col("lang") != UNDETERMINED).select(
        "lang", valid_text().alias("text")
    )
    partial_counts = labelled.mapInArrow(
        count_batch_ngrams, "lang string, gram bigint, n bigint"
    )
    with scratch_scope():
        counts = stage(
            partial_counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))
        ).rows
        totals = stage(counts.groupBy("lang").agg(F.sum("n").alias("total")))
        if totals.row_count > MAX_LANGUAGES:
            raise ValueError(
                f"{totals.row_count} languages; at most {MAX_LANGUAGES} fit a model"
            )
        rate = col("n") / col("total")
        selected = (
            counts.join(broadcast(totals.rows), "lang")
            .filter(rate >= min_rate)
            .withColumn("top", F.max(rate).over(Window.partitionBy("gram")))
            .filter(rate >= min_relative_rate * col("top"))
            .select("lang", "gram")
        )
        bitsets = selected.groupBy("lang").applyInArrow(
            build_filter, "lang string, bits binary"
        )
        filters = bitsets.join(broadcast(totals.rows), "lang").collect()

    filters.sort(key=lambda row: (-row.total, row.lang))
    masks = np.zeros((-(-len(filters) // 8), 1 << slot_bits), np.uint8)
    fill_ratios = []
    for lang_index, row in enumerate(filters):
        bits = np.unpackbits(np.frombuffer(row.bits, np.uint8))
        masks[lang_index // 8] |= bits << lang_index % 8
        fill_ratios.append(bits.mean())
    languages = tuple(row.lang for row in filters)
    return LanguageFilters(languages, orders, masks, np.array(fill_ratios) ** _PROBES)


def identify_language(docs: DataFrame, model: LanguageFilters) -> DataFrame:
    """Add ``lang_pred`` and ``score``, the fraction of the text's n-grams in that language.

    The prediction uses the full text and no other column. Null texts, texts without letters, and
    all texts under an empty model get ``und`` and 0. Ties go to the language with more training
    text. Existing columns with these names are replaced, and empty input gives an empty result.
    """
    prediction = _predict_language(docs.sparkSession, model)
    rows = docs.select(struct("*").alias("row"), prediction.alias("verdict"))
    return unpack_rows(rows, lang_pred=col("verdict.lang"), score=col("verdict.score"))


def filter_by_language(
    docs: DataFrame,
    model: LanguageFilters,
    min_score: float = 0.3,
    languages: Sequence[str] | None = None,
) -> DataFrame:
    """Keep rows predicted as one of ``languages`` with a score of at least ``min_score``.

    ``languages`` defaults to all languages in the model. Rows are returned unchanged.
    """
    rows = docs.select(
        struct("*").alias("row"),
        _predict_language(docs.sparkSession, model).alias("it"),
    )
    is_allowed = col("it.lang").isin(
        *(model.languages if languages is None else languages)
    )
    return unpack_rows(rows.filter(is_allowed & (col("it.score") >= min_score)))


def _predict_language(spark: SparkSession, model: LanguageFilters) -> Column:
    masks_bc = spark.sparkContext.broadcast(model.masks)
    orders = model.orders
    labels = [*model.languages, UNDETERMINED]
    fp_rates = model.false_positive_rates

    @arrow_udf("lang string, score double")
    def predict(texts: pa.Array) -> pa.Array:
        lang_indices = np.full(len(texts), len(fp_rates))
        scores = np.zeros(len(texts))
        for chunk in iter_batch_slices(texts, 1 << 16) if len(fp_rates) else ():
            hits, totals = _count_filter_hits(
                texts[chunk], orders, masks_bc.value, len(fp_rates)
            )
            hit_rates = hits / np.maximum(totals, 1)[:, None]
            adjusted_rates = (
                (hit_rates - fp_rates) / np.maximum(1 - fp_rates, 1e-9)
            ).clip(0, 1)
            has_letter = pc.match_substring_regex(texts[chunk], r"\pL").to_numpy(False)
            lang_indices[chunk] = np.where(
                has_letter, adjusted_rates.argmax(axis=1), len(fp_rates)
            )
            scores[chunk] = np.where(has_letter, adjusted_rates.max(axis=1), 0)
        return pa.StructArray.from_arrays(
            [pa.array(labels).take(lang_indices), scores], ["lang", "score"]
        )

    # Mark the UDF nondeterministic so Spark doesn't re-evaluate it for each use of its result.
    return predict.asNondeterministic()(valid_text())


def _iter_ngram_hashes(
    texts: pa.Array, orders: Sequence[int]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield all n-gram hashes in bounded chunks, along with each text's offset in the chunk."""
    code_points = np.frombuffer(
        f" {' '.join(texts.to_pylist())} ".encode("utf-32-le"), np.uint32
    )
    offsets = np.cumsum(np.append(0, pc.utf8_length(texts).to_numpy() + 1))
    for pos in range(0, len(code_points), _POINTS_AT_ONCE):
        letters = _normalize_letters(
            code_points[pos : pos + _POINTS_AT_ONCE + max(orders)]
        )
        in_word = letters > 0
        for order in orders:
            count = np.clip(len(letters) - order + 1, 0, _POINTS_AT_ONCE)
            middle = order // 2
            hashes = letters[:count].copy()
            is_valid = in_word[middle : middle + count].copy()
            for shift in range(1, order):
                hashes *= _MULTIPLIER
                hashes += letters[shift : shift + count]
            for shift in range(1, order - 1):
                is_valid &= in_word[shift : shift + count]
            starts = np.flatnonzero(is_valid)
            yield hashes.take(starts), np.searchsorted(starts, offsets - pos - middle)


def _normalize_letters(code_points: np.ndarray) -> np.ndarray:
    """Lowercase letters and combining marks, and map every other code point to 0."""
    lookup = np.bincount(code_points).astype(np.uint64)
    for code_point in np.flatnonzero(lookup):
        is_letter = unicodedata.category(chr(code_point))[0] in "LM"
        lookup[code_point] = ord(chr(code_point).lower()[0]) if is_letter else 0
    return lookup.take(code_points)


def _count_ngrams(
    texts: pa.Array, orders: Sequence[int]
) -> tuple[np.ndarray, np.ndarray]:
    chunk_counts = (
        value_counts(ngrams)
        for chunk in iter_batch_slices(texts)
        for ngrams, _ in _iter_ngram_hashes(texts[chunk], orders)
    )
    counts = pa.concat_tables(
        pa.table(list(columns), ["gram", "n"]) for columns in chunk_counts
    )
    totals = counts.group_by("gram", use_threads=False).aggregate([("n", "sum")])
    return totals["gram"].to_numpy(), totals["n_sum"].to_numpy()


def _iter_probe_slots(ngrams: np.ndarray, slot_bits: int) -> Iterator[np.ndarray]:
    hashes = mix64(ngrams)
    for _ in range(_PROBES):
        yield (hashes >> 64 - slot_bits).view(np.int64)
        hashes *= _MULTIPLIER


def _count_filter_hits(
    texts: pa.Array, orders: Sequence[int], masks: np.ndarray, language_count: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's n-gram hit count per filter, and its total n-gram count."""
    hits = np.zeros((len(texts), language_count))
    totals = np.zeros(len(texts))
    for ngrams, offsets in _iter_ngram_hashes(texts, orders):
        probes = (
            masks.take(slots, 1)
            for slots in _iter_probe_slots(ngrams, masks.shape[1].bit_length() - 1)
        )
        hit_masks = np.bitwise_and.reduce(list(probes))
        rows = np.flatnonzero(np.diff(offsets))
        totals += np.diff(offsets)
        for lang_index in range(language_count):
            bits = hit_masks[lang_index // 8] >> lang_index % 8 & 1
            hits[rows, lang_index] += np.add.reduceat(
                bits, offsets[rows], dtype=np.int32
            )
    return hits, totals
