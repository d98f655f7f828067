"""Distributed generalized suffix array construction using the difference cover modulo 3 (DC3).

Implements Kärkkäinen, Sanders and Burkhardt, "Linear Work Suffix Array Construction"
(2006), with each step as one distributed sample sort:

1. Sort the symbol triples at the *sampled* positions (those not divisible by 3) and assign each a
   lexicographic *name*, its rank among the triples.
2. Recurse on the strings of names to rank the sampled suffixes.
3. Merge in the unsampled suffixes. Any two suffixes both reach sampled positions within two steps,
   so they can be compared using two symbols and a rank.

Equal windows are adjacent once suffixes are sorted by a window-length prefix. The recursion
therefore stops when a few names span a window, and suffixes that no window depends on are skipped.

Strings are concatenated into *blocks*. At recursion depth h, a block holds 2^h strings of names
interleaved in one array. Ranking is not local to a block: at each step, a block shuffles its
records to the *range* partitions of the global sort order and receives their names or ranks back.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    collect_list,
    length,
    pmod,
    struct,
    transform,
    xxhash64,
)

from keywarden.llm.arrays import (
    radix_argsort,
    run_start_mask,
    find_true_runs,
    window_hashes,
    window_start_mask,
)
from keywarden.llm.messages import (
    MESSAGE_SCHEMA,
    concat_records,
    decode_messages,
    build_records,
    encode_messages,
)
from keywarden.sources.scratch import Staged, stage

BLOCK_BYTES = 1 << 19

# Limits a sort to 32,768 range partitions, 3 MB of splitters and an 80 MB splitter sample.
MAX_BYTES = 1 << 34

_SAMPLES_PER_RANGE = 32
_BLOCKS_PER_TASK = 8

# Recursion stops at the level where this many symbols span a window.
_LAST_LEVEL_SYMBOLS = 8

Block = dict[str, Any]


def repeated_windows(strings: DataFrame, width: int, byte_count: int) -> DataFrame:
    """Find every window of ``width`` bytes that occurs more than once across all strings.

    ``strings`` has a binary ``id`` and a ``content`` that must be much shorter than a block.
    ``byte_count`` is the total content size, at most about ``MAX_BYTES``. Returns
    ``(id, start, stop)``, the byte range covered by each run of repeated windows. Adjacent suffixes
    are compared by a 64-bit hash of their first window, so each comparison has a false positive
    probability of 2^-64.
    """
    block_count = byte_count // BLOCK_BYTES + 1
    contents = F.col("strings.content")
    blocks = stage(
        strings.groupBy(pmod(xxhash64("id"), block_count).alias("block"))
        .agg(collect_list(struct("id", "content")).alias("strings"))
        .select(
            "block",
            F.col("strings.id").alias("ids"),
            transform(contents, lambda content: length(content)).alias("lengths"),
            array_join(contents.cast("array<string>"), "")
            .cast("binary")
            .alias("values"),
        )
    )
    shape = _Shape(width, block_count)
    text_level = _Level(blocks, shape, shape.padded, np.dtype(np.uint8))

    def build_spans(block: pa.Table, messages: pa.Table) -> pa.Table:
        lengths = block["lengths"][0].values.to_numpy()
        is_repeated = np.zeros(lengths.sum(), bool)
        is_repeated[decode_messages(messages, np.dtype("<u4"))[1]] = True
        starts, stops = find_true_runs(is_repeated)
        offsets = np.cumsum(lengths) - lengths
        string_indices = np.searchsorted(offsets, starts, "right") - 1
        return pa.table(
            {
                "id": block["ids"][0].values.take(string_indices),
                "start": starts - offsets[string_indices],
                "stop": stops - offsets[string_indices] + width - 1,
            }
        )

    matches = _range_sort(
        *_merge_step(text_level, _rank_suffixes(_name_triples(text_level))),
        _find_adjacent_duplicates,
    )
    block_metadata = _group_by_block(
        blocks.rows.select("block", "ids", "lengths"), "block", block_count
    )
    cogrouped = block_metadata.cogroup(_group_by_block(matches, "to", block_count))
    return cogrouped.applyInArrow(build_spans, "id binary, start bigint, stop bigint")


@dataclass(frozen=True)
class _Shape:
    """The layout of block arrays at recursion depth ``height``."""

    width: int
    block_count: int
    height: int = 0

    @property
    def step(self) -> int:
        """The array stride between consecutive symbols of a string."""
        return 2**self.height

    @property
    def last_height(self) -> int:
        return max(1, math.ceil(math.log(self.width / _LAST_LEVEL_SYMBOLS, 3)))

    def deeper(self) -> _Shape:
        return replace(self, height=self.height + 1)

    def size(self, byte_count: int) -> int:
        """Return a block's array length, including padding that keeps comparisons in bounds."""
        units = byte_count // 3**self.last_height + _LAST_LEVEL_SYMBOLS + 3
        return units * 3 ** (self.last_height - self.height) * self.step

    def padded(self, content: bytes) -> np.ndarray:
        return np.frombuffer(content.ljust(self.size(len(content)), b"\0"), np.uint8)

    def sampled(self, values: np.ndarray, offset: int = 0) -> np.ndarray:
        """Return values ``offset`` symbols past sampled positions, in the next level's layout."""
        return (
            np.roll(values, -offset * self.step)
            .reshape(-1, 3, self.step)[:, 1:]
            .ravel()
        )

    def needed(self, lengths: list[int]) -> np.ndarray:
        """Return a mask of suffixes to sort: window starts, or those the parent level needs."""
        if not self.height:
            is_window_start = window_start_mask(np.array(lengths), self.width)
            return np.pad(
                is_window_start,
                (0, self.size(len(is_window_start)) - len(is_window_start)),
            )
        parent = replace(self, height=self.height - 1)
        mask = parent.needed(lengths)
        return parent.sampled(
            mask | np.roll(mask, parent.step) | np.roll(mask, 2 * parent.step)
        )


@dataclass(frozen=True)
class _Level:
    """A recursion level's per-position integers as ``(block, lengths, values)``, with a decoder."""

    table: Staged
    shape: _Shape
    decode: Callable[[bytes], np.ndarray]
    dtype: np.dtype


@dataclass(frozen=True)
class _SortStep:
    """Defines how one distributed sort builds records from each block and orders them."""

    block_count: int
    layout: np.dtype
    records: Callable[[Block], np.ndarray]
    order: Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class _Range:
    """The partition of records between splitters ``number - 1`` and ``number``, with block IDs."""

    number: int
    blocks: np.ndarray
    records: np.ndarray
    splitter_blocks: np.ndarray
    splitters: np.ndarray
    order: Callable[[np.ndarray], np.ndarray]


def _rank_suffixes(level: _Level) -> _Level:
    """Compute the global rank of each required suffix across all blocks."""
    shape, decode = level.shape, level.decode
    if shape.height < shape.last_height:
        names = _name_triples(level)
        sample_ranks = _rank_suffixes(names)
        names.table.discard()
        ranks = _number(*_merge_step(level, sample_ranks), _rank_range, level, shape)
        sample_ranks.table.discard()
        return ranks

    offsets = [shape.step * i for i in range(math.ceil(shape.width / 3**shape.height))]
    record_dtype = _tuple_dtype(level.dtype, len(offsets))

    def build_prefix_records(block: Block) -> np.ndarray:
        symbols = decode(block["values"])
        positions = np.flatnonzero(shape.needed(block["lengths"]))
        return build_records(
            record_dtype,
            positions,
            *(symbols[step:].take(positions) for step in offsets),
        )

    step = _SortStep(
        shape.block_count, record_dtype, build_prefix_records, _tuple_order
    )
    return _number(level.table.rows, step, _rank_range, level, shape)


def _name_triples(level: _Level) -> _Level:
    """Build the next level by mapping each sampled triple to an order-preserving integer."""
    shape = level.shape
    decode = level.decode
    record_dtype = _tuple_dtype(level.dtype, 3)

    def pack_triples(content: bytes) -> np.ndarray:
        symbols = decode(content).astype(np.uint32)
        return shape.sampled(
            symbols << 16 | np.roll(symbols, -1) << 8 | np.roll(symbols, -2)
        )

    def build_triple_records(block: Block) -> np.ndarray:
        symbols = decode(block["values"])
        columns = [shape.sampled(symbols, offset) for offset in range(3)]
        return build_records(record_dtype, np.arange(len(columns[0])), *columns)

    # Packing three bytes into an integer already preserves their order, so no sort is needed.
    if not shape.height:
        return _Level(level.table, shape.deeper(), pack_triples, np.dtype(np.uint32))
    step = _SortStep(
        shape.block_count, record_dtype, build_triple_records, _tuple_order
    )
    return _number(level.table.rows, step, _assign_triple_names, level, shape.deeper())


def _tuple_dtype(symbol_dtype: np.dtype, symbol_count: int) -> np.dtype:
    return np.dtype(
        [("at", "<u4"), *((f"symbol{i}", symbol_dtype) for i in range(symbol_count))]
    )


def _symbols(tuples: np.ndarray) -> list[np.ndarray]:
    return [tuples[name] for name in tuples.dtype.names[1:]]


def _tuple_order(tuples: np.ndarray) -> np.ndarray:
    return radix_argsort(*_symbols(tuples))


def _merge_step(level: _Level, sample_ranks: _Level) -> tuple[DataFrame, _SortStep]:
    """Build the input blocks and sort step for the DC3 merge.

    Each suffix is represented by two symbols and the ranks of the first two sampled suffixes at or
    after its position.
    """
    shape = level.shape
    decode = level.decode
    decode_ranks = sample_ranks.decode
    fields = [("at", "<u4"), ("first", level.dtype), ("second", level.dtype)]
    fields += [("near", sample_ranks.dtype), ("far", sample_ranks.dtype)]
    record_dtype = np.dtype(fields if shape.height else [*fields, ("window", "<u8")])

    def build_suffix_records(block: Block) -> np.ndarray:
        symbols = decode(block["values"])
        ranks = decode_ranks(block["ranks"])
        positions = np.flatnonzero(shape.needed(block["lengths"]))
        sample_indices = positions - ((positions >> shape.height) + 2) // 3 * shape.step
        columns = [symbols.take(positions), symbols[shape.step :].take(positions)]
        columns += [
            ranks.take(sample_indices),
            ranks[shape.step :].take(sample_indices),
        ]
        if not shape.height:
            columns.append(window_hashes(symbols, shape.width).take(positions))
        return build_records(record_dtype, positions, *columns)

    def argsort_suffixes(records: np.ndarray) -> np.ndarray:
        return _merged_order(records, (records["at"] >> shape.height) % 3)

    ranks = sample_ranks.table.rows.select("block", F.col("values").alias("ranks"))
    blocks = level.table.rows.join(ranks.hint("merge"), "block")
    return blocks, _SortStep(
        shape.block_count, record_dtype, build_suffix_records, argsort_suffixes
    )


def _merged_order(records: np.ndarray, residues: np.ndarray) -> np.ndarray:
    """Return sort indices that merge the rank-ordered sampled suffixes with the unsampled ones."""
    first, second, near, far = (
        records[name] for name in ("first", "second", "near", "far")
    )
    mod0, mod1, mod2 = (np.flatnonzero(residues == residue) for residue in range(3))

    indices = np.concatenate([mod0, mod1])
    mod01_order = radix_argsort(first[indices], np.concatenate([near[mod0], far[mod1]]))
    indices = np.concatenate([mod0, mod2])
    mod02_order = radix_argsort(first[indices], second[indices], far[indices])
    mod0_ranks = np.flatnonzero(mod01_order < len(mod0))
    preceding_mod2_counts = np.flatnonzero(mod02_order < len(mod0)) - np.arange(
        len(mod0)
    )

    order = np.full(len(records), -1)
    order[mod0_ranks + preceding_mod2_counts] = mod0[mod01_order[mod0_ranks]]
    sampled = np.concatenate([mod1, mod2])
    order[np.flatnonzero(order < 0)] = sampled[radix_argsort(near[sampled])]
    return order


def _range_sort(
    blocks: DataFrame, step: _SortStep, process_partition: Callable[[_Range], pa.Table]
) -> DataFrame:
    """Range-partition the records of all blocks and apply ``process_partition`` to each partition.

    There are as many partitions as blocks. Ties are broken by block ID, so partitions stay balanced
    regardless of how many records are equal.
    """
    blocks = blocks.drop("ids")
    splitters_bc = blocks.sparkSession.sparkContext.broadcast(
        _select_splitters(blocks, step)
    )

    def partition_block(block: Block) -> pa.Table:
        (block_ids, splitters), records = splitters_bc.value, step.records(block)
        before = splitters[block_ids < block["block"]]
        after = splitters[block_ids >= block["block"]]
        order = step.order(concat_records(before, records, after)) - len(before)
        record_ranks = np.flatnonzero((order >= 0) & (order < len(records)))
        return encode_messages(
            block["block"],
            record_ranks - np.arange(len(record_ranks)),
            records.take(order[record_ranks]),
        )

    def process_messages(messages: pa.Table) -> pa.Table:
        range_id = messages["to"][0].as_py()
        return process_partition(
            _Range(
                range_id,
                *decode_messages(messages, step.layout),
                *splitters_bc.value,
                step.order,
            )
        )

    return _group_by_block(
        _map_blocks(blocks, partition_block), "to", step.block_count
    ).applyInArrow(process_messages, MESSAGE_SCHEMA)


def _group_by_block(df: DataFrame, key: str, block_count: int) -> GroupedData:
    """Group rows by block or range ID, deriving the partition count from the known block count."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    partition_count = max(
        block_count // _BLOCKS_PER_TASK, min(block_count, parallelism)
    )
    return df.repartition(partition_count, key).groupBy(key)


def _select_splitters(
    blocks: DataFrame, step: _SortStep
) -> tuple[np.ndarray, np.ndarray]:
    """Sample boundaries for balanced range partitions, returning ``(block_ids, splitters)``."""
    # Strings are hash-partitioned into blocks, so a subset of the blocks is representative.
    sample_block_count = min(step.block_count, max(step.block_count // 16, 6))
    samples_per_block = _SAMPLES_PER_RANGE * step.block_count // sample_block_count

    def sample_block(block: Block) -> pa.Table:
        records = step.records(block)
        rng = np.random.default_rng(block["block"])
        indices = rng.choice(
            len(records), min(samples_per_block, len(records)), replace=False
        )
        return encode_messages(
            block["block"], np.zeros_like(indices), records.take(indices)
        )

    if step.block_count == 1:
        return np.zeros(0, np.int64), np.zeros(0, step.layout)
    sample_messages = _map_blocks(
        blocks.filter(F.col("block") < sample_block_count), sample_block
    )
    block_ids, sample = decode_messages(sample_messages.toArrow(), step.layout)
    indices = step.order(sample)[_SAMPLES_PER_RANGE::_SAMPLES_PER_RANGE]
    return block_ids[indices], sample.take(indices)


def _map_blocks(
    blocks: DataFrame, build_messages: Callable[[Block], pa.Table]
) -> DataFrame:
    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                yield from build_messages(*batch.slice(i, 1).to_pylist()).to_batches()

    return blocks.mapInArrow(map_batches, MESSAGE_SCHEMA)


def _number(
    blocks: DataFrame,
    step: _SortStep,
    assign_ranks: Callable[[_Range], tuple[np.ndarray | int, np.ndarray]],
    level: _Level,
    shape: _Shape,
) -> _Level:
    """Sort records and store the range ID and local rank from ``assign_ranks`` at each position."""
    rank_dtype = np.dtype(
        [("range", np.min_scalar_type(shape.block_count)), ("place", "<u4")]
    )
    raw_dtype = np.dtype((np.void, rank_dtype.itemsize))
    result_dtype = np.dtype([("at", "<u4"), ("number", raw_dtype)])

    def rank_partition(part: _Range) -> pa.Table:
        results = np.empty(len(part.records), [("at", "<u4"), *rank_dtype.descr])
        results["at"], (results["range"], results["place"]) = part.records[
            "at"
        ], assign_ranks(part)
        return encode_messages(part.number, part.blocks, results)

    def assemble_block(block: pa.Table, messages: pa.Table) -> pa.Table:
        _, results = decode_messages(messages, result_dtype)
        ranks = np.zeros(shape.size(sum(block["lengths"][0].as_py())), rank_dtype)
        ranks.view(raw_dtype).put(results["at"], results["number"])
        block = block.append_column("values", pa.array([ranks.tobytes()]))
        return block.append_column("last_place", pa.array([int(ranks["place"].max())]))

    block_metadata = _group_by_block(
        level.table.rows.select("block", "lengths"), "block", shape.block_count
    )
    rank_messages = _group_by_block(
        _range_sort(blocks, step, rank_partition), "to", shape.block_count
    )
    ranked_blocks = block_metadata.cogroup(rank_messages).applyInArrow(
        assemble_block,
        "block bigint, lengths array<int>, values binary, last_place bigint",
    )
    table = stage(ranked_blocks, last_place=F.max("last_place"))
    stride = (table.measures["last_place"] or 0) + 1
    dtype = np.min_scalar_type(stride * (shape.block_count + 1))

    def decode(content: bytes) -> np.ndarray:
        ranks = np.frombuffer(content, rank_dtype)
        return ranks["range"].astype(dtype) * stride + ranks["place"].astype(dtype)

    return _Level(table, shape, decode, dtype)


def _rank_range(part: _Range) -> tuple[int, np.ndarray]:
    ranks = np.empty(len(part.records), np.uint32)
    ranks[part.order(part.records)] = np.arange(len(ranks), dtype=np.uint32)
    return part.number, ranks


def _assign_triple_names(part: _Range) -> tuple[np.ndarray, np.ndarray]:
    """Name each triple by its range ID and dense rank, so that equal triples share a name.

    Triples equal to a splitter may span several ranges; they all get rank 0 in the last of those.
    """
    order = part.order(part.records)
    sorted_records = part.records.take(order)
    ranks = np.empty(len(order), np.uint32)
    range_ids = np.full(len(order), part.number, np.uint32)
    ranks[order] = np.cumsum(
        np.any([run_start_mask(col) for col in _symbols(sorted_records)], axis=0)
    )
    for boundary in (0, -1):
        column_pairs = zip(_symbols(part.splitters), _symbols(sorted_records))
        matches = np.flatnonzero(
            np.all(
                [splitter_col == col[boundary] for splitter_col, col in column_pairs],
                axis=0,
            )
        )
        if len(matches):
            is_tied = ranks == ranks[order[boundary]]
            range_ids[is_tied], ranks[is_tied] = matches[-1] + 1, 0
    return range_ids, ranks


def _find_adjacent_duplicates(part: _Range) -> pa.Table:
    """Send each block the positions of its windows that match an adjacent suffix array entry.

    Equal windows in different ranges also equal the splitters between them. Splitters are suffixes
    too, so the nearest ones are compared here as well as in their own range.
    """
    splitter_slice = slice(max(part.number - 2, 0), part.number + 2)
    block_ids = np.concatenate([part.blocks, part.splitter_blocks[splitter_slice]])
    records = concat_records(part.records, part.splitters[splitter_slice])
    order = part.order(records)
    starts = np.flatnonzero(run_start_mask(records["window"][order]))
    positions = (block_ids << 32 | records["at"])[order]
    has_multiple_positions = np.minimum.reduceat(
        positions, starts
    ) < np.maximum.reduceat(positions, starts)
    is_repeated = np.empty(len(order), bool)
    is_repeated[order] = np.repeat(
        has_multiple_positions, np.diff(starts, append=len(order))
    )
    return encode_messages(
        part.number, block_ids[is_repeated], records["at"][is_repeated]
    )
