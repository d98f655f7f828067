"""Pack many small records into each shuffle row.

A Spark row costs tens of bytes and about a microsecond per shuffle, which is too much overhead for
every word or byte of a corpus. Each task therefore packs its records into one row per destination.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

from keywarden.llm.arrays import flatten_bytes, run_start_mask

MESSAGE_SCHEMA = "to bigint, sender bigint, records binary"


def encode_messages(
    sender: int, destinations: np.ndarray, records: np.ndarray
) -> pa.Table:
    """Encode each run of consecutive records with the same destination as one message."""
    starts = np.flatnonzero(run_start_mask(destinations))
    offsets = np.append(starts, len(records)) * records.itemsize
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(records.view(np.uint8))]
    payloads = pa.Array.from_buffers(pa.large_binary(), len(starts), buffers)
    return pa.table(
        {
            "to": destinations[starts].astype(np.int64),
            "sender": np.full(len(starts), sender, np.int64),
            "records": payloads.cast(pa.binary()),
        }
    )


def decode_messages(
    messages: pa.Table, dtype: np.dtype
) -> tuple[np.ndarray, np.ndarray]:
    """Return ``(senders, records)``, sorted by sender so that task retries are deterministic."""
    messages = messages.sort_by("sender")
    data, offsets = flatten_bytes(messages["records"])
    senders = np.repeat(
        messages["sender"].to_numpy(), np.diff(offsets) // dtype.itemsize
    )
    return senders, data.view(dtype)


def build_records(dtype: np.dtype, *fields: np.ndarray | int) -> np.ndarray:
    """Build a structured array from ``fields``, given in the field order of ``dtype``."""
    records = np.empty(len(fields[0]), dtype)
    for name, values in zip(dtype.names, fields, strict=True):
        records[name] = values
    return records


def concat_records(*arrays: np.ndarray) -> np.ndarray:
    """Concatenate structured arrays, copying raw bytes instead of individual fields."""
    return np.concatenate([array.view(np.uint8) for array in arrays]).view(
        arrays[0].dtype
    )
