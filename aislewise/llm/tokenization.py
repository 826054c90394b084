"""Encode documents as subword token ids and decode them back to text, without a shuffle."""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aislewise.llm.arrays import (
    to_binary_array,
    flatten_bytes,
    flatten_lists,
    to_list_array,
)
from aislewise.llm.bpe import BytePairCodec, EncodedWordCache
from aislewise.llm.tasks import (
    sanitized_text,
    with_computed_columns,
    with_streamed_columns,
)

# A block's uncached words are encoded in one batch, so larger blocks are more efficient.
_ENCODING_BYTES = 8 << 20


def vocabulary_file(name: str) -> Path:
    """Return the path to ``name`` under the ``TOKENIZER_DIR`` environment variable's directory."""
    return Path(os.environ["TOKENIZER_DIR"], name)


@lru_cache(maxsize=2)
def load_codec(path: str | Path | None = None) -> BytePairCodec:
    """Load a BPE vocabulary. Only the driver needs the file; its tables are sent to tasks."""
    return BytePairCodec(path or vocabulary_file("byte_bpe_50k.json"))


def encode_documents(
    docs: DataFrame,
    codec: BytePairCodec,
    packed_dtype: str | None = None,
    round_trip: bool = False,
) -> DataFrame:
    """Add ``token_ids`` and ``n_tokens``, plus the ``decoded`` text if ``round_trip`` is set.

    Ids are stored as an integer array, or packed as binary if ``packed_dtype`` is a NumPy dtype
    such as ``"<u4"``. No special tokens are added, but any that appear literally in the text are
    encoded as their ids. Null or empty text produces no ids.
    """
    if packed_dtype and codec.size - 1 > np.iinfo(packed_dtype).max:
        raise ValueError(f"{codec.size} ids do not fit the packing {packed_dtype}")

    def encode(blocks: Iterator[pa.Array]) -> Iterator[dict]:
        word_cache = EncodedWordCache()
        for texts in blocks:
            for ids, offsets in codec.encode_in_parts(texts, word_cache):
                yield {
                    "token_ids": pack(ids, offsets, packed_dtype),
                    "n_tokens": np.diff(offsets),
                    "decoded": codec.decode(ids, offsets) if round_trip else None,
                }

    schema = f"token_ids {'binary' if packed_dtype else 'array<int>'}, n_tokens long"
    schema += ", decoded string" if round_trip else ""
    return with_streamed_columns(
        docs, sanitized_text(), encode, schema, _ENCODING_BYTES
    )


def decode_documents(
    df: DataFrame, codec: BytePairCodec, packed_dtype: str | None = None
) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` text column. Null and unknown ids are skipped."""

    def decode(block: pa.Array) -> dict:
        return {"decoded": codec.decode(*unpack(block, packed_dtype))}

    if packed_dtype:
        ids = F.coalesce("token_ids", F.lit(b""))
    else:
        ids = F.coalesce(F.array_compact("token_ids"), F.array())
    return with_computed_columns(df, ids, decode, "decoded string")


def pack(ids: np.ndarray, offsets: np.ndarray, packed_dtype: str | None) -> pa.Array:
    """Build a ``token_ids`` Arrow array from flat ids and row offsets."""
    if not packed_dtype:
        return to_list_array(ids, offsets)
    packed = ids.astype(packed_dtype)
    return to_binary_array(packed, offsets * packed.itemsize)


def unpack(
    token_ids: pa.Array, packed_dtype: str | None
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat ids and row offsets of ``token_ids``. The inverse of ``pack``."""
    if not packed_dtype:
        return flatten_lists(token_ids)
    data, offsets = flatten_bytes(token_ids)
    return data.view(packed_dtype), offsets // np.dtype(packed_dtype).itemsize
