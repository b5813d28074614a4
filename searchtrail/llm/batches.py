"""Helpers for processing Arrow batches on executors with bounded memory."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, make_valid_utf8
from pyspark.sql.pandas.types import from_arrow_type

SLICE_BYTES = 2 << 20

_ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def apply_text_udf(
    text: Column | str,
    func: Callable[[pa.Array], pa.Array | list],
    return_type: pa.DataType,
) -> Column:
    """Apply `func` to a text column as an Arrow UDF.

    `func` receives slices from `iter_text_slices` and must return one value per text. Sets a
    conservative Arrow batch byte limit on the session if none is configured.
    """
    conf = SparkSession.active().conf
    if conf.get(_ARROW_BATCH_BYTES_KEY, None) is None:
        conf.set(_ARROW_BATCH_BYTES_KEY, 4 * SLICE_BYTES)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for texts in iter_text_slices(batch):
                yield pa.array(func(texts), return_type)
        pa.default_memory_pool().release_unused()

    return arrow_udf(apply, from_arrow_type(return_type))(make_valid_utf8(text))


def broadcast_with_code(spark: SparkSession, value: object) -> Broadcast:
    """Broadcast an object with its class definitions. Each worker deserializes it only once."""

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(value),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def iter_text_slices(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield slices of about `SLICE_BYTES` without splitting any text. Nulls become empty strings."""
    end_offsets = np.cumsum(pc.binary_length(texts).fill_null(0).to_numpy())
    boundaries = np.flatnonzero(np.diff(end_offsets // SLICE_BYTES)) + 1
    for start, end in pairwise([0, *boundaries, len(texts)]):
        if end > start:
            yield texts[start:end].fill_null("").cast(pa.string())


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of the texts and the offsets that delimit each text."""
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int32)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def hash_words(texts: pa.Array) -> list[np.ndarray]:
    """Return 64-bit word hashes per text, after lowercasing A-Z and splitting on ASCII whitespace."""
    words = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    dict_encoded = words.flatten().cast(pa.binary()).dictionary_encode()
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, as_list(dict_encoded.dictionary)), np.uint64
    )
    indices = dict_encoded.indices.to_numpy()
    is_word = (pc.binary_length(dict_encoded.dictionary).to_numpy() > 0)[indices]
    offsets = np.append(0, np.cumsum(is_word))[words.offsets.to_numpy()]
    return np.split(hashes[indices[is_word]], offsets[1:-1])


def hash_shingles(word_hashes: np.ndarray, width: int) -> np.ndarray:
    """Return sorted, distinct hashes of `width`-word shingles. Shorter input forms one shingle."""
    width = min(width, len(word_hashes))
    num_shingles = len(word_hashes) - width + 1
    hashes = word_hashes[:num_shingles]
    for shift in range(1, width):
        hashes = mix_uint64(hashes) + word_hashes[shift : shift + num_shingles]
    hashes = np.sort(hashes)
    return np.append(hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]])


def mix_uint64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit mixer to unsigned 64-bit integers."""
    values = values * np.uint64(0x9E3779B97F4A7C15)
    return values ^ (values >> np.uint64(29))


def as_list(values: pa.Array) -> list:
    """Convert a string or binary array to a Python list, several times faster than `to_pylist`."""
    return values.to_numpy(zero_copy_only=False).tolist()


def as_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Convert vectors to the rows of a matrix, zero-padded to `width` columns."""
    values = pc.list_flatten(vectors).to_numpy()
    matrix = np.zeros((len(vectors), width), values.dtype)
    matrix[np.arange(width) < pc.list_value_length(vectors).to_numpy()[:, None]] = (
        values
    )
    return matrix
