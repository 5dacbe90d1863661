"""Columns computed from whole texts in Arrow batches, and word hashes."""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

# Odd 64-bit multipliers that tell the places of a shingle's words apart.
_PLACE = np.random.default_rng(20240101).integers(1, 2**63, size=64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def with_computed(df: DataFrame, inputs: Sequence[str], fields: str,
                  build: Callable[[], Callable[..., tuple]]) -> DataFrame:
    """``df`` with the columns of the DDL text ``fields``, computed row by row from ``inputs``.

    ``build`` runs once per task and returns the function that takes a row's inputs
    (null: None) and returns one value per field. A column of ``df`` named like a new one is
    replaced. Only one row's values are Python objects at a time, beside the results of one Arrow batch.
    """
    added = T.StructType.fromDDL(fields)
    new_names = {f.name.lower() for f in added}
    kept = [f for f in df.schema if f.name.lower() not in new_names]
    kept_names, inputs = [f.name for f in kept], list(inputs)
    names = kept_names + added.names
    kinds = [to_arrow_type(f.dataType) for f in added]

    def run(batches):
        compute = build()
        for batch in batches:
            if not batch.num_rows:
                continue
            read = [batch.column(batch.schema.get_field_index(c)) for c in inputs]
            rows = [compute(*(_value(c[i]) for c in read)) for i in range(batch.num_rows)]
            new = [pa.array(values, type=kind) for values, kind in zip(zip(*rows), kinds)]
            old = [batch.column(batch.schema.get_field_index(c)) for c in kept_names]
            yield pa.RecordBatch.from_arrays(old + new, names=names)

    return df.mapInArrow(run, T.StructType(kept + added.fields))


def _value(scalar: pa.Scalar):
    """The Python value; numbers of a list together instead of one by one."""
    if pa.types.is_list(scalar.type) and pa.types.is_integer(scalar.type.value_type) and scalar.is_valid and not scalar.values.null_count:
        return scalar.values.to_numpy().tolist()
    return scalar.as_py()


def space_words(text: str | None) -> list[bytes]:
    """Words between ASCII white space, as UTF-8; none for a null text."""
    return text.encode("utf-8", "surrogatepass").split() if text else []


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each word."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))


def mixed(x: np.ndarray) -> np.ndarray:
    """Each 64-bit number scrambled one to one, so that nearby inputs lie far apart."""
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(29))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """A hash of every run of ``length`` consecutive words, by start; none if there are fewer words."""
    n = len(hashes) - length + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    total = np.zeros(n, np.uint64)
    for place in range(length):
        total += hashes[place:place + n] * _PLACE[place]
    return mixed(total)
