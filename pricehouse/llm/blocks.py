"""Rows gathered into blocks of bounded size, so that searches compare arrays and not pairs of rows."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def in_blocks(rows: DataFrame, keys: list[str], parts, id_col: str, value_col: str, names: tuple[str, str]) -> DataFrame:
    """``keys``, ``part`` and the ids and values, in one order, of each ``part``: a hash of the id modulo ``parts``."""
    dealt = rows.withColumn("part", F.pmod(F.xxhash64(id_col), parts).cast("int"))
    return dealt.groupBy(*keys, "part").agg(F.collect_list(id_col).alias(names[0]), F.collect_list(value_col).alias(names[1]))


def matrix(values: pa.Scalar) -> np.ndarray:
    """A list of equally long lists of numbers as a two-dimensional array."""
    rows = values.values
    return rows.flatten().to_numpy(zero_copy_only=False).reshape(len(rows), -1)


def as_lists(parts: list[tuple[np.ndarray, ...]], names: list[str]) -> pa.Array:
    """One list of structs per element of ``parts``, each given as equally long columns."""
    columns = [pa.array(np.concatenate(c)) for c in zip(*parts)]
    ends = np.cumsum([0, *(len(p[0]) for p in parts)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays(columns, names))


def first_k(found: DataFrame, k: int, best_first) -> DataFrame:
    """The ``k`` first rows of each ``query_id`` with their ``rank`` from 1; ties go to the smaller ``vec_id``.

    Each query has at most ``k`` rows per block, so no group is large.
    """
    order = Window.partitionBy("query_id").orderBy(best_first, "vec_id")
    return found.distinct().withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
