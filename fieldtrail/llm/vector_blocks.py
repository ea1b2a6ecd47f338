"""Vectors packed into blocks of rows, so that a search multiplies matrices."""

from __future__ import annotations

import numpy as np
import pandas as pd

BLOCK_ROWS = 2048
BLOCK = "ids binary, vectors binary, width int"


def pack(ids: np.ndarray, vectors: np.ndarray) -> dict:
    """A block's columns; numbers that single precision holds exactly are stored so."""
    single = vectors.astype(np.float32)
    vectors = single if (single == vectors).all() else np.asarray(vectors, float)
    return {"ids": np.asarray(ids, np.int64).tobytes(), "vectors": vectors.tobytes(), "width": vectors.shape[1]}


def unpack(ids: bytes, vectors: bytes, width: int) -> tuple[np.ndarray, np.ndarray]:
    own = np.frombuffer(ids, np.int64)
    kind = np.float32 if len(vectors) == 4 * width * len(own) else np.float64
    return own, np.frombuffer(vectors, kind).reshape(-1, width).astype(float)


def read_vectors(column) -> tuple[np.ndarray, np.ndarray]:
    """Which values are vectors of finite numbers, and those as rows; shorter ones are filled with zeros."""
    values = [None if v is None else np.array([np.nan if x is None else x for x in v] if getattr(v, "dtype", None) == object else v, float) for v in column]
    good = np.array([v is not None and len(v) > 0 and bool(np.isfinite(v).all()) for v in values], bool)
    kept = [v for v, ok in zip(values, good) if ok]
    rows = np.zeros((len(kept), max(map(len, kept), default=1)))
    for row, v in zip(rows, kept):
        row[: len(v)] = v
    return good, rows


def pad(vectors: np.ndarray, width: int) -> np.ndarray:
    return np.pad(vectors, ((0, 0), (0, width - vectors.shape[1])))


def best_rows(queries: np.ndarray, rows: np.ndarray, scores: np.ndarray, count: int) -> pd.DataFrame:
    """Each query's ``count`` best rows, ties to the smaller id."""
    found = pd.DataFrame({"query_id": queries, "vec_id": rows, "score": scores}).sort_values(["query_id", "score", "vec_id"], ascending=[True, False, True])
    return found.groupby("query_id", sort=False).head(count)
