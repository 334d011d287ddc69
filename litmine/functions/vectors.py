"""Vector helpers used inside Arrow batches: cosine scores and local top-k."""

from __future__ import annotations

import numpy as np

# Scores are rounded before ranking so that ties between equal vectors do not
# depend on floating-point summation order.
SCORE_DECIMALS = 12


def as_matrix(vectors, dim: int | None = None) -> np.ndarray:
    """List of equal-length sequences to a float64 matrix."""
    if len(vectors) == 0:
        return np.zeros((0, dim or 0), dtype=np.float64)
    return np.asarray([np.asarray(v, dtype=np.float64) for v in vectors], dtype=np.float64)


def cosine_matrix(q: np.ndarray, q_norm: np.ndarray, c: np.ndarray) -> np.ndarray:
    """Cosine of every query row with every candidate row: dot over product of norms."""
    c_norm = np.sqrt((c * c).sum(axis=1))
    dots = q @ c.T
    with np.errstate(divide="ignore", invalid="ignore"):
        return dots / np.outer(q_norm, c_norm)


def local_top_k(scores: np.ndarray, q_words, c_words, k: int, exclude_self: bool = True):
    """Per query row, the candidates that can be among its global top-k.

    Keeps every candidate scoring at least the k-th best local score (so ties
    at the boundary survive for the global ranking).  Yields
    ``(query_word, candidate_word, score)``.
    """
    n_q, n_c = scores.shape
    if n_c == 0:
        return
    c_index = {w: i for i, w in enumerate(c_words)}
    for qi in range(n_q):
        row = np.round(scores[qi], SCORE_DECIMALS)
        if exclude_self:
            j = c_index.get(q_words[qi])
            if j is not None:
                row = row.copy()
                row[j] = -np.inf
        m = min(k, n_c)
        if m <= 0:
            continue
        kth = np.partition(row, n_c - m)[n_c - m]
        if not np.isfinite(kth):
            keep = np.nonzero(np.isfinite(row))[0]
        else:
            keep = np.nonzero(row >= kth)[0]
        for j in keep:
            yield q_words[qi], c_words[j], float(scores[qi, j])


#: Cosines that are held at once: a block of queries with all candidates of a batch.
CELLS_AT_ONCE = 1 << 21


def top_k_in_blocks(q: np.ndarray, q_norm: np.ndarray, c: np.ndarray, q_words, c_words, k: int):
    """Non-empty lists of ``local_top_k`` rows, one for each block of queries, so that memory stays bounded."""
    step = max(1, CELLS_AT_ONCE // max(1, len(c_words)))
    for start in range(0, len(q_words), step):
        block = slice(start, start + step)
        out = list(local_top_k(cosine_matrix(q[block], q_norm[block], c), q_words[block], c_words, k))
        if out:
            yield out
