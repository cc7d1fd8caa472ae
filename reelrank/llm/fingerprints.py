"""SimHash fingerprints of texts, computed a batch at a time with numpy."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import xxhash

# A run of at most this many shingles is counted in eight one-byte counters per word.
_RUN = 255
# Shingle hashes held at once; longer batches and longer texts are counted in several steps.
_HELD = 1 << 20


def shingle_hashes(text: bytes, width: int) -> np.ndarray:
    """XXH64 (seed 42) of every ``width``-word shingle of ``text``, repeats included.

    Words are runs of bytes other than ASCII white space, with A-Z in lower
    case, joined by single spaces.  A text of fewer words is one shingle; a
    text without words has none.
    """
    line = b" ".join(text.lower().split())
    if not line:
        return np.empty(0, np.uint64)
    gaps = np.flatnonzero(np.frombuffer(line, np.uint8) == 32)
    starts = [0, *(gaps + 1).tolist()]
    ends = [*gaps.tolist(), len(line)][width - 1 :] or [len(line)]
    digest = xxhash.xxh64_intdigest
    return np.fromiter((digest(line[a:b], 42) for a, b in zip(starts, ends)), np.uint64, len(ends))


def _bit_counts(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """How often each of the 64 bits is set in every slice of ``hashes`` that begins at ``starts``."""
    sizes = np.diff(np.append(starts, len(hashes)))
    runs = -(-sizes // _RUN)
    first_run = np.cumsum(runs) - runs
    within = np.arange(runs.sum()) - np.repeat(first_run, runs)
    cuts = np.repeat(starts, runs) + within * _RUN
    counts = np.empty((len(starts), 8, 8), np.int64)
    for bit in range(8):
        lanes = (hashes >> np.uint64(bit)) & np.uint64(0x0101010101010101)
        packed = np.add.reduceat(lanes, cuts).astype("<u8").view(np.uint8).reshape(-1, 8)
        counts[:, :, bit] = np.add.reduceat(packed.astype(np.int64), first_run, axis=0)
    return counts.reshape(len(starts), 64)


def simhash(texts: Iterable[str | None], width: int) -> np.ndarray:
    """A 64-bit fingerprint per text: a bit is set if it is set in over half of the shingle hashes.

    A null text or one without words has fingerprint zero.
    """
    texts = list(texts)
    ones = np.zeros((len(texts), 64), np.int64)
    total = np.zeros(len(texts), np.int64)
    held: list[np.ndarray] = []
    rows: list[int] = []

    def count() -> None:
        sizes = np.array([len(h) for h in held])
        ones[rows] = _bit_counts(np.concatenate(held), np.cumsum(sizes) - sizes)
        total[rows] = sizes
        held.clear()
        rows.clear()

    size = 0
    for row, text in enumerate(texts):
        hashes = shingle_hashes((text or "").encode("utf-8", "replace"), width)
        if len(hashes):
            held.append(hashes)
            rows.append(row)
            size += len(hashes)
        if size >= _HELD:
            count()
            size = 0
    if held:
        count()
    bits = (2 * ones > total[:, None]).astype(np.uint8)
    return np.packbits(bits, axis=1, bitorder="little").view("<u8").ravel()
