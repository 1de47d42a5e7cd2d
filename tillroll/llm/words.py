"""Words of texts as numbers, for work on whole batches of texts in numpy."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import xxhash

MIX = np.uint64(0x9E3779B97F4A7C15)  # odd, so that multiplying by it loses nothing


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of every word."""
    return np.fromiter(map(xxhash.xxh64_intdigest, words), dtype=np.uint64, count=len(words))


def portions(texts: Iterable[str | None], size: int = 4_000_000) -> Iterator[list[bytes]]:
    """The texts in UTF-8 (null: empty), in lists of about ``size`` bytes, so that long texts come alone."""
    portion, held = [], 0
    for text in texts:
        portion.append((text or "").encode("utf-8", "replace"))
        held += len(portion[-1])
        if held >= size:
            yield portion
            portion, held = [], 0
    if portion:
        yield portion
