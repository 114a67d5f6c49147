"""Texts as counts of hashed letter trigrams, for use inside tasks."""

from __future__ import annotations

import numpy as np

BUCKET_BITS = 13
BUCKETS = 1 << BUCKET_BITS

# ASCII bytes other than letters become spaces; bytes of other characters stay.
_LETTERS = bytes(byte if 0x61 <= byte <= 0x7A or byte >= 0x80 else 0x20 for byte in range(256))


def trigram_counts(text: str) -> np.ndarray:
    """How often each bucket's byte trigrams occur in the lower-cased text, runs of spaces taken as one."""
    folded = b" " + b" ".join(text.lower().encode().translate(_LETTERS).split()) + b" "
    codes = np.frombuffer(folded, np.uint8).astype(np.uint32)
    if len(codes) < 3:
        return np.zeros(BUCKETS, np.float32)
    grams = (codes[:-2] << np.uint32(16)) | (codes[1:-1] << np.uint32(8)) | codes[2:]
    buckets = (grams * np.uint32(2654435761)) >> np.uint32(32 - BUCKET_BITS)
    return np.bincount(buckets, minlength=BUCKETS).astype(np.float32)
