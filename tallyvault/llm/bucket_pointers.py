"""Fixed-depth suffix sorting by bucket-pointer refinement (Schürmann and Stoye, 2007)."""

import numpy as np

_WORD_BYTES = 8


def suffix_prefix_keys(data: bytes, length: int = _WORD_BYTES) -> np.ndarray:
    """Encode each suffix's first ``length`` bytes (at most 8) as an order-preserving integer."""
    words = np.ndarray(len(data), ">u8", data + bytes(_WORD_BYTES), strides=(1,))
    return words.astype(np.uint64) >> np.uint64(8 * (_WORD_BYTES - length))


def bucket_pointers(data: bytes, depth: int) -> np.ndarray:
    """Return the suffix array index at which each suffix's bucket starts.

    Suffixes of at least ``depth`` bytes share a bucket if and only if their first ``depth`` bytes
    match, and their buckets are in lexicographic order. Initial buckets come from short q-grams.
    Each bucket is then split using the already refined pointers of suffixes at a later offset, so
    each step doubles the sorted depth without rereading the data. Singleton buckets are final.
    """
    pointers = np.zeros(len(data) + depth, np.int64)

    def refine(
        suffixes: np.ndarray, slots: np.ndarray, keys: np.ndarray, prefix_len: int
    ) -> None:
        order = np.argsort(keys)
        suffixes, keys = suffixes[order], keys[order]
        is_boundary = np.concatenate(([True], keys[1:] != keys[:-1], [True]))
        pointers[suffixes] = np.maximum.accumulate(np.where(is_boundary[:-1], slots, 0))
        is_tied = ~(is_boundary[:-1] & is_boundary[1:])
        if prefix_len < depth and is_tied.any():
            offset = min(prefix_len, depth - prefix_len)
            suffixes = suffixes[is_tied]
            slots = slots[is_tied]
            keys = pointers[suffixes] << 32 | pointers[suffixes + offset]
            del order, is_boundary, is_tied
            refine(suffixes, slots, keys, prefix_len + offset)

    if data:
        indices = np.arange(len(data), dtype=np.int32)
        qgram_len = min(depth, _WORD_BYTES)
        refine(indices, indices, suffix_prefix_keys(data, qgram_len), qgram_len)
    return pointers[: len(data)]
