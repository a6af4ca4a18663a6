"""Word tokenization and hashing for a chunk of texts. Hashes are deterministic across machines."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from runrate.llm.batches import split_buffer, flat

_GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_IS_WORD_BYTE = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words: text ``n`` has ``distinct[ids[offsets[n] : offsets[n + 1]]]``."""

    distinct: pa.Array
    ids: np.ndarray
    offsets: np.ndarray


def tokenize_ascii(texts: pa.Array) -> TokenizedTexts:
    """Lowercase ASCII letters and split on non-alphanumeric ASCII characters."""
    data, offsets = flat(pc.ascii_lower(texts))
    in_word = _IS_WORD_BYTE.take(data)
    follows_boundary = np.concatenate([[True], ~in_word])
    follows_boundary[offsets] = True
    is_word_start = in_word & follows_boundary[:-1]
    words = split_buffer(
        data[in_word], np.flatnonzero(is_word_start[in_word])
    ).dictionary_encode()
    word_offsets = np.searchsorted(np.flatnonzero(is_word_start), offsets)
    return TokenizedTexts(words.dictionary, words.indices.to_numpy(), word_offsets)


def tokenize_unicode(texts: pa.Array) -> TokenizedTexts:
    """Split texts into lowercased runs of Unicode letters, marks and digits."""
    normalized = pc.replace_substring_regex(texts, r"[^\x00-\x7F\pL\pM\pN]", " ")
    return tokenize_ascii(pc.utf8_lower(normalized))


def hashes_of(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each byte string."""
    values = strings.to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply SplitMix64, which maps even similar inputs to uncorrelated 64-bit values."""
    mixed = (values.astype(np.uint64) + np.uint64(1)) * np.uint64(_GOLDEN_GAMMA)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= np.uint64(factor)
    return mixed ^ mixed >> np.uint64(31)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Compute a polynomial hash of every sliding window of ``width`` hashes, by width doubling."""
    if width == 1:
        return hashes
    suffix_len = 1 if width % 2 else width // 2
    prefixes = window_hashes(hashes, width - suffix_len)
    suffixes = hashes if width % 2 else prefixes
    return (
        prefixes[:-suffix_len] * np.uint64(pow(_GOLDEN_GAMMA, suffix_len, 1 << 64))
        + suffixes[width - suffix_len :]
    )
