"""Split a batch of texts into words, without allocating a Python object per word.

A word is a run of digits, ASCII letters and non-ASCII characters. ASCII letters are lowercased.
"""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from lapsewise.llm.arrays import binary_array, sizes_to_offsets

_SPACE = ord(" ")
_NORMALIZATION_TABLE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else _SPACE for byte in range(256)
).lower()


class TokenizedTexts(NamedTuple):
    """The words of a batch of texts, concatenated and dictionary-encoded."""

    terms: pa.Array
    """The distinct words."""
    codes: np.ndarray
    """Each word's index into ``terms``."""
    offsets: np.ndarray
    """Text ``i`` contains the words in ``offsets[i]:offsets[i + 1]``."""
    byte_bounds: np.ndarray
    """Each word's start and exclusive end byte offsets in the concatenated texts."""
    byte_offsets: np.ndarray
    """Each text's start byte offset in the concatenated texts."""

    def locate(
        self, word_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each word's text index and its start and end byte offsets within that text."""
        text_indices = np.searchsorted(self.offsets, word_indices, side="right") - 1
        starts, ends = (
            self.byte_bounds[word_indices].T - self.byte_offsets[text_indices]
        )
        return text_indices, starts, ends


def split_words(texts: Sequence[bytes]) -> TokenizedTexts:
    """Split UTF-8 texts into normalized words."""
    data = np.frombuffer(
        b" ".join([b"", *texts, b""]).translate(_NORMALIZATION_TABLE), np.uint8
    )
    in_word = data != _SPACE
    bounds = np.flatnonzero(in_word[1:] != in_word[:-1]).reshape(-1, 2)
    words = binary_array(
        data[in_word], sizes_to_offsets(bounds[:, 1] - bounds[:, 0])
    ).dictionary_encode()
    byte_offsets = sizes_to_offsets([len(text) + 1 for text in texts])
    return TokenizedTexts(
        terms=words.dictionary.view(pa.string()),
        codes=words.indices.to_numpy(),
        offsets=np.searchsorted(bounds[:, 0], byte_offsets),
        byte_bounds=bounds,
        byte_offsets=byte_offsets,
    )
