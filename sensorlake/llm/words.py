"""Split batches of texts into words on ASCII whitespace."""

from dataclasses import dataclass
from typing import Self

import numpy as np

from sensorlake.llm.arrays import RaggedArray, find_marked_runs

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]+"


@dataclass(frozen=True)
class Words:
    """Tokenized texts: one `spellings` row per word, with its byte offsets in `starts` and `ends`.

    Text i spans the word range `offsets[i]:offsets[i + 1]`.
    """

    spellings: RaggedArray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: RaggedArray) -> Self:
        """Split UTF-8 texts on spaces, tabs, line breaks and form feeds."""
        data = texts.values
        in_word = (data != ord(" ")) & ((data < ord("\t")) | (data > ord("\r")))
        starts, ends = find_marked_runs(in_word, texts.offsets)
        word_bytes = RaggedArray.from_lengths(data[in_word], ends - starts)
        return cls(word_bytes, starts, ends, np.searchsorted(starts, texts.offsets))

    def hashed(self) -> RaggedArray:
        """Encode each text as 64-bit word hashes, which are stable across batches."""
        return RaggedArray(self.spellings.hashes(), self.offsets)

    def numbered(self) -> RaggedArray:
        """Dictionary-encode each text as word ids, which are only comparable within this batch."""
        return RaggedArray(self.spellings.distinct()[1], self.offsets)


def ascii_lower(texts: RaggedArray) -> RaggedArray:
    """Lowercase the ASCII letters A-Z, leaving all other bytes unchanged."""
    is_upper = (texts.values >= ord("A")) & (texts.values <= ord("Z"))
    return RaggedArray(
        texts.values + is_upper * np.uint8(ord("a") - ord("A")), texts.offsets
    )
