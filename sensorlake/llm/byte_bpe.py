"""Encode text as token ids with a byte-level BPE tokenizer from the `tokenizers` library."""

import json
import string
from collections.abc import Iterator
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from tokenizers import Tokenizer

from sensorlake.llm.arrays import (
    TOKEN_ID_DTYPE,
    RaggedArray,
    lengths_to_offsets,
    slice_by_bytes,
)
from sensorlake.llm.frames import sanitize_utf8
from sensorlake.llm.segments import (
    TOKENIZER_BATCH_BYTES,
    SegmentEncoder,
    build_byte_adjacency_table,
)

_BYTES_PER_CALL = 2048


class ByteBpeTokenizer:
    """A tokenizer loaded from a JSON file, which only needs to exist on the driver.

    Produces the same ids as the library's `encode(text, add_special_tokens=False)` at a fraction of
    the cost, because each worker encodes a distinct word once and caches the result.
    """

    def __init__(self, spark: SparkSession, path: str):
        definition = Path(path).read_text(encoding="utf-8")
        config = json.loads(definition)
        _require_byte_level(config, path)
        added_tokens = {
            token["id"]: token["content"].encode() for token in config["added_tokens"]
        }
        id_to_token = {
            i: token for token, i in config["model"]["vocab"].items()
        } | added_tokens
        sizes = np.array(
            [len(id_to_token.get(i, "")) for i in range(max(id_to_token) + 1)]
        )
        boundary_table = _build_word_boundary_table() & ~build_byte_adjacency_table(
            list(added_tokens.values())
        )
        state = {"definition": definition, "sizes": sizes, "cuttable": boundary_table}
        self._shared = spark.sparkContext.broadcast(state)

    def ids(self, text: Column | str, end_id: int | None = None) -> Column:
        """Encode text as token ids, appending `end_id` if given. Null is treated as empty."""

        @arrow_udf("binary")
        def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encoder = self.encoder()
            for texts in batches:
                for row_slice in slice_by_bytes(texts, TOKENIZER_BATCH_BYTES):
                    ids = encoder.encode(RaggedArray.from_binary(texts[row_slice]))
                    yield ids.framed(last=end_id).to_binary()

        return encode(sanitize_utf8(text))

    def encoder(self) -> SegmentEncoder:
        """Return this process's encoder, cached in the broadcast value for reuse across tasks."""
        state = self._shared.value
        if "encoder" not in state:
            state["encoder"] = _create_encoder(**state)
        return state["encoder"]


def _create_encoder(
    definition: str, sizes: np.ndarray, cuttable: np.ndarray
) -> SegmentEncoder:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode_phrases(phrases: pa.Array) -> list[int]:
        options = {"is_pretokenized": True, "add_special_tokens": False}
        return tokenizer.encode_batch_fast([phrases.to_pylist()], **options)[0].ids

    def encode_uncached(segments: RaggedArray) -> RaggedArray:
        """Encode segments. For speed, concatenate those that the library will split again."""
        data, offsets = segments.values, segments.offsets
        joinable = 1 + np.flatnonzero(
            cuttable[data[offsets[1:-1] - 1], data[offsets[1:-1]]]
        )
        phrases = (
            RaggedArray(data, np.delete(offsets, joinable))
            .to_binary()
            .cast(pa.string())
        )
        id_chunks = (
            encode_phrases(phrases[row_slice])
            for row_slice in slice_by_bytes(phrases, _BYTES_PER_CALL)
        )
        ids = np.fromiter(chain.from_iterable(id_chunks), TOKEN_ID_DTYPE)
        return RaggedArray(
            ids, np.searchsorted(lengths_to_offsets(sizes[ids]), offsets)
        )

    return SegmentEncoder(cuttable, encode_uncached)


def _require_byte_level(config: dict, path: str) -> None:
    pre_tokenizer = config.get("pre_tokenizer") or {}
    has_supported_options = pre_tokenizer.get(
        "use_regex", True
    ) and not pre_tokenizer.get("add_prefix_space")
    if (
        pre_tokenizer.get("type") != "ByteLevel"
        or not has_supported_options
        or config.get("normalizer")
    ):
        raise ValueError(
            f"{path} is not a byte-level tokenizer that leaves its input unchanged"
        )


def _build_word_boundary_table() -> np.ndarray:
    """Build a lookup table of the byte pairs that the byte-level pre-tokenizer always splits.

    It splits before whitespace that follows non-whitespace, and after the last letter of a word.
    """
    spaces = [character for character in map(chr, range(0x3001)) if character.isspace()]
    space_end_bytes = [space.encode()[-1] for space in spaces]
    table = np.zeros((256, 256), bool)
    table[:, list(string.whitespace.encode())] = True
    table[space_end_bytes] = False
    word_delimiters = list((string.digits + string.punctuation).encode())
    table[np.ix_(list(string.ascii_letters.encode()), word_delimiters)] = True
    return table
