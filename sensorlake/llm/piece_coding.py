"""Encode and decode with a SentencePiece BPE model, validating each batch against the library."""

import re
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, coalesce, lit
from sentencepiece import SentencePieceProcessor

from sensorlake.llm.arrays import TOKEN_ID_DTYPE, RaggedArray, slice_by_bytes
from sensorlake.llm.frames import sanitize_utf8
from sensorlake.llm.piece_merging import MergeTable
from sensorlake.llm.segments import (
    TOKENIZER_BATCH_BYTES,
    SegmentEncoder,
    build_byte_adjacency_table,
)

# SentencePiece uses this character to represent a space.
SPACE_MARKER = "▁"


class SentencePieceCodec:
    """Column functions for a BPE model with byte fallback. Only the driver reads the model file.

    Null text is treated as empty and encodes to just the BOS and EOS ids. Invalid UTF-8 is replaced
    with U+FFFD. Rows are independent, so duplicates and other columns have no effect. With `check`,
    a task fails if the sentencepiece library would encode or decode any text in a batch differently.
    """

    def __init__(self, path: str, check: bool = True):
        self._vocabulary = Vocabulary(Path(path).read_bytes())
        self._check = check

    def encode(self, text: Column | str) -> Column:
        """Encode text as token ids, wrapped in the model's BOS and EOS ids."""
        return self._in_batches(BatchCodec.encode, "binary", sanitize_utf8(text))

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to text. Null becomes an empty string, and an invalid byte U+FFFD."""
        return self._in_batches(BatchCodec.decode, "string", coalesce(ids, lit(b"")))

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode text in one pass, returning a struct of `ids` and `decoded`."""
        return self._in_batches(
            BatchCodec.round_trip, "ids binary, decoded string", sanitize_utf8(text)
        )

    def _in_batches(
        self, codec_method: Callable, return_type: str, column: Column
    ) -> Column:
        @arrow_udf(return_type)
        def apply_codec(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            codec = BatchCodec(self._vocabulary, self._check)
            for batch in batches:
                for row_slice in slice_by_bytes(batch, TOKENIZER_BATCH_BYTES // 2):
                    yield codec_method(codec, batch[row_slice])

        return apply_codec(column)


class Vocabulary:
    """Lookup tables built from the pieces of a SentencePiece model."""

    def __init__(self, model: bytes):
        processor = SentencePieceProcessor(model_proto=model)
        all_ids = list(range(processor.vocab_size()))
        pieces = processor.id_to_piece(all_ids)
        self.model = model
        self.byte_ids = np.flatnonzero(processor.is_byte(all_ids))
        if len(self.byte_ids) != 256:
            raise ValueError("the model must have a fallback piece for every byte")

        reserved_ids = {
            processor.unk_id(),
            *self.byte_ids,
            *np.flatnonzero(processor.is_control(all_ids)),
        }
        piece_to_id = {
            piece: token_id
            for token_id, piece in enumerate(pieces)
            if token_id not in reserved_ids
        }
        self.merges = MergeTable(piece_to_id, np.array(processor.get_score(all_ids)))
        code_point_to_id = {
            ord(piece): token_id
            for piece, token_id in piece_to_id.items()
            if len(piece) == 1
        }
        self.character_ids = np.full(max(code_point_to_id) + 2, -1, np.int32)
        self.character_ids[list(code_point_to_id)] = list(code_point_to_id.values())
        adjacency = build_byte_adjacency_table(
            [piece.encode() for piece in piece_to_id]
        )
        self.cuttable = ~adjacency & _is_utf8_start_byte(np.arange(256))

        surfaces = {
            piece_to_id[piece]: piece.replace(SPACE_MARKER, " ").encode()
            for piece in piece_to_id
        }
        surfaces |= {
            token_id: bytes([byte]) for byte, token_id in enumerate(self.byte_ids)
        }
        surfaces[processor.unk_id()] = processor.decode([processor.unk_id()]).encode()
        self.surfaces = RaggedArray.from_binary(
            pa.array([surfaces.get(i, b"") for i in all_ids])
        )
        adds_dummy_prefix = processor.normalize("a").startswith(SPACE_MARKER)
        self.opens_with_added_space = (
            np.char.startswith(pieces, SPACE_MARKER) & adds_dummy_prefix
        )

    def ids_of(self, segments: RaggedArray) -> RaggedArray:
        """Encode normalised segments, falling back to bytes for out-of-vocabulary characters."""
        is_char_start = _is_utf8_start_byte(segments.values)
        code_points = np.frombuffer(
            segments.values.tobytes().decode().encode("utf-32-le"), "<u4"
        )
        char_ids = self.character_ids.take(code_points, mode="clip")[
            np.cumsum(is_char_start) - 1
        ]
        symbols = np.where(char_ids < 0, self.byte_ids[segments.values], char_ids)
        symbols = RaggedArray(symbols, segments.offsets).where(
            is_char_start | (char_ids < 0)
        )
        merged = self.merges.apply(symbols)
        return RaggedArray(merged.values.astype(TOKEN_ID_DTYPE), merged.offsets)


class BatchCodec:
    """Per-task codec for Arrow batches. Uses sentencepiece to normalise text and validate results."""

    def __init__(self, vocabulary: Vocabulary, check: bool):
        self._vocabulary, self._check = vocabulary, check
        self._library = SentencePieceProcessor(model_proto=vocabulary.model)
        self._encoder = SegmentEncoder(vocabulary.cuttable, vocabulary.ids_of)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as token ids."""
        processor, texts = self._library, texts.to_pylist()
        normalised = pa.array(
            [processor.normalize(text) for text in texts], pa.large_string()
        )
        ids = self._encoder.encode(RaggedArray.from_binary(normalised))
        for row, text in enumerate(texts if self._check else []):
            _require_library_match(
                ids[row].tolist() == processor.encode(text), "encodes", text
            )
        return ids.framed(processor.bos_id(), processor.eos_id()).to_binary()

    def decode(self, packed_ids: pa.Array) -> pa.Array:
        """Decode each row of token ids, stripping the leading space added during encoding."""
        ids = RaggedArray.from_binary(packed_ids, TOKEN_ID_DTYPE)
        surfaces = self._vocabulary.surfaces.take(ids.values)
        text_bytes = RaggedArray(surfaces.values, surfaces.offsets[ids.offsets])
        first_nonempty = (
            np.searchsorted(surfaces.offsets, text_bytes.starts, "right") - 1
        )
        has_dummy_prefix = self._vocabulary.opens_with_added_space[
            np.append(ids.values, 0)[first_nonempty]
        ]
        texts = [
            _decode_utf8(text_bytes[row][int(skip) :].tobytes())
            for row, skip in enumerate(has_dummy_prefix)
        ]
        return pa.array(texts, pa.string())

    def round_trip(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text together with the text decoded from them."""
        packed_ids = self.encode(texts)
        ids = RaggedArray.from_binary(packed_ids, TOKEN_ID_DTYPE)
        decoded = self.decode(packed_ids)
        for row, text in enumerate(decoded.to_pylist() if self._check else []):
            _require_library_match(
                text == self._library.decode(ids[row].tolist()), "decodes", text
            )
        return pa.StructArray.from_arrays([packed_ids, decoded], ["ids", "decoded"])


def _is_utf8_start_byte(data: np.ndarray) -> np.ndarray:
    return data & 0xC0 != 0x80


def _decode_utf8(data: bytes) -> str:
    """Decode UTF-8, replacing each invalid byte with one U+FFFD."""
    try:
        return data.decode()
    except UnicodeDecodeError:
        return re.sub(r"[\udc80-\udcff]", "�", data.decode(errors="surrogateescape"))


def _require_library_match(matches: bool, action: str, text: str) -> None:
    if not matches:
        raise ValueError(
            f"the sentencepiece library {action} this differently: {text[:200]!r}"
        )
