"""Write and read the token ids of a corpus as Simple-8b encoded binary shards.

A dataset is a directory. Each file in `shards/` holds consecutive documents in `doc_id` order.
`index/` is written last and records the number of ids written by each task (a "part").

Each file has a header of 64-bit big-endian fields (`MAGIC`, part number, token offset within the
part, token count, and each section's item count), the little-endian `SECTIONS`, and `TRAILER`.
"""

import struct
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, conv, spark_partition_id, substring

from sensorlake.llm.arrays import RaggedArray, split_batches_by_bytes
from sensorlake.llm.byte_bpe import ByteBpeTokenizer
from sensorlake.llm.frames import sanitize_utf8, get_document_texts
from sensorlake.llm.segments import TOKENIZER_BATCH_BYTES
from sensorlake.llm.simple8b import PackedValues

MAGIC, TRAILER = b"S8BIDS01", b"S8BEND01"

# Arrays in file order. Wider types come first so that every array is aligned.
SECTIONS = {
    "doc_ids": "<i8",
    "doc_offsets": "<i8",
    "words": "<u8",
    "block_words": "<u4",
    "block_escapes": "<u4",
    "escapes": "<u4",
}

_HEADER_FORMAT = f">8s{3 + len(SECTIONS)}q"
_PART_FIELD, _N_IDS_FIELD = 1, 3


@dataclass(frozen=True)
class Shard:
    """A single shard file. Document i spans the token range `doc_offsets[i]:doc_offsets[i + 1]`."""

    part: int
    ids_before: int
    doc_ids: np.ndarray
    doc_offsets: np.ndarray
    packed: PackedValues

    @classmethod
    def from_bytes(cls, content: bytes | memoryview) -> Self:
        """Create a zero-copy view of a shard file without decoding its token ids."""
        if content[: len(MAGIC)] != MAGIC or content[-len(TRAILER) :] != TRAILER:
            raise ValueError("this is not a complete token shard")
        _, part, ids_before, _, *counts = struct.unpack_from(_HEADER_FORMAT, content)
        offset = struct.calcsize(_HEADER_FORMAT)
        arrays = {}
        for (name, dtype), count in zip(SECTIONS.items(), counts):
            arrays[name] = np.frombuffer(content, dtype, count, offset)
            offset += arrays[name].nbytes
        doc_arrays = arrays.pop("doc_ids"), arrays.pop("doc_offsets")
        return cls(part, ids_before, *doc_arrays, PackedValues(**arrays))

    def body(self) -> bytes:
        """Serialize the shard, excluding the trailer."""
        attributes = vars(self) | vars(self.packed)
        arrays = [
            attributes[name].astype(dtype, copy=False)
            for name, dtype in SECTIONS.items()
        ]
        fields = self.part, self.ids_before, self.doc_offsets[-1], *map(len, arrays)
        return b"".join(
            [
                struct.pack(_HEADER_FORMAT, MAGIC, *fields),
                *map(np.ndarray.tobytes, arrays),
            ]
        )

    def document(self, index: int) -> np.ndarray:
        """Return the token ids of the document at `index`, decoding only the blocks it spans."""
        return self.packed.between(*self.doc_offsets[index : index + 2])

    def documents(self) -> RaggedArray:
        """Return the token ids of every document in the shard."""
        return RaggedArray(
            self.packed.between(0, self.doc_offsets[-1]), self.doc_offsets
        )


def write_shards(
    docs: DataFrame, path: str, tokenizer: ByteBpeTokenizer, end_id: int
) -> None:
    """Tokenize documents, append `end_id` to each, and write them to a new directory.

    Null or empty text is stored as just `end_id`. Rows are deduplicated by `doc_id`, rows with a
    null `doc_id` are dropped, and other columns are ignored. Files are written with Spark's own
    writer, so any storage backend works and task retries do not produce duplicates.
    """

    def encode_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, ids_before = tokenizer.encoder(), 0
        for batch in split_batches_by_bytes(batches, max_bytes=TOKENIZER_BATCH_BYTES):
            ids = encoder.encode(RaggedArray.from_binary(batch["text"])).framed(
                last=end_id
            )
            part = batch["part"][0].as_py()
            doc_ids = batch["doc_id"].to_numpy()
            shard = Shard(
                part, ids_before, doc_ids, ids.offsets, PackedValues.of(ids.values)
            )
            ids_before += len(ids.values)
            yield pa.record_batch({"body": [shard.body()]})

    sorted_docs = get_document_texts(docs).orderBy("doc_id")
    parts = sorted_docs.withColumns(
        {"text": sanitize_utf8("text"), "part": spark_partition_id()}
    )
    # The text writer emits each value's bytes unchanged, followed by the line separator.
    files = parts.mapInArrow(encode_shards, "body binary").select(
        col("body").cast("string")
    )
    writer = files.write.option("maxRecordsPerFile", 1)
    writer.text(f"{path}/shards", compression="none", lineSep=TRAILER.decode())

    by_part = _files(docs.sparkSession, path).groupBy(
        _read_header_field(_PART_FIELD).alias("part")
    )
    by_part.agg(F.sum(_read_header_field(_N_IDS_FIELD)).alias("n_ids")).write.json(
        f"{path}/index"
    )


def read_shards(spark: SparkSession, path: str) -> DataFrame:
    """Read each document's `doc_id`, `start` (global token offset), `n_tokens` and `ids`."""
    index = spark.read.json(f"{path}/index", schema="part bigint, n_ids bigint")
    part_sizes = dict(sorted(index.collect()))
    part_starts = dict(zip(part_sizes, accumulate(part_sizes.values(), initial=0)))

    def decode_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for content in (content for batch in batches for content in batch["content"]):
            shard = Shard.from_bytes(content.as_py())
            ids = shard.documents()
            starts = part_starts[shard.part] + shard.ids_before + ids.starts
            values = [shard.doc_ids, starts, ids.lengths, ids.to_binary()]
            yield pa.record_batch(values, ["doc_id", "start", "n_tokens", "ids"])

    schema = "doc_id bigint, start bigint, n_tokens bigint, ids binary"
    return _files(spark, path).mapInArrow(decode_shards, schema)


def _files(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.format("binaryFile").load(f"{path}/shards").select("content")


def _read_header_field(index: int) -> Column:
    return conv(F.hex(substring("content", 8 * index + 1, 8)), 16, 10).cast("bigint")
