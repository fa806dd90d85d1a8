"""Join documents on the Jaccard similarity of their word shingles, using prefix filtering.

Under any global ordering of the shingles, two similar sets must have overlapping prefixes. Each
ordering is a filter with no false negatives, so only pairs that pass all of them are verified:

1. Hash order needs no statistics. It prunes sets with too few shared prefix tokens to have a match.
2. Ascending frequency order, computed over the remaining sets, generates the candidate pairs.
3. The prefixes of a candidate pair must also overlap under each of the hash orders.

Text is split into words on ASCII whitespace, with A to Z lowercased. A text with fewer words than
the shingle size yields one shingle. Shingles are compared by their 64-bit hashes.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    bit_xor,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    sign,
    struct,
    when,
    xxhash64,
)

from sensorlake.functions.evaluation import evaluate_once
from sensorlake.llm.arrays import (
    RaggedArray,
    hash_ngrams,
    concat_ranges,
    mix64,
    slices,
    split_batches_by_bytes,
)
from sensorlake.llm.components import connected_components, with_components
from sensorlake.llm.frames import (
    CheckpointFn,
    checkpoint_to_storage,
    find_skewed_keys,
    salted_join,
    join_texts,
    deduplicate_by_key,
    scratch_tables,
    get_document_texts,
    with_group_aggregates,
)
from sensorlake.llm.words import Words, ascii_lower


@dataclass(frozen=True)
class JaccardJoin:
    """Links documents whose shingle sets have a Jaccard similarity of at least `percent` percent.

    The threshold is inclusive. A null or blank text has no shingles and no links. Input rows are
    deduplicated by `doc_id`, rows with a null `doc_id` are dropped, and other columns are
    ignored.
    """

    shingle_words: int = 5
    percent: int = 80
    hash_orders: int = 2
    sets_per_slice: int = 1024

    def __post_init__(self):
        if min(self.shingle_words, self.hash_orders) < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                f"{self} needs a word, an order, and a percentage from 1 to 100"
            )

    def components(self, docs: DataFrame) -> DataFrame:
        """Return each `doc_id` with `n_shingles` and `component_id`, the smallest id in its component.

        Sets are first compared with one pivot set per prefix token. After that, only pairs that are
        not yet connected need comparing, so a large cluster of near-duplicates takes linear work.
        """
        with scratch_tables(docs.sparkSession) as checkpoint:
            members, sets, postings = self._index(get_document_texts(docs), checkpoint)
            links = checkpoint(
                self._verified(checkpoint(self._pairs_with_centres(postings)), sets)
            )
            labels = connected_components(links)
            labelled_postings = checkpoint(with_components(postings, "doc_id", labels))
            pairs = checkpoint(self._pairs_across_components(labelled_postings))
            if not (
                pairs.isEmpty()
                or (new_links := checkpoint(self._verified(pairs, sets))).isEmpty()
            ):
                labels = connected_components(links.union(new_links))
            set_labels = labels.withColumnRenamed("node", "set_id")
            labelled_docs = salted_join(
                members, set_labels, "set_id", ["doc_id"], "left"
            )
            component_id = coalesce("component", "set_id").alias("component_id")
            return checkpoint_to_storage(
                labelled_docs.select("doc_id", "n_shingles", component_id)
            )

    def links(self, docs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return all links between distinct sets, and the `set_id` and `n_shingles` of each `doc_id`.

        A `set_id` is the smallest `doc_id` with that set. Links have `left` < `right` and `similarity`.
        """
        with scratch_tables(docs.sparkSession) as checkpoint:
            members, sets, postings = self._index(get_document_texts(docs), checkpoint)
            singleton_postings = postings.withColumn("component_id", col("doc_id"))
            links = self._verified(
                checkpoint(self._pairs_across_components(singleton_postings)), sets
            )
            return checkpoint_to_storage(links), checkpoint_to_storage(members)

    def drop_near_copies(self, docs: DataFrame) -> DataFrame:
        """Keep the row with the smallest `doc_id` in each component, preserving all columns."""
        docs = deduplicate_by_key(docs)
        duplicates = self.components(docs).where("doc_id != component_id")
        keyed_rows = docs.select("doc_id", struct("*").alias("row"))
        return join_texts(keyed_rows, duplicates, "left_anti").select("row.*")

    def _index(
        self, texts: DataFrame, checkpoint: CheckpointFn
    ) -> tuple[DataFrame, DataFrame, DataFrame]:
        """Build the document-to-set mapping, the candidate sets and their prefix token postings."""
        min_doc_id = F.min("doc_id").alias("set_id")
        signatures = checkpoint(self._signatures(texts))
        signatures = with_group_aggregates(
            signatures, ["fingerprint"], [min_doc_id], ["doc_id"]
        )
        set_id = when(col("n_shingles") > 0, col("set_id")).otherwise(col("doc_id"))
        members = checkpoint(
            signatures.withColumn("set_id", set_id).drop("fingerprint", "prefix")
        )

        is_representative = "doc_id = set_id AND n_shingles > 0"
        tokens = signatures.where(is_representative).select(
            "doc_id", explode("prefix").alias("token")
        )
        token_stats = tokens.groupBy("token").agg(min_doc_id, count("*").alias("sets"))
        unshared_counts = (
            token_stats.where("sets = 1")
            .groupBy("set_id")
            .agg(count("*").alias("lonely"))
        )
        representatives = members.where(is_representative).join(
            unshared_counts, "set_id", "left"
        )
        candidate_ids = checkpoint(
            representatives.where("coalesce(lonely, 0) <= may_be_lonely").select(
                "doc_id"
            )
        )

        sets = checkpoint(self._sets(join_texts(texts, candidate_ids)))
        n_slices = ceil(count("*") / self.sets_per_slice).alias("slices")
        postings = with_group_aggregates(
            checkpoint(self._postings(sets)), ["token"], [n_slices], ["doc_id"]
        )
        return (
            members.select("doc_id", "set_id", "n_shingles"),
            sets,
            checkpoint(postings),
        )

    def _signatures(self, texts: DataFrame) -> DataFrame:
        """Compute each set's fingerprint, hash-order prefix and limit on unshared prefix tokens."""

        def compute_signatures(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_batches_by_bytes(batches):
                sets = self._shingle(batch["text"])
                prefixes = self._prefixes(sets)
                min_prefix_overlap = self._shared_in_prefix(
                    self._least_overlap(sets.lengths)
                )
                fingerprints = [
                    hashlib.md5(sets[row]).digest() for row in range(len(sets))
                ]
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "n_shingles": sets.lengths,
                        "may_be_lonely": prefixes.lengths - min_prefix_overlap,
                        "fingerprint": fingerprints,
                        "prefix": prefixes.to_lists(),
                    }
                )

        bigint_fields = "doc_id bigint, n_shingles bigint, may_be_lonely bigint"
        return texts.mapInArrow(
            compute_signatures,
            f"{bigint_fields}, fingerprint binary, prefix array<bigint>",
        )

    def _sets(self, texts: DataFrame) -> DataFrame:
        """Compute each text's `shingles`, prefixes and minimum prefix overlap (`must_share`)."""

        def build_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in split_batches_by_bytes(batches):
                sets = self._shingle(batch["text"])
                columns = [
                    batch["doc_id"],
                    self._shared_in_prefix(sets.lengths),
                    sets.to_lists(),
                ]
                for _ in range(self.hash_orders):
                    columns.append(self._prefixes(sets).to_lists())
                    sets = _to_sorted_sets(
                        RaggedArray(mix64(sets.values.view(np.uint64)), sets.offsets)
                    )
                yield pa.record_batch(columns, ["doc_id", "must_share", *array_cols])

        array_cols = ["shingles", *self._prefix_names]
        array_fields = ", ".join(f"{name} array<bigint>" for name in array_cols)
        return texts.mapInArrow(
            build_sets, f"doc_id bigint, must_share bigint, {array_fields}"
        )

    def _postings(self, sets: DataFrame) -> DataFrame:
        """Build an inverted index of each set's prefix tokens in ascending frequency order.

        `remaining` counts the set's shingles from that token onward. Shingles that occur in exactly
        the same sets generate the same candidate pairs, so they are merged into one token.
        """
        size = F.size("shingles").cast("bigint")
        shingle = explode("shingles")
        shingles = sets.withColumn("size", size).select(
            "doc_id", "size", shingle.alias("shingle")
        )
        aggregates = [
            count("*").alias("frequency"),
            bit_xor(xxhash64("doc_id")).alias("token"),
        ]
        shared_shingles = with_group_aggregates(
            shingles, ["shingle"], aggregates, ["doc_id"], "frequency > 1"
        )
        tokens = shared_shingles.groupBy("doc_id", "size", "frequency", "token").count()
        frequency_window = Window.partitionBy("doc_id").orderBy(
            desc("frequency"), "token"
        )
        postings = tokens.withColumn("remaining", F.sum("count").over(frequency_window))
        in_prefix = 100 * col("remaining") >= self.percent * col("size")
        return postings.where(in_prefix).select("token", "doc_id", "size", "remaining")

    def _pairs_with_centres(self, postings: DataFrame) -> DataFrame:
        """Pair each token's sets with a pivot: the set with the smallest fraction of rarer shingles.

        The pivot may fall outside a large cluster, so a frequent token's sets are also partitioned
        into slices by two independent hashes. The pivots of those slices connect the cluster.
        """
        partitionings = when(col("slices") > 1, lit([0, 1, 2])).otherwise(lit([0]))
        slice_id = sign("way") * pmod(xxhash64("doc_id", "way"), col("slices"))
        sliced = postings.withColumn("way", explode(partitionings)).withColumn(
            "slice", slice_id.cast("int")
        )
        rarer_fraction = (1 - col("remaining") / col("size")).alias("rarer")
        pivot = F.min(struct(rarer_fraction, "doc_id", "size", "remaining")).alias(
            "other"
        )
        candidates = with_group_aggregates(
            sliced, ["token", "way", "slice"], [pivot], ["doc_id"]
        )
        return self._plausible(candidates)

    def _pairs_across_components(self, postings: DataFrame) -> DataFrame:
        """Pair each set outside a token's largest component with the token's sets in other components.

        In a matching pair, the first common token occurs `early` in the smaller set: enough shingles
        remain for it to match a set of its own size. Pairs where the token is late in both sets are
        therefore skipped, as are sets too large to match even the token's smallest set. This prunes
        the many texts that share a template but are not similar enough. The remaining sets are
        partitioned into slices, with negative slice ids for the early ones.
        """
        size = col("size")
        remaining = col("remaining")
        is_early = self._similar(remaining, 2 * size)
        component_stats = postings.groupBy("token", "component_id").agg(
            count("*").alias("sets"),
            count_if(is_early).alias("early"),
            F.min(size).alias("size"),
        )
        token_stats = component_stats.groupBy("token").agg(
            count("*").alias("components"),
            F.max(struct("sets", "component_id"))["component_id"].alias("main"),
            ceil(F.sum("early") / self.sets_per_slice).alias("early_slices"),
            F.min(size).alias("smallest"),
        )
        cross_component_tokens = token_stats.where(
            "components > 1 AND early_slices > 0"
        )
        eligible_postings = salted_join(
            postings, cross_component_tokens, "token", ["doc_id"]
        )
        eligible_postings = eligible_postings.where(
            self._similar(remaining, size + col("smallest"))
        )

        min_slice = -col("early_slices")
        n_slices = col("slices")
        doc_hash = xxhash64("doc_id")
        probe_slice = explode(
            sequence(min_slice, when(is_early, n_slices).otherwise(0) - 1)
        )
        index_slice = when(is_early, min_slice + pmod(doc_hash, -min_slice)).otherwise(
            pmod(doc_hash, n_slices)
        )
        probe_side = eligible_postings.where("component_id != main").withColumn(
            "slice", probe_slice
        )
        other = struct("doc_id", "size", "remaining", "component_id").alias("other")
        index_side = eligible_postings.select(
            "token", index_slice.alias("slice"), other
        )
        candidates = probe_side.join(index_side, ["token", "slice"])
        is_canonical_pair = (
            "other.component_id = main OR other.component_id < component_id"
        )
        return self._plausible(candidates.where(is_canonical_pair))

    def _plausible(self, candidates: DataFrame) -> DataFrame:
        """Apply the positional filter: keep pairs that could match if this is their first common token."""
        ids = col("doc_id"), col("other.doc_id")
        max_overlap = least("remaining", "other.remaining")
        filtered = candidates.where(
            self._similar(max_overlap, col("size") + col("other.size"))
        )
        pairs = filtered.select(
            least(*ids).alias("left"), greatest(*ids).alias("right")
        )
        return pairs.where("left != right").distinct()

    def _verified(self, pairs: DataFrame, sets: DataFrame) -> DataFrame:
        """Verify materialized candidate pairs and return those that meet the similarity threshold.

        Full sets are joined only for pairs that pass every prefix filter. One set may be paired with
        an entire large cluster, so the joins are salted to spread its pairs across tasks.
        """
        skewed_ids = find_skewed_keys(
            pairs.select(explode(array("left", "right")).alias("end")), "end"
        )
        filtered = _join_shingle_sets(
            pairs, sets, skewed_ids, "must_share", *self._prefix_names
        )
        min_prefix_overlap = least("of_left.must_share", "of_right.must_share")
        for name in self._prefix_names:
            prefix_overlap = F.size(
                array_intersect(f"of_left.{name}", f"of_right.{name}")
            )
            filtered = filtered.where(prefix_overlap >= min_prefix_overlap)

        shingle_cols = "of_left.shingles", "of_right.shingles"
        total_size = F.size(shingle_cols[0]).cast("bigint") + F.size(shingle_cols[1])
        overlap = evaluate_once(
            F.size(array_intersect(*shingle_cols)).cast("bigint")
        ).alias("overlap")
        pair_sets = _join_shingle_sets(
            filtered.select("left", "right"), sets, skewed_ids, "shingles"
        )
        pair_overlaps = pair_sets.withColumn("sizes", total_size).select(
            "left", "right", "sizes", overlap
        )
        links = pair_overlaps.where(self._similar(col("overlap"), col("sizes")))
        return links.selectExpr(
            "left", "right", "overlap / (sizes - overlap) AS similarity"
        )

    def _similar(self, overlap: Column, total_size: Column) -> Column:
        return 100 * overlap >= self.percent * (total_size - overlap)

    def _shingle(self, texts: pa.Array) -> RaggedArray:
        """Return the sorted, distinct shingle hashes of each text."""
        words = Words.of(ascii_lower(RaggedArray.from_binary(texts))).hashed()
        pad_width = self.shingle_words - 1
        padded = np.insert(words.values, np.repeat(words.offsets[1:], pad_width), 0)
        counts = np.maximum(words.lengths - pad_width, np.sign(words.lengths))
        starts = concat_ranges(words.starts + pad_width * np.arange(len(words)), counts)
        hashes = hash_ngrams(padded, self.shingle_words)[starts]
        return _to_sorted_sets(RaggedArray.from_lengths(hashes, counts))

    def _prefixes(self, sets: RaggedArray) -> RaggedArray:
        sizes = sets.lengths
        lengths = sizes - self._least_overlap(sizes) + self._shared_in_prefix(sizes)
        return slices(sets.values, sets.starts, sets.starts + lengths)

    def _least_overlap(self, sizes: np.ndarray) -> np.ndarray:
        return -(-sizes * self.percent // 100)

    def _shared_in_prefix(self, sizes: np.ndarray) -> np.ndarray:
        """Return the minimum prefix overlap for each set size.

        Under a random order, one shared token is a weak filter. Each additional required match
        extends the prefix by one token.
        """
        return -(-self._least_overlap(sizes) // 8)

    @property
    def _prefix_names(self) -> list[str]:
        return [f"prefix_{order}" for order in range(self.hash_orders)]


def _join_shingle_sets(
    pairs: DataFrame, sets: DataFrame, skewed_ids: DataFrame, *columns: str
) -> DataFrame:
    for side in ("left", "right"):
        lookup = sets.select(
            col("doc_id").alias(side), struct(*columns).alias(f"of_{side}")
        )
        skewed_keys = skewed_ids.withColumnRenamed("end", side)
        pairs = salted_join(pairs, lookup, side, ["left", "right"], crowded=skewed_keys)
    return pairs


def _to_sorted_sets(hashes: RaggedArray) -> RaggedArray:
    sets = RaggedArray(hashes.values.view(np.int64), hashes.offsets)
    for row in range(len(sets)):
        sets[row].sort()
    is_first_occurrence = np.ones(len(sets.values) + 1, bool)
    is_first_occurrence[1:-1] = sets.values[1:] != sets.values[:-1]
    is_first_occurrence[sets.offsets] = True
    return sets.where(is_first_occurrence[:-1])
