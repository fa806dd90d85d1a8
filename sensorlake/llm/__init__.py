"""Prepare text for language model training: filtering, deduplication, tokenisation and packing.

Operators read a DataFrame of documents with the columns `doc_id` (an integer) and `text`. Unless
documented otherwise, they all handle edge cases the same way:

- Null text is treated as empty. There is no length limit, and text is never truncated.
- Empty input produces an empty result with the usual schema.
- Other columns are never read, so they may contain nulls and have any name.
- Operators that work across documents need a unique `doc_id`. They drop rows with a null `doc_id`
  and deduplicate the rest, keeping the greatest text, so duplicate rows count once.
- Ties are broken by the smaller `doc_id`, so results do not depend on row order or partitioning.

Token ids are serialised as one binary value per text: little-endian unsigned 32-bit integers.
"""
