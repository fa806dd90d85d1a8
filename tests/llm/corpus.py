"""Test data for the corpus tests. All texts are synthetic, including the garbled ones."""

import random
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.builders import make_df

DOCUMENT = {"doc_id": "bigint", "text": "string"}

# Names that could collide with columns created by the operators.
CLASHING_COLUMNS = (
    "ids hash salt count start end spans row edited keep_id kept component_id dropped_id score"
    " quality length rank n_words n_chars leader copies part a.b"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c",
    "x",
    "  two  spaces\n\n\nand\ttabs  ",
    "it's 3 o'clock, isn't it? 'Tis. I'LL 12ab_cd",
    "caf\xe9 café    x\u0085 y　　z \x1c\x1d ﬁn",
    "漢字かな交じり文" * 30,
    "🙂🙃 \x00 \U0010ffff ▁ ▁▁x",
    "a<|endoftext|>b  <|endoftext|> <s></s><unk><0x41>",
    " " * 300 + "x" + " " * 7,
    "a" * 1001,
    "ab " * 400,
]


def documents(
    spark: SparkSession, texts: Mapping[int, str | None] | Iterable
) -> DataFrame:
    """Build a multi-partition DataFrame of documents, numbered from 0 unless ids are given."""
    rows = texts.items() if isinstance(texts, Mapping) else enumerate(texts)
    return make_df(spark, rows, DOCUMENT).repartition(3)


def with_clashing_columns(df: DataFrame) -> DataFrame:
    """Add any missing `CLASHING_COLUMNS`, alternating between constant and null columns."""
    values = (lit("extra"), lit(None).cast("string"))
    extra_columns = [name for name in CLASHING_COLUMNS if name not in df.columns]
    return df.select(
        "*", *(values[n % 2].alias(name) for n, name in enumerate(extra_columns))
    )


def generate_text(seed: int, num_words: int, vocabulary: int = 100_000) -> str:
    """Generate a text of random words. With the default vocabulary size, texts share no phrases."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def generate_overlapping_texts(
    seed: int, num_texts: int = 120
) -> dict[int, str | None]:
    """Generate texts from a few shared passages with small edits, keyed by random ids."""
    rng = random.Random(seed)
    passages = [generate_text(seed * 100 + n, 60, 50).split() for n in range(4)] + [
        ["é", "ö"] * 30
    ]

    def compose_text() -> str:
        words = []
        for passage in rng.choices(passages, k=rng.randrange(4)):
            start = rng.choice([0, rng.randrange(60)])
            words += passage[start : start + rng.randrange(60)]
            words += generate_text(rng.getrandbits(32), rng.randrange(3), 3).split()
        return "".join(word + rng.choice([" "] * 30 + ["\n", " \t"]) for word in words)

    texts = [compose_text() for _ in range(num_texts)] + EDGE_CASE_TEXTS
    texts += rng.choices(texts, k=10)
    return dict(zip(rng.sample(range(-(2**40), 2**40), len(texts)), texts))


def reference_connected_components(
    nodes: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each node to the smallest node in its connected component, using set unions."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}
