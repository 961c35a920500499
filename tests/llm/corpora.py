"""Synthetic text and document generators for the tests."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.support import create_df

SYLLABLES = (
    "ba ko mi ru sel tan vo zé pli nür ga she dor ñu fa qui 日 lem os wy".split()
)

# Column names that the operators use internally or in their output.
CONFLICTING_COLUMNS = (
    "key node row count start end spans kept digest length block shard score label_ links "
    "component component_id sequence_id offset rank summary result secrets host _salt _slice"
).split()


def words(count: int, seed: object) -> list[str]:
    """Return a reproducible sequence of random words that differs from seed to seed."""
    rng = random.Random(str(seed))
    return ["".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(count)]


def generate_text(word_count: int, seed: object) -> str:
    """Return ``word_count`` random words joined by spaces."""
    return " ".join(words(word_count, seed))


def replace_words(text: str, num_replacements: int, seed: object) -> str:
    """Replace ``num_replacements`` randomly chosen words in ``text`` with new tokens."""
    rng = random.Random(str(seed))
    tokens = text.split(" ")
    for index in rng.sample(range(len(tokens)), num_replacements):
        tokens[index] = f"x{rng.randrange(10**6)}"
    return " ".join(tokens)


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add dummy columns whose names collide with those used by the operators."""
    return df.withColumns({name: lit("clutter") for name in CONFLICTING_COLUMNS})


def documents(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    """Create a repartitioned ``doc_id, text`` DataFrame with extra conflicting columns."""
    return add_conflicting_columns(
        create_df(spark, "doc_id bigint, text string", rows).repartition(partitions)
    )


def find_connected_components(
    ids: list[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Map each ID to the minimum ID in its connected component using label propagation."""
    component_ids, edges = {node: node for node in ids}, list(edges)
    while unconverged_edges := [
        (a, b) for a, b in edges if component_ids[a] != component_ids[b]
    ]:
        for a, b in unconverged_edges:
            component_ids[a] = component_ids[b] = min(
                component_ids[a], component_ids[b]
            )
    return component_ids
