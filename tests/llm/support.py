"""Helpers for small test corpora. All texts, languages and addresses are synthetic."""

from __future__ import annotations

from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

DOCUMENT_SCHEMA = "doc_id bigint, text string, lang string, source string"

SYLLABLES = {
    "north": "ka ki ko tu ta sa shi no ni mu ya ru".split(),
    "south": "bel lor ion ent qué les dia ver zo par ña il".split(),
    "west": "sch ung ber ach ein ür pf ge lich keit st orf".split(),
}

# Column names that the operators use internally.
CLASHING_COLUMNS = (
    "key row shard digest label size count position spans rank order kept score".split()
)


def random_text(seed: object, num_words: int, language: str = "north") -> str:
    """Generate seeded random text in one of the synthetic languages."""
    rng = Random(str(seed))
    syllables = SYLLABLES[language]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(num_words)
    )


def replace_words(text: str, *positions: int, mark: object = "") -> str:
    """Replace the words at the given positions with placeholder tokens."""
    return " ".join(
        f"new{mark}x{i}" if i in positions else w for i, w in enumerate(text.split())
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit(f"extra {name}") for name in CLASHING_COLUMNS})


def documents(spark: SparkSession, data: list[tuple]) -> DataFrame:
    """Build a document DataFrame of up to 3 partitions, with columns to expose name collisions."""
    return with_clashing_columns(make_df(spark, DOCUMENT_SCHEMA, data)).coalesce(3)
