"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = {
    "en": "th er on an re he in ed nd ha at ing wh".split(),
    "de": "sch ein ung keit ge be ver ä ü ß pf tz".split(),
    "fr": "eau é è ou oi ment que ç elle aux ier".split(),
}


def prose(rng: random.Random, words: int, language: str = "en") -> str:
    """Generate random pseudo-words from the given language's syllables."""
    return " ".join(
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(words)
    )


def create_df(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    """Create a DataFrame coalesced to two partitions."""
    return spark.createDataFrame(list(rows), schema).coalesce(2)


def documents(spark: SparkSession, texts: Sequence[str | None]) -> DataFrame:
    """Create a documents DataFrame with sequential ids starting at 0."""
    return create_df(spark, enumerate(texts))


def with_conflicting_columns(df: DataFrame, *column_names: str) -> DataFrame:
    """Add columns whose names collide with an operator's internal columns, plus one whose name needs quoting."""
    return df.withColumns({name: lit("clash") for name in (*column_names, "odd.name")})
