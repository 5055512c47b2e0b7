"""Helpers for building small test corpora. All texts and their perturbations are synthetic."""

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

SYLLABLES = {
    "en": "th er on an re he in ed nd ha at ing tion ly".split(),
    "de": "en er ch ein ung sch keit ge be ver ü ß tz au".split(),
    "fr": "le ou ai eau é è ment que oi eux ç ier an on".split(),
}

# Column names that the operators use internally.
CONFLICTING_COLUMNS = "count rank key copies bucket range run score content host path rate kept offset group chunk _row".split()


def random_text(rng: random.Random, n_words: int, lang: str = "en") -> str:
    """Generate `n_words` random words in a synthetic language."""
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


def replace_random_words(rng: random.Random, text: str, n_edits: int) -> str:
    """Return `text` with `n_edits` randomly chosen words replaced."""
    words = text.split(" ")
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def create_df_with_conflicts(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame with a dummy column for each name in `CONFLICTING_COLUMNS` that is not in `schema`."""
    df = spark.createDataFrame(list(rows), schema)
    return df.withColumns(
        {name: lit("clash") for name in CONFLICTING_COLUMNS if name not in df.columns}
    )


def documents(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create documents with ids from 0. Non-empty input also gets a duplicate first row and a row with a null id."""
    rows = list(enumerate(texts))
    return create_df_with_conflicts(
        spark, rows and [*rows, rows[0], (None, rows[0][1])], "doc_id long, text string"
    )


def collect_by_id(df: DataFrame, *columns: str) -> dict:
    """Collect `columns` into a dict keyed by the DataFrame's first column, which must be unique."""
    rows = df.collect()
    values_by_id = {
        row[0]: (
            tuple(row[name] for name in columns)
            if len(columns) > 1
            else row[columns[0]]
        )
        for row in rows
    }
    assert len(values_by_id) == len(rows)
    return values_by_id
