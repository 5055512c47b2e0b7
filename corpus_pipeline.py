"""Five-stage pipeline that turns raw documents into packed training sequences.

Every stage takes `(spark, docs, sf_dir)` and processes the full output of the previous stage. All but the
last return `DOCUMENT_COLUMNS`; other columns are ignored. Every stage drops rows with a null `doc_id`,
deduplicates by `doc_id`, processes texts without truncation, and returns empty output for empty input.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gagespark.distributed.joins import broadcast_if_small
from gagespark.distributed.staging import stage_as_parquet
from gagespark.llm import recipe
from gagespark.llm.identity import deduplicate_by_id
from gagespark.llm.language import identify_language, train_language_model
from gagespark.llm.near_dedup import find_near_duplicates
from gagespark.llm.packing import pack_pieces
from gagespark.llm.queries import read_corpus_table

DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def keep_identified_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language model on the labelled documents and overwrite every `lang`, null or not, with its prediction.

    Documents are dropped if their text is null, contains no letters or has no confident prediction.
    If no document is labelled, all are dropped. Ties between languages are broken alphabetically.
    """
    docs = deduplicate_by_id(docs, *DOCUMENT_COLUMNS)
    predictions = identify_language(docs, train_language_model(docs))
    is_confident = (col("score") >= recipe.MIN_LANGUAGE_SCORE) & (
        col("bits_per_byte") < recipe.MAX_BITS_PER_BYTE
    )
    return (
        predictions.where(is_confident)
        .withColumn("lang", col("lang_pred"))
        .select(*DOCUMENT_COLUMNS)
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts ignoring whitespace, keeping the longest, then the smallest id. Null is treated as empty."""
    return _exclude_dropped_docs(docs, recipe.exact_copies(docs).where(~col("kept")))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster. Null and blank texts never match and are retained."""
    return _exclude_dropped_docs(
        docs, find_near_duplicates(docs, count_links=False).where(~col("kept"))
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample documents to match the target token mixture. A null source or language forms its own category.

    Null and blank texts have zero weight and are sampled like other documents of the same source and language.
    """
    return _exclude_dropped_docs(
        docs, recipe.build_mixture(docs).documents.where(col("copies") == 0)
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return every document chunk with its token ids and its position in a packed sequence.

    Null text is treated as empty. Chunks of equal length are packed in id order.
    """
    return pack_pieces(recipe.pieces(docs))


STAGES = [
    ("language_id", keep_identified_languages),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("mix_sources", mix_sources),
    ("pack_sequences", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, writing each result to shared storage as Parquet and reading it back."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stage_as_parquet(stage(spark, docs, sf_dir), name)
    return docs


def _exclude_dropped_docs(docs: DataFrame, dropped_docs: DataFrame) -> DataFrame:
    """Anti-join on the unique, skew-free `doc_id`. Texts are shuffled only if the ids are too large to broadcast."""
    dropped_ids = broadcast_if_small(dropped_docs.select("doc_id"))
    return deduplicate_by_id(docs, *DOCUMENT_COLUMNS).join(
        dropped_ids, "doc_id", "left_anti"
    )
