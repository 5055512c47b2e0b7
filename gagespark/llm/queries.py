"""Queries that run each corpus operator with production settings on a directory of Parquet tables."""

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bool_or,
    col,
    crc32,
    every,
    isnotnull,
    length,
    lit,
    lower,
    regexp_substr,
    sha2,
    size,
    struct,
    try_sum,
    when,
)

from gagespark.distributed.joins import join_lookup, with_group_aggregates
from gagespark.llm import recipe
from gagespark.llm.extraction import extract_main_text
from gagespark.llm.filter_audit import audit_filters
from gagespark.llm.language import identify_language, train_language_model
from gagespark.llm.later_copies import flag_exact_duplicates
from gagespark.llm.near_dedup import find_near_duplicates
from gagespark.llm.packing import pack_pieces
from gagespark.llm.quality import evaluate_quality
from gagespark.llm.repeats import remove_repeated_spans
from gagespark.llm.search import top_inner_products
from gagespark.llm.url_filter import filter_urls
from gagespark.llm.urls import url_path
from gagespark.llm.vector_codes import compress_vectors


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read `<data_dir>/<name>.parquet`, where `name` is `documents`, `embeddings`, `pages` or `labels`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the top 5 neighbors of every 50th embedding by inner product, with vectors quantized to steps of 1/256."""
    vectors = read_corpus_table(spark, data_dir, "embeddings")
    return top_inner_products(
        vectors.where(col("vec_id") % 50 == 0), vectors, 5, scale=256, exclude_self=True
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page's URL using the URL rules, falling back to its path template.

    Templates are learned from the rules and from pages whose path ends in the id of a labeled document.
    A document with multiple labels is unwanted if any of them marks it as low quality or toxic.
    """
    doc_id = regexp_substr(
        url_path(col("url")), lit(r"(?<=/)[0-9]+(?=(/|\.\w+)?$)")
    ).try_cast("long")
    pages = read_corpus_table(spark, data_dir, "pages").select(
        "page_id", "url", doc_id.alias("doc_id")
    )
    is_unwanted = (col("quality") == 0) | (col("toxic") == 1)
    labels = (
        read_corpus_table(spark, data_dir, "labels")
        .groupBy("doc_id")
        .agg(bool_or(is_unwanted).alias("unwanted"))
    )
    return filter_urls(join_lookup(pages, labels, ["doc_id"], "left"), recipe.URL_RULES)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out one third of the documents from training."""
    is_held_out = crc32(col("doc_id").cast("string").cast("binary")) % 3 == 1
    docs = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "text", "lang", is_held_out.alias("held_out")
    )
    model = train_language_model(docs.where(~col("held_out")))
    return identify_language(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score", "bits_per_byte"
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained among its exact duplicates, ignoring whitespace differences."""
    return recipe.exact_copies(read_corpus_table(spark, data_dir, "documents"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and edge count, at Jaccard similarity 0.8 on 5-word shingles."""
    return find_near_duplicates(read_corpus_table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    extracted = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    n_chars = length("text").cast("long").alias("n_chars")
    return extracted.select(
        "page_id", "url", "text", n_chars, "container", "by_consensus"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document pieces into 2,048-token sequences and return each piece's placement."""
    return pack_pieces(
        recipe.pieces(read_corpus_table(spark, data_dir, "documents")).drop("ids")
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated 400-byte spans and return each document's removal counts and a hash of the remaining text.

    Also reports passages of more than 50 words shared with another document, whether or not they were removed.
    """
    n_shared_bytes = aggregate(
        "shared",
        lit(0).cast("long"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return remove_repeated_spans(
        read_corpus_table(spark, data_dir, "documents")
    ).select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
        n_shared_bytes.alias("n_shared_bytes"),
        (size("shared") > 0).alias("has_duplicate_passage"),
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's calibrated sampling probability for the target mixture, and whether it was sampled.

    Each row also reports whether the corpus can meet all targets, and the largest gap as a fraction of the budget.
    """
    mixture = recipe.build_mixture(read_corpus_table(spark, data_dir, "documents"))
    return mixture.documents.select(
        *("doc_id", "source", "lang", "topic", "n_tokens"),
        col("rate").alias("probability"),
        (col("copies") > 0).alias("kept"),
        lit(mixture.converged).alias("targets_met"),
        lit(mixture.worst_gap).alias("worst_gap"),
    )


def vector_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each valid embedding's 8-byte code and quantization error, its label's total error, and a codebook hash.

    Null labels form a single group. A total that overflows 64 bits is null.
    """
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    compression = compress_vectors(embeddings)
    labels = embeddings.groupBy("vec_id").agg(struct(F.max("label")).alias("label"))
    label_error = when(every(isnotnull("error")), try_sum("error")).alias("label_error")
    digest = hashlib.sha256(
        ",".join(map(str, compression.codebooks.ravel())).encode()
    ).hexdigest()
    return with_group_aggregates(
        compression.codes.join(labels, "vec_id"), ["label"], label_error
    ).select(
        "vec_id",
        lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        lit(digest).alias("codebooks_sha256"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word, symbol and repetition counts, and whether it passes the quality filter."""
    return evaluate_quality(read_corpus_table(spark, data_dir, "documents"))


def filter_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report, per source, what five filters remove at each step of all 120 orderings.

    Filters A to D come from `recipe.text_quality_checks`, and E removes exact duplicates after the first.
    A document with multiple labels counts as good, or as toxic, if any of them marks it as such.
    """
    docs = read_corpus_table(spark, data_dir, "documents")
    failure_flags = [
        predicate.alias(name)
        for name, predicate in recipe.text_quality_checks(col("text")).items()
    ]
    flagged = flag_exact_duplicates(
        docs, col("source").alias("part"), *failure_flags
    ).withColumnRenamed("is_copy", "E")
    is_good, is_toxic = (bool_or(col(name) == 1) for name in ("quality", "toxic"))
    labels_by_doc = read_corpus_table(spark, data_dir, "labels").groupBy("doc_id")
    labeled = flagged.join(
        labels_by_doc.agg(is_good.alias("good"), is_toxic.alias("toxic")),
        "doc_id",
        "left",
    )
    return audit_filters(labeled, {name: col(name) for name in "ABCDE"})
