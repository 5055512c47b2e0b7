"""Quality filters based on word counts, repetition and compression ratio bands.

Each text is scanned once and only its metrics are retained. Both threshold fitting and filtering use
those metrics, so the text itself is never shuffled.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, isnull, lit, try_divide, when

from gagespark.distributed.staging import run_concurrently, stage_as_parquet
from gagespark.llm import text_counts
from gagespark.llm.arrays import RecordBatches, rebatch_by_text_size
from gagespark.llm.compression_bands import CompressionBands, BandSettings, fit_bands

SYMBOLS = b"#*$%&|<>"

_COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
_SLICE_BYTES = 2**18


@dataclass(frozen=True)
class QualityRules:
    """Criteria a text must meet to pass the quality filter."""

    min_words: int = 20
    # Maximum percentage of words covered by repeated n-grams of `window_words` words.
    max_repeat_percent: int = 30
    window_words: int = 8
    zstandard_level: int = 3
    chunk_bytes: int = 1024
    # Maximum fraction of a text's chunks that may fall outside their compression band.
    max_odd_chunks: float = 0.3
    bands: BandSettings = BandSettings()

    def fails_base(self) -> Column:
        """Return a predicate on the text metrics that is true for too few words or too many repeated words."""
        n_words = col("n_words")
        return (n_words < self.min_words) | (
            100 * col("n_repeat_words") > self.max_repeat_percent * n_words
        )


class QualityThresholds(NamedTuple):
    """Fitted compression bands for whole texts and for chunks."""

    texts: CompressionBands
    chunks: CompressionBands


def evaluate_quality(
    docs: DataFrame,
    rules: QualityRules = QualityRules(),
    limits: QualityThresholds | None = None,
) -> DataFrame:
    """Return each row's `doc_id`, the counts from `compute_text_metrics`, `base_failed`, `kept` and `reason`.

    `reason` is null if the text is kept, and otherwise the first of these that applies:

    - `base_rules`: too few words, or too many repeated words.
    - `repetitive` or `incompressible`: the compressed-to-raw size `ratio` is outside the band for its length.
    - `odd_chunks`: too many of its `n_chunks` are outside their band. This catches texts that are partly
      repetitive and partly random, and therefore have a normal overall ratio.

    By default, `limits` are fitted on `docs`. Bounds are inclusive. Every input row, including duplicates
    and rows with a null id, is counted and produces one output row. Empty input returns an empty result.
    Null text is treated as empty, fails the base rules and has a null ratio. Texts are never truncated.
    """
    metrics = compute_text_metrics(docs, rules)
    if limits is None:
        metrics = stage_as_parquet(metrics, "quality")
        limits = fit_quality_thresholds(metrics, rules)
    band_side = limits.texts.side(col("n_bytes"), col("compressed"))
    n_chunks = F.size("chunks")
    n_outliers = F.size(
        F.filter(
            "chunks", lambda size: limits.chunks.side(lit(rules.chunk_bytes), size) != 0
        )
    )
    reason = (
        when(rules.fails_base(), "base_rules")
        .when(band_side < 0, "repetitive")
        .when(band_side > 0, "incompressible")
        .when(n_outliers > rules.max_odd_chunks * n_chunks, "odd_chunks")
    )
    return metrics.withColumn("reason", reason).select(
        "doc_id",
        *_COUNT_COLUMNS,
        rules.fails_base().alias("base_failed"),
        isnull("reason").alias("kept"),
        "reason",
        try_divide("compressed", "n_bytes").alias("ratio"),
        n_chunks.alias("n_chunks"),
        n_outliers.alias("n_odd_chunks"),
    )


def compute_text_metrics(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each row's `doc_id` with these metrics for its full `text`, treating null as empty:

    - `n_words` and `word_chars`: the number of words and their total length in code points
    - `n_symbols`: the number of characters in `SYMBOLS`
    - `n_dup_lines`: the number of non-blank lines that duplicate an earlier line
    - `n_repeat_words`: the number of words covered by repeated n-grams, including the first occurrence
    - `n_bytes` and `compressed`: the UTF-8 size and the zstandard-compressed size
    - `chunks`: the compressed size of each chunk. The last chunk is aligned to the end of the text and may
      overlap the previous one, so all chunks have equal length. Texts shorter than one chunk have none.
    """

    def compute_batch_metrics(batches: RecordBatches) -> Iterator[pa.RecordBatch]:
        compressor = zstandard.ZstdCompressor(
            rules.zstandard_level, write_content_size=False
        )
        for batch in rebatch_by_text_size(batches, _SLICE_BYTES):
            texts = batch["text"]
            n_bytes = pc.binary_length(texts).cast(pa.int64()).to_numpy()
            n_words, n_repeat_words = text_counts.count_repeated_words(
                texts, rules.window_words
            )
            n_excluded_bytes = text_counts.count_bytes(
                texts, text_counts.WHITE_SPACE + text_counts.UTF8_CONTINUATION_BYTES
            )
            encoded_texts = texts.cast(pa.large_binary()).to_pylist()
            chunk_sizes = [
                [
                    len(compressor.compress(chunk))
                    for chunk in _iter_chunks(text, rules.chunk_bytes)
                ]
                for text in encoded_texts
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_words": n_words,
                    "word_chars": n_bytes - n_excluded_bytes,
                    "n_symbols": text_counts.count_bytes(texts, SYMBOLS),
                    "n_dup_lines": text_counts.count_repeated_lines(texts),
                    "n_repeat_words": n_repeat_words,
                    "n_bytes": n_bytes,
                    "compressed": [
                        len(compressor.compress(text)) for text in encoded_texts
                    ],
                    "chunks": pa.array(chunk_sizes, pa.list_(pa.int32())),
                }
            )

    texts = docs.select("doc_id", text_counts.sanitize_text(col("text")).alias("text"))
    id_type = texts.schema["doc_id"].dataType.simpleString()
    metrics_ddl = ", ".join(
        f"{name} long" for name in (*_COUNT_COLUMNS, "n_bytes", "compressed")
    )
    return texts.mapInArrow(
        compute_batch_metrics, f"doc_id {id_type}, {metrics_ddl}, chunks array<int>"
    )


def fit_quality_thresholds(
    metrics: DataFrame, rules: QualityRules = QualityRules()
) -> QualityThresholds:
    """Fit compression bands on the texts that pass the base rules. The result can be reused for later loads."""
    passing = metrics.where(~rules.fails_base())
    chunks = passing.select(
        lit(rules.chunk_bytes).alias("n_bytes"), explode("chunks").alias("compressed")
    )
    fit_jobs = lambda: fit_bands(passing, rules.bands), lambda: fit_bands(
        chunks, rules.bands
    )
    return QualityThresholds(*run_concurrently(metrics.sparkSession, *fit_jobs))


def _iter_chunks(text: bytes, size: int) -> Iterator[bytes]:
    if len(text) >= size:
        yield from (
            text[start : start + size] for start in range(0, len(text) - size, size)
        )
        yield text[-size:]
