"""Language identification that assigns each text to the language whose byte-level model compresses it best."""

import json
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_min,
    array_position,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    get,
    lit,
    octet_length,
    to_json,
    try_divide,
    when,
)

from gagespark.distributed.staging import stage_with_aggregates
from gagespark.llm.arrays import RecordBatches
from gagespark.llm.code_lengths import UNITS_PER_BIT, LanguageModel, with_code_lengths
from gagespark.llm.ppm import MAX_ORDER, iter_ngram_windows

UNDETERMINED_LANGUAGE = "und"
CONTEXT_ORDER = 3
# Maximum number of nodes a task holds in memory. At up to 32 bytes per node, this is about 64 MB.
MAX_NODES_PER_TASK = 2_000_000


def train_language_model(
    docs: DataFrame, *, order: int = CONTEXT_ORDER
) -> LanguageModel:
    """Train a model by counting the byte n-grams of each full `text`, grouped by `lang`.

    No contexts are pruned, so each language's tree depends only on its own texts. Rows with a null language or a
    null or empty text are ignored, and duplicate rows are counted separately. Empty input produces a model with
    no languages.
    """
    if not 0 <= order <= MAX_ORDER:
        raise ValueError(f"order must be from 0 to {MAX_ORDER}")

    def count_ngrams(batches: RecordBatches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for lang in pc.unique(batch["lang"]):
                for ngrams, _ in iter_ngram_windows(
                    batch["text"].filter(pc.equal(batch["lang"], lang)), order
                ):
                    distinct_ngrams, counts = pc.value_counts(ngrams).flatten()
                    yield pa.record_batch(
                        {
                            "lang": pa.repeat(lang, len(counts)),
                            "gram": distinct_ngrams,
                            "n": counts,
                        }
                    )

    labeled_docs = docs.select("lang", col("text").cast("binary")).dropna()
    longest_ngrams = _sum_ngram_counts(
        labeled_docs.mapInArrow(count_ngrams, "lang string, gram long, n long")
    )
    counts, totals = stage_with_aggregates(
        _sum_ngram_counts(
            longest_ngrams.withColumn(
                "gram", explode(_ngram_suffixes(col("gram"), order))
            )
        ),
        nodes=count("*"),
        names=to_json(collect_set("lang")),
    )
    return LanguageModel(
        order, tuple(sorted(json.loads(totals["names"]))), counts, totals["nodes"]
    )


def identify_language(
    docs: DataFrame, model: LanguageModel, *, task_nodes: int = MAX_NODES_PER_TASK
) -> DataFrame:
    """Add `lang_pred`, `score` and `bits_per_byte` for each full `text`, overwriting columns with those names.

    The prediction is the language with the shortest code length, with ties broken by name. The score is its
    posterior probability under a uniform prior. If the text is null or has no letters, or the model has no
    languages, the row gets `und`, a score of 0 and a null `bits_per_byte`. Each row is scored independently,
    regardless of its other columns. Empty input produces empty output.

    A model with at most `task_nodes` nodes is broadcast, which avoids a shuffle. A larger model is split into
    shards of that size and gives identical results.
    """
    scorable_text = when(col("text").rlike(r"\p{L}"), col("text").cast("binary"))
    code_lengths = col("lang_pred")
    min_length = array_min("lang_pred")
    normalizer = aggregate(
        code_lengths,
        lit(0.0),
        lambda acc, length: acc + F.pow(2, (col("score") - length) / UNITS_PER_BIT),
    )
    best_lang = get(
        lit(list(model.names)).cast("array<string>"),
        array_position(code_lengths, min_length).cast("int") - 1,
    )
    return (
        with_code_lengths(docs, "lang_pred", scorable_text, model, task_nodes)
        .withColumn("score", min_length)
        .withColumns(
            {
                "lang_pred": coalesce(best_lang, lit(UNDETERMINED_LANGUAGE)),
                "score": coalesce(try_divide(lit(1.0), normalizer), lit(0.0)),
                "bits_per_byte": try_divide(
                    min_length / UNITS_PER_BIT, octet_length("text")
                ),
            }
        )
    )


def _sum_ngram_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("lang", "gram").agg(F.sum("n").alias("n"))


def _ngram_suffixes(ngram: Column, order: int) -> Column:
    sentinel_bits = [1 << (8 * length) for length in range(1, order + 2)]
    return array_compact(
        array(*(when(ngram >= bit, ngram % bit + bit) for bit in sentinel_bits))
    )
