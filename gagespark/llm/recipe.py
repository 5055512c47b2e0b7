"""Production settings for the corpus operators, shared by the named queries and the pipeline."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, crc32, length, lit, zeroifnull

from gagespark.llm.exact_dedup import find_exact_duplicates
from gagespark.llm.mixing import Mixture, mix_to_targets
from gagespark.llm.packing import SEQUENCE_TOKENS
from gagespark.llm.raking import Target
from gagespark.llm.text_counts import vocabulary_counts
from gagespark.llm.tokens import tokenize_into_pieces, resolve_tokenizer_path
from gagespark.llm.topics import assign_topics
from gagespark.llm.url_filter import Rule

URL_RULES = (
    Rule("block", "net", "/"),
    Rule("allow", "example.net", "/en/"),
    Rule("block", "example.com", "/de/"),
    Rule("allow", "org", "/fr/"),
)

# Keep a document if its language is at least as likely as all others combined, and that language's model
# compresses it below its raw size. Text in an unknown language fails the second check.
MIN_LANGUAGE_SCORE = 0.5
MAX_BITS_PER_BYTE = 8.0

N_TOPICS = 8
# Preserve topic proportions, allocate half of the tokens to English, and downweight large sources.
MIX_TARGETS = {
    "topic": Target(),
    "lang": Target({"en": 0.5}, exponent=0.5),
    "source": Target(exponent=0.5),
}
MIX_BUDGET_SHARE = 0.6

TOKENIZER_NAME = "word_bpe_49k.json"
END_OF_DOCUMENT_ID = 0


def exact_copies(docs: DataFrame) -> DataFrame:
    """Find groups of texts that differ only in whitespace, keeping the longest text in each group."""
    return find_exact_duplicates(docs, rank=-zeroifnull(length("text")))


def build_mixture(docs: DataFrame, tokenizer_dir: str | None = None) -> Mixture:
    """Sample documents to match the token-weighted target mix of sources, languages and learned topics."""
    docs_with_topics = assign_topics(
        docs, resolve_tokenizer_path(TOKENIZER_NAME, tokenizer_dir), N_TOPICS, "source"
    )
    return mix_to_targets(docs_with_topics, MIX_TARGETS, budget_share=MIX_BUDGET_SHARE)


def pieces(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Tokenize documents into pieces of token ids and add a CRC32 checksum for each piece."""
    path = resolve_tokenizer_path(TOKENIZER_NAME, tokenizer_dir)
    pieces_df = tokenize_into_pieces(
        docs, path, max_tokens=SEQUENCE_TOKENS, end_id=END_OF_DOCUMENT_ID
    )
    return pieces_df.withColumn("ids_crc32", crc32("ids"))


def text_quality_checks(text: Column) -> dict[str, Column]:
    """Flag short text (A), low lexical diversity (B), excess capitals (C) and markup (D). Null is treated as empty."""
    counts = vocabulary_counts(text)
    return {
        "A": counts["n_words"] < 200,
        "B": 100 * counts["n_distinct_words"] < 50 * counts["n_words"],
        "C": 100 * counts["n_capitals"] > 2 * counts["n_chars"],
        "D": coalesce(text.rlike("[#$%&*|]"), lit(False)),
    }
