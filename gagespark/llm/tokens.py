"""Tokenize documents and split them into pieces that fit a training sequence."""

import json
import os
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from gagespark.llm import arrays
from gagespark.llm.arrays import RecordBatches
from gagespark.llm.identity import deduplicate_by_id
from gagespark.llm.text_counts import sanitize_text

# Token ids are stored as little-endian unsigned 32-bit integers.
ID_TYPE = np.dtype("<u4")
# Maximum size in bytes of each Python worker's cache of token ids per word.
MEMORY_BYTES = 40 * 2**20
# Preferred batch size in bytes for encoding texts.
SLICE_BYTES = 2**22

_ENCODE_BATCH_SIZE = 4096

# Normalizers that never operate across whitespace, and leading pre-tokenizers that split on whitespace and drop it.
_LOCAL_NORMALIZERS = [
    *(
        {"type": name}
        for name in ("NFC", "NFD", "NFKC", "NFKD", "Lowercase", "StripAccents")
    ),
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
]
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_SPLITTERS = [
    *({"type": name} for name in ("Whitespace", "WhitespaceSplit", "BertPreTokenizer")),
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
]


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in `directory`, which defaults to `$TOKENIZER_DIR`."""
    directory = directory or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise FileNotFoundError(f"set TOKENIZER_DIR to the folder that holds {name}")
    return os.path.join(directory, name)


def tokenize_into_pieces(
    docs: DataFrame, tokenizer_path: str, *, max_tokens: int, end_id: int
) -> DataFrame:
    """Tokenize each full `text`, append `end_id`, and split into pieces of `max_tokens`. The last may be shorter.

    Returns `doc_id`, the zero-based `piece`, `start` (its token offset in the document), `length` and the binary
    `ids`. `tokenizer_path` is a `tokenizers` library file and only needs to exist on the submitting machine.

    A null or empty text produces one piece containing only `end_id`. Rows with a null id are dropped, the rest
    are deduplicated by id, and empty input produces empty output.
    """
    texts = deduplicate_by_id(docs, "doc_id", "text").withColumn(
        "text", sanitize_text(col("text"))
    )
    get_encoder = distribute_encoder(docs.sparkSession, tokenizer_path)

    def tokenize_batches(batches: RecordBatches) -> Iterator[pa.RecordBatch]:
        for batch in arrays.rebatch_by_text_size(batches, SLICE_BYTES):
            ids, offsets = get_encoder().encode(batch["text"])
            n_tokens = np.diff(offsets).astype(np.int64) + 1
            n_pieces = -(-n_tokens // max_tokens)
            doc_idx = np.repeat(np.arange(len(batch)), n_pieces)
            piece_idx = arrays.ranges(0, n_pieces)
            lengths = np.minimum(n_tokens[doc_idx] - piece_idx * max_tokens, max_tokens)
            ids_with_eos = np.insert(ids, offsets[1:], end_id).astype(
                ID_TYPE, copy=False
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "piece": piece_idx.astype(np.int32),
                    "start": piece_idx * max_tokens,
                    "length": lengths,
                    "ids": arrays.to_binary_array(
                        ids_with_eos, arrays.sizes_to_offsets(lengths)
                    ),
                }
            )

    id_type = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(
        tokenize_batches,
        f"doc_id {id_type}, piece int, start long, length long, ids binary",
    )


def distribute_encoder(
    spark: SparkSession, tokenizer_path: str
) -> Callable[[], "Encoder"]:
    """Broadcast the tokenizer and return a function that gets the current Python worker's encoder.

    Each worker reuses its encoder and word cache across tasks.
    """
    broadcast_state = spark.sparkContext.broadcast(
        {"tokenizer": Tokenizer.from_file(tokenizer_path)}
    )

    def get_encoder() -> Encoder:
        if "encoder" not in broadcast_state.value:
            broadcast_state.value["encoder"] = Encoder(
                broadcast_state.value["tokenizer"]
            )
        return broadcast_state.value["encoder"]

    return get_encoder


def supports_per_word_encoding(tokenizer: Tokenizer) -> bool:
    """Check whether the tokenizer config guarantees that encoding word by word matches encoding the full text."""
    config = json.loads(tokenizer.to_str())
    normalizer = config["normalizer"] or {"normalizers": []}
    pre_tokenizer = config["pre_tokenizer"] or {}
    first_step, *remaining_steps = pre_tokenizer.get("pretokenizers") or [pre_tokenizer]
    return (
        all(
            step in _LOCAL_NORMALIZERS
            for step in normalizer.get("normalizers", [normalizer])
        )
        and first_step in _WORD_SPLITTERS
        and all(
            step["type"] in ("ByteLevel", "Digits", "Punctuation", "Split")
            for step in remaining_steps
        )
        and all(
            token["content"].split() == [token["content"]]
            for token in config["added_tokens"]
        )
        and not config["model"].get("dropout")
    )


class Encoder:
    """Produces the same ids as the wrapped tokenizer, caching them per word if `supports_per_word_encoding` is true."""

    def __init__(self, tokenizer: Tokenizer):
        # Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.tokenizer = tokenizer
        self.words = pa.array([""])
        self.word_ids = self._encode_each(self.words)
        self.by_word = supports_per_word_encoding(tokenizer)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and the per-text offsets."""
        if not self.by_word:
            ids = self._encode_each(texts)
            return ids.flatten().to_numpy(), ids.offsets.to_numpy()
        word_lists = pc.ascii_split_whitespace(texts.cast(pa.string()))
        dict_encoded = pc.dictionary_encode(word_lists.flatten())
        ids = self._recall(dict_encoded.dictionary).take(dict_encoded.indices)
        return (
            ids.flatten().to_numpy(),
            ids.offsets.to_numpy()[word_lists.offsets.to_numpy()],
        )

    def _recall(self, words: pa.Array) -> pa.ListArray:
        """Look up the token ids of distinct words, encoding any cache misses.

        New words are cached while there is room. Nothing is evicted, since frequent words tend to appear early.
        """
        match_idx = pc.index_in(self.words, words).fill_null(-1).to_numpy()
        cache_idx = np.full(len(words), -1)
        cache_idx[match_idx[match_idx >= 0]] = np.flatnonzero(match_idx >= 0)
        new_words = words.filter(cache_idx < 0)
        cache_idx[cache_idx < 0] = len(self.words) + np.arange(len(new_words))
        word_ids = pa.concat_arrays([self.word_ids, self._encode_each(new_words)])
        if self.words.nbytes + new_words.nbytes + word_ids.nbytes <= MEMORY_BYTES:
            self.words, self.word_ids = (
                pa.concat_arrays([self.words, new_words]),
                word_ids,
            )
        return word_ids.take(cache_idx)

    def _encode_each(self, texts: pa.Array) -> pa.ListArray:
        chunks = []
        for start in range(0, len(texts), _ENCODE_BATCH_SIZE):
            batch = (
                texts.slice(start, _ENCODE_BATCH_SIZE)
                .to_numpy(zero_copy_only=False)
                .tolist()
            )
            encodings = self.tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
            chunks.append(
                pa.array(
                    [encoding.ids for encoding in encodings], pa.list_(pa.uint32())
                )
            )
        return pa.chunked_array(chunks, pa.list_(pa.uint32())).combine_chunks()
