"""Reading, writing and parsing web archives (WARC, ISO 28500)."""

import gzip
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrow_udf,
    btrim,
    coalesce,
    col,
    collect_list,
    concat,
    explode,
    get,
    greatest,
    least,
    length,
    lit,
    lower,
    make_valid_utf8,
    monotonically_increasing_id,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    regexp_substr,
    sort_array,
    struct,
    substr,
    substring,
    substring_index,
    transform,
    when,
)

from gagespark.distributed.joins import LookupTable
from gagespark.distributed.staging import (
    repartition_across_cores,
    staged,
    stage_as_parquet,
)
from gagespark.llm.arrays import RecordBatches
from gagespark.sources.folders import list_entry_names, move_path

# Close to Spark's size limit for a single value.
MAX_RECORD_BYTES = 2_000_000_000

_BLANK_LINE = "\r\n\r\n"
# Precedes every record except the first. The same bytes can also occur inside a payload.
_RECORD_DELIMITER = b"\nWARC/1."
_CONTENT_LENGTH_PATTERN = r"\r\n(?i)content-length:[ \t]*([0-9]+)[ \t]*(?:\r\n|\z)"
# Up to this uncompressed size, a gzip member ends with a zero byte: the most significant byte of its size field.
_MAX_MEMBER_BYTES = 2**24 - 1


def read_archives(
    spark: SparkSession, path: str, fragmented_files: LookupTable | None = None
) -> DataFrame:
    """Read the `.warc.gz` and `.warc` files at or under `path` into rows of `file` and binary `record`.

    Spark's text reader streams each file, on any file system, and splits it into fragments at the record delimiter.
    Large uncompressed files are read by multiple tasks. Usually each fragment is a complete record and no shuffle is
    needed. Otherwise fragments are reassembled using the declared lengths, so a payload may itself be an archive.

    A record with no declared length ends at the next delimiter, and one that declares more than
    `MAX_RECORD_BYTES` fails the job. The last record of an uncompressed file may be truncated, but a corrupt
    compressed file also fails the job. An empty file produces no rows.

    Pass the `fragmented_files` returned by `index_archives` to avoid an extra scan of all files.
    """
    fragments = _read_fragments(spark, path)
    fragmented_files = fragmented_files or _find_fragmented_files(
        _with_record_sizes(fragments)
    )
    if not fragmented_files.is_empty:
        numbered_fragments = staged(
            fragments.withColumn("position", monotonically_increasing_id()).transform(
                fragmented_files.join
            )
        )
        reassembled = _reassemble_fragments(
            numbered_fragments, _with_record_sizes(numbered_fragments)
        )
        fragments = (
            fragmented_files.join(fragments, "left_anti")
            .select("file", "piece")
            .union(reassembled)
        )
    return _fragments_to_records(fragments).select("file", "record")


def index_archives(
    spark: SparkSession, path: str, *columns: Column | str
) -> tuple[DataFrame, LookupTable]:
    """Stage `columns` of the parsed records at or under `path`, and detect fragmented files in the same pass.

    A file is fragmented if any of its records needs reassembly by `read_archives`. The index excludes these files.
    """
    parsed = parse_records(
        _fragments_to_records(_read_fragments(spark, path)), "file", "missing"
    )
    index = stage_as_parquet(
        parsed.select("file", "missing", *columns), "archive_index"
    )
    fragmented_files = _find_fragmented_files(index)
    return (
        index
        if fragmented_files.is_empty
        else fragmented_files.join(index, "left_anti")
    ).drop("file", "missing"), fragmented_files


def write_archives(records: DataFrame, path: str, level: int = 6) -> None:
    """Write each non-null binary `record` to `.warc.gz` files in the new directory `path`, one file per task.

    Records are compressed individually, as the standard recommends, so that readers can seek to any record.
    """

    def compress(record: bytes) -> bytes:
        terminated = record + _BLANK_LINE.encode()
        members = (
            terminated[start : start + _MAX_MEMBER_BYTES]
            for start in range(0, len(terminated), _MAX_MEMBER_BYTES)
        )
        return b"".join(gzip.compress(member, level, mtime=0) for member in members)

    @arrow_udf("binary")
    def compress_and_strip_last_byte(values: pa.Array) -> pa.Array:
        return pa.array(
            [compress(record.as_py())[:-1] for record in values], pa.binary()
        )

    # The text writer appends its line separator to every value, which restores the stripped zero byte.
    non_null_records = records.select(col("record").cast("binary")).dropna()
    non_null_records.select(
        compress_and_strip_last_byte("record").cast("string")
    ).write.text(path, "none", lineSep="\0")
    for name in list_entry_names(records.sparkSession, path):
        if name.endswith(".txt"):
            move_path(
                records.sparkSession,
                f"{path}/{name}",
                f"{path}/{name.removesuffix('.txt')}.warc.gz",
            )


def parse_records(records: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Parse each uncompressed binary `record` into fields, placed after any `passthrough_columns`.

    Returns `record_id`, `record_type`, `url`, `fetched_at`, `profile`, `payload_digest`, `truncated`,
    and the HTTP `status`, `headers` (in order, with lowercase names) and `payload`. Missing or malformed
    fields are null, as are all fields of a null record. A record is truncated if it is marked as such, is
    the first of several segments, or is shorter than its declared length.
    """
    record, header_block, content_length, content_block, http_header_block = map(
        col, ["record", "head", "declared", "block", "http_head"]
    )
    is_http = substring(content_block, 1, 5) == lit(b"HTTP/")
    # Shared subexpressions get their own columns so that they are computed once per record.
    return (
        records.select(*passthrough_columns, record.cast("binary"))
        .withColumn("head", _extract_header_block(record))
        .withColumn("folded", _decode_utf8(header_block))
        .withColumn("fields", _unfold_header_lines(col("folded")))
        .withColumns(
            {
                "lowered": lower("fields"),
                "declared": _extract_field("content-length").try_cast("int"),
            }
        )
        .withColumn(
            "block",
            substr(
                record,
                _body_start(header_block),
                coalesce(content_length, length(record)),
            ),
        )
        .withColumn("http_head", when(is_http, _extract_header_block(content_block)))
        .withColumn("http_lines", _decode_utf8(http_header_block))
        .select(
            *passthrough_columns,
            btrim(_extract_field("warc-record-id"), lit("<>")).alias("record_id"),
            lower(_extract_field("warc-type")).alias("record_type"),
            btrim(_extract_field("warc-target-uri"), lit("<>")).alias("url"),
            _extract_field("warc-date").try_cast("timestamp").alias("fetched_at"),
            _extract_optional_field("warc-profile").alias("profile"),
            _extract_optional_field("warc-payload-digest").alias("payload_digest"),
            (
                coalesce(
                    _extract_optional_field("warc-truncated"),
                    _extract_optional_field("warc-segment-number"),
                ).isNotNull()
                | (length(content_block) < content_length)
            ).alias("truncated"),
            regexp_extract("http_lines", r"^HTTP/\S+ +([0-9]{3})\b", 1)
            .try_cast("int")
            .alias("status"),
            _parse_header_fields(col("http_lines")).alias("headers"),
            when(is_http, substr(content_block, _body_start(http_header_block)))
            .otherwise(content_block)
            .alias("payload"),
        )
    )


def header_value(headers: Column, name: str) -> Column:
    """Return the value of the first header with the given lowercase name."""
    return get(F.filter(headers, lambda header: header["name"] == name), 0)["value"]


def _read_fragments(spark: SparkSession, path: str) -> DataFrame:
    options = {
        "lineSep": _RECORD_DELIMITER.decode(),
        "pathGlobFilter": "*.{warc,warc.gz}",
        "recursiveFileLookup": True,
    }
    return spark.read.text(path, **options).select(
        col("_metadata.file_path").alias("file"),
        col("_metadata.file_block_start").alias("split"),
        col("value").cast("binary").alias("piece"),
    )


def _with_record_sizes(fragments: DataFrame) -> DataFrame:
    """Treat each fragment as the start of a `record`, adding its expected `size` and the number of `missing` bytes."""
    fragment, record, header_block = map(col, ["piece", "record", "head"])
    follows_delimiter = substring(fragment, 2, 2) == lit(b"\r\n")
    content_length = regexp_extract(
        _decode_utf8(header_block), _CONTENT_LENGTH_PATTERN, 1
    ).try_cast("double")
    size = least(
        coalesce(_body_start(header_block) - 1 + content_length, length(record)),
        lit(MAX_RECORD_BYTES + 1),
    )
    return (
        fragments.withColumn(
            "record",
            when(
                follows_delimiter, concat(lit(_RECORD_DELIMITER[1:]), fragment)
            ).otherwise(fragment),
        )
        .withColumn("head", _extract_header_block(record))
        .withColumn("size", size.cast("int"))
        .withColumn("missing", greatest(col("size") - length(record), lit(0)))
    )


def _find_fragmented_files(sized_fragments: DataFrame) -> LookupTable:
    return LookupTable(
        sized_fragments.where(col("missing") > 0).select("file").distinct(), ["file"]
    )


def _fragments_to_records(fragments: DataFrame) -> DataFrame:
    # The explode blocks predicate pushdown, which would make each downstream filter re-extract the record repeatedly.
    record = explode(array(substr("record", lit(1), "size")))
    return _with_record_sizes(fragments).select(
        "file", "missing", record.alias("record")
    )


def _reassemble_fragments(
    fragments: DataFrame, sized_fragments: DataFrame
) -> DataFrame:
    """Reassemble fragments into one `piece` per record.

    A single task scans each file's fragment lengths, but only fragments that need concatenating are shuffled.
    """

    def assign_record_numbers(batches: RecordBatches) -> Iterator[pa.RecordBatch]:
        for _, rows in groupby(
            (row for batch in batches for row in batch.to_pylist()), itemgetter("file")
        ):
            for record_number, record_fragments in enumerate(
                _group_fragments_by_record(rows)
            ):
                if len(record_fragments) > 1:
                    yield pa.RecordBatch.from_pylist(record_fragments).select(
                        fragment_keys
                    ).append_column("number", [record_number] * len(record_fragments))

    fragment_keys = ["file", "split", "position"]
    lengths = repartition_across_cores(
        sized_fragments.select(
            *fragment_keys, "size", "missing", length("piece").alias("length")
        ),
        "file",
    )
    schema = "file string, split long, position long, number long"
    fragments_to_merge = LookupTable(
        lengths.sortWithinPartitions(*fragment_keys).mapInArrow(
            assign_record_numbers, schema
        ),
        fragment_keys,
    )
    sorted_fragments = sort_array(
        collect_list(
            struct("split", "position", col("piece").cast("string").alias("text"))
        )
    )
    concatenated = array_join(
        sorted_fragments["text"], _RECORD_DELIMITER.decode()
    ).cast("binary")
    reassembled = (
        fragments_to_merge.join(fragments)
        .groupBy("file", "number")
        .agg(concatenated)
        .drop("number")
    )
    return (
        fragments_to_merge.join(fragments, "left_anti")
        .select("file", "piece")
        .union(reassembled)
    )


def _group_fragments_by_record(fragments: Iterator[dict]) -> Iterator[list[dict]]:
    """Group one file's ordered fragments by record, consuming fragments until the `missing` bytes are covered."""
    for first in fragments:
        if first["size"] > MAX_RECORD_BYTES:
            raise ValueError(
                f"a record of {first['file']} declares more than {MAX_RECORD_BYTES} bytes"
            )
        record_fragments = [first]
        missing_bytes = first["missing"]
        while missing_bytes > 0 and (fragment := next(fragments, None)):
            record_fragments.append(fragment)
            missing_bytes -= len(_RECORD_DELIMITER) + fragment["length"]
        yield record_fragments


def _extract_field(name: str) -> Column:
    """Extract the value of the first WARC header with this name. Fields a query does not use are never parsed."""
    line = regexp_substr("fields", lit(rf"\r\n(?i){name}:[^\r\n]*"))
    return btrim(substr(line, lit(len(f"\r\n{name}:") + 1)), lit(" \t"))


def _extract_optional_field(name: str) -> Column:
    """Extract a field that most records lack, using a cheap substring check to skip the regex when it is absent."""
    return when(col("lowered").contains(f"\n{name}:"), _extract_field(name))


def _extract_header_block(message: Column) -> Column:
    """Extract the bytes before the first blank line. The casts only reinterpret bytes, so the body may be binary."""
    return substring_index(message.cast("string"), _BLANK_LINE, 1).cast("binary")


def _body_start(header_block: Column) -> Column:
    return length(header_block) + len(_BLANK_LINE) + 1


def _decode_utf8(header_block: Column) -> Column:
    return make_valid_utf8(header_block.cast("string"))


def _unfold_header_lines(lines: Column) -> Column:
    is_folded = lines.contains("\n ") | lines.contains("\n\t")
    return when(is_folded, regexp_replace(lines, r"\r\n[ \t]+", " ")).otherwise(lines)


def _parse_header_fields(lines: Column) -> Column:
    """Parse the `name: value` lines of a header block into structs, unfolding continuation lines first."""

    def parse_field(line: Column) -> Column:
        name = substring_index(line, ":", 1)
        value = btrim(substr(line, length(name) + 2), lit(" \t"))
        return struct(lower(name).alias("name"), value.alias("value"))

    return transform(
        regexp_extract_all(_unfold_header_lines(lines), lit(r"\r\n([^:\s]+:[^\r\n]*)")),
        parse_field,
    )
