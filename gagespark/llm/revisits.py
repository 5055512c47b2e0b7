"""Reconstruct responses that a crawler did not store again because the server returned "304 Not Modified".

An as-of join matches each revisit to the latest earlier full response for the same canonical URL.
Validators are checked and headers are updated following the HTTP caching rules (RFC 9111, 3.2 and 4.3.4).
These steps use only the headers, so payloads are shuffled just once, at the end. A response referenced by
many revisits is replicated across several tasks so that those revisits are resolved in parallel.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    coalesce,
    col,
    concat,
    last,
    least,
    lit,
    lower,
    spark_partition_id,
    split,
    struct,
    when,
)

from gagespark.distributed.joins import join_lookup, salted_join
from gagespark.distributed.staging import staged, stage_as_parquet
from gagespark.llm.identity import deduplicate_by_id, find_duplicate_ids
from gagespark.llm.urls import canonical_url
from gagespark.llm.warc import (
    header_value,
    index_archives,
    parse_records,
    read_archives,
)

NOT_MODIFIED_PROFILE = "/revisit/server-not-modified"
# Headers that a 304 must not update, because they describe the stored payload or are hop-by-hop.
PROTECTED_HEADERS = (
    "content-length",
    "content-encoding",
    "content-range",
    "content-type",
    "content-md5",
    "transfer-encoding",
    "connection",
    "keep-alive",
    "proxy-authenticate",
    "proxy-authentication-info",
    "proxy-authorization",
    "proxy-connection",
    "te",
    "trailer",
    "upgrade",
)

_METADATA_FIELDS = (
    "record_type",
    "url",
    "fetched_at",
    "profile",
    "payload_digest",
    "truncated",
    "status",
    "headers",
)


def resolve_archives(spark: SparkSession, path: str) -> DataFrame:
    """Run `resolve_revisits` on all `.warc.gz` and `.warc` files at or under `path`.

    The files are read once for headers and once for payloads, unless record fragments must be reassembled.
    """
    metadata, fragments = index_archives(spark, path, *_metadata_columns())
    records = read_archives(spark, path, fragments)
    if not fragments.is_empty:
        metadata = metadata.unionByName(
            _materialize_metadata(parse_records(fragments.join(records)))
        )
    return resolve_revisits(parse_records(records), metadata)


def resolve_revisits(
    records: DataFrame, metadata: DataFrame | None = None
) -> DataFrame:
    """Return one row per not-modified revisit in `records`, which must have the `parse_records` schema.

    The output has `record_id`, `url`, `canonical_url`, `fetched_at`, `outcome`, the `response_id` and
    `response_fetched_at` of the latest strictly earlier, untruncated response with status 200, and,
    if the outcome is `resolved`, the merged `headers` and the `payload`. The other outcomes are:

    - `unplaceable`: the revisit has no valid URL or timestamp.
    - `no_earlier_response`
    - `validator_mismatch`: the page changed after that response. There is no fallback to older responses.
    - `no_validator`: no ETag, Last-Modified date or payload digest is present on both records.

    Ties between responses with the same timestamp go to the greatest id. Records with a null id are dropped,
    and records with the same id are treated as duplicates. Payloads are returned in full, including empty ones.
    The result is empty if there are no revisits. Passing materialized `metadata` for all records (the same
    columns, with `canonical_url` in place of `payload`) saves one scan of `records`.
    """
    is_response = (
        (col("record_type") == "response")
        & (col("status") == 200)
        & ~col("truncated").eqNullSafe(True)
    )
    is_revisit = (col("record_type") == "revisit") & coalesce(
        col("profile").contains(NOT_MODIFIED_PROFILE), col("status") == 304
    )
    metadata = _materialize_metadata(records) if metadata is None else metadata
    duplicate_ids = find_duplicate_ids(metadata, "record_id")
    captures = deduplicate_by_id(
        metadata.where(is_response | is_revisit),
        *metadata.columns,
        repeated=duplicate_ids
    )
    captures = captures.withColumn("headers", coalesce("headers", array()))
    events = captures.select(
        "canonical_url", "fetched_at", is_response.alias("is_response"), "record_id"
    ).dropna()
    responses = captures.where(is_response).select(
        col("record_id").alias("response_id"),
        struct("fetched_at", "payload_digest", "headers").alias("response"),
    )
    is_resolved = col("outcome") == "resolved"
    matched = captures.where(is_revisit).join(
        _find_latest_prior_response(events), "record_id", "left"
    )
    outcomes = (
        _balanced_left_join(matched, responses, "response_id")
        .withColumns(
            {
                "outcome": _revalidation_outcome(col("response")),
                "updates": _updatable_headers(col("headers")),
            }
        )
        .select(
            "record_id",
            "url",
            "canonical_url",
            "fetched_at",
            "outcome",
            "response_id",
            col("response.fetched_at").alias("response_fetched_at"),
            when(
                is_resolved, _merge_headers(col("response.headers"), col("updates"))
            ).alias("headers"),
            when(is_resolved, col("response_id")).alias("payload_id"),
        )
    )
    payloads = deduplicate_by_id(
        records, "record_id", "payload", repeated=duplicate_ids
    ).toDF("payload_id", "payload")
    return _balanced_left_join(outcomes, payloads, "payload_id").drop("payload_id")


def _metadata_columns() -> list[Column | str]:
    return [
        "record_id",
        *_METADATA_FIELDS,
        canonical_url(col("url")).alias("canonical_url"),
    ]


def _materialize_metadata(records: DataFrame) -> DataFrame:
    return stage_as_parquet(records.select(*_metadata_columns()), "heads")


def _balanced_left_join(
    revisits: DataFrame, responses: DataFrame, join_key: str
) -> DataFrame:
    """Left join with salting based on revisit row counts, since their byte size understates the join output."""
    return salted_join(
        stage_as_parquet(revisits, "revisits"),
        responses,
        [join_key],
        "left",
        split_by="record_id",
    )


def _find_latest_prior_response(events: DataFrame) -> DataFrame:
    """Match each revisit's `record_id` to a `response_id` with an as-of join, or to null if there is none.

    Events are range-partitioned into chunks of similar size, so a frequently fetched URL is spread over many
    tasks. Only the last response in a chunk can affect later chunks, so it is carried forward to them.
    """
    sort_cols = ["fetched_at", "is_response", "record_id"]
    response_id = when(col("is_response"), col("record_id"))
    chunked = staged(
        events.repartitionByRange("canonical_url", *sort_cols).withColumn(
            "chunk", spark_partition_id()
        )
    )

    chunk_bounds = chunked.groupBy("chunk").agg(
        F.min("canonical_url").alias("first_url"),
        F.max(when(col("is_response"), struct("canonical_url", *sort_cols))).alias(
            "last"
        ),
    )
    last_responses = chunk_bounds.select(
        "last.canonical_url", "chunk", col("last.record_id").alias("offered")
    ).dropna()
    first_urls = chunk_bounds.select(col("first_url").alias("canonical_url"), "chunk")
    earlier_chunks = (
        Window.partitionBy("canonical_url")
        .orderBy("chunk")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    carried_forward = (
        last_responses.unionByName(first_urls, allowMissingColumns=True)
        .withColumn("handed_on", last("offered", ignorenulls=True).over(earlier_chunks))
        .where(col("offered").isNull())
        .drop("offered")
    )

    latest_in_chunk = last(response_id, ignorenulls=True).over(
        Window.partitionBy("canonical_url", "chunk").orderBy(*sort_cols)
    )
    revisits = chunked.withColumn("in_chunk", latest_in_chunk).where(
        ~col("is_response")
    )
    return join_lookup(
        revisits, carried_forward, ["canonical_url", "chunk"], "left"
    ).select("record_id", coalesce("in_chunk", "handed_on").alias("response_id"))


def _revalidation_outcome(response: Column) -> Column:
    """Classify a revisit by comparing its validators with those of the stored response.

    ETags take precedence over Last-Modified dates. A strong ETag on the revisit matches only the same
    strong ETag, while a weak one matches either form.
    """
    new_etag, old_etag = (
        header_value(headers, "etag")
        for headers in (col("headers"), response["headers"])
    )
    same_etag = (new_etag == old_etag) | (new_etag == concat(lit("W/"), old_etag))
    same_date = header_value(col("headers"), "last-modified") == header_value(
        response["headers"], "last-modified"
    )
    same_digest = lower("payload_digest") == lower(response["payload_digest"])
    is_valid = least(coalesce(same_etag, same_date), same_digest)
    return (
        when(col("canonical_url").isNull() | col("fetched_at").isNull(), "unplaceable")
        .when(response.isNull(), "no_earlier_response")
        .when(is_valid, "resolved")
        .when(~is_valid, "validator_mismatch")
        .otherwise("no_validator")
    )


def _updatable_headers(new_headers: Column) -> Column:
    """Return the headers that a revisit is allowed to update."""
    hop_by_hop_names = split(lower(header_value(new_headers, "connection")), r"\s*,\s*")

    def is_updatable(header: Column) -> Column:
        name = header["name"]
        return ~(
            name.isin(*PROTECTED_HEADERS)
            | array_contains(hop_by_hop_names, name).eqNullSafe(True)
        )

    return F.filter(new_headers, is_updatable)


def _merge_headers(stored_headers: Column, updates: Column) -> Column:
    """Merge `updates` into the stored headers, replacing all existing entries with the same name."""
    unchanged_headers = F.filter(
        stored_headers, lambda header: ~array_contains(updates["name"], header["name"])
    )
    return concat(unchanged_headers, updates)
