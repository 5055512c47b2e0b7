"""Tests for resolving not-modified WARC revisit records. All records, including corrupt ones, are synthetic."""

import gzip
import random
import zlib
from collections import Counter

import pytest
from pyspark.errors import PythonException
from pyspark.sql import DataFrameReader
from pyspark.sql.functions import octet_length, udf

from gagespark.llm.revisits import resolve_archives, resolve_revisits
from gagespark.llm.urls import canonical_url
from gagespark.llm.warc import parse_records, read_archives, write_archives
from tests.comparing import get_physical_plan
from tests.llm.corpus import collect_by_id, create_df_with_conflicts

PROFILE_HEADER_PREFIX = "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/"


def record(record_id, warc_type, url, seconds, block, extra=""):
    date = (
        f"2025-01-01T00:{seconds // 60:02}:{seconds % 60:02}Z"
        if seconds is not None
        else "soon"
    )
    header = f"WARC/1.1\r\nWARC-Type: {warc_type}\r\nWARC-Record-ID: <{record_id}>\r\nWARC-Target-URI: {url}\r\n{extra}"
    return (
        f"{header}warc-date: {date}\r\nContent-Length: {len(block)}\r\n\r\n".encode()
        + block
        + b"\r\n\r\n"
    )


def make_response_record(
    record_id, url, seconds, headers='ETag: "a"', payload=b"page", status=200, extra=""
):
    return record(
        record_id,
        "response",
        url,
        seconds,
        f"HTTP/1.1 {status} X\r\n{headers}\r\n\r\n".encode() + payload,
        extra,
    )


def make_revisit_record(
    record_id,
    url,
    seconds,
    headers='ETag: "a"',
    extra="",
    profile="server-not-modified",
):
    block = (
        f"HTTP/1.1 304 Not Modified\r\n{headers}\r\n\r\n".encode() if headers else b""
    )
    return record(
        record_id,
        "revisit",
        url,
        seconds,
        block,
        f"{PROFILE_HEADER_PREFIX}{profile}\r\n{extra}",
    )


def resolve(spark, records):
    parsed_df = parse_records(
        create_df_with_conflicts(
            spark, [(record,) for record in records], "record binary"
        )
    )
    return resolve_revisits(
        parsed_df.selectExpr("*", "1 AS chunk", "2 AS outcome", "3 AS canonical_url")
    )


def test_canonical_urls(spark):
    cases = {
        "HTTP://User@Example.COM:80?b=2&utm_source=x&a=1#top": "http://example.com/?a=1&b=2",
        "https://a.org:443/Path/?gclid=1": "https://a.org/Path/",
        "https://a.org:80/é": "https://a.org:80/é",
        "http:///path": None,
        "a.org/?u=http://b.org": None,
        None: None,
    }
    urls_df = spark.createDataFrame([(url,) for url in cases], "url string")
    assert dict(urls_df.select("url", canonical_url(urls_df.url)).collect()) == cases


def test_restores_full_payload_and_merges_headers(spark):
    payload = b"\r\n\r\n" + random.Random(0).randbytes(2_000_000)
    stored_headers = 'ETag: "a"\r\nContent-Length: 9\r\nSet-Cookie: x\r\nSet-Cookie: y\r\nX-Note: é\r\n\tfolded\r\nX-Hop: old'
    revisit_headers = 'etag:"a"\r\nContent-Length: 0\r\nSet-Cookie: z\r\nConnection: close, X-Hop\r\nX-Hop: new\r\nAge: 1:2'
    records = [
        make_response_record("full", "http://a.org/é?x=1", 1, stored_headers, payload),
        make_revisit_record("again", "HTTP://A.org:80/é?x=1#f", 2, revisit_headers),
    ]
    (row,) = resolve(
        spark, [*records, *records, None, b"", b"\xff\xfe not a record"]
    ).collect()
    assert (row.outcome, row.response_id, row.payload) == ("resolved", "full", payload)
    assert [f"{name}={value}" for name, value in row.headers] == [
        *["content-length=9", "x-note=é folded", "x-hop=old"],
        *['etag="a"', "set-cookie=z", "age=1:2"],
    ]


def test_cache_validators_determine_outcome(spark):
    monday = "Last-Modified: Mon"
    friday = "Last-Modified: Fri"
    digest = "WARC-Payload-Digest: sha1:A\r\n"
    other_digest = "WARC-Payload-Digest: sha1:B\r\n"
    cases = [
        ('ETag: "a"', 'ETag: W/"a"', "", "resolved"),
        ('ETag: W/"a"', 'ETag: W/"a"', "", "resolved"),
        ('ETag: W/"a"', 'ETag: "a"', "", "validator_mismatch"),
        (f'ETag: "a"\r\n{monday}', f'ETag: "b"\r\n{monday}', "", "validator_mismatch"),
        (f'ETag: "a"\r\n{monday}', f'ETag: "a"\r\n{friday}', "", "resolved"),
        (f'ETag: "a"\r\n{monday}', monday, "", "resolved"),
        (monday, friday, "", "validator_mismatch"),
        (monday, monday, other_digest, "validator_mismatch"),
        (monday, "", digest, "resolved"),
        (monday, 'ETag: "a"', "", "no_validator"),
    ]
    records = []
    for i, (stored_headers, revisit_headers, extra, _) in enumerate(cases):
        url = f"http://a.org/{i}"
        records += [
            make_response_record(f"r{i}", url, 1, stored_headers, b"", extra=digest),
            make_revisit_record(i, url, 2, revisit_headers, extra),
        ]
    expected = {
        str(i): (case[3], b"" if case[3] == "resolved" else None)
        for i, case in enumerate(cases)
    }
    assert collect_by_id(resolve(spark, records), "outcome", "payload") == expected


def test_revisit_matches_latest_strictly_earlier_full_response(spark):
    url = "http://a.org/"
    records = [
        make_response_record("first", url, 10),
        make_revisit_record("same instant", url, 10),
        make_response_record("error", url, 11, status=503),
        make_response_record("cut", url, 12, extra="WARC-Truncated: length\r\n"),
        make_response_record("short", url, 13, payload=b"long payload")[:-9],
        make_revisit_record("by digest", url, 14, profile="identical-payload-digest"),
        make_revisit_record("later", url, 15),
        make_response_record("changed", url, 20, 'ETag: "b"'),
        make_revisit_record("stale", url, 21),
        make_revisit_record("no date", url, None),
        make_revisit_record("no url", "", 30),
    ]
    assert collect_by_id(resolve(spark, records), "outcome", "response_id") == {
        "same instant": ("no_earlier_response", None),
        "later": ("resolved", "first"),
        "stale": ("validator_mismatch", "changed"),
        "no date": ("unplaceable", None),
        "no url": ("unplaceable", None),
    }


def test_skewed_url_spanning_partitions_matches_brute_force(
    spark, like_a_cluster, configure
):
    configure("spark.sql.shuffle.partitions", "20")
    rng = random.Random(1)
    urls = [f"http://a.org/{page}" for page in [*range(12), *[5] * 12]]
    fetches = [(f"id{i}", rng.choice(urls), rng.randrange(90)) for i in range(600)]
    responses, revisits = fetches[:30], fetches[30:]
    expected = {
        revisit_id: max(
            (
                (response_ts, response_id)
                for response_id, response_url, response_ts in responses
                if response_url == url and response_ts < revisit_ts
            ),
            default=(0, None),
        )[1]
        for revisit_id, url, revisit_ts in revisits
    }
    records = [make_response_record(*fetch) for fetch in responses] + [
        make_revisit_record(*fetch) for fetch in revisits
    ]
    assert collect_by_id(resolve(spark, records), "response_id") == expected


def test_revisits_of_one_response_are_spread_across_partitions(spark, like_a_cluster):
    url = "http://a.org/"
    resolved_df = resolve(
        spark,
        [
            make_response_record("first", url, 0),
            *(make_revisit_record(f"id{n}", url, n) for n in range(1, 401)),
        ],
    )
    partition_sizes = Counter(
        row.task
        for row in resolved_df.selectExpr(
            "payload", "spark_partition_id() AS task"
        ).collect()
    )
    assert partition_sizes.total() == 400 and max(partition_sizes.values()) < 250


def test_empty_input_returns_no_rows(spark):
    assert resolve(spark, []).collect() == []


def test_records_round_trip_through_plain_and_gzipped_archives(
    spark, configure, tmp_path
):
    configure("spark.sql.files.maxPartitionBytes", "20000")
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    rng = random.Random(0)
    nested = make_response_record("nested", "http://b.org/", 0) * 300
    payloads = [
        b"",
        b"\r\n\r\n",
        nested,
        b"\nWARC/1.",
        b"\nWARC/1.\nWARC/1.",
        rng.randbytes(100_000),
    ]
    payloads += [rng.randbytes(rng.randrange(200)) for _ in range(100)]
    records = [
        make_response_record(f"r{i}", "http://a.org/WARC/1.1", 1, payload=body)
        for i, body in enumerate(payloads)
    ]
    files = {
        "by_record.warc.gz": b"".join(map(gzip.compress, records)),
        "as_one.warc.gz": gzip.compress(b"".join(records)),
        "plain.warc": b"".join(records),
    }
    for name, content in {
        **files,
        "empty.warc": b"",
        "index.cdx": b"not an archive",
    }.items():
        (tmp_path / name).write_bytes(content)
    actual = Counter(
        (row.file.rpartition("/")[2], row.record)
        for row in read_archives(spark, str(tmp_path)).collect()
    )
    assert actual == Counter(
        (name, record.removesuffix(b"\r\n\r\n")) for name in files for record in records
    )


def test_resolves_revisits_across_corrupt_archive_files(spark, tmp_path):
    url = "http://a.org/"
    invalid_length_record = (
        b"WARC/1.0\r\nWARC-Type: metadata\r\nContent-Length: many\r\n\r\nnotes\r\n\r\n"
    )
    truncated_record = make_response_record("cut", url, 2, payload=b"a longer page")[
        :-10
    ]
    (tmp_path / "first.warc").write_bytes(
        invalid_length_record + make_response_record("full", url, 1) + truncated_record
    )
    (tmp_path / "later").mkdir()
    (tmp_path / "later" / "second.warc.gz").write_bytes(
        gzip.compress(make_revisit_record("again", url, 3))
    )
    resolved_df = resolve_archives(spark, str(tmp_path))
    assert collect_by_id(resolved_df, "outcome", "response_id", "payload") == {
        "again": ("resolved", "full", b"page")
    }


def test_large_uncompressed_archive_is_read_in_parallel_without_shuffle(
    spark, configure, tmp_path
):
    configure("spark.sql.files.maxPartitionBytes", "5000")
    records = [make_response_record(f"r{i}", "http://a.org/", 1) for i in range(300)]
    (tmp_path / "plain.warc").write_bytes(b"".join(records))
    records_df = read_archives(spark, str(tmp_path))
    rows = records_df.selectExpr("record", "spark_partition_id() AS task").collect()
    assert sorted(row.record + b"\r\n\r\n" for row in rows) == sorted(records)
    assert len({row.task for row in rows}) > 8 and "Exchange" not in get_physical_plan(
        records_df
    )


@pytest.mark.parametrize("length", [3 * 10**9, 10**400], ids=["gigabytes", "endless"])
def test_rejects_oversized_content_length(spark, tmp_path, length):
    (tmp_path / "huge.warc").write_bytes(
        b"WARC/1.1\r\nContent-Length: %d\r\n\r\n\r\n" % length
        + make_response_record("r", "", 1)
    )
    with pytest.raises(PythonException, match="huge.warc declares more than"):
        read_archives(spark, str(tmp_path)).collect()


def test_honours_gigabyte_content_length(spark, tmp_path):
    content = (
        b"WARC/1.1\r\nContent-Length: 1500000000\r\n\r\n\r\n"
        + make_response_record("inside", "", 1)
    )
    (tmp_path / "cut.warc").write_bytes(content)
    assert [row.record for row in read_archives(spark, str(tmp_path)).collect()] == [
        content
    ]


def test_written_archives_use_per_record_gzip_and_can_be_resolved(spark, tmp_path):
    url = "http://a.org/"
    payload = random.Random(0).randbytes(1000) * 17_000
    records = [
        make_revisit_record("again", url, 2),
        make_response_record("full", url, 1, payload=payload),
    ]
    records_df = create_df_with_conflicts(
        spark,
        [(raw_record[:-4],) for raw_record in records] + [(None,)],
        "record binary",
    )
    write_archives(records_df.coalesce(1), str(tmp_path / "crawl"), level=1)
    (written,) = (file.read_bytes() for file in tmp_path.glob("crawl/*.warc.gz"))
    assert (
        gzip.decompress(written) == b"".join(records)
        and zlib.decompressobj(31).decompress(written) == records[0]
    )
    assert collect_by_id(resolve_archives(spark, str(tmp_path)), "payload") == {
        "again": payload
    }


def test_directory_without_archives_returns_no_records(spark, tmp_path):
    assert read_archives(spark, str(tmp_path)).isEmpty()


def test_archives_are_read_once_for_headers_and_once_for_payloads(
    spark, tmp_path, monkeypatch
):
    records = [
        make_response_record("full", "http://a.org/", 1),
        make_revisit_record("again", "http://a.org/", 2),
    ]
    (tmp_path / "crawl.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    rows_read = spark.sparkContext.accumulator(0)
    read_text = DataFrameReader.text
    counting_filter = udf(
        lambda _: rows_read.add(1) or True, "boolean"
    ).asNondeterministic()(octet_length("value"))
    monkeypatch.setattr(
        DataFrameReader,
        "text",
        lambda *args, **options: read_text(*args, **options).where(counting_filter),
    )
    assert collect_by_id(resolve_archives(spark, str(tmp_path)), "payload") == {
        "again": b"page"
    }
    assert rows_read.value == 2 * len(records)


def test_records_nested_in_payload_are_not_parsed_as_captures(spark, tmp_path):
    url, other_url = "http://a.org/", "http://b.org/"
    nested = make_response_record(
        "inner", url, 2, payload=b"inner"
    ) + make_revisit_record("inner again", url, 4)
    (tmp_path / "plain.warc").write_bytes(
        make_response_record("a", url, 1) + make_revisit_record("b again", other_url, 3)
    )
    (tmp_path / "nested.warc").write_bytes(
        make_response_record("b", other_url, 1, payload=nested)
        + make_revisit_record("a again", url, 3)
    )
    resolved = collect_by_id(
        resolve_archives(spark, str(tmp_path)), "response_id", "payload"
    )
    assert resolved == {"a again": ("a", b"page"), "b again": ("b", nested)}
