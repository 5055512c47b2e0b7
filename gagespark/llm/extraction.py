"""Extract the main text of web pages using per-host consensus on container paths.

Single-page extraction can pick the wrong container, such as a comment thread that is longer than the article.
Most pages on a host are extracted correctly, though, and share a template. In the first pass, each page votes
for the path of its best container and reports its candidate boilerplate blocks. The second pass re-extracts a page
at the consensus path, dropping blocks that recur across many articles, unless the first pass already did the same.
"""

from collections.abc import Collection

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    explode_outer,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from gagespark.distributed.joins import LookupTable, join_lookup
from gagespark.distributed.staging import stage_as_parquet
from gagespark.llm.page_layout import PageLayout
from gagespark.llm.text_counts import sanitize_text
from gagespark.llm.urls import url_host

MIN_VOTES = 2
# A candidate block is boilerplate if it occurs in at least this many distinct texts and this share of template pages.
MIN_RECURRENCES = 3
MIN_RECURRENCE_RATIO = 0.25

_HASH_LIST_TYPE = pa.list_(pa.int64())
_RESULT_FIELDS = {"text": pa.string(), "container": pa.string()}
_FIRST_PASS_TYPE = pa.struct(
    _RESULT_FIELDS
    | {
        "vote": pa.int64(),
        "paths": _HASH_LIST_TYPE,
        "included": _HASH_LIST_TYPE,
        "doubtful": _HASH_LIST_TYPE,
    }
)
_SECOND_PASS_TYPE = pa.struct(_RESULT_FIELDS | {"by_consensus": pa.bool_()})


def find_consensus_paths(pages: DataFrame) -> DataFrame:
    """Return one row per `host` and consensus `path`, with its `votes` and its hash (`mark`).

    A path reaches consensus if at least half of the pages with prose at that path vote for it. Templates therefore
    do not compete, and a host may have any number of them. Pages without a host or without prose do not vote.
    """
    return _tally_path_votes(_run_first_pass(pages))


def extract_main_text(pages: DataFrame, paths: DataFrame | None = None) -> DataFrame:
    """Return `page_id`, `url`, the main `text`, its `container` and `by_consensus` for each row's full `html`.

    Among its host's `paths` at which a page has prose, the one with the most votes is used, with ties broken
    alphabetically. If none match, the page falls back to its own best container, the last one on a tie.
    `paths` defaults to `find_consensus_paths` of the same pages. Menus, headers, footers, sidebars,
    notices, ads, forms, scripts and comments are removed. Character references are decoded, whitespace
    within a block is collapsed to one space, and blocks are separated by a blank line.

    Every input row votes and produces one output row, including duplicates and rows with a null ID. Empty input
    yields empty output. Null or empty HTML, or a page without prose, yields empty text and a null container.
    A page with a null URL is extracted without consensus.
    """

    @arrow_udf(from_arrow_type(_SECOND_PASS_TYPE))
    def second_pass_udf(
        html: pa.Array, winner: pa.Array, recurring: pa.Array
    ) -> pa.Array:
        return pa.array(
            map(
                _extract_second_pass,
                *(column.to_pylist() for column in (html, winner, recurring))
            ),
            _SECOND_PASS_TYPE,
        )

    first_pass_df = stage_as_parquet(_run_first_pass(pages), "pages_read_alone")
    consensus_paths = LookupTable(
        _tally_path_votes(first_pass_df) if paths is None else paths, ["host", "mark"]
    )
    hints = LookupTable(
        _build_extraction_hints(first_pass_df, consensus_paths), ["page"]
    )
    unchanged_df = hints.join(first_pass_df, "left").where(
        ~col("again").eqNullSafe(True)
    )
    second_pass_df = (
        hints.join(_with_page_keys(pages))
        .where("again")
        .withColumn("main", second_pass_udf("html", "winner", "recurring"))
    )
    return unchanged_df.select(
        "page_id", "url", *_RESULT_FIELDS, isnull("again").alias("by_consensus")
    ).unionByName(second_pass_df.select("page_id", "url", "main.*"))


def _with_page_keys(pages: DataFrame) -> DataFrame:
    """Add `host` and the `page` hash, the join key for extraction hints. Hash collisions are tolerated."""
    host = url_host(col("url"))
    html = sanitize_text(col("html"))
    return pages.select(
        "page_id",
        "url",
        host.alias("host"),
        html.alias("html"),
        xxhash64(host, html).alias("page"),
    )


def _run_first_pass(pages: DataFrame) -> DataFrame:
    """Extract each page's text and `vote`, with the hashes of its `paths` and `doubtful` and `included` blocks."""

    @arrow_udf(from_arrow_type(_FIRST_PASS_TYPE))
    def first_pass_udf(html: pa.Array) -> pa.Array:
        return pa.array(
            [_extract_first_pass(page.as_py()) for page in html], _FIRST_PASS_TYPE
        )

    first_pass_df = (
        _with_page_keys(pages)
        .withColumn("html", first_pass_udf("html"))
        .select("page_id", "url", "host", "page", "html.*")
    )
    return first_pass_df.withColumn("text_hash", xxhash64("text"))


def _tally_path_votes(first_pass_df: DataFrame) -> DataFrame:
    def to_vote_struct(path_hash: Column) -> Column:
        return struct(
            path_hash.alias("mark"),
            when(path_hash == col("vote"), col("container")).alias("path"),
        )

    votes_df = first_pass_df.where(col("host") != "").select(
        "host", inline(transform("paths", to_vote_struct))
    )
    counts_df = votes_df.groupBy("host", "mark").agg(
        F.min("path").alias("path"),
        count("path").alias("votes"),
        count("*").alias("pages"),
    )
    return counts_df.where(
        (col("votes") >= MIN_VOTES) & (2 * col("votes") >= col("pages"))
    ).drop("pages")


def _find_recurring_blocks(
    first_pass_df: DataFrame, consensus_paths: LookupTable
) -> DataFrame:
    """Return the hash (`mark`) of each candidate block that recurs across many distinct articles of a `host`."""
    blocks_df = first_pass_df.select(
        "host",
        col("vote").alias("mark"),
        "text_hash",
        explode("included").alias("block"),
    )
    counts_df = consensus_paths.join(
        blocks_df.distinct().groupBy("host", "mark", "block").count()
    )
    recurring = counts_df.where(
        col("count")
        >= greatest(lit(MIN_RECURRENCES), MIN_RECURRENCE_RATIO * col("votes"))
    )
    return recurring.select("host", col("block").alias("mark")).distinct()


def _build_extraction_hints(
    first_pass_df: DataFrame, consensus_paths: LookupTable
) -> DataFrame:
    """Return `winner` and `recurring` for each `page` that needs a second pass (`again`) or has no consensus path."""
    lookup_df = consensus_paths.table.unionByName(
        _find_recurring_blocks(first_pass_df, consensus_paths), allowMissingColumns=True
    )
    hashes_df = first_pass_df.select(
        "page", "host", "vote", "included", explode_outer(concat("paths", "doubtful"))
    )
    hashes_df = hashes_df.withColumnRenamed("col", "mark").withColumn(
        "included", array_contains("included", col("mark"))
    )
    is_recurring_block = col("agreed") & isnull("votes")
    hints_df = (
        join_lookup(
            hashes_df,
            lookup_df.withColumn("agreed", lit(True)),
            ["host", "mark"],
            "left",
            split_by="page",
        )
        .groupBy("page")
        .agg(
            F.min(when(isnotnull("votes"), struct(-col("votes"), "path", "mark")))[
                "mark"
            ].alias("winner"),
            collect_set(when(is_recurring_block, col("mark"))).alias("recurring"),
            count_if(is_recurring_block & col("included")).alias("n_included"),
            F.min("vote").alias("vote"),
        )
    )
    needs_second_pass = coalesce(col("winner") != col("vote"), lit(False)) | (
        col("n_included") > 0
    )
    return hints_df.select(
        "page", "winner", "recurring", needs_second_pass.alias("again")
    ).where(col("again") | isnull("winner"))


def _extract_first_pass(html: str) -> tuple:
    layout = PageLayout(html)
    container = layout.best_container()
    if container is None:
        return "", None, None, [], [], []
    text, included_blocks = layout.read(container)
    path_hashes = set(layout.path_marks.values())
    candidate_blocks = included_blocks.union(layout.doubtful.values())
    return (
        text,
        layout.path(container),
        layout.path_marks[container],
        list(path_hashes),
        list(included_blocks),
        list(candidate_blocks),
    )


def _extract_second_pass(
    html: str, winner: int | None, recurring: Collection[int]
) -> tuple[str, str | None, bool]:
    layout = PageLayout(html)
    consensus_container = layout.container_at(winner)
    container = (
        layout.best_container() if consensus_container is None else consensus_container
    )
    if container is None:
        return "", None, False
    return (
        layout.read(container, recurring).text,
        layout.path(container),
        consensus_container is not None,
    )
