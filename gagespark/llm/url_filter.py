"""URL filtering using explicit rules and a path template tree learnt from labelled URLs.

The trees for all hosts are built together, one path segment per iteration. Numbers, identifiers and rare
segments become wildcards. Sibling branches with statistically indistinguishable labels are merged, as in CHAID
decision trees, to pool their label counts. Nodes are expanded with aggregations and joins until their subtree
fits in a single task, which then builds the remaining levels, to any depth.
"""

from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import count, groupby, islice
from operator import itemgetter
from typing import Literal, NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count_if,
    floor,
    format_string,
    get,
    length,
    lit,
    regexp_replace,
    size,
    split,
    struct,
    substr,
    try_divide,
    when,
)

from gagespark.distributed.joins import LookupTable, join_lookup
from gagespark.distributed.staging import (
    repartition_across_cores,
    staged,
    stage_as_parquet,
)
from gagespark.llm.arrays import RecordBatches
from gagespark.llm.template_tree import (
    BANDS,
    WILDCARD,
    PathShape,
    TemplateSettings,
    build_subtree,
)
from gagespark.llm.urls import url_host, url_path

# Matches UUIDs and long hexadecimal identifiers first, then any other number.
_VARIABLE_TOKEN_PATTERN = (
    r"\b\p{XDigit}{8}(-\p{XDigit}{4}){3}-\p{XDigit}{12}\b|\b\p{XDigit}{16,}\b|[0-9]+"
)
_NODE_KEYS = ["host", "template"]
_COUNT_COLUMNS = ["urls", "labels", "bad"]
# Memory overhead per path in a task, excluding the path's characters.
_SHAPE_BYTES = 64
_SHAPES_PER_BATCH = 4096


class Rule(NamedTuple):
    """An allow or block rule for paths starting with `path` on `host` and all its subdomains."""

    verdict: Literal["allow", "block"]
    host: str
    path: str = "/"


def filter_urls(
    pages: DataFrame,
    rules: Sequence[Rule] = (),
    settings: TemplateSettings = TemplateSettings(),
) -> DataFrame:
    """Classify each row's `url`, training on the boolean `unwanted` label (null if unlabelled).

    Returns `page_id`, `host`, `path`, `rule`, `verdict` (`allow` or `block`), `template` and `purity`.
    The longest matching rule takes precedence, with ties broken by list order, and its verdict also overrides
    the URL's label. A URL that matches no rule is blocked if its template's purity (the smoothed fraction of
    unwanted labels) is at least `settings.reject_purity`.

    Every input row, including duplicates and rows without an id, is counted and produces one output row.
    Empty input produces empty output. A null or malformed URL has an empty host and path. With no labels
    or rules, all URLs are allowed.
    """
    url = col("url")
    urls = pages.select(
        "page_id", "unwanted", url_host(url).alias("host"), url_path(url).alias("path")
    )
    urls = urls.withColumns(
        {
            "fit": _longest_matching_rule(rules),
            "shape": regexp_replace("path", _VARIABLE_TOKEN_PATTERN, WILDCARD),
        }
    )
    label = coalesce(col("fit.verdict") == "block", "unwanted")
    shapes = urls.groupBy("host", "shape").agg(
        F.count("*").alias("urls"),
        F.count(label).alias("labels"),
        count_if(label).alias("bad"),
    )
    predicted_verdict = when(
        col("purity") >= settings.reject_purity, "block"
    ).otherwise("allow")
    return join_lookup(
        urls, _score_path_shapes(shapes, settings), ["host", "shape"]
    ).select(
        "page_id",
        "host",
        "path",
        "fit.rule",
        coalesce("fit.verdict", predicted_verdict).alias("verdict"),
        "template",
        "purity",
    )


def _longest_matching_rule(rules: Sequence[Rule]) -> Column:
    dotted_host = concat(lit("."), "host")
    matches = [
        when(
            dotted_host.endswith(f".{rule.host}") & col("path").startswith(rule.path),
            struct(
                lit(rule.host + rule.path).alias("rule"),
                lit(rule.verdict).alias("verdict"),
            ),
        )
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    return coalesce(*matches, lit(None).cast("struct<rule: string, verdict: string>"))


def _score_path_shapes(shapes: DataFrame, settings: TemplateSettings) -> DataFrame:
    """Compute the `template` and `purity` for each host and path shape."""
    paths = stage_as_parquet(shapes.withColumn("template", lit("")), "url_shapes")
    small_node_dfs = []
    completed_dfs = []
    is_large = (F.sum(length("shape") + _SHAPE_BYTES) > settings.task_bytes) & (
        F.count("*") > 1
    )
    segments = split(substr("shape", lit(2)), "/")
    for level in count():
        large_nodes = LookupTable(
            paths.groupBy(*_NODE_KEYS)
            .agg(is_large.alias("large"))
            .where("large")
            .drop("large"),
            _NODE_KEYS,
        )
        small_node_dfs.append(
            large_nodes.join(paths, "left_anti").withColumn("level", lit(level))
        )
        if large_nodes.is_empty:
            break
        paths = large_nodes.join(paths, "left_semi").withColumn(
            "segment", get(segments, level)
        )
        paths = join_lookup(
            paths, _assign_branches(paths, settings), [*_NODE_KEYS, "segment"]
        )
        paths = paths.withColumn("template", concat_ws("/", "template", "branch")).drop(
            "segment", "branch"
        )
        paths = stage_as_parquet(paths, "url_shapes")
        completed_dfs.append(paths.where(size(segments) == level + 1))
        paths = paths.where(size(segments) > level + 1)
    subtree_paths = _complete_templates_in_partitions(
        reduce(DataFrame.unionByName, small_node_dfs), settings
    )
    paths = stage_as_parquet(
        reduce(DataFrame.unionByName, completed_dfs, subtree_paths), "url_shapes"
    )
    prior = settings.prior_unwanted + settings.prior_wanted
    purity = (F.sum("bad") + settings.prior_unwanted) / (F.sum("labels") + prior)
    templates = paths.groupBy(*_NODE_KEYS).agg(purity.alias("purity"))
    return join_lookup(paths, templates, _NODE_KEYS).select(
        "host", "shape", "template", "purity"
    )


def _complete_templates_in_partitions(
    paths: DataFrame, settings: TemplateSettings
) -> DataFrame:
    """Extend each row's `template` from its first `level` segments to the full path."""

    def complete_node(rows: list[dict]) -> Iterator[dict]:
        shapes = [
            PathShape(
                row["shape"][1:].split("/")[row["level"] :],
                *map(row.get, _COUNT_COLUMNS),
            )
            for row in rows
        ]
        for row, branches in zip(rows, build_subtree(shapes, settings)):
            yield row | {"template": "/".join([row["template"], *branches])}

    def complete_partition(batches: RecordBatches) -> Iterator[pa.RecordBatch]:
        nodes = groupby(
            (row for batch in batches for row in batch.to_pylist()),
            itemgetter(*_NODE_KEYS),
        )
        completed_rows = (row for _, rows in nodes for row in complete_node(list(rows)))
        while chunk := list(islice(completed_rows, _SHAPES_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk).drop_columns(["level"])

    paths_by_node = repartition_across_cores(paths, *_NODE_KEYS).sortWithinPartitions(
        *_NODE_KEYS
    )
    return paths_by_node.mapInArrow(
        complete_partition, paths.drop("level").schema.toNullable()
    )


def _assign_branches(paths: DataFrame, settings: TemplateSettings) -> DataFrame:
    """Map each `segment` under each node to its `branch`."""
    sums = [F.sum(name).alias(name) for name in _COUNT_COLUMNS]
    branch_name = when(col("urls") >= settings.min_urls, col("segment")).otherwise(
        WILDCARD
    )
    segments = (
        paths.groupBy(*_NODE_KEYS, "segment").agg(*sums).withColumn("name", branch_name)
    )
    siblings = (
        segments.groupBy(*_NODE_KEYS, "name")
        .agg(*sums)
        .where(col("labels") >= settings.min_labels)
    )
    merged = join_lookup(
        segments,
        _merge_similar_branches(staged(siblings), settings),
        [*_NODE_KEYS, "name"],
        "left",
    )
    return merged.select(
        *_NODE_KEYS, "segment", coalesce("merged_name", "name").alias("branch")
    )


def _merge_similar_branches(
    siblings: DataFrame, settings: TemplateSettings
) -> DataFrame:
    """Merge each branch into the sibling band with the most labels among those not significantly different from it.

    A merged branch is named after its first and last members, e.g. `{en..fr}`.
    """
    siblings = siblings.withColumn(
        "band", floor(BANDS * col("bad") / col("labels") + 0.5)
    )
    bands = siblings.groupBy(*_NODE_KEYS, "band").agg(
        F.sum("labels").alias("labels"), F.sum("bad").alias("bad")
    )
    bands = bands.groupBy(*_NODE_KEYS).agg(
        collect_list(struct("labels", "bad", "band")).alias("bands")
    )

    def is_similar(other: Column) -> Column:
        return (other["band"] == col("band")) | (
            _chi_squared(other) <= settings.critical_value
        )

    joined = join_lookup(siblings, bands, _NODE_KEYS)
    joined = joined.select(
        *_NODE_KEYS,
        "name",
        array_max(F.filter("bands", is_similar))["band"].alias("band"),
    )
    merged_names = joined.groupBy(*_NODE_KEYS, "band").agg(
        when(
            F.count("*") > 1, format_string("{%s..%s}", F.min("name"), F.max("name"))
        ).alias("merged_name")
    )
    return join_lookup(joined, merged_names, [*_NODE_KEYS, "band"]).drop("band")


def _chi_squared(other: Column) -> Column:
    """Return Pearson's chi-squared statistic for this row's labels against `other`, or 0 if all labels are equal."""
    n_labels = col("labels")
    n_unwanted = col("bad")
    pooled_rate = (n_unwanted + other["bad"]) / (n_labels + other["labels"])
    variance = pooled_rate * (1 - pooled_rate) * (1 / n_labels + 1 / other["labels"])
    return coalesce(
        try_divide(
            (n_unwanted / n_labels - other["bad"] / other["labels"]) ** 2, variance
        ),
        lit(0.0),
    )
