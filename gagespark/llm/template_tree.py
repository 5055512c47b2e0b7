"""Branching rules for the URL path template tree, and in-memory construction of a subtree within one task."""

import math
from collections import defaultdict
from collections.abc import Callable, Hashable, Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

WILDCARD = "*"
# Siblings are bucketed into this many bands by their unwanted rate, which bounds the comparisons per branch.
BANDS = 20


@dataclass(frozen=True)
class TemplateSettings:
    """Settings for building and scoring the template tree."""

    # A path segment with fewer URLs than this under its parent is treated as a wildcard.
    min_urls: int = 5
    # A branch with fewer labels than this has too little evidence to be merged.
    min_labels: int = 5
    # Siblings differ significantly if their chi-squared statistic exceeds this; 3.84 is the 5% level.
    critical_value: float = 3.84
    # Pseudocounts added to each template's label counts for smoothing.
    prior_unwanted: float = 1.0
    prior_wanted: float = 2.0
    # A template is rejected if its smoothed fraction of unwanted URLs is at least this value.
    reject_purity: float = 0.8
    # A subtree is built in a single task if its distinct paths fit in this many bytes. Does not affect the result.
    task_bytes: int = 8 * 2**20


class PathShape(NamedTuple):
    """The remaining `segments` of a path, with its counts of `urls`, `labels` and `bad` labels."""

    segments: Sequence[str]
    urls: int
    labels: int
    bad: int


class _Evidence(NamedTuple):
    labels: int
    bad: int

    @classmethod
    def of(cls, items: Sequence) -> "_Evidence":
        return cls(sum(item.labels for item in items), sum(item.bad for item in items))

    def band(self) -> int:
        return math.floor(BANDS * self.bad / self.labels + 0.5)

    def chi_squared(self, other: "_Evidence") -> float:
        pooled_rate = (self.bad + other.bad) / (self.labels + other.labels)
        variance = (
            pooled_rate * (1 - pooled_rate) * (1 / self.labels + 1 / other.labels)
        )
        return (
            variance
            and (self.bad / self.labels - other.bad / other.labels) ** 2 / variance
        )


def build_subtree(
    shapes: Sequence[PathShape], settings: TemplateSettings
) -> list[list[str]]:
    """Build the subtree under one node and return the full sequence of branches for each path."""
    branch_paths = [[] for _ in shapes]
    stack = [(0, range(len(shapes)))]
    while stack:
        depth, indices = stack.pop()
        indices = [i for i in indices if depth < len(shapes[i].segments)]
        by_segment = _group_by(
            (shapes[i] for i in indices), lambda shape: shape.segments[depth]
        )
        branches = _assign_branches(by_segment, settings)
        for i in indices:
            branch_paths[i].append(branches[shapes[i].segments[depth]])
        stack.extend(
            (depth + 1, group)
            for group in _group_by(indices, lambda i: branch_paths[i][-1]).values()
        )
    return branch_paths


def _assign_branches(
    by_segment: Mapping[str, list[PathShape]], settings: TemplateSettings
) -> dict[str, str]:
    """Map each path segment under one node to its branch name."""
    names, by_name = {}, defaultdict(list)
    for segment, shapes in by_segment.items():
        names[segment] = (
            segment
            if sum(shape.urls for shape in shapes) >= settings.min_urls
            else WILDCARD
        )
        by_name[names[segment]] += shapes
    evidence = {name: _Evidence.of(shapes) for name, shapes in by_name.items()}
    siblings = {
        name: counts
        for name, counts in evidence.items()
        if counts.labels >= settings.min_labels
    }
    bands = [
        (_Evidence.of(members), band)
        for band, members in _group_by(siblings.values(), _Evidence.band).items()
    ]

    def select_band(name: str) -> int:
        counts = siblings[name]
        threshold = settings.critical_value
        return max(
            (pool, band)
            for pool, band in bands
            if band == counts.band() or counts.chi_squared(pool) <= threshold
        )[1]

    merged_names = {}
    for group in _group_by(siblings, select_band).values():
        merged_names |= (
            dict.fromkeys(group, f"{{{min(group)}..{max(group)}}}")
            if len(group) > 1
            else {}
        )
    return {segment: merged_names.get(name, name) for segment, name in names.items()}


def _group_by(items: Iterable, key: Callable[..., Hashable]) -> dict[Hashable, list]:
    groups = defaultdict(list)
    for item in items:
        groups[key(item)].append(item)
    return groups
