"""Score a page's containers, identify them by normalized DOM paths, and extract their text.

Only a tag, a role or a hiding style excludes an element outright. Element names only lower the score of a
subtree, so a misleading name cannot discard the article. Within the selected container, elements clearly
named as boilerplate are removed. Link lists and ambiguously named blocks are only boilerplate candidates,
and are kept unless they recur.
"""

import re
from collections.abc import Collection, Iterator, Sequence
from functools import cached_property
from itertools import groupby, takewhile
from typing import NamedTuple

import xxhash

from gagespark.llm.element_names import (
    BoilerplateLikelihood,
    has_content_name,
    normalize_names,
    has_boilerplate_name,
    get_element_names,
    suspicion,
)
from gagespark.llm.html_tree import BLOCK_TAGS, HEADING_TAGS, HtmlTree

_CONTAINER_TAGS = frozenset("article body center div form main section td".split())
# Tags and ARIA roles that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer header menu nav object select svg template video".split()
)
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split()
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)

# Fraction of a container's score that propagates to the enclosing container.
_INHERITED_SCORE_FACTOR = 0.6
_CONTENT_BONUS = 1.5
_SUSPICION_WEIGHTS = {
    BoilerplateLikelihood.NONE: 1.0,
    BoilerplateLikelihood.HINTED: 0.5,
    BoilerplateLikelihood.NAMED: 0.02,
}
# Minimum link count and link density for a list or container to be a possible menu.
_MIN_MENU_LINKS = 3
_MIN_MENU_LINK_RATIO = 0.8
_MENU_TAGS = frozenset("div ol section td ul".split())


class ExtractedText(NamedTuple):
    """A container's `text`, and the hashes of the boilerplate candidates it includes (`doubtful`)."""

    text: str
    doubtful: set[int]


class PageLayout:
    """A parsed page classified into content and boilerplate. Elements are identified by index in `elements`."""

    def __init__(self, html: str):
        tree = HtmlTree(html)
        self.elements = tree.elements
        self.runs = tree.runs
        self.tags = [element.tag for element in self.elements]
        self.names = [get_element_names(element) for element in self.elements]
        self.worded = [run for run in self.runs if not run.text.isspace()]
        text_lengths = [0] * len(self.elements)
        for run in self.worded:
            text_lengths[run.element] += len(run.text.strip())
        in_link = self._inherited(
            [
                element.tag == "a" and "href" in element.attributes
                for element in self.elements
            ]
        )
        self.ruled_out = self._inherited(self._furniture())
        self.own_prose = [
            0 if is_link or excluded else length
            for length, is_link, excluded in zip(text_lengths, in_link, self.ruled_out)
        ]
        self.link_lists = self._link_lists(text_lengths, in_link)
        self.suspicions = self._suspicions()
        self.scores = self._scores()

    def best_container(self) -> int | None:
        """Select the article container using this page alone, or None if it has no prose. Ties go to the last."""
        best = max(reversed(range(len(self.scores))), key=self.scores.__getitem__)
        if not self.scores[best]:
            return None
        ancestors = [
            idx for idx in self._outwards_to_furniture(best) if self.scores[idx]
        ]
        article = next((idx for idx in ancestors if self.tags[idx] == "article"), None)
        if article is not None:
            return article
        # Prefer a wrapper that adds only headings, since it contains the article's headline.
        in_heading = self._inherited([tag in HEADING_TAGS for tag in self.tags])
        body_lengths = self._readable(
            [
                0 if is_heading else length
                for length, is_heading in zip(self.own_prose, in_heading)
            ]
        )
        prose_lengths = self._readable(self.own_prose)
        wrappers = (
            idx for idx in ancestors if idx and body_lengths[idx] == body_lengths[best]
        )
        return next(
            (idx for idx in wrappers if prose_lengths[idx] > prose_lengths[best]), best
        )

    def path(self, container: int) -> str:
        """Return the path of tags and names from the body to a container, e.g. `body div.page article.post-*`."""
        ancestor_steps = [self._step(idx) for idx in self._outwards(container)][1:]
        return " ".join([*reversed(ancestor_steps), self._last_step(container)])

    @cached_property
    def path_marks(self) -> dict[int, int]:
        """The path hash of each container that has prose, keyed by element index."""
        prose_lengths = self._totals(self.own_prose)
        prefix_hashes = {}
        path_hashes = {}
        for idx, element in enumerate(self.elements):
            if prose_lengths[idx]:
                parent_hash = prefix_hashes.get(element.parent, 0)
                prefix_hashes[idx] = _mark(self._step(idx), parent_hash)
                if self.scores[idx]:
                    path_hashes[idx] = _mark(self._last_step(idx), parent_hash)
        return path_hashes

    @cached_property
    def doubtful(self) -> dict[int, int]:
        """The text hash of each boilerplate candidate, keyed by element index."""
        hinted = {
            idx
            for idx, level in enumerate(self.suspicions)
            if level == BoilerplateLikelihood.HINTED
        }
        return {
            idx: self._text_mark(idx)
            for idx in hinted | self.link_lists
            if not self.ruled_out[idx]
        }

    def container_at(self, path_hash: int | None) -> int | None:
        """Return the top-scoring container with this path hash, or None if none has prose. Ties go to the first."""
        matches = (
            idx
            for idx, container_hash in self.path_marks.items()
            if container_hash == path_hash
        )
        return max(matches, key=self.scores.__getitem__, default=None)

    def read(
        self, container: int, recurring_hashes: Collection[int] = ()
    ) -> ExtractedText:
        """Extract the text of a container and its related siblings, with boilerplate removed.

        A boilerplate candidate is dropped if its hash is in `recurring_hashes`, or if it also appears outside the
        article. A link list is also dropped if it precedes all prose, or if the container is the whole body.
        """
        siblings = self._companions(container)
        in_scope = self._inherited(
            [idx == container or idx in siblings for idx in range(len(self.tags))]
        )
        candidates = {
            idx: text_hash
            for idx, text_hash in self.doubtful.items()
            if in_scope[idx] and idx != container
        }
        candidates |= {idx: self._text_mark(idx) for idx in siblings}
        outside_candidates = (
            self.doubtful.keys() - candidates.keys() - set(self._outwards(container))
        )
        boilerplate_hashes = {self.doubtful[idx] for idx in outside_candidates}.union(
            recurring_hashes
        )
        first_prose_idx = next(
            run.element
            for run in self.worded
            if in_scope[run.element] and self.own_prose[run.element]
        )
        menus = {
            idx for idx in self.link_lists if idx < first_prose_idx or container == 0
        }

        def should_drop(idx: int) -> bool:
            return (
                self.suspicions[idx] == BoilerplateLikelihood.NAMED
                or idx in menus
                or candidates.get(idx) in boilerplate_hashes
            )

        drop_mask = self._inherited(
            [
                selected and idx != container and should_drop(idx)
                for idx, selected in enumerate(in_scope)
            ]
        )
        keep_mask = [
            selected and not (dropped or excluded)
            for selected, dropped, excluded in zip(in_scope, drop_mask, self.ruled_out)
        ]
        runs = (run for run in self.runs if keep_mask[run.element])
        blocks = (
            "".join(run.text for run in block)
            for _, block in groupby(runs, lambda run: run.paragraph)
        )
        text = "\n\n".join(filter(None, (" ".join(block.split()) for block in blocks)))
        return ExtractedText(
            text,
            {
                text_hash
                for idx, text_hash in candidates.items()
                if keep_mask[idx] and text_hash
            },
        )

    def _companions(self, container: int) -> set[int]:
        """Find siblings with the same tag and names, plus lead and standalone blocks within a content area."""
        parent = self.elements[container].parent
        tag = self.tags[container]
        names = self.names[container]
        if tag not in ("div", "section"):
            return set()
        in_content_area = self.tags[parent] == "main" or has_content_name(
            self.names[parent]
        )

        def is_related(idx: int) -> bool:
            if (self.tags[idx], self.names[idx]) == (tag, names) and (
                names or tag == "section"
            ):
                return True
            is_lead_or_standalone = (
                idx < container or self.tags[idx] not in _CONTAINER_TAGS
            )
            is_suspect = self.suspicions[idx] or idx in self.link_lists
            return (
                in_content_area
                and not is_suspect
                and (is_lead_or_standalone or has_content_name(self.names[idx]))
            )

        siblings = (
            idx for idx, element in enumerate(self.elements) if element.parent == parent
        )
        return set(filter(is_related, siblings)) - {0, container}

    def _furniture(self) -> list[bool]:
        """Flag boilerplate by tag, role or style, except wrappers of `main` and article headers with a heading."""
        is_boilerplate = [
            element.tag in _BOILERPLATE_TAGS
            or _is_hidden_or_boilerplate(element.attributes)
            for element in self.elements
        ]
        if "main" in self.tags:
            for idx in self._outwards(self.tags.index("main")):
                is_boilerplate[idx] = False
        if "header" in self.tags:
            for heading_parent in (
                element.parent
                for element in self.elements
                if element.tag in HEADING_TAGS
            ):
                is_boilerplate[heading_parent] &= not (
                    self.tags[heading_parent] == "header"
                    and self._in_article[heading_parent]
                )
        return is_boilerplate

    def _link_lists(
        self, text_lengths: Sequence[int], in_link: Sequence[bool]
    ) -> set[int]:
        """Find link lists bottom-up, so that a list's links do not also count toward its ancestors."""
        text_chars = list(text_lengths)
        link_chars = [
            length * is_link for length, is_link in zip(text_lengths, in_link)
        ]
        link_counts = [int(tag == "a") for tag in self.tags]
        link_lists = set()
        for idx in range(len(self.tags) - 1, 0, -1):
            mostly_links = (
                link_counts[idx] >= _MIN_MENU_LINKS
                and link_chars[idx] >= _MIN_MENU_LINK_RATIO * text_chars[idx]
            )
            if mostly_links and self.tags[idx] in _MENU_TAGS:
                link_lists.add(idx)
            elif not self.ruled_out[idx]:
                for counts in (text_chars, link_chars, link_counts):
                    counts[self.elements[idx].parent] += counts[idx]
        return link_lists

    def _suspicions(self) -> list[BoilerplateLikelihood]:
        """Infer boilerplate likelihoods from names, skipping code, mid-sentence elements and article wrappers."""
        levels = [BoilerplateLikelihood.NONE] * len(self.tags)
        suspects = [
            idx
            for idx, names in enumerate(self.names)
            if self.tags[idx] == "form" or any(map(suspicion, names))
        ]
        if not suspects:
            return levels
        prose_lengths = self._totals(self.own_prose)
        in_code = self._inherited([tag in ("pre", "code") for tag in self.tags])
        landmark_counts = self._totals([tag in ("main", "h1") for tag in self.tags])
        article_counts = self._totals([tag == "article" for tag in self.tags])

        def contains_article_or_headline(idx: int) -> bool:
            has_most_prose = 2 * prose_lengths[idx] > prose_lengths[0]
            if has_boilerplate_name(self.names[idx]):
                return bool(landmark_counts[idx]) and (
                    has_most_prose or self.tags[idx] == "article"
                )
            return bool(
                landmark_counts[idx]
                and (has_most_prose or self._in_article[idx])
                or article_counts[idx]
                and has_most_prose
            )

        for idx in suspects:
            if not (
                in_code[idx]
                or self._is_in_sentence(idx)
                or contains_article_or_headline(idx)
            ):
                levels[idx] = self._suspicion(
                    idx, only_links=idx in self.link_lists or not prose_lengths[idx]
                )
        return levels

    def _suspicion(self, idx: int, only_links: bool) -> BoilerplateLikelihood:
        """Classify one element. An article that also has a content name, e.g. `post sponsored`, is at most HINTED."""
        if self.tags[idx] == "form":
            return BoilerplateLikelihood.NAMED
        heading = self._opening_heading(idx)
        levels = {name: suspicion(name, heading) for name in self.names[idx]}
        level = max(levels.values())
        unflagged_names = [name for name in levels if not levels[name]]
        if self.tags[idx] == "article" and has_content_name(unflagged_names):
            return min(level, BoilerplateLikelihood.HINTED)
        return BoilerplateLikelihood.NAMED if level and only_links else level

    def _scores(self) -> list[float]:
        """Score each container by prose length, discounted by nesting depth and boilerplate likelihood."""
        weights = [_SUSPICION_WEIGHTS[level] for level in self.suspicions]
        for idx, element in enumerate(self.elements):
            weights[idx] = min(weights[idx], weights[element.parent])
        subtree_scores = list(map(float, self.own_prose))
        scores = [0.0] * len(weights)
        h1_parents = {
            element.parent for element in self.elements if element.tag == "h1"
        }
        for idx, element in reversed(list(enumerate(self.elements))):
            if element.tag in _CONTAINER_TAGS:
                has_content_hint = element.tag in (
                    "article",
                    "main",
                ) or has_content_name(self.names[idx])
                bonus = _CONTENT_BONUS if has_content_hint or idx in h1_parents else 1
                scores[idx] = subtree_scores[idx] * bonus * weights[idx]
                subtree_scores[idx] *= _INHERITED_SCORE_FACTOR
            if self.suspicions[idx] != BoilerplateLikelihood.NAMED:
                subtree_scores[element.parent] += (
                    subtree_scores[idx] * _SUSPICION_WEIGHTS[self.suspicions[idx]]
                )
        return scores

    @cached_property
    def _in_article(self) -> list[bool]:
        return self._inherited([tag == "article" for tag in self.tags])

    @cached_property
    def _run_spans(self) -> tuple[list[int], list[int]]:
        """The start and exclusive end index into `worded` of the text runs in each element's subtree."""
        starts = [len(self.worded)] * len(self.tags)
        ends = [0] * len(self.tags)
        for run_idx, run in enumerate(self.worded):
            starts[run.element], ends[run.element] = (
                min(starts[run.element], run_idx),
                run_idx + 1,
            )
        for idx in range(len(self.tags) - 1, 0, -1):
            parent = self.elements[idx].parent
            starts[parent], ends[parent] = min(starts[parent], starts[idx]), max(
                ends[parent], ends[idx]
            )
        return starts, ends

    @cached_property
    def _text_hashes(self) -> list[int]:
        hashes = [0] * len(self.tags)
        for run in self.worded:
            hashes[run.element] += _mark(run.text.strip())
        return self._totals(hashes)

    def _text_mark(self, idx: int) -> int:
        return self._text_hashes[idx] % 2**63

    def _is_in_sentence(self, idx: int) -> bool:
        """Return whether an inline element shares a paragraph with text outside it."""
        if self.tags[idx] in BLOCK_TAGS:
            return False
        boundaries = [
            bounds[idx]
            for bounds in self._run_spans
            if 0 < bounds[idx] < len(self.worded)
        ]
        return any(
            self.worded[boundary - 1].paragraph == self.worded[boundary].paragraph
            for boundary in boundaries
        )

    def _opening_tag(self, idx: int) -> str | None:
        return next(
            (
                child.tag
                for child in self.elements[idx + 1 : idx + 2]
                if child.parent == idx
            ),
            None,
        )

    def _opening_heading(self, idx: int) -> str:
        if self._opening_tag(idx) not in HEADING_TAGS:
            return ""
        start, end = (bounds[idx + 1] for bounds in self._run_spans)
        return " ".join(run.text for run in self.worded[start:end])

    def _step(self, idx: int) -> str:
        return ".".join([self.tags[idx], *normalize_names(self.names[idx])])

    def _last_step(self, idx: int) -> str:
        """Return the final path step, disambiguating an unnamed container by its first child's tag, e.g. `div>h1`."""
        step = self._step(idx)
        first_child_tag = self._opening_tag(idx)
        return (
            f"{step}>{first_child_tag}"
            if first_child_tag and step in ("div", "section", "td")
            else step
        )

    def _outwards(self, idx: int) -> Iterator[int]:
        while idx:
            yield idx
            idx = self.elements[idx].parent
        yield 0

    def _outwards_to_furniture(self, idx: int) -> Iterator[int]:
        """Iterate over the element and its ancestors, stopping before the first one named as boilerplate."""
        return takewhile(
            lambda ancestor: self.suspicions[ancestor] != BoilerplateLikelihood.NAMED,
            self._outwards(idx),
        )

    def _inherited(self, flags: list[bool]) -> list[bool]:
        """Propagate each element's flag to its descendants, in place."""
        for idx, element in enumerate(self.elements):
            flags[idx] |= flags[element.parent]
        return flags

    def _totals(
        self, values: Sequence[int], excluded: Collection[int] = ()
    ) -> list[int]:
        """Sum `values` over each element's subtree. Subtrees rooted in `excluded` do not count toward ancestors."""
        totals = list(values)
        for idx in range(len(totals) - 1, 0, -1):
            if idx not in excluded:
                totals[self.elements[idx].parent] += totals[idx]
        return totals

    def _readable(self, values: Sequence[int]) -> list[int]:
        return self._totals(
            values,
            {
                idx
                for idx, level in enumerate(self.suspicions)
                if level == BoilerplateLikelihood.NAMED
            },
        )


def _mark(text: str, seed: int = 0) -> int:
    return xxhash.xxh3_64_intdigest(text.encode(), seed) >> 1


def _is_hidden_or_boilerplate(attributes: dict[str, str]) -> bool:
    return bool(attributes) and (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or attributes.get("role") in _BOILERPLATE_ROLES
        or _HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")) is not None
    )
