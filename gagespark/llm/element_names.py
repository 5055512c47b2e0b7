"""Classify HTML elements as boilerplate or content by their class names and ID."""

import re
from enum import IntEnum
from functools import lru_cache

from gagespark.llm.html_tree import HEADING_TAGS, Element

# Words that indicate ads, notices and user comments, regardless of the rest of the name.
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts breadcrumb breadcrumbs comment comments consent cookie cookies "
    "disqus gdpr navbar newsletter pager pagination popup promo replies signup sponsor sponsored subscribe".split()
)
# Words that suggest boilerplate but also occur in the names of layout wrappers and article sections.
_AMBIGUOUS_WORDS = frozenset(
    "banner footer header login masthead menu modal nav navigation notice related reply share sharing sidebar social "
    "toolbar topbar widget".split()
)
# Words that only describe an element's position or container type.
_FILLER_WORDS = frozenset(
    "area article articles bar block bottom box btn button buttons col column container content entry global icons "
    "inner item items left link links list main media outer page post posts primary right secondary section site slot "
    "stories this tools top wrap wrapper".split()
)
_CONTENT_WORDS = frozenset("article body content entry main post story text".split())

# Classes that describe a state or topic, such as `has-sidebar` or `tag-cookies`, rather than the element's role.
_INCIDENTAL_CLASS_PATTERN = re.compile(
    r"^(?:is|no|tag|category|author)[-_]|(?:^|[-_])(?:has|with|and)[-_]"
)
_SERIAL_NUMBER_PATTERN = re.compile(r"(?<=[-_])[a-f]*[0-9][0-9a-f]*$|[0-9]{3,}")
_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


class BoilerplateLikelihood(IntEnum):
    """How likely an element is to be boilerplate: not at all, possibly (`related-work`) or very (`related-posts`)."""

    NONE = 0
    HINTED = 1
    NAMED = 2


def get_element_names(element: Element) -> list[str]:
    """Return the classes and ID that describe an element's role. Heading IDs only repeat the text and are skipped."""
    if not element.attributes:
        return []
    element_id = "" if element.tag in HEADING_TAGS else element.attributes.get("id", "")
    names = f"{element.attributes.get('class', '')} {element_id}".split()
    return [name for name in names if not _INCIDENTAL_CLASS_PATTERN.search(name)]


def suspicion(name: str, heading: str = "") -> BoilerplateLikelihood:
    """Return a name's boilerplate likelihood. A name that merely repeats its section's `heading` is not flagged."""
    words = _tokenize_name(name)
    if words.isdisjoint(_BOILERPLATE_WORDS) and words.isdisjoint(_AMBIGUOUS_WORDS):
        return BoilerplateLikelihood.NONE
    if not words - _BOILERPLATE_WORDS - _AMBIGUOUS_WORDS - _FILLER_WORDS:
        return BoilerplateLikelihood.NAMED
    if words.issubset(_WORD_PATTERN.findall(heading.lower())):
        return BoilerplateLikelihood.NONE
    return (
        BoilerplateLikelihood.HINTED
        if words.isdisjoint(_BOILERPLATE_WORDS)
        else BoilerplateLikelihood.NAMED
    )


def has_boilerplate_name(names: list[str]) -> bool:
    """Return whether any name indicates ads, notices or comments, which rules out a layout wrapper."""
    return any(_tokenize_name(name) & _BOILERPLATE_WORDS for name in names)


def has_content_name(names: list[str]) -> bool:
    """Return whether any name contains a word commonly used for article content."""
    return any(_tokenize_name(name) & _CONTENT_WORDS for name in names)


def normalize_names(names: list[str]) -> list[str]:
    """Return the sorted distinct names, with page-specific serial numbers replaced by `*`."""
    return sorted({_SERIAL_NUMBER_PATTERN.sub("*", name) for name in names})


@lru_cache(maxsize=4096)
def _tokenize_name(name: str) -> frozenset[str]:
    """Split a name like `ad-slot2` or `cookieBar` into lowercase words, ignoring generated parts like `x7ad3`."""
    parts = (part.rstrip("0123456789") for part in re.split("[-_]", name))
    return frozenset(
        word.lower()
        for part in parts
        if part.isalpha()
        for word in _WORD_PATTERN.findall(part)
    )
