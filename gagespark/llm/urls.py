"""Column expressions for parsing and normalising URLs."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    lit,
    lower,
    regexp_extract,
    regexp_replace,
    regexp_substr,
    sort_array,
    split,
    substring_index,
    translate,
    when,
)

# Captures the host, path and query after the first `://`.
_URL_PARTS_PATTERN = r"://([^/?#]*)([^?#]*)\??([^#]*)"
# Query parameters used only for visitor tracking.
_TRACKING_PARAM_PATTERN = r"^(utm_[a-z]+|gclid|fbclid|msclkid)(=|$)"


def url_host(url: Column) -> Column:
    """Extract the host, from the first `://` up to `/`, `?` or `#`, with A-Z lowercased. Empty if absent."""
    return translate(_extract_url_part(url, 1), ascii_uppercase, ascii_lowercase)


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to `?` or `#`. Empty if absent."""
    return _extract_url_part(url, 2)


def canonical_url(url: Column) -> Column:
    """Normalise a URL to its canonical form, or return null if it has no scheme or host.

    The scheme and host are lowercased. User info, default ports, fragments and tracking parameters
    are dropped, an empty path becomes `/`, and the remaining parameters are sorted.
    """
    scheme = lower(regexp_extract(url, r"^([A-Za-z][A-Za-z0-9+.-]*)://", 1))
    raw_origin = concat(scheme, lit("://"), substring_index(url_host(url), "@", -1))
    origin = regexp_replace(raw_origin, r"^(http://.*):80$|^(https://.*):443$", "$1$2")
    path = regexp_replace(url_path(url), "^$", "/")
    parameters = F.filter(
        split(_extract_url_part(url, 3), "&"),
        lambda param: (param != "") & ~param.rlike(_TRACKING_PARAM_PATTERN),
    )
    query = regexp_replace(array_join(sort_array(parameters), "&"), "^(?=.)", "?")
    valid_origin = regexp_substr(origin, lit("^[^:]+://.(?s:.*)"))
    return concat(valid_origin, path, when(url.contains("?"), query).otherwise(""))


def _extract_url_part(url: Column, group: int) -> Column:
    return regexp_extract(coalesce(url, lit("")), _URL_PARTS_PATTERN, group)
