"""Column expressions for URLs, following RFC 3986. No percent-encoding or decoding is applied."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardflow.functions.expressions import let

_SCHEME_PATTERN = r"[A-Za-z][A-Za-z0-9+.-]*+:"
# Capture groups: scheme with authority, path, query with fragment.
_URL_PARTS_PATTERN = rf"(?s)\A((?:{_SCHEME_PATTERN})?+(?://[^/?#]*+)?+)([^?#]*+)(.*)"


def resolve_url(base: Column, href: Column) -> Column:
    """Resolve ``href`` against ``base`` to an absolute URL."""
    origin = F.regexp_extract(base, _URL_PARTS_PATTERN, 1)
    joined = (
        F.when(href.rlike(rf"\A{_SCHEME_PATTERN}"), href)
        .when(
            href.startswith("//"),
            F.concat(F.regexp_extract(base, rf"\A{_SCHEME_PATTERN}", 0), href),
        )
        .when(href.startswith("/"), F.concat(origin, href))
        .when(
            base.rlike(rf"\A(?:{_SCHEME_PATTERN})?//[^/?#]*+(?!/)"),
            F.concat(origin, F.lit("/"), href),
        )
        .otherwise(
            F.concat(
                F.regexp_extract(base, rf"\A(?:[^?#]*/|{_SCHEME_PATTERN})", 0), href
            )
        )
    )
    return (
        F.when(
            (href == "") | href.startswith("#"), F.concat(strip_fragment(base), href)
        )
        .when(
            href.startswith("?"),
            F.concat(F.substring_index(strip_fragment(base), "?", 1), href),
        )
        .otherwise(let(joined, _remove_dot_segments))
    )


def strip_fragment(url: Column) -> Column:
    return F.substring_index(url, "#", 1)


def last_segment(url: Column | str) -> Column:
    return F.substring_index(url, "/", -1)


def _remove_dot_segments(url: Column) -> Column:
    def apply_segment(path: Column, segment: Column) -> Column:
        parent = F.regexp_replace(path, r"/?[^/]*\z", "")
        return (
            F.when(segment == "/.", path)
            .when(segment == "/..", parent)
            .otherwise(F.concat(path, segment))
        )

    origin, path, query_and_fragment = (
        F.regexp_extract(url, _URL_PARTS_PATTERN, group) for group in (1, 2, 3)
    )
    terminated_path = F.regexp_replace(path, r"(?<![^/])\.\.?\z", "$0/")
    segments = F.split(
        F.regexp_replace(terminated_path, r"\A(?:\.\.?/)++", ""), "(?=/)"
    )
    normalized = F.concat(
        origin, F.aggregate(segments, F.lit(""), apply_segment), query_and_fragment
    )
    return F.when(
        url.contains("/.") | url.contains(":.") | url.startswith("."), normalized
    ).otherwise(url)
