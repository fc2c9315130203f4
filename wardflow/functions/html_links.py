"""Extract links from HTML pages using built-in expressions, so that page content stays in the JVM."""

import html
import json
from html.entities import html5

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardflow.functions.expressions import let

_SPACE = r"\t\n\f\r "
_NAME_END = rf"(?=[{_SPACE}/>])"
_EQUALS = rf"[{_SPACE}]*+=[{_SPACE}]*+"
_ATTRIBUTE = rf"""[^{_SPACE}/>][^{_SPACE}/=>]*+(?:{_EQUALS}(?:"[^"]*+"?+|'[^']*+'?+|[^{_SPACE}>]*+))?+"""
_ATTRIBUTES = rf"(?:[{_SPACE}/]++|{_ATTRIBUTE})*+"
_HREF = (
    rf"""href(?=[{_SPACE}/=>])(?:{_EQUALS}["']?+)?+"""
    rf"""((?<=href)|(?<=")[^"]*+|(?<=')[^']*+|[^{_SPACE}>]*+)["']?+"""
)

# Match each markup construct in full, so that anchors embedded in comments, scripts or other tags are skipped.
_COMMENT = r"!--(?:-?>|.*?(?:--!?>|\z))"
_SCRIPT_OR_STYLE = rf"(script|style){_NAME_END}{_ATTRIBUTES}.*?(?=</\1{_NAME_END}|\z)"
_ANCHOR = rf"a{_NAME_END}(?={_ATTRIBUTES}>)(?:[{_SPACE}/]++|{_HREF}|{_ATTRIBUTE})*+"
_OTHER_TAG = rf"/?[a-z][^{_SPACE}/>]*+{_ATTRIBUTES}"
_DECLARATION = r"[!?/][^>]*+"
_MARKUP = (
    rf"(?is)<(?:{_COMMENT}|{_SCRIPT_OR_STYLE}|{_ANCHOR}|{_OTHER_TAG}|{_DECLARATION})"
)
_HREF_GROUP = 2

# In an attribute, a name without a semicolon is not an entity when followed by "=", as in "?a=1&copy=2".
_ENTITY = r"\A&(#[xX][0-9a-fA-F]++;?|#[0-9]++;?|[a-zA-Z0-9]++(?:;|(?!=)))"
# Lookup table for named entities and for the numeric references that HTML interprets as Windows-1252.
_ENTITY_TEXTS = json.dumps(
    html5 | {f"#{code}": html.unescape(f"&#{code};") for code in range(0x80, 0xA0)}
)


def hrefs(page: Column | str) -> Column:
    """Extract each ``<a>`` tag's non-empty href, undecoded and in document order. If a tag has several, use the last."""
    return F.array_remove(F.regexp_extract_all(page, F.lit(_MARKUP), _HREF_GROUP), "")


def decode_entities(value: Column) -> Column:
    """Decode named and numeric HTML entities in an attribute value."""
    decoded = F.array_join(
        F.transform(F.split(value, "(?=&)"), _decode_leading_entity), ""
    )
    needs_full_decode = F.replace(value, F.lit("&amp;")).contains("&")
    return F.when(needs_full_decode, decoded).otherwise(
        F.replace(value, F.lit("&amp;"), F.lit("&"))
    )


def _decode_leading_entity(piece: Column) -> Column:
    entity = F.regexp_extract(piece, _ENTITY, 1)
    digits = F.regexp_extract(entity, r"#[xX]?0*(\w{1,8})", 1)
    code_point = (
        F.when(entity.rlike("#[xX]"), F.conv(digits, 16, 10))
        .otherwise(digits)
        .try_cast("bigint")
    )

    def resolve_entity(code_point: Column) -> Column:
        lookup_key = F.coalesce(F.concat(F.lit("#"), code_point.cast("string")), entity)
        mapped_text = F.try_element_at(
            F.from_json(F.lit(_ENTITY_TEXTS), "map<string,string>"), lookup_key
        )
        is_valid = code_point.between(1, 0x10FFFF) & ~code_point.between(0xD800, 0xDFFF)
        character = F.decode(F.unhex(F.lpad(F.hex(code_point), 8, "0")), "UTF-32")
        return F.coalesce(
            mapped_text,
            F.when(is_valid, character).when(code_point.isNotNull(), "\ufffd"),
        )

    return F.coalesce(
        F.concat(let(code_point, resolve_entity), F.regexp_replace(piece, _ENTITY, "")),
        piece,
    )
