"""Link and text extraction from HTML pages.

Each pattern consumes the input it has scanned even if the closing delimiter is missing, so a
malformed page costs no more to parse than a well-formed one. As in a browser, an unclosed comment,
script or style extends to the end of the page.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    arrays_zip,
    col,
    concat,
    lit,
    octet_length,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substring_index,
    transform,
    when,
)

_COMMENT = r"<!--.*?(?:-->|\z)"
_SCRIPT = r"<script(?=[\s/>]).*?(?:</script\s*+>|\z)"
_STYLE = r"<style(?=[\s/>]).*?(?:</style\s*+>|\z)"
_ENTITY = "(?i)&(?:[a-z][a-z0-9]*+|#[0-9]++|#x[0-9a-f]++);"
# An attribute name with an optional quoted or unquoted value. Values are never parsed as markup.
_ATTRIBUTE = r"""[^\s/>][^\s/>=]*+(?:\s*+=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>]*+))?+"""
_REST_OF_TAG = rf"(?:[\s/]++|{_ATTRIBUTE})*+>?"
_ANY_TAG = rf"</?[a-z][^\s/>]*+{_REST_OF_TAG}"
_LINK_TAG = rf"<a(?=[\s/>]){_REST_OF_TAG}"
_LINK_END = r"</a\s*+>"
_HREF = (
    rf"(?is)\A<a(?:[\s/]++|(?!href[\s/>=]){_ATTRIBUTE})*+href\s*+=\s*+([\"'])(.*?)\1"
)


def extract_link_tags(html: Column | str) -> Column:
    """Extract opening `<a>` tags, ignoring those inside comments, scripts and other tags."""
    markup = f"(?is){_COMMENT}|{_SCRIPT}|({_LINK_TAG})|{_ANY_TAG}"
    return array_remove(regexp_extract_all(html, lit(markup), 1), "")


def extract_link_spans(html: Column | str) -> Column:
    """Extract spans from an `<a>` to the next `</a>`, replacing all markup except `<a>` tags with spaces."""
    markup = f"(?is){_COMMENT}|{_SCRIPT}|({_LINK_TAG}|{_LINK_END})|{_ANY_TAG}"
    span = rf"(?is)({_LINK_TAG}(?:[^<]++|{_LINK_TAG}|(?!{_LINK_END})<)*+)(?:{_LINK_END})|{_LINK_TAG}.*+"
    return array_remove(
        regexp_extract_all(regexp_replace(html, markup, " $1"), lit(span), 1), ""
    )


def split_link_span(span: str) -> Column:
    """Split a span into each `<a>` `tag` and the `text` up to the next, replacing entities with spaces."""
    tags = regexp_extract_all(span, lit(f"(?i){_LINK_TAG}"), 0)
    raw_texts = F.slice(split(span, f"(?i){_LINK_TAG}"), 2, octet_length(span))
    texts = transform(raw_texts, lambda text: regexp_replace(text, _ENTITY, " "))
    return arrays_zip(tags.alias("tag"), texts.alias("text"))


def extract_href(tag: str) -> Column:
    """Extract the quoted `href` of a complete `<a>` tag, decoding `&amp;` and stripping the fragment."""
    raw_href = when(col(tag).endswith(">"), regexp_extract(tag, _HREF, 2))
    return substring_index(replace(raw_href, lit("&amp;"), lit("&")), "#", 1)


def absolute_url(link: str, page_url: str) -> Column:
    """Prefix a root-relative link with its page's scheme, host and port. Other links are unchanged."""
    origin = regexp_replace(
        regexp_extract(page_url, r"\A[^:/?#]+://[^/?#]*", 0), "(?s)://.*@", "://"
    )
    is_root_relative = col(link).startswith("/") & ~col(link).startswith("//")
    return when(is_root_relative, concat(origin, link)).otherwise(col(link))


def extract_visible_text(html: Column | str) -> Column:
    """Extract page text by replacing each comment, script, style, tag and character entity with a space."""
    stripped = regexp_replace(
        html, f"(?is){_COMMENT}|{_SCRIPT}|{_STYLE}|<[^>]*+>|(<.*+)", " $1"
    )
    return regexp_replace(stripped, _ENTITY, " ")
