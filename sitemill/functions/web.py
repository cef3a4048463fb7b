"""Column helpers for URLs, IP addresses and HTTP statuses. Malformed values return null and never fail a job."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_like,
    regexp_replace,
    right,
    split_part,
    substring_index,
    when,
)

_OCTET = "(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]{1,2})"
_IPV4 = rf"\A{_OCTET}(?:\.{_OCTET}){{3}}\z"


def page_path(uri: Column | str) -> Column:
    """Strip the query string from a URI."""
    return substring_index(uri, "?", 1)


def url_host(url: Column | str) -> Column:
    """Extract the lowercase host: the text between a URL's first `://` and its port, path, query or fragment."""
    return nullif(lower(regexp_extract(url, "://([^/:?#]*)", 1)), lit(""))


def bare_host(host: Column | str) -> Column:
    """Normalize a host name by lowercasing it and removing one leading `www.`."""
    return nullif(regexp_replace(lower(host), r"\Awww\.", ""), lit(""))


def referrer_host(referrer: str) -> Column:
    """Return the `bare_host` of an HTTP(S) referrer, or null for any other referrer."""
    return when(col(referrer).rlike(r"(?i)\Ahttps?://"), bare_host(url_host(referrer)))


def ipv4_number(address: Column | str) -> Column:
    """Convert a dotted-decimal IPv4 address to an integer."""
    a, b, c, d = (
        split_part(address, lit("."), lit(part)).cast("long") for part in (1, 2, 3, 4)
    )
    return when(regexp_like(address, lit(_IPV4)), ((a * 256 + b) * 256 + c) * 256 + d)


def is_server_error(status_col: str = "http_status") -> Column:
    return col(status_col).between(500, 599)


def trailing_trace_code(line: Column | str) -> Column:
    """Extract the trace code at the end of an origin log line, even if the rest of the line is malformed."""
    suffix = right(line, lit(len(" trace=") + 16))
    return when(suffix.rlike(" trace=[0-9a-f]{16}"), right(line, lit(16)))
