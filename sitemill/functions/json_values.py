"""Strict, typed access to JSON with an unknown schema.

`from_json` alone ignores content after the first value and parses both 3 and "3" as the string 3,
while the variant type rejects duplicate keys. To work around this, a marker is inserted after the
opening quote of every string before parsing. The first character of a parsed value then identifies
its type, and an unmarked sentinel object appended to the text verifies that all input was consumed.

Values returned by `parse_object_members` and `get_member` still contain these markers. Decode them
with the `as_` functions.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    from_json,
    get,
    least,
    left,
    length,
    lit,
    map_entries,
    regexp_extract_all,
    regexp_replace,
    sequence,
    size,
    sqrt,
    struct,
    substr,
    transform,
    try_element_at,
    when,
)

_STRING_MARKER = "'"
_STRING = r'(?s)"((?:[^"\\]++|\\.)*+"?)'
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "corrupt",
    **dict.fromkeys(["maxNestingDepth", "maxNumLen", "maxStringLen"], str(2**31 - 1)),
}
# Both values are safely below the two non-configurable limits of Spark's JSON parser.
_MAX_DEPTH = 900
_MAX_NAME_LENGTH = 10_000
_TYPES_BY_FIRST_CHARACTER = {
    _STRING_MARKER: "string",
    "{": "object",
    "[": "array",
    "t": "boolean",
    "f": "boolean",
}


def parse_object_members(text: Column | str) -> Column:
    """Return each member's `key` and `value`, or null unless the text is exactly one JSON object."""
    marked = regexp_replace(text, _STRING, f'"{_STRING_MARKER}$1')
    fallback = when(
        length(text) > _MAX_DEPTH,
        _let(_rewrite_long_names(marked), _parse_oversized_members),
    )
    return coalesce(_members(marked), fallback)


def _members(marked: Column) -> Column:
    def extract_if_valid(parsed: Column) -> Column:
        has_sentinel = get(parsed["objects"], 1)["end"].isNotNull()
        return when(
            has_sentinel & parsed["corrupt"].isNull(),
            map_entries(get(parsed["objects"], 0)),
        )

    wrapped = concat(lit('{"objects":['), marked, lit(',{"end":1}]}'))
    return _let(
        from_json(
            wrapped,
            "objects array<map<string,string>>, corrupt string",
            _STRICT_JSON_OPTIONS,
        ),
        extract_if_valid,
    )


def _parse_oversized_members(marked: Column) -> Column:
    """Parse JSON that exceeds Spark's limits on member name length or nesting depth.

    The parser can validate any depth in a skipped field, so validate first, then truncate the nesting.
    """

    def restore_long_names(entries: Column) -> Column:
        def restore_key(entry: Column, index: Column) -> Column:
            restored = entry.withField("key", get(entries, index - 1)["value"])
            return when(entry["key"] == "value", restored).otherwise(entry)

        return F.filter(
            transform(entries, restore_key), lambda entry: entry["key"] != "name"
        )

    wrapped = concat(lit('{"skipped":'), marked, lit(',"end":1}'))
    is_valid = from_json(wrapped, "end int, corrupt string", _STRICT_JSON_OPTIONS)[
        "corrupt"
    ].isNull()
    return when(is_valid, _let(_members(_truncate_nesting(marked)), restore_long_names))


def _rewrite_long_names(marked: Column) -> Column:
    """Split each member with an oversized name into two members with unmarked keys, `name` and `value`."""

    def rewrite_token(token: Column) -> Column:
        is_long_name = (
            (length(token) > _MAX_NAME_LENGTH)
            & token.startswith('"')
            & token.endswith(":")
        )
        name = left(token, length(token) - 1)
        return when(
            is_long_name, concat(lit('"name":'), name, lit(',"value":'))
        ).otherwise(token)

    tokens = regexp_extract_all(marked, lit(rf'{_STRING}(?:[ \t\r\n]*+:)?|[^"]++'), 0)
    return array_join(transform(tokens, rewrite_token), "")


def _truncate_nesting(marked: Column) -> Column:
    """Truncate nesting by emptying the arrays and objects at `_MAX_DEPTH`.

    `aggregate` copies the accumulated text at every step. Concatenating the n tokens in chunks of
    about sqrt(n), then concatenating the chunks, keeps the copying cost well below quadratic.
    """

    def make_state(depth: Column, text: Column) -> Column:
        return struct(depth.alias("depth"), text.alias("text"))

    def add_token(acc: Column, token: Column) -> Column:
        depth_delta = (
            when(token.isin("[", "{"), 1).when(token.isin("]", "}"), -1).otherwise(0)
        )
        within_limit = acc["depth"] + least(depth_delta, lit(0)) < _MAX_DEPTH
        return make_state(
            acc["depth"] + depth_delta,
            concat_ws("", acc["text"], when(within_limit, token)),
        )

    def add_chunk(acc: Column, tokens: Column) -> Column:
        def merge_state(chunk_state: Column) -> Column:
            return make_state(
                chunk_state["depth"], concat(acc["text"], chunk_state["text"])
            )

        return aggregate(
            tokens, make_state(acc["depth"], lit("")), add_token, merge_state
        )

    def chunk_tokens(tokens: Column) -> Column:
        chunk_size = sqrt(size(tokens)).cast("int") + 1
        return transform(
            sequence(lit(0), size(tokens), chunk_size),
            lambda start: F.slice(tokens, start + 1, chunk_size),
        )

    tokens = regexp_extract_all(marked, lit(rf'(?:{_STRING}|[^"\[\]{{}}]++)++|.'), 0)
    return aggregate(
        _let(tokens, chunk_tokens), make_state(lit(0), lit("")), add_chunk
    )["text"]


def _let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `value`, binding it to a lambda argument so it is evaluated only once."""
    return transform(array(value), func)[0]


def get_member(members: Column | str, name: Column | str) -> Column:
    """Return the value of the last member with the given name."""
    key = concat(lit(_STRING_MARKER), lit(name))
    return try_element_at(
        F.filter(members, lambda entry: entry["key"] == key), lit(-1)
    )["value"]


def member_types(members: str) -> Column:
    """Return each distinct `member_name` with the `json_type` of its last value."""

    def describe_member(key: Column) -> Column:
        name = as_string(key)
        return struct(
            name.alias("member_name"),
            type_of(get_member(members, name)).alias("json_type"),
        )

    return transform(array_distinct(col(members)["key"]), describe_member)


def type_of(value: Column) -> Column:
    result = when(value.isNull(), "null")
    for first_character, type_name in _TYPES_BY_FIRST_CHARACTER.items():
        result = result.when(value.startswith(first_character), type_name)
    return result.otherwise("number")


def as_string(value: Column) -> Column:
    return when(value.startswith(_STRING_MARKER), substr(value, lit(2)))


def as_long(value: Column) -> Column:
    """Cast a number to long if it has no decimal point or exponent and fits in 64 bits; otherwise null."""
    return value.try_cast("long")


def as_members(value: Column) -> Column:
    return when(
        value.startswith("{"),
        map_entries(from_json(value, "map<string,string>", _STRICT_JSON_OPTIONS)),
    )


def as_strings(value: Column) -> Column:
    """Return the string elements of a JSON array."""
    elements = when(
        value.startswith("["), from_json(value, "array<string>", _STRICT_JSON_OPTIONS)
    )
    return array_compact(transform(elements, as_string))
