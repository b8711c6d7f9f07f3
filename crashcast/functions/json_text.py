"""Strict JSON parsing.

By default, from_json accepts single quotes and NaN, ignores content after the first value,
rewrites 1.50 as 1.5, cannot distinguish the string "7" from the number 7 and fails on very long
values. These functions work around that, so only well-formed JSON is accepted and it is parsed in full.

The parser also rejects keys of over 50,000 characters and cannot return values nested over 1,000
deep, and no option lifts those limits. Only input that it rejects falls back to a regex tokenizer.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DataType,
    StringType,
    StructField,
    StructType,
    VariantType,
)

_UNLIMITED_LENGTH_OPTIONS = dict.fromkeys(["maxStringLen", "maxNumLen"], str(2**31 - 1))
_PARSER_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    **_UNLIMITED_LENGTH_OPTIONS,
}
_UNLIMITED_DEPTH_OPTIONS = _PARSER_OPTIONS | {"maxNestingDepth": str(2**31 - 1)}
# The sentinel is random so that the input cannot spoof it.
_END_SENTINEL = uuid.uuid4().hex
# Input shorter than this cannot hit the parser's limits.
_SAFE_BYTES = 1900

_STRING_CONTENT = r'(?:[^"\\]++|\\.)*+'
_LONG_STRING = r'"(?:[^"\\\x00-\x1f]|\\["\\/bfnrt]|\\u\p{XDigit}{4}){1000,}+"'
_TOKEN = rf'"{_STRING_CONTENT}"|[\[\]{{}},:]|[^"\[\]{{}},:\s]++'
_NUMBER = r"-?\d[\d.eE+-]*+"
# Matches an unquoted numeric field value that from_json would reformat.
_NON_CANONICAL_NUMBER = r":\s*+(?:-0|-?\d++[.eE][\d.eE+-]*+)\s*+[,}]"


def _parse_with_sentinel(
    text: Column, sentinel: object, value_type: DataType
) -> Column:
    """Parse `[text, sentinel]`. The sentinel is the second element only if `text` is exactly one value."""
    wrapped = F.concat(F.lit("["), text, F.lit(f",{json.dumps(sentinel)}]"))
    return F.from_json(wrapped, ArrayType(value_type), _PARSER_OPTIONS)


def _bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply `func` to `value`, evaluating `value` once even if it is referenced several times."""
    return F.transform(F.array(value), func)[0]


def _is_well_formed(text: Column) -> Column:
    """Check whether long input is a single JSON value, at any depth or key length. False for short input.

    The parser validates the values it skips. Only a single value is valid both as an object field
    value and as an array element.
    """

    def is_skippable(*parts: Column) -> Column:
        wrapped = F.concat(
            F.lit('{"skipped":'), *parts, F.lit(f',"end":"{_END_SENTINEL}"}}')
        )
        return F.from_json(wrapped, "end STRING", _UNLIMITED_DEPTH_OPTIONS)[
            "end"
        ].eqNullSafe(_END_SENTINEL)

    shortened = F.regexp_replace(text, f'{_LONG_STRING}|"({_STRING_CONTENT})"', '"$1"')
    is_single_value = _bind(
        shortened,
        lambda value: is_skippable(value) & is_skippable(F.lit("["), value, F.lit("]")),
    )
    return (F.octet_length(text) > _SAFE_BYTES) & is_single_value


def _split_top_level(text: Column) -> Column:
    """Split well-formed JSON into raw array elements, or alternating object keys and values, without the parser."""

    def make_state(depth: Column, part: Column, parts: Column) -> Column:
        return F.struct(depth.alias("depth"), part.alias("part"), parts.alias("parts"))

    def consume_token(state: Column, token: Column) -> Column:
        depth = state["depth"]
        part = state["part"]
        parts = state["parts"]
        next_depth = depth + F.when(token.isin("[", "{"), 1).when(
            token.isin("]", "}"), -1
        ).otherwise(0)
        is_delimiter = (depth == 0) | ((depth == 1) & token.isin(",", ":", "]", "}"))
        flushed_state = make_state(next_depth, F.lit(""), F.array_append(parts, part))
        return F.when(is_delimiter, flushed_state).otherwise(
            make_state(next_depth, F.concat(part, token), parts)
        )

    initial_state = make_state(F.lit(0), F.lit(""), F.array().cast("array<string>"))
    return F.array_remove(
        F.aggregate(
            F.regexp_extract_all(text, F.lit(_TOKEN), 0), initial_state, consume_token
        )["parts"],
        "",
    )


def _decode_value(part: Column) -> Column:
    """Decode a JSON string, map JSON null to null, and return any other value unchanged."""
    content = F.from_json(
        F.concat(F.lit("["), part, F.lit("]")), "array<string>", _PARSER_OPTIONS
    )[0]
    return F.when(part.startswith('"'), content).when(part != "null", part)


def _extract_keys(parts: Column) -> Column:
    return F.transform(F.filter(parts, lambda _, index: index % 2 == 0), _decode_value)


def _get_last_value(parts: Column, key: Column) -> Column:
    """Return the last raw JSON value for `key` in an object's `_split_top_level` output; null if absent."""
    position_from_end = F.array_position(F.reverse(_extract_keys(parts)), key).cast(
        "int"
    )
    return F.get(parts, F.size(parts) - 2 * position_from_end + 1)


def is_json_array(text: Column) -> Column:
    """Check whether the entire text is a single well-formed JSON array; never null."""
    values = _parse_with_sentinel(text, [_END_SENTINEL], ArrayType(StringType()))
    is_complete = F.get(F.get(values, 1), 0).eqNullSafe(_END_SENTINEL)
    return text.rlike(r"\A\s*\[") & (is_complete | _is_well_formed(text))


def get_json_string_field(text: Column, key: str) -> Column:
    """Return the value of `key` if the entire text is a JSON object and that value is a string; otherwise null.

    An object with only that key and no escapes takes a regex fast path, which is much cheaper than parsing.
    """

    def extract_field(values: Column) -> Column:
        value = F.get(values, 0)[key]
        sentinel = F.get(values, 1)[key]
        string_value = F.when(
            F.schema_of_variant(value) == "STRING", value.cast("string")
        )
        part = _bind(
            _split_top_level(text), lambda parts: _get_last_value(parts, F.lit(key))
        )
        fallback = _bind(
            part,
            lambda raw_value: F.when(
                raw_value.startswith('"'), _decode_value(raw_value)
            ),
        )
        is_object = text.rlike(r"\A\s*\{") & _is_well_formed(text)
        return F.when(sentinel.try_cast("string") == _END_SENTINEL, string_value).when(
            is_object, fallback
        )

    use_fast_path = text.rlike(rf'\A\{{"\Q{key}\E": ?"[^"\\\x00-\x1f]*+"\}}\z')
    parsed = _bind(
        _parse_with_sentinel(
            text, {key: _END_SENTINEL}, StructType([StructField(key, VariantType())])
        ),
        extract_field,
    )
    return F.when(
        use_fast_path, F.substring_index(F.substring_index(text, '"', -2), '"', 1)
    ).otherwise(parsed)


def json_elements(array_text: Column) -> Column:
    """Return the JSON text of each element of a well-formed array.

    A typical array of objects is parsed once. Other arrays fall back to the slower `_parse_elements_lossless`.
    """

    def reparse_if_lossy(elements: Column) -> Column:
        has_object_like_string = array_text.contains('"{') | array_text.contains(
            '"\\u007'
        )
        use_fast_path = (
            F.forall(elements, is_json_object)
            & ~has_object_like_string
            & ~array_text.rlike(_NON_CANONICAL_NUMBER)
        )
        return F.when(use_fast_path, elements).otherwise(
            _parse_elements_lossless(array_text)
        )

    return F.coalesce(
        _bind(
            F.from_json(array_text, "array<string>", _PARSER_OPTIONS), reparse_if_lossy
        ),
        _split_top_level(array_text),
    )


def _parse_elements_lossless(array_text: Column) -> Column:
    """Tag strings as "|text" and numbers as "1.50|" so that parsing preserves them, then remove the tags."""
    tagged = F.regexp_replace(
        array_text, f'"({_STRING_CONTENT})"|({_NUMBER})', '"$2|$1"'
    )

    def remove_tags(element: Column) -> Column:
        quoted = F.regexp_extract(
            F.to_json(F.array(F.substr(element, F.lit(2)))), r"(?s)\[(.*)\]", 1
        )
        return (
            F.when(element.isNull(), "null")
            .when(element.startswith("|"), quoted)
            .when(element.endswith("|"), F.substring_index(element, "|", 1))
            .otherwise(
                F.regexp_replace(
                    element, rf'"({_NUMBER})\|"|(")\|({_STRING_CONTENT}")', "$1$2$3"
                )
            )
        )

    return F.transform(
        F.from_json(tagged, "array<string>", _PARSER_OPTIONS), remove_tags
    )


def is_json_object(element: Column) -> Column:
    """Check whether an element returned by `json_elements` is an object."""
    return element.startswith("{")


def extract_json_fields(object_text: Column, keys: Sequence[str]) -> Column:
    """Extract each key's value, quoted or unquoted, into a struct of strings. Keys are case-sensitive."""
    key_pattern = "|".join(rf"\Q{key}\E" for key in keys)
    numbers_quoted = F.regexp_replace(
        object_text, rf'("(?:{key_pattern})"\s*+:\s*+)({_NUMBER})', '$1"$2"'
    )
    text = F.when(object_text.rlike(r'"\s*+:\s*+[-\d]'), numbers_quoted).otherwise(
        object_text
    )
    return F.from_json(text, _build_string_schema(keys), _PARSER_OPTIONS)


def parse_json_elements_with_fields(
    array_text: Column, keys: Sequence[str], include_text: bool = True
) -> Column:
    """Pair each of the `json_elements` with its `extract_json_fields` struct, which is null for non-objects.

    A typical array of objects is parsed in one pass, which is three times faster than per element.
    The element text then requires a second parse, so it is left null unless `include_text` is set.
    """

    def parse_element(element: Column) -> Column:
        fields = F.when(is_json_object(element), extract_json_fields(element, keys))
        return F.struct(element.alias("element"), fields.alias("members"))

    def zip_with_elements(fields: Column) -> Column:
        use_fast_path = F.forall(fields, F.isnotnull) & ~array_text.rlike(
            _NON_CANONICAL_NUMBER
        )
        elements = (
            F.from_json(array_text, "array<string>", _PARSER_OPTIONS)
            if include_text
            else F.array().cast("array<string>")
        )
        zipped = F.arrays_zip(elements.alias("element"), fields.alias("members"))
        return F.when(use_fast_path, zipped).otherwise(
            F.transform(_parse_elements_lossless(array_text), parse_element)
        )

    def parse_with_tokenizer(element: Column) -> Column:
        def extract_values(parts: Column) -> Column:
            field_names = F.lit(list(keys)).cast("array<string>")
            return F.transform(
                field_names, lambda key: _decode_value(_get_last_value(parts, key))
            )

        def to_struct(values: Column) -> Column:
            return F.struct(
                *[values[index].alias(key) for index, key in enumerate(keys)]
            )

        fields = F.when(
            is_json_object(element),
            _bind(_bind(_split_top_level(element), extract_values), to_struct),
        )
        return F.struct(element.alias("element"), fields.alias("members"))

    parsed = _bind(
        F.from_json(array_text, ArrayType(_build_string_schema(keys)), _PARSER_OPTIONS),
        zip_with_elements,
    )
    return F.coalesce(
        parsed, F.transform(_split_top_level(array_text), parse_with_tokenizer)
    )


def _build_string_schema(keys: Sequence[str]) -> StructType:
    return StructType([StructField(key, StringType()) for key in keys])


def json_keys(element: Column) -> Column:
    """Return the distinct top-level keys of an element; null unless it is an object."""
    fallback = F.when(is_json_object(element), _extract_keys(_split_top_level(element)))
    return F.array_distinct(F.coalesce(F.json_object_keys(element), fallback))
