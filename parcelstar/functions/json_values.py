"""Strict JSON parsing, type-checked field access and canonicalization, built on Spark's variant type."""

from __future__ import annotations

import secrets
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from parcelstar.functions.columns import evaluate_once

# Spark's parser ignores any content after the first value. To detect it, wrap the input in an array that ends with
# an unguessable sentinel: the sentinel is the second element only if the input is exactly one value.
_END_SENTINEL = secrets.token_hex(16)
_WRAPPER_SUFFIX = f',["{_END_SENTINEL}"]]'
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": str(2**31 - 1),
}

# Variants are limited to 128 MiB. Inputs below this size stay well within that limit.
_SAFE_VARIANT_BYTES = 8 << 20

# JSON types accepted for each Spark type, as regexes matched against the result of schema_of_variant.
_ACCEPTED_VARIANT_TYPES = {
    "string": "STRING",
    "boolean": "BOOLEAN",
    "int": "BIGINT",
    "double": "BIGINT|DECIMAL|DOUBLE",
}

_NON_BMP_PATTERN = r"[\x{10000}-\x{10FFFF}]"
# Matches a non-BMP character, or the decimal point in a number like 100.0 or 1.5E22.
_NEEDS_NORMALIZATION_PATTERN = r"[.\x{10000}-\x{10FFFF}](?:(?<!\.)|0\b|\d+E)"
_TOKEN_PATTERN = r'"(?:[^"\\]++|\\.)*+"|-?\d[\d.E-]*+|[^"\d-]++'
_PLAIN_NUMBER_FORMAT = "0." + "#" * 340


def _wrap_in_array(text: Column | str) -> Column:
    return F.concat(F.lit("["), text, F.lit(_WRAPPER_SUFFIX))


def _parse_wrapped(text: Column | str, extract: Callable[[Column], Column]) -> Column:
    def unwrap(wrapper: Column) -> Column:
        is_single_value = (
            F.try_variant_get(wrapper, "$[1][0]", "string") == _END_SENTINEL
        )
        return F.when(is_single_value, extract(wrapper)).when(
            wrapper.isNull(), _null_or_raise_if_oversized(text)
        )

    return evaluate_once(F.try_parse_json(_wrap_in_array(text)), unwrap)


def _null_or_raise_if_oversized(text: Column | str, prefix: str = "") -> Column:
    """Return NULL for a failed variant parse, or raise if it was valid but oversized JSON starting with ``prefix``."""

    def is_valid(wrapper: Column) -> Column:
        return F.get(wrapper, 0).startswith(prefix) & F.get(wrapper, 1).contains(
            _END_SENTINEL
        )

    raw_elements = F.from_json(
        _wrap_in_array(text), "array<string>", _STRICT_JSON_OPTIONS
    )
    is_oversized = (F.octet_length(text) > _SAFE_VARIANT_BYTES) & evaluate_once(
        raw_elements, is_valid
    )
    return F.when(
        is_oversized,
        F.raise_error("A single JSON value is too large for Spark's variant type."),
    )


def parse_json_array(text: Column | str) -> Column:
    """Parse ``text`` into an array of variants, returning NULL unless it is exactly one valid JSON array.

    Each element is a separate variant, so the variant size limit applies per element.
    """

    def unwrap(wrapper: Column) -> Column:
        sentinel = F.get(F.get(wrapper, 1), 0).try_cast("string")
        return F.coalesce(
            F.when(sentinel == _END_SENTINEL, F.get(wrapper, 0)),
            _null_or_raise_if_oversized(text, "["),
        )

    return evaluate_once(
        F.from_json(
            _wrap_in_array(text), "array<array<variant>>", _STRICT_JSON_OPTIONS
        ),
        unwrap,
    )


def parse_json(text: Column | str, data_type: str) -> Column:
    """Parse ``text`` as ``data_type``, returning NULL unless it is exactly one valid JSON value castable to it."""
    return _parse_wrapped(
        text, lambda wrapper: F.try_variant_get(wrapper, "$[0]", data_type)
    )


def canonical_json(text: Column | str) -> Column:
    """Canonicalize JSON so that equal values serialize identically. Return NULL for JSON null and invalid JSON.

    Keys are sorted by code point at every level, numbers use plain decimal notation (``2.0`` and ``2e0`` become
    ``2``), and unnecessary whitespace and escapes are removed.
    """

    def normalize(json: Column) -> Column:
        normalized = _normalize_numbers(_sort_keys_by_code_point(json))
        return F.when(json.rlike(_NEEDS_NORMALIZATION_PATTERN), normalized).when(
            json != "null", json
        )

    def unwrap(json: Column) -> Column:
        return F.substr(json, F.lit(2), F.length(json) - len(_WRAPPER_SUFFIX) - 1)

    return evaluate_once(
        _parse_wrapped(text, lambda wrapper: evaluate_once(F.to_json(wrapper), unwrap)),
        normalize,
    )


def _sort_keys_by_code_point(json: Column) -> Column:
    """Sort object keys by code point.

    Variants sort keys by UTF-16 code unit, so surrogate pairs are temporarily prefixed with U+FFFF to sort last.
    """
    prefixed = F.regexp_replace(json, _NON_BMP_PATTERN, "\uffff$0")
    return F.regexp_replace(
        F.to_json(F.try_parse_json(prefixed)), rf"\x{{FFFF}}({_NON_BMP_PATTERN})", "$1"
    )


def _normalize_numbers(json: Column) -> Column:
    """Rewrite numbers in plain decimal notation.

    Numbers written with an exponent are stored as doubles and would otherwise serialize as ``100.0`` or ``1.0E22``.
    """

    def normalize_token(token: Column) -> Column:
        number = token.try_cast("double") + 0.0  # Adding 0.0 converts -0.0 to 0.0.
        formatted = F.call_function(
            "format_number", number, F.lit(_PLAIN_NUMBER_FORMAT)
        )
        return F.when(token.rlike(r"^-?\d+\.(0$|\d+E)"), formatted).otherwise(token)

    return F.array_join(
        F.transform(
            F.regexp_extract_all(json, F.lit(_TOKEN_PATTERN), 0), normalize_token
        ),
        "",
    )


def scalar_at(value: Column | str, path: str, data_type: str) -> Column:
    """Return a variant's scalar at ``path`` without coercion, or NULL if it is missing or has another JSON type."""
    actual_type = F.schema_of_variant(F.try_variant_get(value, path, "variant"))
    return F.when(
        F.rlike(actual_type, F.lit(f"^({_ACCEPTED_VARIANT_TYPES[data_type]})")),
        F.try_variant_get(value, path, data_type),
    )


def is_object(value: Column | str) -> Column:
    """Return whether a variant is a JSON object, without decoding its fields."""
    return F.try_variant_get(value, "$", "struct<>").isNotNull()


def json_type(value: Column | str) -> Column:
    """Return the JSON type of a variant: null, boolean, number, string, array or object."""
    spark_type = F.lower(F.regexp_extract(F.schema_of_variant(value), "^[A-Z]+", 0))
    return evaluate_once(
        spark_type,
        lambda type_name: F.when(
            type_name.isin("boolean", "string", "array", "object"), type_name
        )
        .when(type_name == "void", "null")
        .when(type_name.isNotNull(), "number"),
    )
