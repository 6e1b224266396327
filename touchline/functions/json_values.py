"""Strict JSON parsing with Spark's variant type, which distinguishes a missing key from a null."""

# Path of the parsed document in the result of `parse_json_with_checksum`.
DOCUMENT_PATH = "$[0]"


def parse_json_with_checksum(text: str) -> str:
    """Parse `[<text>, <hash of text>, "é"]`, returning null if it is not valid JSON.

    Spark's parser stops after the first value and ignores trailing content. The hash is the array's second element
    only if the text is exactly one complete value, which `has_valid_checksum` verifies. The non-ASCII character is
    a sentinel for `corrupts_non_ascii`.
    """
    return f"""try_parse_json(concat('[', {text}, ',', CAST(xxhash64({text}) AS STRING), ',"é"]'))"""


def has_valid_checksum(envelope: str, text: str) -> str:
    """Check whether the text passed to `parse_json_with_checksum` was exactly one complete JSON value."""
    return f"(try_variant_get({envelope}, '$[1]', 'bigint') <=> xxhash64({text}))"


def is_oversized(text: str) -> str:
    """Check whether text that `parse_json_with_checksum` failed on is valid JSON over the 128 MiB variant limit.

    A variant is less than eight times the size of its source text, so only long inputs go to the streaming parser.
    """
    return f"(octet_length({text}) > {2**24} AND json_array_length(concat('[', {text}, ',0]')) <=> 2)"


def corrupts_non_ascii(envelope: str) -> str:
    """Check whether the current executor corrupts non-ASCII strings extracted from a variant.

    Spark 4.1 decodes these strings with the JVM's default charset, which on Java 17 is ASCII in a POSIX locale.
    """
    return f"(try_variant_get({envelope}, '$[2]', 'string') <> 'é')"


def extract_string(json_text: str, path: str) -> str:
    """Extract the string at a dotted path from JSON text without using the variant type."""
    schema = "string"
    for key in reversed(path.split(".")):
        schema = f"struct<{key}: {schema}>"
    return f"from_json({json_text}, '{schema}').{path}"


def extract_typed_array(json_text: str, key: str, element_type: str) -> str:
    """Extract the array at `key` from JSON text without using the variant type, returning null on a type mismatch.

    Any JSON value can be coerced to a string, so check string fields with `was_json_string`.
    """
    schema = f"{key} array<{element_type}>, _unfit string"
    parsed = f"from_json({json_text}, '{schema}', map('columnNameOfCorruptRecord', '_unfit'))"
    return f"transform(array({parsed}), parsed -> IF(parsed._unfit IS NULL, parsed.{key}, NULL))[0]"


def was_json_string(text: str) -> str:
    """Check whether text from `extract_typed_array` must have been a JSON string.

    No other JSON value starts like a name or a date. A false result is inconclusive.
    """
    return f"({text} RLIKE '^([A-Z]|[0-9]+-)')"


def extract_variant(variant: str, path: str) -> str:
    """Extract the variant at a dotted path, returning SQL null for a missing path and preserving JSON null."""
    return f"try_variant_get({variant}, '$.{path}')"


def is_object(variant: str, path: str = "$") -> str:
    """Check whether the value is a JSON object. Casting to an empty struct avoids copying its contents."""
    return f"(try_variant_get({variant}, '{path}', 'struct<>') IS NOT NULL)"


def array_length(variant: str, path: str = "$") -> str:
    """Return the length of a JSON array, or null for any other value."""
    return f"array_size(try_variant_get({variant}, '{path}', 'array<struct<>>'))"


def is_blank(variant: str) -> str:
    """Check whether the value is missing or JSON null."""
    return f"({variant} IS NULL OR is_variant_null({variant}))"


def json_type(variant: str) -> str:
    """Return the JSON type name (object, array, string, boolean, null or number), or SQL null for a missing value."""
    return f"""CASE
        WHEN {variant} IS NULL THEN NULL
        WHEN is_variant_null({variant}) THEN 'null'
        WHEN {is_object(variant)} THEN 'object'
        WHEN {array_length(variant)} IS NOT NULL THEN 'array'
        WHEN schema_of_variant({variant}) = 'STRING' THEN 'string'
        WHEN schema_of_variant({variant}) = 'BOOLEAN' THEN 'boolean'
        ELSE 'number'
    END"""


def extract_scalar(variant: str, data_type: str) -> str:
    """Extract an integer for int and bigint columns or a string otherwise, returning null on a JSON type mismatch.

    Spark's built-in casts would coerce "5" and 5.6 to 5, and any number to a string.
    """
    if data_type in ("int", "bigint"):
        return f"IF(schema_of_variant({variant}) = 'BIGINT', try_cast({variant} AS {data_type}), NULL)"
    return (
        f"IF(schema_of_variant({variant}) = 'STRING', CAST({variant} AS STRING), NULL)"
    )
