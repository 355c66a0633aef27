"""Column expressions that decode message bytes and read JSON fields.

Everything here is a built-in Spark expression (no Python UDF), so it runs
inside whole-stage code generation on the executors.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# JSON number grammar (RFC 8259), used to accept numbers sent as strings.
JSON_NUMBER = r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\z"
# An optionally signed run of digits: the integer text a stats message may send.
INTEGER_TEXT = r"^-?[0-9]+\z"
# JSON white space before an object's opening brace.
OBJECT_START = r"^[ \t\r\n]*\{"

_NUMERIC_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT")


def utf8_text(raw: Column) -> Column:
    """Bytes read as UTF-8 text; null when null or not valid UTF-8."""
    text = raw.cast("string")
    return F.when(F.is_valid_utf8(text), text)


# An object whose only closing brace is its last non-blank character: if it
# parses, nothing can follow the document.
FLAT_OBJECT = r"^[ \t\r\n]*+\{[^}]*+\}[ \t\r\n]*+\z"


def single_document(text: Column) -> Column:
    """True when a text that parses holds nothing after its first JSON document.

    Spark's JSON readers stop after the first complete value, so trailing
    content is checked by wrapping: ``[text]`` must be a one-element array and
    ``{"k":text}`` a well-formed object. A text that fools one wrapping (for
    instance ``{} ] x`` or ``{} } x``) breaks the other. Flat objects, the
    common case, skip both extra passes.
    """
    as_array = F.json_array_length(F.concat(F.lit("["), text, F.lit("]")))
    as_member = F.json_object_keys(F.concat(F.lit('{"k":'), text, F.lit("}")))
    wrapped = F.coalesce((as_array == 1) & as_member.isNotNull(), F.lit(False))
    return F.when(text.rlike(FLAT_OBJECT), F.lit(True)).otherwise(wrapped)


def with_strict_object(df: DataFrame, raw: str, name: str) -> DataFrame:
    """Replace a column of bytes by the variant of a text that is exactly one JSON object with no repeated names.

    Null for anything else: malformed or truncated JSON, arrays and scalars,
    trailing content, or a name repeated at any depth (``try_parse_json``
    rejects duplicates unless the session allows them). Text and variant are
    projected in steps, as one expression would parse each text twice.
    """
    others = [c for c in df.columns if c != raw]
    texts = df.select(*others, utf8_text(F.col(raw)).alias("_text"))
    parsed = texts.select(*others, "_text", F.try_parse_json("_text").alias("_parsed"))
    text = F.col("_text")
    ok = F.col("_parsed").isNotNull() & text.rlike(OBJECT_START) & single_document(text)
    return parsed.select(*others, F.when(ok, F.col("_parsed")).alias(name))


# Strict JSON for from_json: Spark's JSON reader otherwise accepts single quotes
# and NaN/Infinity.
STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def is_json_document(text: Column) -> Column:
    """True when the text is exactly one well-formed JSON document.

    Any JSON type counts, white space around it is allowed and so are repeated
    names. The text is read strictly as the only element of an array, with
    nested values copied as text (so repeated names inside them are kept, not
    rejected); ``{"k":text}`` must also be an object, which catches a closing
    bracket followed by more text. Flat objects skip that second pass.
    """
    as_array = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<string>", STRICT_JSON_OPTIONS)
    one = F.size(as_array) == 1
    as_member = F.json_object_keys(F.concat(F.lit('{"k":'), text, F.lit("}")))
    checked = F.when(text.rlike(FLAT_OBJECT), one).otherwise(one & as_member.isNotNull())
    return F.coalesce(checked, F.lit(False))


def with_json_flag(df: DataFrame, text_col: str, name: str) -> DataFrame:
    """Add a boolean column: the text is one well-formed JSON document."""
    return df.withColumn(name, is_json_document(F.col(text_col)))


def field(doc: Column, path: str) -> Column:
    """The JSON value at ``path`` as a variant; null only when it is absent.

    A JSON ``null`` is present: it comes back as a variant null, not SQL null.
    """
    return F.try_variant_get(doc, path, "variant")


def value_kind(value: Column) -> Column:
    """The JSON type of a variant value: ``BIGINT``, ``DECIMAL(p,s)``, ``STRING``, ..."""
    return F.schema_of_variant(value)


def value_text(value: Column) -> Column:
    """A variant value as text (a string's characters, a number's digits)."""
    return F.try_variant_get(value, "$", "string")


def loose_long(value: Column, kind: Column | None = None, text: Column | None = None) -> Column:
    """Coerce a JSON value to a whole number the way lenient readers do.

    Integers stay as they are; fractions truncate toward zero; strings that
    hold a JSON number are read the same way; true is 1 and false 0; null,
    other strings, arrays and objects are 0. The result is null only when the
    value is numeric but does not fit in 64 bits, which callers treat as out
    of range. ``kind`` and ``text`` may be passed as precomputed columns
    (``value_kind``, and ``value_text`` of string values), which keeps
    generated code small.
    """
    kind = value_kind(value) if kind is None else kind
    text = value_text(value) if text is None else text
    from_text = (
        F.when(~text.rlike(JSON_NUMBER), F.lit(0).cast("bigint"))
        .when(text.rlike("[eE]"), text.try_cast("double").try_cast("bigint"))
        .otherwise(F.regexp_extract(text, r"^-?[0-9]+", 0).try_cast("bigint"))
    )
    return (
        F.when(kind.isin(*_NUMERIC_TYPES) | kind.startswith("DECIMAL"), F.try_variant_get(value, "$", "bigint"))
        .when(kind == "BOOLEAN", F.when(F.try_variant_get(value, "$", "boolean"), 1).otherwise(0).cast("bigint"))
        .when(kind == "STRING", from_text)
        .otherwise(F.lit(0).cast("bigint"))
    )


def json_integer(value: Column) -> Column:
    """The value as bigint when it is a JSON integer literal, else null."""
    return F.when(F.schema_of_variant(value).isin("BIGINT", "INT", "SMALLINT", "TINYINT"), F.try_variant_get(value, "$", "bigint"))


def integer_or_integer_text(value: Column) -> Column:
    """A JSON integer, or a string of an optional minus and digits, as bigint."""
    text = F.try_variant_get(value, "$", "string")
    return F.coalesce(
        json_integer(value),
        F.when((F.schema_of_variant(value) == "STRING") & text.rlike(INTEGER_TEXT), text.try_cast("bigint")),
    )
