"""JSON Lines expressions: strict object check and typed field extraction."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# JSON's own white space (space, tab, line feed, carriage return).
_JSON_WS_EDGES = r"^[ \t\n\r]+|[ \t\n\r]+$"


def strip_json_ws(c: Column) -> Column:
    return F.regexp_replace(c, _JSON_WS_EDGES, "")


def is_json_object(c: str | Column) -> Column:
    """True when the text, apart from surrounding white space, is exactly one
    well-formed JSON object.

    Spark's JSON readers stop after the first complete value, so the check
    combines a strict parse (the variant parser rejects single quotes, NaN,
    bare control characters and leading zeros) with guards against trailing
    text: the text wrapped in brackets must be a one-element array, and it must
    also fit as the value of a key, which no text can do that ends one early.
    """
    c = F.col(c) if isinstance(c, str) else c
    t = strip_json_ws(c)
    return F.coalesce(
        t.startswith("{")
        & t.endswith("}")
        & F.try_parse_json(t).isNotNull()
        & (F.json_array_length(F.concat(F.lit("["), t, F.lit("]"))) == 1)
        & F.try_parse_json(F.concat(F.lit('{"value":'), t, F.lit("}"))).isNotNull(),
        F.lit(False),
    )


def parse_object(c: str | Column, schema: str) -> Column:
    """Struct of the named keys of a JSON object (null unless the text is one
    well-formed object).  Keys are case-sensitive; a value of the wrong type
    gives null for that field only."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(is_json_object(c), F.from_json(c, schema))


# Up to a number outside strings, from where the last match ended.
_NUMBER_VALUE = r'\G((?:[^"0-9-]++|"(?:[^"\\]++|\\.)*+")*+)(-?[0-9][0-9.eE+-]*+)'


def numbers_as_text(c: Column) -> Column:
    """JSON text with its numbers in quotes, so that parsing keeps them as
    they are written (``1.50``, ``1e3``)."""
    return F.regexp_replace(c, _NUMBER_VALUE, '$1"$2"')


def scalar_text(variant: Column, path: str) -> Column:
    """Text of a scalar at ``path`` inside a parsed variant: a JSON string
    gives its text, a number or boolean its JSON text; null, absent, object
    and array values give null."""
    v = F.variant_get(variant, path, "variant")
    kind = F.schema_of_variant(v)
    return (
        F.when(kind == "STRING", F.variant_get(variant, path, "string"))
        .when(kind.isin("BOOLEAN") | kind.rlike(r"^(BIGINT|INT|SMALLINT|TINYINT|DOUBLE|FLOAT|DECIMAL)"),
              F.to_json(v))
    )


def object_variant(c: str | Column) -> Column:
    """The text parsed as a variant when it is exactly one JSON object, else
    null; its numbers are kept as text."""
    c = F.col(c) if isinstance(c, str) else c
    return F.when(is_json_object(c), F.try_parse_json(numbers_as_text(strip_json_ws(c))))


def with_json_fields(df: DataFrame, column: str, paths: dict[str, str]) -> DataFrame:
    """Add a column for each ``name: path`` (like ``$.key2.level2key1``) with the
    text of a scalar field of the JSON object in ``column``; null for text that is
    not one JSON object, for missing keys, and for object or array values.  The
    text is parsed once, in a step of its own."""
    parsed = df.withColumn("_object", object_variant(column))
    return parsed.select(*df.columns, *(scalar_text(F.col("_object"), path).alias(name) for name, path in paths.items()))
