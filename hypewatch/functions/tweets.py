"""Reading one raw tweet line: a single JSON parse and the checks on it."""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from hypewatch.schemas import RAW_TWEET

# A record with a field of an unexpected type keeps its other fields.
JSON_OPTIONS = {"mode": "PERMISSIVE", "allowSingleQuotes": "false"}


def parse_line(value: Column, schema: T.StructType = RAW_TWEET, keys: Collection[str] | None = None) -> Column:
    """The JSON values of a line as an array of structs; see ``only_object``.

    A parser of single values stops after the first one, whatever follows. In brackets, the
    line is read to its end: text after the first value makes it NULL, and more values
    make it longer. With ``keys``, only these top-level keys are parsed.
    """
    fields = [f for f in schema if keys is None or f.name in keys]
    return F.from_json(F.concat(F.lit("["), value, F.lit("]")), T.ArrayType(T.StructType(fields)), JSON_OPTIONS)


def only_object(value: Column, parsed: Column) -> Column:
    """The struct of a line that is exactly one JSON object, else NULL."""
    return F.when((F.size(parsed) == 1) & value.rlike(r"^\s*\{") & value.rlike(r"\}\s*$"), parsed[0])


def is_blank(value: Column) -> Column:
    """The line holds nothing but white space."""
    return value.rlike(r"^\s*$")


def has_key(value: Column, *keys: str) -> Column:
    """The object has one of these top-level keys, whatever its value.

    The keys are listed only for lines in which such a name occurs at all.
    """
    named = value.rlike('"(' + "|".join(keys) + ')"')
    return F.coalesce(F.when(named, F.arrays_overlap(F.json_object_keys(value), F.array(*map(F.lit, keys)))), F.lit(False))


def number_at(value: Column, path: str, position: int) -> Column:
    """The number at ``position`` (from 0) of the array at ``path``, read on its own; NULL for anything else."""
    number = r"(-?[0-9][0-9.eE+-]*)"
    found = F.regexp_extract(F.get_json_object(value, path), r"^\[\s*" + r"[^,]*,\s*" * position + number + r"\s*[,\]]", 1)
    return found.try_cast("double")


# A text field read from a JSON number or boolean comes out as that token's
# text. Only values of this shape can be such a token.
_SCALAR_TOKEN = r"^(-?[0-9][0-9.eE+-]*|true|false)$"
_TOKEN_STARTS = list("-0123456789tf")


def text_field(extracted: Column, value: Column, path: str) -> Column:
    """``extracted`` when the JSON value at ``path`` really is a string, else NULL.

    The type check parses the line again as a Variant, but only for the rare
    values that look like a number, a boolean, an object or an array, so ordinary
    text costs one regular-expression test.
    """
    kind = F.schema_of_variant(F.variant_get(F.try_parse_json(value), path, "variant"))
    first = F.substring(extracted, 1, 1)
    maybe_token = (first.isin(*_TOKEN_STARTS) & extracted.rlike(_SCALAR_TOKEN)) | first.isin("{", "[")
    return F.when(maybe_token, F.when(kind == "STRING", extracted)).otherwise(extracted)
