"""Strictly typed access to JSON with an unknown schema, built on Spark's Variant type.

``from_json`` cannot distinguish a missing field from a null one, and Variant casts coerce 7 to
"7" and 70.5 to 70. Validation needs to distinguish all of these cases.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_max,
    array_size,
    coalesce,
    col,
    concat,
    greatest,
    is_variant_null,
    lit,
    regexp_extract_all,
    regexp_replace,
    schema_of_variant,
    transform,
    try_parse_json,
    try_variant_get,
    when,
    xxhash64,
)

from haulsight.functions.evaluation import evaluate_once
from haulsight.functions.numeric import finite_or_null, parse_number

# The only cast target for which Spark accepts JSON strings and rejects all other JSON types.
STRING_ONLY_TYPE = "binary"

# Spark's parser rejects even valid JSON above these string, field name, number and depth limits.
MAX_TEXT_CHARS = 20_000_000
MAX_NAME_CHARS = 50_000
MAX_DIGITS = 1000
MAX_DEPTH = 999

_JSON_STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'


@dataclass(frozen=True, eq=False)
class JsonValue:
    """Accessor for the value at ``path`` in a Variant column. Its predicates never return null."""

    variant: Column
    path: str = "$"

    def __getitem__(self, key: str | int) -> JsonValue:
        """Return an array element by index, or a field by dotted path."""
        segment = f"[{key}]" if isinstance(key, int) else f".{key}"
        return JsonValue(self.variant, self.path + segment)

    def cast(self, data_type: str) -> Column:
        """Cast the value using Spark's lenient conversion rules; null on failure."""
        return try_variant_get(self.variant, self.path, data_type)

    def shape(self) -> Column:
        """Return the value's Spark schema string, such as ``STRING``; null if absent."""
        return schema_of_variant(self.cast("variant"))

    def type_name(self) -> Column:
        """Return the type (object, array, string, number, boolean or null); SQL null if absent."""
        return (
            when(self.is_object(), "object")
            .when(self.is_array(), "array")
            .when(self.is_text(), "string")
            .when(self.is_null(), "null")
            .when(self.shape() == "BOOLEAN", "boolean")
            .when(~self.is_absent(), "number")
        )

    def is_absent(self) -> Column:
        return self.cast("variant").isNull()

    def is_null(self) -> Column:
        return is_variant_null(self.cast("variant"))

    def is_object(self) -> Column:
        return self.cast("struct<>").isNotNull()

    def is_array(self) -> Column:
        return self.length().isNotNull()

    def is_text(self) -> Column:
        return self.cast(STRING_ONLY_TYPE).isNotNull()

    def length(self) -> Column:
        """Return the number of elements if the value is an array, else null."""
        return array_size(self.cast("array<struct<>>"))

    def text(self) -> Column:
        """Return the value if it is a JSON string, else null."""
        return self.cast(STRING_ONLY_TYPE).cast("string")

    def number(self, quoted: bool = False) -> Column:
        """Return the value if it is a finite number, else null. ``quoted`` also accepts "70.5"."""
        unquoted = when(
            ~self.shape().isin("STRING", "BOOLEAN"), finite_or_null(self.cast("double"))
        )
        return coalesce(unquoted, parse_number(self.text())) if quoted else unquoted

    def whole_number(self, quoted: bool = False) -> Column:
        """Return the value if it is an integer that fits in a bigint (including 3.0), else null."""
        integer = coalesce(self.cast("bigint"), self.cast("double").try_cast("bigint"))
        return when(self.number(quoted) % 1 == 0, integer)

    def or_if_absent(self, value: Column, default: str | float) -> Column:
        """Return ``value``, falling back to ``default`` if this field is absent (not JSON null)."""
        return coalesce(value, when(self.is_absent(), default))


def layout(field_types: Mapping[str, str]) -> str:
    """Build a nested struct schema from a mapping of dotted field paths to data types.

    A single cast to this schema is several times faster than one lookup per field. A parent
    that is absent or not an object becomes null.
    """
    leaves, nested = {}, defaultdict(dict)
    for path, data_type in field_types.items():
        name, _, subpath = path.partition(".")
        if subpath:
            nested[name][subpath] = data_type
        else:
            leaves[name] = data_type
    fields = leaves | {name: layout(children) for name, children in nested.items()}
    return (
        "struct<"
        + ", ".join(f"`{name}`: {dtype}" for name, dtype in fields.items())
        + ">"
    )


def parse_json(df: DataFrame, col_name: str) -> tuple[DataFrame, JsonValue]:
    """Parse a JSON string column once per row, treating null or invalid input as absent.

    Returns ``df`` with an added Variant column, and an accessor for the parsed document.

    Spark's parser stops after the first value, so it would accept ``404 Not Found``. To detect
    trailing content, the input is wrapped in an array whose second element must be its checksum.
    """
    variant_col = f"_{col_name}_json"
    checksum = xxhash64(col_name)
    wrapped = concat(lit("["), col_name, lit(","), checksum.cast("string"), lit("]"))
    envelope = JsonValue(col(variant_col))
    parsed = df.withColumn(variant_col, try_parse_json(wrapped))
    verified = when(envelope[1].cast("bigint") == checksum, envelope.variant)
    return parsed.withColumn(variant_col, evaluate_once(verified)), envelope[0]


def with_parser_limit(quarantined: DataFrame, col_name: str) -> DataFrame:
    """Add a ``parser_limit`` column naming the limit each quarantined row exceeds, if any.

    These rows may contain valid JSON that Spark cannot parse.
    """

    def any_match_exceeds(pattern: str, max_chars: int) -> Column:
        matches = regexp_extract_all(col_name, lit(pattern), 1)
        return array_max(transform(matches, F.length)) > max_chars + len('""')

    def track_depth(acc: Column, bracket: Column) -> Column:
        depth = acc[0] + when(bracket.isin("[", "{"), 1).otherwise(-1)
        return array(depth, greatest(depth, acc[1]))

    without_strings = regexp_replace(col_name, _JSON_STRING_PATTERN, "")
    brackets = regexp_extract_all(without_strings, lit(r"[\[\]{}]"), 0)
    exceeded_limit = (
        when(
            any_match_exceeds(f"({_JSON_STRING_PATTERN})", MAX_TEXT_CHARS), "LONG_TEXT"
        )
        .when(
            any_match_exceeds(
                rf"({_JSON_STRING_PATTERN})\s*:|{_JSON_STRING_PATTERN}", MAX_NAME_CHARS
            ),
            "LONG_NAME",
        )
        .when(
            without_strings.rlike(f"(?<![0-9])[0-9]{{{MAX_DIGITS + 1}}}"), "LONG_NUMBER"
        )
        .when(
            aggregate(brackets, lit([0, 0]), track_depth)[1] > MAX_DEPTH, "DEEP_NESTING"
        )
    )
    return quarantined.withColumn("parser_limit", exceeded_limit)
