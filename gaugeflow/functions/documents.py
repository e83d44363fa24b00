"""Column expressions for parsing JSON that may be malformed or have an unexpected schema."""

import secrets

from pyspark.sql import Column
from pyspark.sql import functions as F

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Sentinel generated randomly per process so it won't collide with input data.
_NUMBER_MARKER = f"m{secrets.token_hex(8)}"

# Matches a field whose numeric value a parser would reformat. In valid JSON, a quote that
# follows a letter always closes a string, so this never matches inside a string.
_LOSSY_NUMBER_PATTERN = (
    r'"(?<=\w")([ \t\r\n]*+:[ \t\r\n]*+)'
    r"(-?(?:0|[1-9]\d*+)(?:\.\d++(?:[eE][+-]?\d++)?|[eE][+-]?\d++)|-0)(?=[ \t\r\n,}])"
)


def parse_json_object(text: Column, schema: str) -> Column:
    """Parse text as a struct. Return null unless it is one valid JSON object matching the schema.

    `from_json` stops after the first value and ignores trailing content. To detect that, the text
    is parsed as the first element of an array, followed by a sentinel the input cannot forge. The
    sentinel is only parsed as the second element if there is no trailing content.
    """
    wrapped = F.concat(
        F.lit(f'{{"{_NUMBER_MARKER}":['),
        text,
        F.lit(f',{{"{_NUMBER_MARKER}":true}}]}}'),
    )
    parsed = F.from_json(
        wrapped,
        f"{_NUMBER_MARKER} array<struct<{schema}, {_NUMBER_MARKER} boolean>>, misfit string",
        {**_STRICT_JSON_OPTIONS, "columnNameOfCorruptRecord": "misfit"},
    )

    def unwrap(wrapper: Column) -> Column:
        is_valid = (
            F.get(wrapper[_NUMBER_MARKER], 1)[_NUMBER_MARKER]
            & wrapper["misfit"].isNull()
        )
        return F.when(
            is_valid, F.get(wrapper[_NUMBER_MARKER], 0).dropFields(_NUMBER_MARKER)
        )

    # Transform a single-element array so the JSON is parsed once rather than once per reference.
    return F.get(F.transform(F.array(parsed), unwrap), 0)


def quote_json_numbers(text: Column) -> Column:
    """Rewrite numeric fields such as 1.50 as marker-prefixed strings to preserve their format.

    Otherwise, reading 1.50 as a string would return 1.5. Valid JSON stays valid, and invalid JSON
    stays invalid.
    """
    return F.regexp_replace(text, _LOSSY_NUMBER_PATTERN, f'"$1"{_NUMBER_MARKER}$2"')


def restore_numbers_sql(col_name: str) -> str:
    """Build SQL to restore the original numbers in a column parsed after `quote_json_numbers`."""
    restored_sql = f"""regexp_replace({col_name}, '"{_NUMBER_MARKER}([^"]*)"|^{_NUMBER_MARKER}', '$1')"""
    return f"if(contains({col_name}, '{_NUMBER_MARKER}'), {restored_sql}, {col_name})"


def parse_object_array(text: Column, field: str, schema: str) -> Column:
    """Extract an array field from a valid JSON object, parsing each element independently.

    Non-object elements keep their position and have null fields. Fields of the wrong type are
    also null. Returns null if the field is not an array.
    """

    def parse_array(element_type: str) -> Column:
        return F.from_json(
            text, f"{field} array<{element_type}>", _STRICT_JSON_OPTIONS
        )[field]

    def parse_element(element: Column, variant: Column) -> Column:
        is_string = json_type(variant).eqNullSafe("string")
        return F.when(~is_string, F.from_json(element, schema, _STRICT_JSON_OPTIONS))

    return F.zip_with(
        parse_array("string"),
        F.coalesce(parse_array("variant"), F.array()),
        parse_element,
    )


def json_type(value: Column) -> Column:
    """Return a variant's JSON type: 'object', 'array', 'string', 'boolean', 'number' or 'null'."""
    type_map = F.expr(
        "map('OBJ', 'object', 'ARR', 'array', 'STR', 'string', 'BOO', 'boolean',"
        " 'BIG', 'number', 'DEC', 'number', 'DOU', 'number')"
    )
    type_name = F.try_element_at(
        type_map, F.substring(F.schema_of_variant(value), 1, 3)
    )
    return F.coalesce(type_name, F.lit("null"))


def json_string(value: Column) -> Column:
    """Return a variant's value if it is a JSON string, otherwise null."""
    return F.when(json_type(value) == "string", value.cast("string"))


def flatten_json(value: Column) -> Column:
    """Flatten an arbitrarily nested variant object into an array of (path, json_type, value).

    Paths are dot-separated field names. Arrays are not expanded, and empty objects are dropped.
    A non-object variant has no leaves.
    """

    def get_children(parent: Column, prefix: Column) -> Column:
        return F.transform(
            F.map_entries(F.try_variant_get(parent, "$", "map<string,variant>")),
            lambda entry: F.struct(
                F.concat(prefix, entry["key"]).alias("path"),
                json_type(entry["value"]).alias("json_type"),
                entry["value"].alias("value"),
            ),
        )

    def is_object(node: Column) -> Column:
        return node["json_type"] == "object"

    def expand_level(acc: Column, _: Column) -> Column:
        """Expand one level of objects, accumulating leaves separately to avoid revisiting them."""
        objects = F.filter(acc["level"], is_object)
        children = F.transform(
            objects, lambda o: get_children(o["value"], F.concat(o["path"], F.lit(".")))
        )
        leaves = F.concat(
            acc["leaves"], F.filter(acc["level"], lambda node: ~is_object(node))
        )
        expanded = F.struct(leaves.alias("leaves"), F.flatten(children).alias("level"))
        return F.when(F.size(acc["level"]) > 0, expanded).otherwise(acc)

    levels = F.array_repeat(F.lit(0), _object_depth(value))
    empty_leaves = F.array().cast(
        "array<struct<path string, json_type string, value variant>>"
    )
    initial = F.struct(
        empty_leaves.alias("leaves"), get_children(value, F.lit("")).alias("level")
    )
    return F.aggregate(levels, initial, expand_level)["leaves"]


def _object_depth(value: Column) -> Column:
    """Return the maximum object nesting depth of a variant."""

    def update_depth(acc: Column, brace: Column) -> Column:
        depth = acc["now"] + F.when(brace == "{", 1).otherwise(-1)
        return F.struct(
            depth.alias("now"), F.greatest(acc["most"], depth).alias("most")
        )

    braces = F.regexp_replace(F.to_json(value), r'"(?:[^"\\]++|\\.)*+"|[^{}"]++', "")
    initial = F.expr("named_struct('now', 0, 'most', 0)")
    return F.aggregate(F.split(braces, ""), initial, update_depth)["most"]
