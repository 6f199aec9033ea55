"""Column expressions for strict JSON parsing and JSON Schema validation."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from gistmill.functions.arrays import bind, or_empty, make_struct


def parse_strict_json(text: Column) -> Column:
    """Parse ``text`` into a variant, or return null unless it is exactly one JSON value.

    Spark ignores anything after the first value. To detect trailing content, the text is wrapped in an
    array with its own hash as a sentinel, which is the second element only if the text is a single value.
    """
    wrapped = F.try_parse_json(
        F.concat(F.lit("["), text, F.lit(',"'), F.md5(text), F.lit('"]'))
    )
    return bind(
        wrapped,
        lambda parsed: F.when(
            _variant_get(parsed, "$[1]", "string") == F.md5(text),
            _variant_get(parsed, "$[0]", "variant"),
        ),
    )


def find_schema_violations(value: Column, schema: Column) -> Column:
    """Validate the variant ``value`` against the variant ``schema``, returning sorted violations like ``$.stops[1].city: type``.

    The supported keywords are ``type``, ``enum``, ``minimum``, ``maximum``, ``minLength``, ``maxLength``,
    ``minItems``, ``maxItems``, ``required``, ``properties``, ``additionalProperties`` and ``items``, at
    any depth; others are ignored. A value rejected by a ``false`` schema is reported as ``unexpected``.
    """

    def validate_level(state: Column, _: Column) -> Column:
        return make_struct(
            places=F.flatten(F.transform(state["places"], _child_nodes)),
            found=F.concat(
                state["found"],
                F.flatten(F.transform(state["places"], _node_violations)),
            ),
        )

    root = make_struct(path=F.lit("$"), value=value, schema=schema)
    # The number of objects in a schema is an upper bound on its depth.
    levels = F.sequence(
        F.lit(0), F.coalesce(F.regexp_count(F.to_json(schema), F.lit(r"\{")), F.lit(0))
    )
    initial_state = make_struct(
        places=F.array(root), found=F.array().cast("array<string>")
    )
    return F.sort_array(F.aggregate(levels, initial_state, validate_level)["found"])


def _variant_get(variant: Column, path: str, data_type: str) -> Column:
    return F.try_variant_get(variant, path, data_type)


def _fields(value: Column) -> Column:
    return _variant_get(value, "$", "map<string, variant>")


def _array_items(value: Column) -> Column:
    return _variant_get(value, "$", "array<variant>")


def _child_nodes(place: Column) -> Column:
    """Return a node for each object field or array item that has a subschema."""
    path = place["path"]
    value = place["value"]
    schema = place["schema"]

    def make_field_node(entry: Column) -> Column:
        property_schema = F.try_element_at(
            _variant_get(schema, "$.properties", "map<string, variant>"), entry["key"]
        )
        subschema = F.coalesce(
            property_schema, _variant_get(schema, "$.additionalProperties", "variant")
        )
        return make_struct(
            path=F.concat_ws(".", path, entry["key"]),
            value=entry["value"],
            schema=subschema,
        )

    def make_item_node(element: Column, index: Column) -> Column:
        subschema = _variant_get(schema, "$.items", "variant")
        return make_struct(
            path=F.format_string("%s[%d]", path, index), value=element, schema=subschema
        )

    children = F.coalesce(
        F.transform(F.map_entries(_fields(value)), make_field_node),
        F.transform(_array_items(value), make_item_node),
    )
    return F.filter(or_empty(children), lambda child: child["schema"].isNotNull())


def _json_type(text: Column) -> Column:
    first_char = F.left(text, F.lit(1))
    return (
        F.when(first_char == "{", "object")
        .when(first_char == "[", "array")
        .when(first_char == '"', "string")
        .when(text == "null", "null")
        .when(text.isin("true", "false"), "boolean")
        .otherwise("number")
    )


def _node_violations(place: Column) -> Column:
    path = place["path"]
    value = place["value"]
    schema = place["schema"]

    def check_keywords(text: Column) -> Column:
        json_type = _json_type(text)
        number = text.try_cast("double")
        length = F.when(
            json_type == "string", F.length(_variant_get(value, "$", "string"))
        )
        n_items = F.when(json_type == "array", F.size(_array_items(value)))
        allowed_types = F.coalesce(
            _variant_get(schema, "$.type", "array<string>"),
            F.array(_variant_get(schema, "$.type", "string")),
        )
        actual_types = F.array(
            json_type, F.when(number == F.rint(number), "integer").otherwise(json_type)
        )
        violations = {
            "unexpected": ~_variant_get(schema, "$", "boolean"),
            "type": ~F.arrays_overlap(allowed_types, actual_types),
            "enum": ~F.exists(
                _variant_get(schema, "$.enum", "array<variant>"),
                lambda choice: F.to_json(choice) == text,
            ),
        }
        for actual, min_keyword, max_keyword in (
            (number, "minimum", "maximum"),
            (length, "minLength", "maxLength"),
            (n_items, "minItems", "maxItems"),
        ):
            violations[min_keyword] = actual < _variant_get(
                schema, f"$.{min_keyword}", "double"
            )
            violations[max_keyword] = actual > _variant_get(
                schema, f"$.{max_keyword}", "double"
            )
        return F.array(
            *(
                F.when(is_violated, F.concat(path, F.lit(f": {keyword}")))
                for keyword, is_violated in violations.items()
            )
        )

    missing_fields = F.array_except(
        _variant_get(schema, "$.required", "array<string>"), F.map_keys(_fields(value))
    )
    required_violations = F.transform(
        or_empty(missing_fields),
        lambda name: F.format_string("%s.%s: required", path, name),
    )
    return F.array_compact(
        F.concat(bind(F.to_json(value), check_keywords), required_violations)
    )
