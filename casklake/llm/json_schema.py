"""Column expressions for canonicalizing JSON and validating it against per-row JSON Schemas.

A *rule* pairs a schema keyword with the value it applies to. Each iteration evaluates the pending rules and replaces
them with the rules of their subschemas, so only keywords present in the schema are evaluated.

``anyOf``, ``oneOf`` and ``not`` are *choices*. An error inside one fails only the option that contains it. After the
last iteration, choices are resolved innermost first, based on how many of their options passed.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

_OBJECT = "map<string, variant>"
_ARRAY = "array<variant>"
# ``refs`` tracks the references already followed for this value. ``choice`` and ``option`` are null outside a choice.
_RULE_FIELDS = {
    "path": "string",
    "value": "variant",
    "schema": "variant",
    "keyword": "string",
    "operand": "variant",
    "refs": "array<string>",
    "choice": "long",
    "option": "int",
}
_ERROR_SCHEMA = "struct<choice: long, option: int, problem: string>"
_STATE_FIELDS = {
    "rules": f"array<struct<{', '.join(f'{name}: {dtype}' for name, dtype in _RULE_FIELDS.items())}>>",
    "faults": f"array<{_ERROR_SCHEMA}>",
    "choices": f"array<struct<id: long, keyword: string, options: int, fault: {_ERROR_SCHEMA}>>",
}
# JSON type by the first character of the serialized value. Any other character indicates a number.
_TYPE_BY_FIRST_CHARACTER = {
    "{": "object",
    "[": "array",
    '"': "string",
    "t": "boolean",
    "f": "boolean",
    "n": "null",
}


def parse_canonical_json(text: Column) -> Column:
    """Parse JSON into a variant that ``to_json`` serializes canonically: sorted keys, no spaces, no trailing zeros.

    Returns null for invalid JSON or duplicate keys.
    """
    return F.try_parse_json(text)


def compute_schema_extent(schema: Column) -> Column:
    """Return an upper bound on a parsed schema's depth (``levels``) and whether it contains ``$ref`` (``refers``)."""
    return F.struct(
        _depth_upper_bound(schema).alias("levels"),
        F.to_json(schema).contains('"$ref"').alias("refers"),
    )


def find_violations(
    value: Column, schema: Column, extent: Column | None = None
) -> Column:
    """Validate a value against a schema and return a sorted array of distinct ``keyword:path`` violations.

    Parse both inputs with :func:`parse_canonical_json`. A null value or schema returns an empty array.
    When many values share a schema, pass its ``extent`` from :func:`compute_schema_extent` to avoid recomputing it.
    The following keywords are checked at any depth, and all others are ignored:

    - Any value: ``type``, ``enum``, ``const``, ``allOf``, ``anyOf``, ``oneOf``, ``not`` and ``$ref``. A reference
      that cannot be resolved through object keys within the same schema is itself a violation.
    - Numbers: ``minimum``, ``maximum``, ``exclusiveMinimum``, ``exclusiveMaximum`` and ``multipleOf``.
    - Strings: ``minLength``, ``maxLength`` and ``pattern``. A pattern that Java cannot compile fails the job.
    - Arrays: ``minItems``, ``maxItems``, ``uniqueItems``, ``prefixItems`` and ``items``.
    - Objects: ``minProperties``, ``maxProperties``, ``required``, ``properties``, ``patternProperties`` and
      ``additionalProperties``.
    """

    def build_state(*arrays: Column) -> Column:
        return F.struct(
            *(
                col.cast(dtype).alias(name)
                for col, (name, dtype) in zip(arrays, _STATE_FIELDS.items())
            )
        )

    def apply_rules(state: Column, iteration: Column) -> Column:
        rules = state["rules"]
        first_id = F.shiftleft(iteration.cast("long"), 32)
        nodes = _flat_map(
            rules,
            lambda rule, index: _expand_subschemas(rule, first_id + index, schema),
        )
        errors = F.concat(
            state["faults"], _flat_map(rules, lambda rule: _evaluate_rule(rule, schema))
        )
        choices = F.array_compact(
            F.transform(
                rules, lambda rule, index: _build_choice(rule, first_id + index)
            )
        )
        next_state = build_state(
            _flat_map(nodes, _extract_rules),
            errors,
            F.concat(state["choices"], choices),
        )
        return F.when(F.size(rules) > 0, next_state).otherwise(state)

    def finalize(state: Column) -> Column:
        errors = F.aggregate(
            F.reverse(state["choices"]), state["faults"], _resolve_choice
        )
        return F.sort_array(
            F.array_distinct(
                F.filter(errors, lambda error: F.isnull(error["choice"]))["problem"]
            )
        )

    fields = {
        "path": F.lit("$"),
        "value": value,
        "schema": schema,
        "keyword": F.lit("schema"),
        "refs": F.array(),
    }
    root = F.struct(
        *(
            fields.get(name, F.lit(None)).cast(dtype).alias(name)
            for name, dtype in _RULE_FIELDS.items()
        )
    )
    initial_state = build_state(
        _flat_map(F.array(root), _extract_rules), F.array(), F.array()
    )
    extent = compute_schema_extent(schema) if extent is None else extent
    # Recursive references can traverse the schema again at each nesting level of the value.
    max_iterations = extent["levels"] * F.when(
        extent["refers"], _depth_upper_bound(value)
    ).otherwise(1)
    return F.aggregate(
        F.sequence(F.lit(1), F.coalesce(max_iterations, F.lit(1))),
        initial_state,
        apply_rules,
        finalize,
    )


def _depth_upper_bound(json: Column) -> Column:
    """Return an upper bound on nesting depth by counting opening brackets and braces."""
    return F.regexp_count(F.to_json(json), F.lit(r"[{\[]")).cast("long") + 1


def _extract_rules(node: Column) -> Column:
    """Return one rule per keyword in the node's schema. A ``false`` schema yields a failing rule with no operand."""
    keywords = F.map_entries(_try_cast(node["schema"], _OBJECT))
    rules = F.transform(
        keywords,
        lambda entry: _replace_rule_fields(
            node, keyword=entry["key"], operand=entry["value"]
        ),
    )
    reject_all = F.when(
        ~_try_cast(node["schema"], "boolean"),
        F.array(_replace_rule_fields(node, operand=F.lit(None).cast("variant"))),
    )
    return F.when(F.isnotnull(node["value"]), F.coalesce(rules, reject_all))


def _expand_subschemas(rule: Column, rule_id: Column, root: Column) -> Column:
    """Return a node for each subschema that a rule applies to its value, or to that value's fields or elements."""
    operand = rule["operand"]
    no_refs = F.array().cast(_RULE_FIELDS["refs"])
    fields = _try_cast(rule["value"], _OBJECT)
    elements = _try_cast(rule["value"], _ARRAY)

    def get_sibling(keyword: str, dtype: str) -> Column:
        return F.try_variant_get(rule["schema"], f"$.{keyword}", dtype)

    def field_node(key: Column, value: Column, schema: Column) -> Column:
        return _replace_rule_fields(
            rule,
            path=F.concat_ws(".", rule["path"], key),
            value=value,
            schema=schema,
            refs=no_refs,
        )

    def element_node(index: Column, value: Column, schema: Column) -> Column:
        path = F.concat(rule["path"], F.lit("["), index.cast("string"), F.lit("]"))
        return _replace_rule_fields(
            rule, path=path, value=value, schema=schema, refs=no_refs
        )

    def expand_fields(predicate: Callable[[Column], Column], schema: Column) -> Column:
        entries = F.map_entries(F.map_filter(fields, lambda key, _: predicate(key)))
        return F.transform(
            entries, lambda entry: field_node(entry["key"], entry["value"], schema)
        )

    def is_additional(key: Column) -> Column:
        declared = F.map_contains_key(get_sibling("properties", _OBJECT), key)
        matched = F.exists(
            F.map_keys(get_sibling("patternProperties", _OBJECT)),
            lambda pattern: F.rlike(key, pattern),
        )
        return ~(declared | matched).eqNullSafe(True)

    def expand_pattern(pattern: Column) -> Column:
        return expand_fields(lambda key: F.rlike(key, pattern["key"]), pattern["value"])

    def trailing_element_node(value: Column, index: Column) -> Column:
        prefix_length = F.coalesce(
            F.array_size(get_sibling("prefixItems", _ARRAY)), F.lit(0)
        )
        return element_node(index, value, F.when(index >= prefix_length, operand))

    def option_node(schema: Column, index: Column) -> Column:
        return _replace_rule_fields(rule, schema=schema, choice=rule_id, option=index)

    pointer = _try_cast(operand, "string")
    subschemas = _try_cast(operand, _ARRAY)
    ref_node = _replace_rule_fields(
        rule,
        schema=_resolve_pointer(root, pointer),
        refs=F.array_append(rule["refs"], pointer),
    )
    nodes_by_keyword = {
        "properties": F.map_values(
            F.map_zip_with(fields, _try_cast(operand, _OBJECT), field_node)
        ),
        "patternProperties": _flat_map(
            F.map_entries(_try_cast(operand, _OBJECT)), expand_pattern
        ),
        "additionalProperties": expand_fields(is_additional, operand),
        "prefixItems": F.transform(
            subschemas,
            lambda schema, index: element_node(index, F.get(elements, index), schema),
        ),
        "items": F.transform(elements, trailing_element_node),
        "allOf": F.transform(
            subschemas, lambda schema: _replace_rule_fields(rule, schema=schema)
        ),
        "$ref": F.when(~F.array_contains(rule["refs"], pointer), F.array(ref_node)),
    }
    return _dispatch_on_keyword(rule["keyword"], nodes_by_keyword).otherwise(
        F.transform(_get_alternatives(rule), option_node)
    )


def _evaluate_rule(rule: Column, root: Column) -> Column:
    """Return the validation errors for a single rule, without descending into subschemas."""
    value, operand = rule["value"], rule["operand"]
    number = _cast_if_type("number", value, "double")
    text = _cast_if_type("string", value)
    bound = _cast_if_type("number", operand, "double")
    keys = F.map_keys(_try_cast(value, _OBJECT))
    elements = _try_cast(value, _ARRAY)
    json_types = F.array_compact(
        F.array(_json_type(value), F.when(number % 1 == 0, "integer"))
    )
    distinct_elements = F.array_distinct(
        F.transform(elements, lambda element: F.to_json(element))
    )

    failure_conditions = {
        "type": ~F.arrays_overlap(
            F.coalesce(
                _try_cast(operand, "array<string>"),
                F.array(_try_cast(operand, "string")),
            ),
            json_types,
        ),
        "enum": ~F.exists(
            _try_cast(operand, _ARRAY),
            lambda allowed: F.to_json(allowed) == F.to_json(value),
        ),
        "const": F.to_json(operand) != F.to_json(value),
        "exclusiveMinimum": number <= bound,
        "exclusiveMaximum": number >= bound,
        "multipleOf": F.try_mod(
            *(
                _cast_if_type("number", col, "decimal(38,18)")
                for col in (value, operand)
            )
        )
        != 0,
        "pattern": ~F.rlike(text, _cast_if_type("string", operand)),
        "uniqueItems": _try_cast(operand, "boolean")
        & (F.array_size(distinct_elements) < F.array_size(elements)),
        "$ref": F.isnull(_resolve_pointer(root, _try_cast(operand, "string"))),
    }
    measures = {
        ("minimum", "maximum"): number,
        ("minLength", "maxLength"): F.length(text),
        ("minItems", "maxItems"): F.array_size(elements),
        ("minProperties", "maxProperties"): F.array_size(keys),
    }
    for (min_keyword, max_keyword), measure in measures.items():
        failure_conditions |= {
            min_keyword: measure < bound,
            max_keyword: measure > bound,
        }

    missing_keys = F.when(
        rule["keyword"] == "required",
        F.array_except(_try_cast(operand, "array<string>"), keys),
    )
    missing_key_errors = F.transform(
        missing_keys,
        lambda key: _build_error(rule, F.concat_ws(".", rule["path"], key)),
    )
    is_invalid = F.isnull(operand) | _dispatch_on_keyword(
        rule["keyword"], failure_conditions
    )
    return F.when(is_invalid, F.array(_build_error(rule, rule["path"]))).otherwise(
        missing_key_errors
    )


def _build_error(rule: Column, path: Column) -> Column:
    return F.struct(
        rule["choice"], rule["option"], F.concat_ws(":", rule["keyword"], path)
    ).cast(_ERROR_SCHEMA)


def _get_alternatives(rule: Column) -> Column:
    """Return the subschemas of an ``anyOf``, ``oneOf`` or ``not`` rule, or null for any other keyword."""
    subschemas = _try_cast(rule["operand"], _ARRAY)
    singleton = F.array_compact(F.array(rule["operand"]))
    return _dispatch_on_keyword(
        rule["keyword"], {"anyOf": subschemas, "oneOf": subschemas, "not": singleton}
    )


def _build_choice(rule: Column, rule_id: Column) -> Column:
    n_options = F.array_size(_get_alternatives(rule))
    error = _build_error(rule, rule["path"])
    fields = (
        rule_id.alias("id"),
        rule["keyword"].alias("keyword"),
        n_options.alias("options"),
        error.alias("fault"),
    )
    return F.when(F.isnotnull(n_options), F.struct(*fields))


def _resolve_choice(faults: Column, choice: Column) -> Column:
    """Append the choice's error if too few or too many of its options passed validation."""
    failed_options = F.array_distinct(
        F.filter(faults, lambda error: error["choice"] == choice["id"])["option"]
    )
    n_passed = choice["options"] - F.size(failed_options)
    is_invalid = _dispatch_on_keyword(
        choice["keyword"],
        {"anyOf": n_passed == 0, "oneOf": n_passed != 1, "not": n_passed > 0},
    )
    return F.when(is_invalid, F.concat(faults, F.array(choice["fault"]))).otherwise(
        faults
    )


def _resolve_pointer(root: Column, pointer: Column) -> Column:
    """Return the subschema at a JSON Pointer such as ``#/$defs/stop``, or null if it cannot be resolved."""

    def get_child(schema: Column, segment: Column) -> Column:
        key = F.replace(
            F.replace(segment, F.lit("~1"), F.lit("/")), F.lit("~0"), F.lit("~")
        )
        return F.try_element_at(_try_cast(schema, _OBJECT), key)

    segments = F.regexp_extract_all(pointer, F.lit("/([^/]*)"))
    return F.aggregate(segments, F.when(pointer.rlike("^#(/|$)"), root), get_child)


def _json_type(value: Column) -> Column:
    type_lookup = F.create_map(
        *(F.lit(item) for pair in _TYPE_BY_FIRST_CHARACTER.items() for item in pair)
    )
    return F.coalesce(
        F.try_element_at(type_lookup, F.left(F.to_json(value), F.lit(1))),
        F.lit("number"),
    )


def _try_cast(value: Column, dtype: str) -> Column:
    return F.try_variant_get(value, "$", dtype)


def _cast_if_type(json_type: str, value: Column, dtype: str = "string") -> Column:
    """Cast the value only if it has the given JSON type. :func:`_try_cast` alone coerces strings and numbers."""
    return F.when(_json_type(value) == json_type, _try_cast(value, dtype))


def _replace_rule_fields(rule: Column, **fields: Column) -> Column:
    return F.struct(
        *(
            (fields[name] if name in fields else rule[name]).alias(name)
            for name in _RULE_FIELDS
        )
    )


def _dispatch_on_keyword(keyword: Column, branches: Mapping[str, Column]) -> Column:
    """Build a CASE WHEN expression on the keyword. Only the matching branch is evaluated."""
    first, *rest = ((keyword == name, result) for name, result in branches.items())
    return reduce(lambda acc, branch: acc.when(*branch), rest, F.when(*first))


def _flat_map(values: Column, func: Callable[..., Column]) -> Column:
    """Apply ``func`` to each value and flatten the resulting arrays, treating null arrays as empty."""
    return F.flatten(F.array_compact(F.transform(values, func)))
