"""Strict JSON parsing and schema validation, as SQL expressions over Spark's variant type.

``from_json`` is too permissive for validation: it coerces the number 5 to the string "5" and
accepts single quotes. A shape is a schema written as ``str``, ``[element]`` or
``{"field": shape}``. Every listed field must be present, non-null and of the given type; extra
fields are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from factweave.session import configure

Shape = type[str] | list | dict

ENTITY: Shape = {"name": str, "entityType": str, "observations": [str]}
RELATION: Shape = {"from": str, "to": str, "relationType": str}


def with_parsed_json(df: DataFrame, json_expr: str, output_col: str) -> DataFrame:
    """Parse ``json_expr`` into the variant ``output_col``, null unless it is a single JSON value.

    Spark's parser ignores trailing content after the first value. To detect it, the input is
    wrapped in an array with its own hash as a sentinel, which must parse as the second element.
    """
    configure(df.sparkSession)
    sentinel = f"CAST(xxhash64({json_expr}) AS string)"
    parsed_array = (
        f"""try_parse_json(concat('[', {json_expr}, ',"', {sentinel}, '"]'))"""
    )
    is_valid = f"try_variant_get({output_col}, '$[1]', 'string') = {sentinel}"
    return df.withColumn(output_col, expr(parsed_array)).withColumn(
        output_col,
        expr(f"CASE WHEN {is_valid} THEN variant_get({output_col}, '$[0]') END"),
    )


def field(value: str, path: str) -> str:
    """Build SQL that extracts a dotted path from the variant ``value``, or null if missing."""
    return f"try_variant_get({value}, '$.{path}')"


def has_shape(value: str, shape: Shape) -> str:
    """Build a non-nullable SQL predicate that checks the variant ``value`` against ``shape``."""
    return f"coalesce({_build_shape_check(value, shape, 0)}, false)"


def _build_shape_check(value: str, shape: Shape, depth: int) -> str:
    if isinstance(shape, dict):
        return " AND ".join(
            _build_shape_check(field(value, key), child, depth)
            for key, child in shape.items()
        )
    if isinstance(shape, list):
        element = f"element_{depth}"
        predicate = _build_shape_check(element, shape[0], depth + 1)
        return f"forall(try_cast({value} AS array<variant>), {element} -> {predicate})"
    return f"schema_of_variant({value}) = 'STRING'"


def sql_type(shape: Shape) -> str:
    """Convert ``shape`` to a Spark SQL type string."""
    if isinstance(shape, dict):
        fields = ", ".join(
            f"`{key}`: {sql_type(child)}" for key, child in shape.items()
        )
        return f"struct<{fields}>"
    return f"array<{sql_type(shape[0])}>" if isinstance(shape, list) else "string"


def typed(value: str, shape: Shape) -> str:
    """Build SQL that casts the variant ``value`` to ``shape``, or null if it does not conform."""
    return f"CASE WHEN {has_shape(value, shape)} THEN try_cast({value} AS {sql_type(shape)}) END"


def json_schema(shape: Shape) -> dict:
    """Convert ``shape`` to JSON Schema for clients."""
    if isinstance(shape, dict):
        properties = {key: json_schema(child) for key, child in shape.items()}
        return {"type": "object", "properties": properties, "required": list(shape)}
    if isinstance(shape, list):
        return {"type": "array", "items": json_schema(shape[0])}
    return {"type": "string"}
