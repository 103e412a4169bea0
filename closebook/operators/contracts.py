"""Data contracts: a single declaration defines both a flow's schema and its row-level validation rules.

Rules are named after the corresponding JSON Schema keywords. They compile to plain Spark predicates,
so validating a table is a single projection and simple bounds are pushed down to the Parquet scan.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

from closebook.functions import sql_literal, sql_name

_SPARK_TYPES = {"string": "string", "integer": "bigint", "number": "decimal(18,2)"}
_ANNOTATIONS = {"$schema", "title", "description"}
_OBJECT_KEYWORDS = {"type", "properties", "required", "additionalProperties"}
_FIELD_KEYWORDS = {
    "type",
    "minimum",
    "exclusiveMinimum",
    "minLength",
    "pattern",
    "enum",
}


def build_violation_sql(field: str, rule: str) -> str:
    """Build SQL for the (field, rule) struct that reports a rule violation."""
    return f"named_struct('field', {sql_literal(field)}, 'rule', '{rule}')"


@dataclass(frozen=True)
class Field:
    """A column or document key and its constraints. ``pattern`` must match the whole value."""

    name: str
    data_type: str = "string"
    required: bool = True
    nullable: bool = False
    minimum: float | None = None
    exclusive_minimum: float | None = None
    min_length: int | None = None
    pattern: str | None = None
    enum: tuple[str | float, ...] | None = None

    @property
    def column(self) -> str:
        """The field name, quoted for SQL."""
        return sql_name(self.name)

    @property
    def json_type(self) -> str:
        """The field's JSON type: integer, boolean, number or string."""
        if self.data_type in ("int", "bigint"):
            return "integer"
        if self.data_type == "boolean":
            return "boolean"
        return (
            "number" if self.data_type.startswith(("decimal", "double")) else "string"
        )

    def rules(self, value_sql: str) -> dict[str, str]:
        """Map each rule name to the SQL predicate that a non-null, correctly typed ``value_sql`` must satisfy."""
        rules = {}
        if self.minimum is not None:
            rules["minimum"] = f"{value_sql} >= {self.minimum}"
        if self.exclusive_minimum is not None:
            rules["exclusiveMinimum"] = f"{value_sql} > {self.exclusive_minimum}"
        if self.min_length is not None:
            rules["minLength"] = f"length({value_sql}) >= {self.min_length}"
        if self.pattern is not None:
            rules["pattern"] = f"{value_sql} RLIKE " + sql_literal(
                rf"^(?:{self.pattern})\z"
            )
        if self.enum is not None:
            rules["enum"] = f"{value_sql} IN ({', '.join(map(sql_literal, self.enum))})"
        return rules


class Contract:
    """A closed set of fields. These methods validate typed rows; ``documents`` validates JSON text."""

    def __init__(self, *fields: Field):
        self.fields = fields

    @classmethod
    def from_json_schema(cls, schema: Mapping[str, Any]) -> "Contract":
        """Build a contract from a flat, closed JSON Schema, rejecting keywords that wouldn't be enforced."""
        _reject_unsupported_keywords(schema, _OBJECT_KEYWORDS)
        if (
            schema.get("type") != "object"
            or schema.get("additionalProperties") is not False
        ):
            raise ValueError(
                "A contract describes an object with additionalProperties set to false"
            )
        required = schema.get("required", ())
        return cls(
            *(
                _field_from_json_schema(name, spec, name in required)
                for name, spec in schema["properties"].items()
            )
        )

    @property
    def schema(self) -> str:
        """The schema as a DDL string."""
        return ", ".join(f"{field.column} {field.data_type}" for field in self.fields)

    def conforms(self) -> Column:
        """Return a non-null boolean column that is true for rows that satisfy every rule."""
        return F.expr(
            " AND ".join(
                f"NOT ({violation})" for violation in self._breaches().values()
            )
            or "true"
        )

    def violations(self) -> Column:
        """Return all of a row's rule violations as an array of (field, rule) structs."""
        exprs = (
            f"IF({violation}, {build_violation_sql(*key)}, NULL)"
            for key, violation in self._breaches().items()
        )
        return F.expr(f"array_compact(array({', '.join(exprs)}))")

    def reason(self) -> Column:
        """Return the alphabetically first violation as 'field:rule', or null for a valid row."""
        labelled = sorted(
            (":".join(key), violation) for key, violation in self._breaches().items()
        )
        when_clauses = " ".join(
            f"WHEN {violation} THEN {sql_literal(label)}"
            for label, violation in labelled
        )
        return F.expr(
            f"CASE {when_clauses} END" if when_clauses else "CAST(NULL AS string)"
        )

    def _breaches(self) -> dict[tuple[str, str], str]:
        """Map each (field, rule) to a SQL predicate that is true when the rule is violated and is never null."""
        violations = {}
        for field in self.fields:
            if field.required and not field.nullable:
                violations[field.name, "type"] = f"{field.column} IS NULL"
            for rule, predicate in field.rules(field.column).items():
                violations[field.name, rule] = (
                    f"{field.column} IS NOT NULL AND NOT ({predicate})"
                )
        return violations


def _reject_unsupported_keywords(
    schema: Mapping[str, Any], supported: set[str]
) -> None:
    if unsupported := set(schema) - supported - _ANNOTATIONS:
        raise ValueError(f"Unsupported contract keywords: {sorted(unsupported)}")


def _field_from_json_schema(
    name: str, spec: Mapping[str, Any], required: bool
) -> Field:
    _reject_unsupported_keywords(spec, _FIELD_KEYWORDS)
    declared_type = spec.get("type", [])
    types = {declared_type} if isinstance(declared_type, str) else set(declared_type)
    value_types = types - {"null"}
    if len(value_types) != 1 or not value_types <= _SPARK_TYPES.keys():
        raise ValueError(
            f"Field {name!r} needs exactly one of the types {sorted(_SPARK_TYPES)}"
        )
    return Field(
        name,
        _SPARK_TYPES[value_types.pop()],
        required=required,
        nullable="null" in types,
        minimum=spec.get("minimum"),
        exclusive_minimum=spec.get("exclusiveMinimum"),
        min_length=spec.get("minLength"),
        pattern=_to_full_match_pattern(spec["pattern"]) if "pattern" in spec else None,
        enum=(
            tuple(value for value in spec["enum"] if value is not None)
            if "enum" in spec
            else None
        ),
    )


def _to_full_match_pattern(pattern: str) -> str:
    """Convert a JSON Schema pattern, which matches anywhere in the value unless anchored, to a full-match regex."""
    return f"(?s:.*?)(?:{pattern})" + ("" if pattern.endswith("$") else "(?s:.*)")
