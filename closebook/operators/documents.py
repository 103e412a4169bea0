"""Validate raw JSON text against a contract, distinguishing missing, null, mistyped and extra fields.

Nearly all documents are valid, so a regex built from the contract provides a fast path that
accepts them without parsing. The rest fall back to Spark's JSON parser for exact validation.
Functions take the name of the column that holds the text.
"""

import json
import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from closebook.functions import sql_literal
from closebook.operators.contracts import Contract, Field, build_violation_sql

_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)
_WHITESPACE = r"[ \t\r\n]*+"
_STRING_FRAGMENT = r'(?:[^"\\\x00-\x1f]++|\\["\\/bfnrt]|\\u\p{XDigit}{4})'
_SHORT_STRING = r'"[ !#-\[\]-\uffff]{0,9999}+"'
_SHORT_SCALAR = (
    rf"{_SHORT_STRING}|-?+(?:[1-9]\d{{0,17}}+|0)(?:\.\d{{1,18}}+)?+|true|false|null"
)
# Java matches enumerated characters with a lookup table, which is several times faster than testing ranges.
_PLAIN_ASCII = (
    "["
    + "".join(re.escape(chr(code)) for code in range(32, 127) if chr(code) not in '"\\')
    + "]"
)
# Recognizes patterns that have no groups or anchors and match no characters that need JSON escaping.
_SIMPLE_PATTERN = re.compile(r"(?:[\w |+-]|\\d|\{\d+\})+", re.ASCII)


def is_json_object(document: str) -> Column:
    """Check that the text is a single well-formed JSON object. Shallow objects in common formatting skip parsing."""

    def object_regex(value_regex: str) -> str:
        return rf'\{{(?:{_SHORT_STRING}: ?+(?:{value_regex})(?:, ?+(?=")|(?=\}})))*+\}}'

    shallow_regex = object_regex(f"{_SHORT_SCALAR}|{object_regex(_SHORT_SCALAR)}")
    return F.isnotnull(document) & (
        F.col(document).rlike(rf"^{shallow_regex}\z") | members(document).isNotNull()
    )


def members(document: str) -> Column:
    """Parse top-level members into a string map, keeping duplicate keys. Return null if not a JSON object."""
    return F.expr(_parse_members_sql(document))


def plainly_valid(document: str, contract: Contract) -> Column:
    """Check the document with the fast-path regex. True means valid; False is inconclusive."""
    return F.col(document).rlike(_valid_document_regex(contract))


def conforms(document: str, contract: Contract) -> Column:
    """Return whether the document is valid; never null. No rule is reported, so most failures skip parsing."""
    text = F.col(document)
    fast_check = F.when(text.rlike(_ordered_document_regex(contract)), True).when(
        _is_definitely_invalid(text, contract), False
    )
    return fast_check.otherwise(reason(document, contract).isNull())


def violations(document: str, contract: Contract) -> Column:
    """Return all of a document's contract violations as an array of (field, rule).

    Text that isn't a single well-formed JSON object yields only ('$', 'type'). Duplicate keys
    use the last value, and a value of the wrong type is not checked against other rules.
    """
    return F.expr(_violations_sql(document, contract))


def reason(document: str, contract: Contract) -> Column:
    """Return the alphabetically first violation as 'field:rule', or null for a valid document."""
    return F.expr(
        f"array_min(transform({_violations_sql(document, contract)}, v -> v.field || ':' || v.rule))"
    )


def _parse_members_sql(document: str) -> str:
    # Spark stops parsing after the first value. To detect trailing content, append a sentinel derived
    # from the document's hash: it is the second array element only if nothing follows the object.
    sentinel = f"CAST(xxhash64({document}) AS string)"
    wrapped = f"""concat('[', {document}, ',{{"', {sentinel}, '":""}}]')"""
    parsed = (
        f"from_json({wrapped}, 'array<map<string,string>>', {_STRICT_JSON_OPTIONS})"
    )
    is_single_object = (
        f"size(parts) = 2 AND map_contains_key(get(parts, 1), {sentinel})"
    )
    return _let("parts", parsed, f"IF({is_single_object}, get(parts, 0), NULL)")


def _violations_sql(document: str, contract: Contract) -> str:
    # Parse each field separately so that one unparseable value can't mask the others.
    values = ", ".join(
        f"from_json({document}, {sql_literal(field.column + ' variant')}).{field.column}"
        for field in contract.fields
    )
    parsed = f"named_struct('keys', map_keys({_parse_members_sql(document)}), 'values', array({values}))"
    declared_keys = ", ".join(sql_literal(field.name) for field in contract.fields)
    field_violations = ", ".join(
        _field_violations_sql(field, f"parsed.values[{position}]")
        for position, field in enumerate(contract.fields)
    )
    all_violations = f"""IF(
        parsed.keys IS NULL,
        array({build_violation_sql("$", "type")}),
        concat({field_violations}, transform(
            array_except(parsed.keys, array({declared_keys})),
            extra -> named_struct('field', extra, 'rule', 'additionalProperties'))))"""
    return f"IF({document} RLIKE {sql_literal(_valid_document_regex(contract))}, array(), {_let('parsed', parsed, all_violations)})"


def _field_violations_sql(field: Field, variant: str) -> str:
    dtype = f"schema_of_variant({variant})"
    value = f"try_cast({variant} AS {'string' if field.json_type == 'string' else 'double'})"
    type_check = {
        "string": f"{dtype} = 'STRING'",
        "boolean": f"{dtype} = 'BOOLEAN'",
        "integer": f"{dtype} = 'BIGINT' OR {dtype} LIKE 'DECIMAL(%,0)' OR {dtype} = 'DOUBLE' AND {value} = rint({value})",
        "number": f"{dtype} IN ('BIGINT', 'DOUBLE') OR {dtype} LIKE 'DECIMAL%'",
    }[field.json_type]
    required_violation = (
        build_violation_sql(field.name, "required") if field.required else ""
    )
    rule_violations = (
        f"IF({condition}, NULL, {build_violation_sql(field.name, rule)})"
        for rule, condition in field.rules(value).items()
    )
    return f"""CASE
        WHEN NOT array_contains(parsed.keys, {sql_literal(field.name)}) THEN array({required_violation})
        WHEN {field.nullable} AND is_variant_null({variant}) THEN array()
        WHEN {type_check} THEN array_compact(array({", ".join(rule_violations)}))
        ELSE array({build_violation_sql(field.name, "type")}) END"""


def _let(name: str, value: str, body: str) -> str:
    """Bind ``value`` to ``name`` in ``body`` so it is evaluated once, regardless of reuse or optimizer rewrites."""
    return f"transform(array({value}), {name} -> {body})[0]"


def _valid_document_regex(contract: Contract) -> str:
    """Build a regex that matches only valid documents, with keys in any order.

    Each required member sets an empty capture group. The pattern ends with backreferences to
    those groups, which fail unless every required member was present.
    """
    member_regex = "|".join(
        f"{_json_literal_regex(field.name)}{_WHITESPACE}:{_WHITESPACE}(?:{_valid_value_regex(field)})"
        + ("()" if field.required else "")
        for field in contract.fields
    )
    required_count = sum(field.required for field in contract.fields)
    backreferences = "".join(f"\\{group}" for group in range(1, required_count + 1))
    separator = rf'{_WHITESPACE}(?:,{_WHITESPACE}(?=")|(?=\}}))'
    return rf"^{_WHITESPACE}\{{{_WHITESPACE}(?:(?:{member_regex}){separator})*+\}}{backreferences}{_WHITESPACE}\z"


def _ordered_document_regex(contract: Contract) -> str:
    """Build a stricter, faster ``_valid_document_regex``: keys in contract order and free text in plain ASCII."""
    member_regexes = (
        rf'(?:{_json_literal_regex(field.name)}: ?+(?:{_valid_value_regex(field, only_ascii=True)})(?:, ?+(?=")|(?=\}})))'
        + ("" if field.required else "?+")
        for field in contract.fields
    )
    return rf"^\{{{''.join(member_regexes)}\}}\z"


def _is_definitely_invalid(text: Column, contract: Contract) -> Column:
    """Detect truncated text or a required key with no plausible value. False is inconclusive."""
    missing_required = F.lit(False)
    for field in contract.fields:
        if field.required:
            missing_required |= ~text.rlike(
                f"{_json_literal_regex(field.name)}{_WHITESPACE}:{_WHITESPACE}(?:{_value_prefix_regex(field)})"
            )
    # Skip the required-key check for text with escapes, which can encode a key or value differently.
    return ~text.rlike(rf"\}}{_WHITESPACE}\z") | ~text.contains("\\") & missing_required


def _value_prefix_regex(field: Field) -> str:
    """Build a regex that matches the start of every valid value written without escapes."""
    if field.nullable:
        return ""
    if field.json_type != "string":
        return (
            "[tf]"
            if field.json_type == "boolean"
            else r"\d" if (field.minimum or 0) > 0 else r"[-\d]"
        )
    if field.enum and all(isinstance(value, str) for value in field.enum):
        return "|".join(map(_json_literal_regex, field.enum))
    return '"[^"]' if field.min_length else '"'


def _valid_value_regex(field: Field, only_ascii: bool = False) -> str:
    """Build a regex for common representations of a valid value. It never matches if the rules require parsing."""
    rules = set(field.rules(field.column))
    if field.json_type == "boolean":
        return "true|false"
    if field.json_type == "string":
        if not rules:
            return f'"{_PLAIN_ASCII}*"' if only_ascii else f'"{_STRING_FRAGMENT}*+"'
        if rules == {"minLength"} and field.min_length <= 1:
            return f'"{_PLAIN_ASCII}+"' if only_ascii else f'"{_STRING_FRAGMENT}++"'
        if rules == {"enum"}:
            return "|".join(map(_json_literal_regex, field.enum))
        if rules == {"pattern"} and _SIMPLE_PATTERN.fullmatch(field.pattern):
            return f'"(?:{field.pattern})"'
    elif (
        rules <= {"minimum", "exclusiveMinimum"}
        and (field.minimum or 0) <= 1
        and (field.exclusive_minimum or 0) < 1
    ):
        return r"[1-9]\d{0,17}+" + (
            r"(?:\.\d{1,18}+)?+" if field.json_type == "number" else ""
        )
    return "(?!)"


def _json_literal_regex(text: str) -> str:
    return re.escape(json.dumps(text, ensure_ascii=False))
