"""Extract and remove top-level members of a raw JSON object, preserving the rest of the text verbatim.

The regexes distinguish member separators from commas inside strings and nested values. They
assume well-formed JSON, which ``operators.documents`` can validate.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

from closebook.functions import ColumnOrName

# Maximum nesting depth the regexes support, which matches the limit in document stores.
MAX_DEPTH = 100

_STRING = r'"(?:[^"\\]++|\\.)*+"'
_NESTED = (
    rf'[\[{{](?:{_STRING}|[^"\[\]{{}}]++|' * MAX_DEPTH
    + "(?!)"
    + r")*+[\]}]" * MAX_DEPTH
)
# Matches a member, or its remainder, up to the terminating comma or brace.
MEMBER = rf'(?:{_STRING}|[^"\[\]{{}},]++|{_NESTED})*+(?=[,}}])'


def remove_member(document: ColumnOrName, key: str) -> Column:
    """Remove every top-level member named ``key``, regardless of its position or the document's nesting depth."""
    key_regex = _key_pattern(key)
    other_members = rf"(?:^\s*\{{{MEMBER})?(?:,(?!{key_regex}){MEMBER})*+"
    tail_removed = F.regexp_replace(
        document, rf"\G({other_members}),{key_regex}{MEMBER}", "$1"
    )
    regex_result = F.regexp_replace(
        tail_removed, rf"^(\s*\{{){key_regex}{MEMBER},?", "$1"
    )
    filtered = F.array_join(
        F.filter(
            _split_members(document), lambda member: ~member.rlike(f"^{key_regex}")
        ),
        ",",
    )
    may_exceed_depth = F.regexp_count(document, F.lit(r"[\[{]")) > MAX_DEPTH
    return F.when(
        may_exceed_depth, F.concat(F.lit("{"), filtered, F.lit("}"))
    ).otherwise(regex_result)


def extract_raw_value(document: ColumnOrName, key: str) -> Column:
    """Return the raw value of the last top-level member named ``key``, or an empty string if there is none.

    Intended for flat objects, such as contract-validated records. Matching stops at nesting beyond ``MAX_DEPTH``.
    """
    return F.regexp_extract(
        document, rf"^\s*\{{(?:(?:{_key_pattern(key)}\s*({MEMBER})|{MEMBER})[,}}])*+", 1
    )


def _split_members(document: ColumnOrName) -> Column:
    """Split an object into raw members by counting brackets. Supports any depth but is much slower than the regex."""
    body = F.regexp_extract(document, r"(?s)\{(.*)\}", 1)
    tokens = F.regexp_extract_all(
        F.concat(body, F.lit(",")), F.lit(rf'(?:{_STRING}|[^"\[\]{{}},]++)++|.'), 0
    )

    def make_state(
        depth: Column, start: Column, end: Column, members: Column
    ) -> Column:
        return F.struct(
            depth.alias("depth"),
            start.alias("start"),
            end.alias("end"),
            members.alias("members"),
        )

    def consume_token(acc: Column, token: Column) -> Column:
        depth, start, end, members = (
            acc[name] for name in ("depth", "start", "end", "members")
        )
        next_depth = (
            depth + token.isin("[", "{").cast("int") - token.isin("]", "}").cast("int")
        )
        member_completed = make_state(
            depth,
            end + 1,
            end + 1,
            F.array_append(members, body.substr(start, end - start)),
        )
        member_extended = make_state(next_depth, start, end + F.length(token), members)
        return F.when((token == ",") & (depth == 0), member_completed).otherwise(
            member_extended
        )

    initial_state = make_state(
        F.lit(0), F.lit(1), F.lit(1), F.array().cast("array<string>")
    )
    return F.aggregate(tokens, initial_state, consume_token)["members"]


def _key_pattern(key: str) -> str:
    """Build a regex matching a key and its colon, allowing a Unicode escape for any character."""
    return (
        r'\s*"'
        + "".join(rf"(?:{re.escape(c)}|\\u(?i:{ord(c):04x}))" for c in key)
        + r'"\s*:'
    )
