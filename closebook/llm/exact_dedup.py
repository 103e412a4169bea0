"""Exact deduplication by progressive refinement: length, then prefix hash, then full hash."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebook.llm.groups import select_representatives, materialize_members
from closebook.llm.row_notes import AddressableRows
from closebook.operators.skew import salted_join
from closebook.scratch import materialize

PREFIX_BYTES = 256

Normalizer = Callable[[Column], Column]


def without_white_space(text: Column) -> Column:
    """Remove spaces, tabs and line breaks, treating null as empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"\s+", "")


def find_exact_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    normalize: Normalizer = without_white_space,
    prefix_bytes: int = PREFIX_BYTES,
    **extra_cols: Column,
) -> DataFrame:
    """Return (id, keep_id, group_size, kept) and any ``extra_cols`` for each row of ``docs``.

    Documents are duplicates when their normalized texts are equal. Each group keeps the row with
    the most characters before normalization, breaking ties by smallest id.

    The first scan computes each text's length and prefix hash. Documents with a unique length are ruled
    out, then those with a unique length and prefix. The second scan selects the remaining candidates by
    row address, with no limit on their number, and computes a SHA-256 of their full text. No text is shuffled.

    Null and blank texts are duplicates of each other. Null ids rank last in ties. Identical rows are
    duplicates, and one of them is kept. Empty input gives empty output, and other columns are ignored.
    """
    addressable = AddressableRows(docs)
    content = normalize(F.col(text_col)).cast("binary")
    members = materialize_members(
        addressable.rows,
        id_col,
        own_place=addressable.place,
        characters=F.coalesce(F.char_length(text_col), F.lit(0)),
        length=F.octet_length(content),
        prefix=F.xxhash64(F.substring(content, 1, prefix_bytes)),
        **extra_cols,
    )
    fingerprints = members.drop(*extra_cols).withColumnRenamed("own_place", "place")
    candidates = _filter_duplicate_keys(
        _filter_duplicate_keys(fingerprints, ["length"]), ["length", "prefix"]
    )

    digests = addressable.only(candidates).select(
        addressable.place.alias("place"), F.unhex(F.sha2(content, 256)).alias("digest")
    )
    hashed = materialize(candidates.join(digests, "place"))

    assignments = select_representatives(hashed, "digest", -F.col("characters")).select(
        "serial", "keep_id", "group_size", "kept"
    )
    return members.join(assignments, "serial", "left").selectExpr(
        "id",
        "if(group_size IS NULL, id, keep_id) AS keep_id",
        "coalesce(group_size, 1) AS group_size",
        "coalesce(kept, true) AS kept",
        *extra_cols,
    )


def drop_copies(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    normalize: Normalizer = without_white_space,
) -> DataFrame:
    """Return the rows kept by ``find_exact_duplicates``, unchanged. Duplicates are filtered out during the scan."""
    addressable = AddressableRows(docs)
    dedup_results = find_exact_duplicates(
        addressable.rows, id_col, text_col, normalize, place=addressable.place
    )
    return addressable.unplaced(addressable.without(dedup_results.filter("NOT kept")))


def _filter_duplicate_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Return the rows whose key occurs more than once."""
    duplicate_keys = materialize(
        df.groupBy(keys).count().filter("count > 1").select(keys)
    )
    return materialize(salted_join(df, duplicate_keys, keys))
