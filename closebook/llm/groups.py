"""Select one representative document from each group of duplicates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from closebook.operators.skew import salted_join
from closebook.scratch import materialize


def materialize_members(docs: DataFrame, id_col: str, **columns: Column) -> DataFrame:
    """Materialize one narrow row per document with its ``id``, a unique ``serial`` and the given columns."""
    members = docs.select(
        F.col(id_col).alias("id"),
        *(column.alias(name) for name, column in columns.items()),
    )
    return materialize(members.withColumn("serial", F.monotonically_increasing_id()))


def select_representatives(
    members: DataFrame, group_col: str, *order_by: Column
) -> DataFrame:
    """Add ``keep_id``, ``group_size`` and ``kept`` to ``members``. Group sizes may be arbitrarily skewed.

    The member with the smallest ``order_by`` values is kept, with ties broken by smallest id, nulls
    last. Exactly one row per group is kept, even if that row has exact duplicates.
    """
    doc_id = F.col("id")
    sort_key = F.struct(*order_by, doc_id.isNull().alias("anonymous"), "id", "serial")
    representatives = members.groupBy(group_col).agg(
        F.min(sort_key).alias("winner"), F.count("*").alias("group_size")
    )
    joined = salted_join(
        members,
        materialize(representatives.filter("group_size > 1")),
        [group_col],
        "left",
    )
    return joined.select(
        *members.columns,
        F.when(F.isnull("winner"), doc_id)
        .otherwise(F.col("winner.id"))
        .alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
        F.coalesce(F.col("winner.serial") == F.col("serial"), F.lit(True)).alias(
            "kept"
        ),
    )
