"""Incrementally sync a month-partitioned table to a relational database, loading only changed months.

A control table, ``<table>_months``, stores the fingerprint of each month in the target table. Both tables are
updated in one transaction, so they stay consistent after a failure. The source table's metadata holds the same
fingerprints, so change detection reads no data files.
"""

import hashlib
import logging
from collections import Counter
from collections.abc import Callable

from pyspark.sql import functions as F

from closebook.sources.connection import Connection
from closebook.sources.database import Database
from closebook.sources.store import (
    MONTH_PARTITION,
    MonthStats,
    TableStore,
    create_literal_df,
)

log = logging.getLogger(__name__)

_LEDGER_SCHEMA = f"{MONTH_PARTITION} string, fingerprint string, layout string"


def sync_month_partitions(
    store: TableStore,
    source_table: str,
    database: Database,
    target_table: str,
    before_commit: Callable[[Connection], None] | None = None,
) -> dict[str, str]:
    """Sync ``target_table`` in the database with ``source_table``, which must be written by ``replace_months``.

    Returns the action for each month: 'added', 'replaced', 'kept' or 'expired'. The target stores the month in
    the ``mois`` column. Its grants, indexes and views are preserved unless the schema has changed, in which case
    it is recreated and fully reloaded. Any failure, including in ``before_commit``, leaves the target unchanged.

    Row counts are checked in the database, so months with manually inserted or deleted rows are reloaded, and rows
    outside the source months are deleted. In-place updates are not detected; empty the control table to force a
    full reload.
    """
    source_stats = store.months(source_table)
    schema = store.read_months(source_table, []).schema
    control_table = f"{target_table}_months"
    schema_hash = hashlib.sha256(schema.simpleString().encode()).hexdigest()
    with database.connect(store.spark) as connection:
        connection.prepare_schema(target_table)
        target_stats = _read_target_month_stats(
            connection, target_table, control_table, schema.names, schema_hash
        )

    previous_stats = target_stats or {}
    unchanged_months = [
        month
        for month in source_stats
        if previous_stats.get(month) == source_stats[month]
    ]
    load_actions = {
        month: "replaced" if month in previous_stats else "added"
        for month in source_stats
        if month not in unchanged_months
    }
    if target_stats != source_stats:
        entries = [
            {MONTH_PARTITION: month, "fingerprint": stats.fingerprint}
            for month, stats in source_stats.items()
        ]
        # If there are no months, write a placeholder row so the schema hash is still recorded.
        control_df = create_literal_df(
            store.spark, entries or [{}], _LEDGER_SCHEMA
        ).withColumn("layout", F.lit(schema_hash))
        tables = {
            target_table: store.read_months(source_table, load_actions),
            control_table: control_df,
        }
        delete_predicates = (
            {}
            if target_stats is None
            else {target_table: _exclude_months_predicate(unchanged_months)}
        )
        database.replace_all(
            tables, before_commit=before_commit, only_where=delete_predicates
        )
    actions = (
        dict.fromkeys(filter(None, previous_stats), "expired")
        | dict.fromkeys(unchanged_months, "kept")
        | load_actions
    )
    log.info(
        "Mirrored %s to %s; months: %s",
        source_table,
        target_table,
        dict(Counter(actions.values())),
    )
    return actions


def _read_target_month_stats(
    connection: Connection,
    target_table: str,
    control_table: str,
    columns: list[str],
    schema_hash: str,
) -> dict[str | None, MonthStats] | None:
    """Return the target's row count and fingerprint per month, or None if it is missing or its schema differs."""
    if not connection.has_table(
        target_table, ", ".join(map(connection.quoted, columns))
    ):
        return None
    control_query = (
        f"SELECT {MONTH_PARTITION}, fingerprint, layout FROM {control_table}"
    )
    entries = (
        connection.query(control_query) if connection.has_table(control_table) else []
    )
    if any(stored_hash != schema_hash for *_, stored_hash in entries):
        return None
    fingerprints = {month: fingerprint for month, fingerprint, _ in entries}
    counts = connection.query(
        f"SELECT {MONTH_PARTITION}, COUNT(*) FROM {target_table} GROUP BY {MONTH_PARTITION}"
    )
    return {
        month: MonthStats(int(count), fingerprints.get(month, ""))
        for month, count in counts
    }


def _exclude_months_predicate(months: list[str]) -> str:
    """Build a SQL predicate matching rows outside ``months``, including those with a null month."""
    month_literals = ", ".join(f"'{month}'" for month in months)
    return (
        f"{MONTH_PARTITION} IS NULL OR {MONTH_PARTITION} NOT IN ({month_literals})"
        if months
        else "1 = 1"
    )
