"""Build a trie of conversation prefixes to measure the savings from training on each shared prefix only once.

Conversations are inserted in batches. A branch is the subtree rooted at a new node, and a small branch is
inserted into a z-fast trie by a single task. For a skewed branch, only a bounded batch is inserted: multiple
tasks each build that batch's trie and look up their partition of the remaining conversations in it.
Conversations that diverge at the same point form the next, much smaller branches. Edges are then expanded
bottom-up, with each branch passing its totals to its parent branch. Every node is emitted by exactly one task.
"""

import hashlib
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import count, groupby
from operator import itemgetter

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from closebook.llm.batches import over_rows
from closebook.llm.turn_paths import (
    ROOT_KEY,
    count_words,
    split_into_path_segments,
    with_depth,
)
from closebook.llm.zfast_trie import ZFastTrie
from closebook.operators.reshape import union_all
from closebook.operators.skew import salted_join, get_shuffle_partitions
from closebook.scratch import materialize, materialize_measured

_SUM_COLUMNS = ("n_convs", "n_children", "n_leaves", "saved_tokens")
_PATH_SEGMENT_SCHEMA = (
    "above binary, conv_id long, depth long, keys array<binary>, tokens array<long>"
)
_NODE_SCHEMA = """node binary, parent binary, depth long, tokens long, is_top boolean, above binary,
    conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long"""
# Ratio of a task's turn budget to the batch size. Batches are smaller as they are copied to every task of a branch.
_SHARE_PER_BATCH = 4
# Ids that differ only in this many low-order bits are grouped into one row.
_ID_CHUNK_BITS = 14
_TIEBREAK_CHARACTERS = 40


@dataclass(frozen=True)
class TrieLimits:
    """Maximum turns per path segment row, and per task within a branch. These affect performance, not the result."""

    strand_turns: int = 512
    task_turns: int = 250_000


@dataclass(frozen=True)
class PrefixTrie:
    """A trie with one ``nodes`` row per distinct prefix and one ``ends`` row (conv_id, node) per conversation.

    ``ends`` maps each conversation to its terminal node. Each node has a key ``node``, a ``parent`` (null for
    the root), a ``depth`` and the ``tokens`` count of its last turn. ``conv_id`` and ``n_convs`` are the minimum
    id and the count of the conversations with that prefix, and ``n_children`` counts its direct children.
    ``n_leaves`` and ``saved_tokens`` are totals over its subtree, including the node itself, where each node
    saves ``tokens * (n_convs - 1)``.
    """

    nodes: DataFrame
    ends: DataFrame
    _numbered: DataFrame
    _texts: DataFrame

    def with_turns(self) -> DataFrame:
        """Return the nodes with their last turn's ``role`` and ``text``: the corpus with prefixes deduplicated."""
        with_digest = self.nodes.join(
            self._numbered.select("conv_id", "depth", "digest"),
            ["conv_id", "depth"],
            "left",
        )
        return salted_join(
            with_digest, self._texts.dropDuplicates(["digest"]), ["digest"], "left"
        ).drop("digest")

    def end_digests(self) -> DataFrame:
        """Return ``ends_sha256`` per terminal ``node``: the hash of the sorted, comma-separated ids ending there.

        SHA-256 can't be combined from partial hashes. The id lists are therefore built in parallel chunks, and
        only those chunks are streamed through a single task, in order.
        """

        def hash_id_chunks(rows: Iterator[tuple]) -> Iterator[tuple]:
            for node, chunks in groupby(rows, itemgetter(0)):
                hasher = hashlib.sha256(next(chunks)[1].encode())
                for _, ids in chunks:
                    hasher.update(f",{ids}".encode())
                yield node, hasher.hexdigest()

        chunks = self.ends.groupBy(
            "node", F.shiftright("conv_id", _ID_CHUNK_BITS).alias("chunk")
        ).agg(
            F.array_join(
                F.sort_array(F.collect_list("conv_id")).cast("array<string>"), ","
            ).alias("ids")
        )
        sorted_chunks = (
            chunks.repartition("node")
            .sortWithinPartitions("node", "chunk")
            .select("node", "ids")
        )
        return over_rows(
            hash_id_chunks, sorted_chunks, "node binary, ends_sha256 string"
        )


def build_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    count_tokens: Callable[[Column], Column] = count_words,
    limits: TrieLimits = TrieLimits(),
) -> PrefixTrie:
    """Build a ``PrefixTrie`` from the conversations in ``turns`` (conv_id, turn, role, text).

    Turns are equal when their role and text match. They are compared by hash, so texts can be any length.
    Skew is handled: a single prefix, group of duplicates or conversation can account for any fraction of the
    rows. ``conversations`` (conv_id) can list additional conversations with no turns, which end at the root.

    Null roles and texts are treated as empty, and rows with a null id are dropped. Null turn numbers sort first,
    and ties are broken by role and the start of the text, then by hash. A duplicate row counts as another turn.
    Empty input produces only the root, with no conversations and a null ``conv_id``. Other columns are ignored.
    """
    role, text = (
        F.coalesce(F.col(name).cast("string"), F.lit("")) for name in ("role", "text")
    )
    length_prefixed = F.concat_ws(":", F.octet_length(role).cast("string"), role, text)
    digest = F.unhex(F.sha2(length_prefixed, 256).substr(1, 2 * len(ROOT_KEY))).alias(
        "digest"
    )
    conv_id = F.col("conv_id").cast("long")
    valid_turns = turns.filter(conv_id.isNotNull())
    tiebreaker = (
        F.concat_ws("\0", role, text).substr(1, _TIEBREAK_CHARACTERS).alias("opening")
    )
    hashed_turns = valid_turns.select(
        conv_id,
        "turn",
        tiebreaker,
        digest,
        count_tokens(text).cast("long").alias("tokens"),
    )
    numbered_turns = materialize(
        with_depth(hashed_turns, "turn", "opening", "digest").drop("turn", "opening")
    )
    conv_ids = numbered_turns.filter("depth = 1").select("conv_id")
    if conversations is not None:
        conv_ids = conv_ids.union(conversations.select(conv_id).dropna()).distinct()

    is_full = f"size(keys) > {limits.strand_turns}"
    segments, metrics = materialize_measured(
        split_into_path_segments(numbered_turns, conv_ids, limits.strand_turns),
        turns="sum(size(keys) - 1)",
        full=f"count_if({is_full})",
    )
    turns_per_partition = (metrics["turns"] or 0) // get_shuffle_partitions(
        turns.sparkSession
    )
    nodes = _expand_bottom_up(
        _insert_in_batches(
            segments,
            max(min(turns_per_partition, limits.task_turns), limits.strand_turns),
        )
    )
    if metrics["full"]:
        nodes = _add_descendant_totals(nodes, segments.filter(is_full))
    ends = segments.filter(f"NOT {is_full}").selectExpr(
        "conv_id", "element_at(keys, -1) AS node"
    )
    with_root = union_all(
        [nodes.drop("is_top", "above"), _build_root_node(nodes, ends)]
    )
    return PrefixTrie(
        with_root,
        ends,
        numbered_turns,
        valid_turns.select(digest, role.alias("role"), text.alias("text")),
    )


def _insert_in_batches(segments: DataFrame, turns_per_task: int) -> list[DataFrame]:
    """Return one DataFrame per round: the segments inserted per ``branch``, and totals for those ending in them."""
    rounds = []
    pending = segments.withColumn("above", F.lit(None).cast("binary"))
    for round_index in count():
        pending = pending.filter("size(keys) > 1").withColumn(
            "branch", F.col("keys")[1]
        )
        branch_sizes = pending.groupBy("branch").agg(
            F.expr("sum(size(keys) - 1) AS turns"), F.min("conv_id").alias("first")
        )
        skewed_branches, metrics = materialize_measured(
            branch_sizes.filter(F.col("turns") > turns_per_task), branches="count(*)"
        )
        if not metrics["branches"]:
            return [*rounds, pending]
        hash_bucket = F.pmod(F.xxhash64("conv_id", F.lit(round_index)), "turns")
        in_batch = (
            F.isnull("turns")
            | (hash_bucket < turns_per_task // _SHARE_PER_BATCH)
            | (F.col("conv_id") == F.col("first"))
        )
        assigned = materialize(
            salted_join(pending, skewed_branches, ["branch"], "left").withColumns(
                {
                    "waits": ~in_batch,
                    "task": F.floor(hash_bucket / turns_per_task),
                    "tasks": F.ceil(F.col("turns") / turns_per_task),
                }
            )
        )
        replicated_batches = assigned.filter("NOT waits").withColumn(
            "task", F.expr("explode(sequence(0, tasks - 1))")
        )
        by_task = replicated_batches.union(assigned.filter("waits")).repartition(
            "branch", "task"
        )
        task_input = by_task.select(
            "branch", "task", "waits", "conv_id", "depth", "keys", "tokens"
        )
        pending = materialize(
            over_rows(
                _locate,
                task_input.sortWithinPartitions("branch", "task", "waits"),
                _PATH_SEGMENT_SCHEMA,
            )
        )
        fully_matched = pending.filter("size(keys) = 1").selectExpr(
            "above", "keys[0] AS parent", "conv_id", "1L AS n_convs"
        )
        rounds.append(
            union_all(
                [
                    assigned.filter("NOT waits").select("branch", *pending.columns),
                    _aggregate_by_parent(fully_matched),
                ]
            )
        )


def _expand_bottom_up(rounds: list[DataFrame]) -> DataFrame:
    """Expand all rounds into nodes, last round first. Totals only extend to the end of each node's path segments."""
    expanded = []
    for round_df in reversed(rounds):
        child_totals = [
            _aggregate_by_parent(
                nodes.filter("is_top").withColumn("n_children", F.lit(1))
            )
            for nodes in expanded[-1:]
        ]
        round_df = union_all([round_df, *child_totals])
        totals_col = (
            F.col("hung") if "hung" in round_df.columns else F.lit(None).cast("long")
        )
        by_branch = round_df.repartition(
            get_shuffle_partitions(round_df.sparkSession), "branch"
        ).sortWithinPartitions("branch")
        task_input = by_branch.select(
            "branch", "above", "conv_id", "depth", "keys", "tokens", totals_col
        )
        expanded.append(
            materialize(over_rows(_expand_branches, task_input, _NODE_SCHEMA))
        )
    return union_all(expanded)


def _aggregate_by_parent(rows: DataFrame) -> DataFrame:
    """Aggregate ``rows`` into one row of totals per ``parent``, keyed by the branch containing that parent."""
    sums = (
        F.sum(name if name in rows.columns else F.lit(0)).alias(name)
        for name in _SUM_COLUMNS
    )
    totals = rows.groupBy("above", "parent").agg(
        F.min("conv_id").alias("conv_id"), *sums
    )
    return totals.select(
        F.col("above").alias("branch"),
        F.struct("parent", "conv_id", *_SUM_COLUMNS).alias("hung"),
    )


def _locate(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Build a trie from each branch's batch, then strip the matching prefix from each pending segment."""
    for (branch, _), segments in groupby(rows, itemgetter(0, 1)):
        trie = ZFastTrie()
        for _, _, is_pending, conv_id, depth, keys, tokens in segments:
            if is_pending:
                _, prefix_length = trie.locate(keys)
                yield branch, conv_id, depth + prefix_length, keys[
                    prefix_length:
                ], tokens[prefix_length:]
            else:
                trie.insert(keys)


def _expand_branches(rows: Iterator[tuple]) -> Iterator[tuple]:
    """Build a trie from each branch's segments and expand its edges bottom-up, accumulating subtree totals."""
    for _, branch_rows in groupby(rows, itemgetter(0)):
        trie = ZFastTrie()
        segments = []
        partial_totals = defaultdict(list)
        for _, parent_branch, conv_id, depth, keys, tokens, child_totals in branch_rows:
            if child_totals:
                partial_totals[child_totals.pop("parent")].append(
                    tuple(child_totals.values())
                )
            else:
                trie.insert(keys)
                segments.append((parent_branch, depth, keys, tokens))
                partial_totals[keys[-1]].append((conv_id, 1, 0, 0, 0))
        for segment_index, offset in trie.expand():
            parent_branch, depth, keys, tokens = segments[segment_index]
            conv_ids, *partial_sums = zip(*partial_totals.pop(keys[offset]))
            n_convs, n_children, n_leaves, saved_tokens = map(sum, partial_sums)
            conv_id = min(conv_ids)
            n_leaves = n_leaves or 1
            saved_tokens = saved_tokens + (n_convs - 1) * tokens[offset]
            partial_totals[keys[offset - 1]].append(
                (conv_id, n_convs, 1, n_leaves, saved_tokens)
            )
            node_fields = (
                keys[offset],
                keys[offset - 1],
                depth + offset,
                tokens[offset],
                offset == 1,
                parent_branch,
            )
            yield *node_fields, conv_id, n_convs, n_children, n_leaves, saved_tokens


def _add_descendant_totals(nodes: DataFrame, full_segments: DataFrame) -> DataFrame:
    """Propagate the totals below each segment boundary to all ancestors, along the minimum ``conv_id``'s path."""
    continuation_roots = nodes.filter("is_top AND above IS NULL AND depth > 1")
    # Subtract one leaf, since the parent of these nodes was itself counted as a leaf.
    boundary_totals = continuation_roots.groupBy(F.col("parent").alias("tip")).agg(
        F.min("conv_id").alias("conv_id"),
        F.count("*").alias("children"),
        (F.sum("n_leaves") - 1).alias("leaves"),
        F.sum("saved_tokens").alias("saved"),
    )
    segment_ends = full_segments.selectExpr(
        "conv_id", "depth", "element_at(keys, -1) AS tip"
    )
    bottom_up_window = Window.partitionBy("conv_id").orderBy(F.desc("depth"))
    running_totals = segment_ends.join(
        boundary_totals, ["conv_id", "tip"], "left"
    ).withColumns(
        {name: F.sum(name).over(bottom_up_window) for name in ("leaves", "saved")}
    )
    ancestor_segments = full_segments.join(
        running_totals.filter("leaves IS NOT NULL"), ["conv_id", "depth"]
    )
    deltas = (
        ancestor_segments.selectExpr(
            "explode(slice(keys, 2, size(keys))) AS node",
            "tip",
            "children",
            "leaves",
            "saved",
        )
        .groupBy("node")
        .agg(
            F.expr("sum(IF(node = tip, children, 0)) AS children"),
            *(F.sum(name).alias(name) for name in ("leaves", "saved")),
        )
    )
    delta_cols = {
        "n_children": "children",
        "n_leaves": "leaves",
        "saved_tokens": "saved",
    }
    totals = {
        total_col: F.col(total_col) + F.coalesce(delta_col, F.lit(0))
        for total_col, delta_col in delta_cols.items()
    }
    return materialize(
        nodes.join(deltas, "node", "left").withColumns(totals).select(nodes.columns)
    )


def _build_root_node(nodes: DataFrame, ends: DataFrame) -> DataFrame:
    empty_conversations = ends.filter(F.col("node") == ROOT_KEY).selectExpr(
        "conv_id", "1L AS n_convs"
    )
    return union_all([nodes.filter("depth = 1"), empty_conversations]).select(
        F.lit(ROOT_KEY).alias("node"),
        F.expr("0L AS depth"),
        F.expr("0L AS tokens"),
        F.expr("min(conv_id) AS conv_id"),
        F.expr("coalesce(sum(n_convs), 0) AS n_convs"),
        F.expr("count(node) AS n_children"),
        F.expr("coalesce(sum(n_leaves), 1) AS n_leaves"),
        F.expr("coalesce(sum(saved_tokens), 0) AS saved_tokens"),
    )
