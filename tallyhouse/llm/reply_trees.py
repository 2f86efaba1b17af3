"""Extract the branches (root-to-leaf paths) of reply trees and rank them by score.

A *message* has ``conv_id``, ``message_id``, ``parent_id``, ``role``, ``text`` and ``score``. Ids
only need to be unique within their conversation.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    count,
    desc,
    desc_nulls_last,
    first,
    isnotnull,
    isnull,
    lit,
    nullifzero,
    struct,
    xxhash64,
)

from tallyhouse.llm.support.frames import Steps
from tallyhouse.operators.skew import split_by_key_size
from tallyhouse.operators.unions import union_padded


def turns_to_messages(turns: DataFrame) -> DataFrame:
    """Convert rows of ``conv_id``, ``turn``, ``role`` and ``text`` into linear reply chains.

    Every row becomes a message. Null turns sort last, and ties are broken by role, then text.
    """
    sort_cols = (asc_nulls_last(name) for name in ("turn", "role", "text"))
    row_number = F.row_number().over(Window.partitionBy("conv_id").orderBy(*sort_cols))
    return turns.select(
        "conv_id", row_number.alias("message_id"), "role", "text"
    ).withColumns(
        {
            "parent_id": nullifzero(col("message_id") - 1),
            "score": lit(None).cast("double"),
        }
    )


def select_best_branches(messages: DataFrame, branches: int | None = 1) -> DataFrame:
    """Return the messages on each conversation's top ``branches`` paths (all paths if ``None``).

    The result has ``conv_id``, ``branch`` (1 is the best), ``branch_score``, ``turn`` (0-based),
    ``message_id``, ``role`` and ``text``. A branch's score is the mean of its finite message
    scores; unscored branches rank last. Ties go to the longer branch, then to the lower leaf id.

    A message with a null or missing parent is a root. Rows are deduplicated by id, keeping the
    highest score. Null is a valid conversation or message id. Messages that form a cycle are
    excluded, along with their descendants.
    """
    # Decimal sums are order-independent, which keeps tie-breaking deterministic.
    score = col("score").try_cast("decimal(28, 9)").alias("score")
    keyed = messages.withColumns(
        {"node": _node_key("message_id"), "version": _message_version()}
    )
    best_version = F.max(struct(score, "parent_id", "version")).alias("choice")
    with Steps(messages.sparkSession, "reply-trees") as checkpoints:
        nodes = checkpoints.keep(
            keyed.groupBy("node").agg(best_version).select("node", "choice.*")
        )
        paths = checkpoints.keep(
            _build_ancestor_paths(nodes, checkpoints).join(
                nodes.drop("parent_id"), "node"
            )
        )
        sort_cols = (desc_nulls_last("branch_score"), desc("length"), "start")
        rank = F.row_number().over(
            Window.partitionBy("start.conv_id").orderBy(*sort_cols)
        )
        ranked = (
            paths.groupBy("start")
            .agg(
                avg("score").cast("double").alias("branch_score"),
                count("*").alias("length"),
            )
            .withColumn("branch", rank)
        )
        top_branches = (
            ranked if branches is None else ranked.filter(col("branch") <= branches)
        )
        turn = (col("length") - 1 - col("distance")).alias("turn")
        branch_nodes = paths.join(top_branches, "start")
        branch_turns = checkpoints.result(
            branch_nodes.select("node", "version", "branch", "branch_score", turn)
        )
    return _join_message_contents(branch_turns, keyed)


def _join_message_contents(branch_turns: DataFrame, messages: DataFrame) -> DataFrame:
    """Attach role and text to each turn, in one shuffle that also partitions by conversation.

    Large trees are first filtered to the selected branches, so no task receives the whole tree.
    """
    join_keys = ["node", "version"]
    contents = split_by_key_size(
        "conv_id",
        messages.select("conv_id", *join_keys, struct("role", "text").alias("content")),
        plain=lambda df: df,
        spread=lambda df: df.join(branch_turns, join_keys, "left_semi").distinct(),
    )
    dfs = branch_turns.withColumn("conv_id", col("node.conv_id")), contents
    content = first("content", ignorenulls=True).over(
        Window.partitionBy("conv_id", *join_keys)
    )
    return (
        union_padded(*(df.repartition("conv_id") for df in dfs))
        .withColumn("content", content)
        .filter(isnotnull("branch"))
        .select(
            "conv_id", "branch", "branch_score", "turn", "node.message_id", "content.*"
        )
    )


def _message_version() -> Column:
    """Hash the content to distinguish rows with the same id, so traversal does not need text."""
    return xxhash64(isnull("role"), "role", "text")


def _node_key(message_id_col: str, conv_id_col: str = "conv_id") -> Column:
    return struct(
        col(conv_id_col).alias("conv_id"), col(message_id_col).alias("message_id")
    )


def _build_ancestor_paths(nodes: DataFrame, checkpoints: Steps) -> DataFrame:
    """Pair each leaf (``start``) with each ``node`` on its path to the root and their ``distance``.

    Uses pointer jumping: ``jumps`` maps each node to its ancestor ``stride`` levels up. Each
    self-join extends every path by that stride and doubles it, so depth d takes log2(d) joins.
    """
    parent = _node_key("parent_id", "node.conv_id")
    edges = (
        nodes.filter(isnotnull("parent_id"))
        .select("node", parent)
        .toDF("start", "node")
    )
    leaves = nodes.join(edges.select("node").distinct(), "node", "left_anti")
    initial = checkpoints.keep(
        edges.join(nodes, "node", "left_semi")
        .select("start", "node", lit(1).alias("distance"), lit(True).alias("is_jump"))
        .union(leaves.select("node", "node", lit(0), lit(False)))
    )
    max_tree_size = nodes.groupBy("node.conv_id").count().agg(F.max("count")).first()[0]

    paths = initial.filter(~col("is_jump"))
    jumps = initial.filter("is_jump")
    stride = 1
    while not jumps.isEmpty():
        if stride >= max_tree_size:
            return paths.join(jumps, "start", "left_anti")
        ancestors = jumps.select("start", "node").toDF("node", "ancestor")
        extended = checkpoints.keep(
            paths.union(jumps)
            .join(ancestors, "node")
            .select("start", "ancestor", col("distance") + stride, "is_jump")
            .toDF(*initial.columns)
        )
        paths = paths.union(extended.filter(~col("is_jump")))
        jumps = extended.filter("is_jump")
        stride *= 2
    return paths
