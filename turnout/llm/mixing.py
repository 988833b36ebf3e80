"""Sample documents to target mixture weights over a hierarchy of domains, languages and sources."""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from turnout.llm.skew import salted_join
from turnout.workspace import materialize

ANY = "*"


@dataclass(frozen=True)
class MixConfig:
    """Token budget and sampling weights for a data mixture.

    ``levels`` lists the hierarchy columns from root to leaf. ``weights`` maps a node's path to its
    weight relative to its siblings. ``ANY`` is a wildcard, later entries override earlier ones,
    and the default weight is 1. The budget is ``n_tokens`` if set, otherwise the fraction ``share``
    of the tokens in the corpus. Each document is sampled at most ``max_epochs`` times.
    """

    weights: Mapping[tuple[str | None, ...], float] = field(default_factory=dict)
    n_tokens: int | None = None
    share: float = 1.0
    max_epochs: int = 1
    levels: Sequence[str] = ("domain", "lang", "source")
    seed: int = 42

    def __post_init__(self):
        values = [
            *self.weights.values(),
            self.n_tokens or 0,
            self.share,
            self.max_epochs,
        ]
        if not all(0 <= value < math.inf for value in values):
            raise ValueError(
                "Weights, budgets and epochs must be finite and not negative."
            )
        if not all(
            isinstance(path, tuple) and 0 < len(path) <= len(self.levels)
            for path in self.weights
        ):
            raise ValueError(f"A path is a tuple of one to {len(self.levels)} names.")

    def weight(self, depth: int) -> Column:
        """Return the weight of the node at ``depth`` in the ``path`` column."""
        weight = F.lit(1.0)
        for path, value in self.weights.items():
            if len(path) == depth:
                matches = F.lit(True)
                for level, name in enumerate(path):
                    matches &= F.col("path")[level].eqNullSafe(name) | (name == ANY)
                weight = F.when(matches, float(value)).otherwise(weight)
        return weight


def mix_sources(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Sample documents to match the weights in ``config``.

    The input needs ``doc_id``, ``n_tokens`` and the columns in ``config.levels``. Each leaf's
    documents are put in a seeded random order for each epoch, and tokens are taken in that order
    until the leaf's budget from ``compute_leaf_budgets`` is met exactly.

    Returns one row per sample: ``doc_id``, the level columns, the zero-based ``epoch``, ``draw``
    (the sort key within the epoch), ``n_tokens`` and ``tokens_taken``. Only the last sample of a
    leaf may be truncated.

    Null is a valid level value. Documents with zero or null ``n_tokens`` are never sampled.
    Duplicate rows and rows with a null ``doc_id`` are included. Other columns are ignored.
    """
    rows = materialize(_with_paths(documents, config))
    rows = salted_join(rows, _build_budget_tree(rows, config), ["path"], ["doc_id"])
    rows = rows.withColumn("last_epoch", F.expr("budget div supply"))
    rows = _with_running_token_total(
        rows.withColumn("draw", _shuffle_key(config, "last_epoch"))
    )
    remaining_budget = F.col("budget") % F.col("supply") - F.col("tokens_before")
    tokens_taken = F.least(
        "n_tokens", F.when(F.col("epoch") == F.col("last_epoch"), remaining_budget)
    )
    samples = rows.withColumn("epoch", F.explode(F.sequence(F.lit(0), "last_epoch")))
    return samples.filter(tokens_taken > 0).select(
        "doc_id",
        *_level_columns(config),
        F.col("epoch").cast("int"),
        _shuffle_key(config, "epoch").alias("draw"),
        "n_tokens",
        tokens_taken.alias("tokens_taken"),
    )


def compute_leaf_budgets(documents: DataFrame, config: MixConfig) -> DataFrame:
    """Return the token count (``supply``) and allocated ``budget`` of every eligible leaf.

    Each node splits its budget among its children by weight. Budget that exceeds a child's capacity
    is redistributed to its siblings first, and to the parent's siblings only once all the children
    are at capacity. Budgets sum exactly to the configured total, or to the total capacity if lower.
    """
    leaves = _build_budget_tree(_with_paths(documents, config), config)
    return leaves.select(*_level_columns(config), "supply", "budget")


def _with_paths(documents: DataFrame, config: MixConfig) -> DataFrame:
    path = F.array(*(F.col(level).cast("string") for level in config.levels)).alias(
        "path"
    )
    rows = documents.select(
        F.col("doc_id").cast("long"), F.col("n_tokens").cast("long"), path
    )
    return rows.filter("n_tokens > 0")


def _level_columns(config: MixConfig) -> list[Column]:
    return [
        F.col("path")[depth].alias(level) for depth, level in enumerate(config.levels)
    ]


def _shuffle_key(config: MixConfig, epoch_column: str) -> Column:
    return F.shiftrightunsigned(
        F.xxhash64(F.lit(config.seed), epoch_column, "doc_id"), 1
    )


def _build_budget_tree(rows: DataFrame, config: MixConfig) -> DataFrame:
    depths = range(1, len(config.levels) + 1)
    leaves = materialize(
        rows.groupBy("path").agg(
            F.count("*").alias("n_rows"), F.sum("n_tokens").alias("supply")
        )
    )
    budget = config.n_tokens
    if budget is None:
        budget = round(config.share * (leaves.agg(F.sum("supply")).first()[0] or 0))
    for depth in depths:
        leaves = leaves.filter(config.weight(depth) > 0)
    parents = None
    for depth in depths:
        nodes = leaves.groupBy(F.slice("path", 1, depth).alias("path")).agg(
            (F.sum("supply") * config.max_epochs).alias("capacity")
        )
        nodes = nodes.withColumns(
            {"parent": F.slice("path", 1, depth - 1), "weight": config.weight(depth)}
        )
        if parents is None:
            nodes = nodes.withColumn("budget", F.lit(budget).cast("long"))
        else:
            nodes = nodes.join(parents.withColumnRenamed("path", "parent"), "parent")
        parents = _allocate_sibling_budgets(nodes)
    return leaves.join(parents, "path")


def _allocate_sibling_budgets(nodes: DataFrame) -> DataFrame:
    """Allocate budgets by water-filling: nodes with the lowest capacity per weight saturate first."""
    siblings = Window.partitionBy("parent")
    capacity_per_weight = F.col("capacity") / F.col("weight")
    ascending = siblings.orderBy(capacity_per_weight, "path")
    descending = siblings.orderBy(capacity_per_weight.desc(), F.desc("path"))
    available_budget = (
        F.col("budget") - F.sum("capacity").over(ascending) + F.col("capacity")
    )
    nodes = nodes.withColumn(
        "short",
        capacity_per_weight * F.sum("weight").over(descending) <= available_budget,
    )

    is_saturated = F.col("short")
    remaining_budget = F.col("budget") - F.sum(
        F.when(is_saturated, F.col("capacity")).otherwise(0)
    ).over(siblings)
    active_weight = F.sum(F.when(is_saturated, 0.0).otherwise(F.col("weight")))
    # Round the running total instead of each allocation to keep the sum exact.
    cumulative = F.round(
        remaining_budget
        * F.try_divide(active_weight.over(ascending), active_weight.over(siblings))
    )
    nodes = nodes.withColumn("reached", cumulative.cast("long"))
    allocation = F.col("reached") - F.lag("reached", 1, 0).over(ascending)
    return nodes.select(
        "path", F.least("capacity", F.when(~is_saturated, allocation)).alias("budget")
    )


def _with_running_token_total(rows: DataFrame) -> DataFrame:
    """Add ``tokens_before``, the exclusive running token total per leaf, ordered by ``draw``.

    The total combines prefix sums within and across range buckets of ``draw``. A leaf with n rows
    has sqrt(n) buckets, which limits each window partition to about sqrt(n) rows.
    """
    bucket = F.shiftright(F.shiftright("draw", 32) * F.ceil(F.sqrt("n_rows")), 31)
    bucketed = rows.withColumn("band", bucket)
    bucket_totals = bucketed.groupBy("path", "band").agg(
        F.sum("n_tokens").alias("n_tokens")
    )
    bucket_offset = F.sum("n_tokens").over(
        Window.partitionBy("path").orderBy("band")
    ) - F.col("n_tokens")
    bucket_window = Window.partitionBy("path", "band").orderBy(
        "draw", "doc_id", "n_tokens"
    )
    local_offset = F.sum("n_tokens").over(
        bucket_window.rowsBetween(Window.unboundedPreceding, 0)
    ) - F.col("n_tokens")
    joined = bucketed.join(
        bucket_totals.select("path", "band", bucket_offset.alias("tokens_before")),
        ["path", "band"],
    )
    return joined.withColumn("tokens_before", F.col("tokens_before") + local_offset)
