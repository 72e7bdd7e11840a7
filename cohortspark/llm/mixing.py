"""Mix a corpus to target weights by allocating a token budget across domains, languages and sources.

Each node in the hierarchy splits its budget among its children by weight. A child's shortfall is
redistributed to its siblings, and only the shortfall of a whole subtree moves up to the parent's
siblings. Each leaf is then read as a stream of epochs, each in its own seeded order, and the prefix
of that stream which fills the leaf's budget is selected.

Only built-in Spark functions are used.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cohortspark.functions.columns import named, require_columns
from cohortspark.llm.frames import LookupTable, row_key, materialize, unpack_passthrough
from cohortspark.llm.words import WORD_PATTERN

LEVELS = ("domain", "lang", "source")
OTHER_DOMAIN = "other"


@dataclass(frozen=True)
class Recipe:
    """Configuration for a data mixture.

    ``domains`` lists the sources of each domain; unlisted sources belong to ``other``. ``weights``
    maps a node's path, such as ``"web"``, ``"web/en"`` or ``"web/en/forums"``, to its weight
    relative to its siblings. The wildcards ``"*/en"`` and ``"*/*/forums"`` match any parent, and
    unlisted nodes use ``default_weight``. The budget is ``total_tokens``, which defaults to the
    corpus token count. No document is used more than ``max_epochs`` times.
    """

    domains: Mapping[str, Sequence[str]] = field(default_factory=dict)
    weights: Mapping[str, float] = field(default_factory=dict)
    default_weight: float = 1.0
    total_tokens: int | None = None
    max_epochs: int = 2
    seed: int = 0

    def __post_init__(self) -> None:
        if not all(
            0 <= w < float("inf") for w in (*self.weights.values(), self.default_weight)
        ):
            raise ValueError("Weights must be finite and not negative")
        if self.max_epochs < 1 or (self.total_tokens or 0) < 0:
            raise ValueError(
                "max_epochs must be at least 1 and total_tokens at least 0"
            )
        sources = [source for members in self.domains.values() for source in members]
        if len(sources) != len(set(sources)):
            raise ValueError("A source can belong to one domain only")


def select_mixture(
    docs: DataFrame, recipe: Recipe, tokens_col: str | None = None
) -> DataFrame:
    """Sample ``docs`` (doc_id, text, lang, source), returning a row per selected document and epoch.

    ``tokens_col`` names a token count column; if omitted, word counts are used. Each row has
    ``doc_id``, the leaf (``domain``, ``lang``, ``source``), a zero-based ``epoch``, the document's
    ``n_tokens``, its ``token_offset`` in the leaf's stream, and ``n_taken``. ``n_taken`` equals
    ``n_tokens`` except in a leaf's last row, where it is truncated to meet the budget exactly. If
    the corpus cannot fill the budget, all data with positive weight is used ``max_epochs`` times.

    Documents without tokens, such as those with null text, are never selected. A null language or
    source gets the default weight. Duplicate rows are separate documents. Other columns are ignored.
    """
    return _select_within_budget(docs, recipe, tokens_col).drop("key")


def mix_documents(
    docs: DataFrame, recipe: Recipe, tokens_col: str | None = None
) -> DataFrame:
    """Return the ``select_mixture`` rows joined to each document's full text and other columns."""
    keyed_docs = docs.select(_key(tokens_col).alias("key"), F.struct("*").alias("rest"))
    return unpack_passthrough(
        _select_within_budget(docs, recipe, tokens_col).join(
            keyed_docs.dropDuplicates(["key"]), "key"
        )
    )


def allocate_leaf_budgets(
    leaves: DataFrame, recipe: Recipe, total_tokens: int
) -> DataFrame:
    """Add a ``budget`` column to ``leaves``, which has one row per leaf with its ``tokens``."""
    weights = [_resolve_weight(recipe, depth) for depth in range(len(LEVELS))]
    supply = F.when(
        F.least(*weights) > 0, F.col("tokens") * recipe.max_epochs
    ).otherwise(0)
    budgets = None
    for depth, weight in enumerate(weights):
        path = LEVELS[: depth + 1]
        nodes = (
            leaves.groupBy(*path)
            .agg(F.sum(supply).alias("supply"))
            .filter("supply > 0")
        )
        if budgets is None:
            nodes = nodes.withColumns(
                {"node": F.lit("root"), "budget": F.lit(total_tokens)}
            )
        else:
            nodes = nodes.withColumn("node", F.struct(*path[:-1])).join(budgets, "node")
        allocated = _allocate_child_budgets(
            nodes.withColumn("weight", weight), path[-1]
        )
        budgets = allocated.select(F.struct(*path).alias("node"), "budget")
    with_budgets = leaves.withColumn("node", F.struct(*LEVELS)).join(
        budgets, "node", "left"
    )
    return with_budgets.drop("node").fillna({"budget": 0})


def _resolve_weight(recipe: Recipe, depth: int) -> Column:
    def build_path(*parts: Column) -> Column:
        return F.concat(*[piece for part in parts for piece in (F.lit("/"), part)][1:])

    level_cols = [F.col(level) for level in LEVELS[: depth + 1]]
    weights = _map_literal(
        {name: float(weight) for name, weight in recipe.weights.items()}, "double"
    )
    wildcard_path = build_path(*[F.lit("*")] * depth, level_cols[-1])
    return F.coalesce(
        weights[build_path(*level_cols)],
        weights[wildcard_path],
        F.lit(float(recipe.default_weight)),
    )


def _allocate_child_budgets(children: DataFrame, name_col: str) -> DataFrame:
    """Replace the parent ``node``'s ``budget`` with each child's share, using water filling.

    Children are exhausted in ascending order of supply / weight. Each child gives a candidate rate:
    the remaining budget per unit of weight, assuming all earlier children are exhausted. The actual
    rate is the maximum candidate. Tokens left after rounding down are assigned by the largest
    remainder method, with ties broken by name.
    """
    parent_window = Window.partitionBy("node")
    ratio_asc_window = parent_window.orderBy(
        F.col("supply") / F.col("weight"), name_col
    )
    ratio_desc_window = parent_window.orderBy(
        (F.col("supply") / F.col("weight")).desc(), F.col(name_col).desc()
    )
    preceding_supply = F.sum("supply").over(ratio_asc_window) - F.col("supply")
    rate = (F.col("budget") - preceding_supply) / F.sum("weight").over(
        ratio_desc_window
    )
    exact_share = F.least(
        F.col("supply"), F.max("rate").over(parent_window) * F.col("weight")
    )

    floor_share = F.floor("exact")
    unallocated = F.least(F.col("budget"), F.sum("supply").over(parent_window)) - F.sum(
        floor_share
    ).over(parent_window)
    remainder_window = parent_window.orderBy(
        floor_share == F.col("supply"), floor_share - F.col("exact"), name_col
    )
    remainder_rank = F.row_number().over(remainder_window)
    return (
        children.withColumn("rate", rate)
        .withColumn("exact", exact_share)
        .withColumn(
            "budget", floor_share + (remainder_rank <= unallocated).cast("long")
        )
    )


def _select_within_budget(
    docs: DataFrame, recipe: Recipe, tokens_col: str | None
) -> DataFrame:
    require_columns(docs, ["doc_id", "text", "lang", "source"], "The document table")
    domain_by_source = {
        source: name for name, sources in recipe.domains.items() for source in sources
    }
    source = F.col("source").cast("string")
    token_count = (
        named(tokens_col) if tokens_col else F.regexp_count("text", F.lit(WORD_PATTERN))
    )
    doc_tokens = docs.select(
        _key(tokens_col).alias("key"),
        "doc_id",
        F.coalesce(
            _map_literal(domain_by_source, "string")[source], F.lit(OTHER_DOMAIN)
        ).alias("domain"),
        F.col("lang").cast("string"),
        source,
        F.greatest(token_count.cast("long"), F.lit(0)).alias("n_tokens"),
    )
    materialized = materialize(doc_tokens, "token-counts", tokens=F.sum("n_tokens"))
    nonempty_docs = materialized.frame.filter("n_tokens > 0")
    total_tokens = (
        materialized.figures["tokens"]
        if recipe.total_tokens is None
        else recipe.total_tokens
    )

    num_bins = F.ceil(F.sqrt(F.count("*"))).alias("bins")
    leaves = materialize(
        nonempty_docs.groupBy(*LEVELS).agg(F.sum("n_tokens").alias("tokens"), num_bins),
        "leaves",
    )
    budgeted_leaves = allocate_leaf_budgets(leaves.frame, recipe, total_tokens).filter(
        "budget > 0"
    )
    budgets = LookupTable(budgeted_leaves, LEVELS, "budgets")
    epochs = F.sequence(F.lit(0), F.expr("(budget - 1) DIV tokens").cast("int"))
    doc_epochs = budgets.attach(nonempty_docs, ["key"], how="inner").withColumn(
        "epoch", F.explode(epochs)
    )

    remaining = F.col("budget") - F.col("token_offset")
    columns = ["key", "doc_id", *LEVELS, "epoch", "n_tokens", "token_offset"]
    with_offsets = _with_token_offsets(doc_epochs, recipe.seed)
    return with_offsets.filter(remaining > 0).select(
        *columns, F.least("n_tokens", remaining).alias("n_taken")
    )


def _with_token_offsets(doc_epochs: DataFrame, seed: int) -> DataFrame:
    """Add each row's ``token_offset`` in its leaf's stream, without sorting a leaf in one task.

    A leaf of n documents is hashed into about sqrt(n) bins. The offset combines a running sum over
    the bin totals with a running sum within each bin.
    """
    shuffle_hash = F.xxhash64(F.lit(seed), "epoch", "key")
    stream_key = F.struct(*LEVELS, "epoch")
    binned = doc_epochs.withColumns(
        {
            "draw": shuffle_hash,
            "bin": F.pmod(shuffle_hash, F.col("bins")),
            "stream": stream_key,
        }
    )
    binned = materialize(binned, "epochs").frame

    def sum_preceding(column: str, window: Window) -> Column:
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return F.sum(column).over(running_window) - F.col(column)

    bin_totals = binned.groupBy("stream", "bin").agg(F.sum("n_tokens").alias("total"))
    bin_offset = sum_preceding("total", Window.partitionBy("stream").orderBy("bin"))
    offset_in_bin = sum_preceding(
        "n_tokens", Window.partitionBy("stream", "bin").orderBy("draw", "key")
    )
    offset = F.col("epoch") * F.col("tokens") + F.col("bin_offset") + offset_in_bin
    joined = binned.join(
        bin_totals.withColumn("bin_offset", bin_offset), ["stream", "bin"]
    )
    return joined.withColumn("token_offset", offset)


def _key(tokens_col: str | None) -> Column:
    return row_key("lang", "source", *filter(None, [tokens_col]))


def _map_literal(entries: Mapping[str, object], value_type: str) -> Column:
    literals = [F.lit(part) for entry in entries.items() for part in entry]
    return F.create_map(*literals).cast(f"map<string, {value_type}>")
