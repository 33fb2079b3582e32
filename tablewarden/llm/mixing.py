"""Mix sources to target weights using replication and Pareto order sampling (Rosén, 1997).

``plan_mix`` uses only ids and sizes, and returns one row per source. Each document's copy count can
be computed independently from that row, so ``apply_mix`` needs no sort and does not shuffle the
texts as long as the plan is small enough to broadcast.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewarden.llm.columns import uniform, with_lookup_columns
from tablewarden.operators.relational import lookup
from tablewarden.plans.ordered import (
    RunningAggregate,
    number_rows,
    with_preceding_aggregates,
)
from tablewarden.plans.staging import stage

Weights = Mapping[str | None, float] | Sequence[float]


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    volume: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
    id_column: str = "doc_id",
    source: str = "source",
    size: str = "size",
) -> DataFrame:
    """Compute the target size and sampling cutoff for each source.

    A budget of ``volume`` times the total ``size`` is allocated according to ``weights``: either a
    mapping by source name (unlisted sources get zero) or a sequence cycled over the sources in code
    point order. Null is its own source and sorts last. Each target is capped at ``max_copies``
    times the source size, and the excess is redistributed by weight among sources below their cap.

    Every document first gets as many full copies as its source's target allows. The remainder is a
    fixed-size sample with inclusion probability proportional to ``size``. Documents whose
    probability reaches 1 are always selected; the rest are selected in order of random odds divided
    by inclusion odds. The sample size is measured in units of ``size``, so it meets the target to
    within half a document. If all sizes are 1, it is a fixed number of documents.
    """
    columns = _sampling_columns(id_column, source, size)
    doc_sizes = docs.select([column.alias(name) for name, column in columns.items()])
    size_classes = stage(
        doc_sizes.groupBy("source", F.ceil(4 * F.log2("size")).alias("size_class")).agg(
            F.sum("size").alias("size"),
            F.sum(F.col("size").cast("decimal(19,0)") * F.col("size")).alias("squares"),
        )
    )
    sources = size_classes.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = _with_targets(_with_weights(sources, weights), volume, max_copies)
    targets = targets.withColumns(
        {"whole": F.floor(F.try_divide("target", "source_size")), "seed": F.lit(seed)}
    ).withColumn("remainder", F.expr("target - whole * source_size"))
    plan = stage(
        targets.join(_compute_sampling_rates(size_classes, targets), "source", "left")
    )

    candidates = lookup(doc_sizes, plan.filter("remainder > 0"), "source", "inner")
    ranked = stage(
        candidates.select(
            "source", "size", "remainder", _sampling_rank().alias("rank")
        ).dropna()
    )
    ranked = with_preceding_aggregates(
        ranked, ["source"], ["rank"], before=RunningAggregate(F.sum, F.col("size"))
    )
    sampled = ranked.filter("coalesce(before, 0) + size / 2 <= remainder")
    cutoffs = sampled.groupBy("source").agg(F.max("rank").alias("cutoff"))
    return stage(plan.join(cutoffs, "source", "left"))


def apply_mix(
    docs: DataFrame,
    plan: DataFrame,
    id_column: str = "doc_id",
    source: str = "source",
    size: str = "size",
) -> DataFrame:
    """Add ``copies``, ``taken`` (their total size) and the source's ``source_size`` and ``target``.

    Random values depend only on the seed, id and size, so reruns are deterministic. Documents with
    a null or zero size get no copies. Duplicate rows have the same rank, as do equal-sized rows
    with a null id: either all or none are sampled, which may overshoot the target. Returns one row
    per input row. Existing columns are preserved unless an output column has the same name.
    """
    extra_copy = F.coalesce(_sampling_rank() <= F.col("cutoff"), F.lit(False)).cast(
        "long"
    )
    copies = F.coalesce(
        F.when(F.col("size") > 0, F.col("whole") + extra_copy), F.lit(0)
    )
    output_columns = {
        "source_size": F.col("source_size"),
        "target": F.col("target"),
        "taken": copies * F.col("size"),
        "copies": copies.cast("int"),
    }
    return with_lookup_columns(
        docs, _sampling_columns(id_column, source, size), plan, output_columns
    )


def _source_key(source: Column) -> Column:
    """Return a null-safe string join key that sorts by source name, with nulls last."""
    return F.coalesce(F.concat(F.lit("="), source.cast("string")), F.lit("null"))


def _sampling_columns(id_column: str, source: str, size: str) -> dict[str, Column]:
    return {
        "id": F.xxhash64(id_column),
        "source": _source_key(F.col(source)),
        "size": F.coalesce(F.col(size).cast("long"), F.lit(0)),
    }


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        weight_cases = [
            F.when(F.col("source") == _source_key(F.lit(name)), float(weight))
            for name, weight in weights.items()
        ]
        return stage(
            sources.withColumn("weight", F.coalesce(*weight_cases, F.lit(0.0)))
        )
    numbered, _ = number_rows(sources, "place", ["source"])
    weight_array = F.lit([float(weight) for weight in weights])
    return numbered.withColumn(
        "weight", weight_array[F.col("place") % len(weights)]
    ).drop("place")


def _with_targets(sources: DataFrame, volume: float, max_copies: int) -> DataFrame:
    """Allocate target sizes by water-filling, redistributing excess to sources below their cap."""
    capacity = (max_copies * F.col("source_size")).cast("double")
    size_per_weight = 0.0
    while True:
        is_capped = capacity <= size_per_weight * F.col("weight")
        total_size, capped_size, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, capacity).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if (
            not uncapped_weight
            or (
                next_size_per_weight := (volume * total_size - capped_size)
                / uncapped_weight
            )
            <= size_per_weight
        ):
            return sources.withColumn(
                "target", F.least(capacity, size_per_weight * F.col("weight"))
            )
        size_per_weight = next_size_per_weight


def _compute_sampling_rates(size_classes: DataFrame, targets: DataFrame) -> DataFrame:
    """Scale inclusion probabilities, capped at 1, so the expected sample size is the remainder.

    Each size class yields a candidate scale by assuming that only larger classes are always
    selected. Every candidate is a lower bound, so the maximum is used.
    """
    cumulative_window = Window.partitionBy("source").orderBy("size_class")
    guaranteed_size = F.col("source_size") - F.sum("size").over(cumulative_window)
    scale = (F.col("remainder") - guaranteed_size) / F.sum("squares").over(
        cumulative_window
    ).cast("double")
    scales = (
        size_classes.filter("size > 0")
        .join(targets, "source")
        .withColumn("scale", scale)
    )
    return scales.groupBy("source").agg(F.max("scale").alias("scale"))


def _sampling_rank() -> Column:
    """Return the Pareto rank: random odds divided by inclusion odds.

    The rank is negative if the inclusion probability reaches 1, and null if it is zero.
    """
    random_value = uniform(0, "seed", "id", "size")
    probability = F.col("scale") * F.col("size")
    odds_ratio = (random_value / (1 - random_value)) / (probability / (1 - probability))
    return F.when(probability >= 1, -random_value).when(probability > 0, odds_ratio)
