"""Mix sources to target weights using entropy balancing, implemented in pure Spark SQL.

Among all sampling rates that meet each source's target word count, entropy balancing picks those closest in relative
entropy to sampling every document once (Hainmueller, 2012). The rates are ``min(max_copies, exp(tilt * size))``, where
the tilts minimise the convex dual. Sources are disjoint, so the dual's Hessian is diagonal and one aggregation computes
a Newton step for all of them. The source table never has to fit on a single node.
"""

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    exp,
    first,
    floor,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    regexp_count,
    struct,
    try_divide,
    when,
)

from riskloom.errors import SettingsError, UnusableDataError
from riskloom.llm.corpus import (
    DOCUMENT_KEY,
    WORD_PATTERN,
    document_key,
    replicate_documents,
    uniform,
    text_or_empty,
)
from riskloom.llm.scratch import ScratchDirectory, materialize
from riskloom.operators.joins import join_null_safe
from riskloom.operators.ordering import OrderedGroups

Weighting = Callable[[DataFrame], DataFrame]

MAX_NEWTON_STEPS = 100
# Relative tolerance on each target. The rounding step compensates for the residual.
TOLERANCE = 1e-3
MIN_TILT = -64.0


def named_weights(
    weights: Mapping[str | None, float], default_weight: float = 0.0
) -> Weighting:
    """Return a weighting that looks up weights by source name, falling back to ``default_weight``."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        weight_cases = (
            when(col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        )
        return sources.withColumn(
            "weight", coalesce(*weight_cases, lit(float(default_weight)))
        )

    return assign_weights


def cyclic_weights(weights: Sequence[float]) -> Weighting:
    """Return a weighting that assigns ``weights`` round-robin to sources in code point order, with nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        rank_input = sources.withColumns(
            {"unnamed": col("source").isNull(), "one": lit(1)}
        )
        ranked = OrderedGroups.of(rank_input, [], ["unnamed", "source"]).scan(
            sums=["one"]
        )
        weight = lit([float(weight) for weight in weights])[
            ((col("one_running") - 1) % len(weights)).cast("int")
        ]
        return ranked.select(*sources.columns, weight.alias("weight"))

    return assign_weights


def plan_mix(
    docs: DataFrame,
    weighting: Weighting,
    share: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Compute copies per row so that ``share`` times the total word count is split across sources by weight.

    Each target is capped at ``max_copies`` times the source size, and the excess is redistributed. Returns one row per
    input row: doc_id, source, size (word count), source_size, target, rate, copies (the rate rounded down or up), taken
    (sampled word count) and document_key. Null is treated as a regular source. A null or blank text has size 0 and is
    sampled once if its source has a positive target. Null ids and duplicate rows are counted like any other row, and
    other columns are ignored. Empty input returns an empty DataFrame. The result depends only on the rows and the seed.
    """
    if share < 0 or max_copies < 1:
        raise SettingsError(
            "A mix needs a share of at least 0 and must allow at least one copy."
        )
    word_count = regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("bigint")
    with ScratchDirectory(docs.sparkSession) as scratch:
        row_id = monotonically_increasing_id()
        rows = scratch.store(
            docs.select(
                row_id.alias("row"),
                _mix_key().alias(DOCUMENT_KEY),
                "source",
                word_count.alias("size"),
            )
        )
        histogram = scratch.store(
            rows.groupBy("source", "size").agg(F.sum("size").alias("words"))
        )
        sources = scratch.store(
            weighting(
                histogram.groupBy("source").agg(F.sum("words").alias("source_size"))
            )
        )
        tilts = _solve_tilts(
            histogram,
            _allocate_word_budget(sources, share, max_copies),
            max_copies,
            scratch,
        )
        rows_with_rates = join_null_safe(rows, tilts, ["source"]).withColumn(
            "rate", _sampling_rate(max_copies)
        )
        return materialize(
            _round_sampling_rates(rows_with_rates, seed, scratch).select(
                col(DOCUMENT_KEY)["doc_id"].alias("doc_id"),
                *("source", "size", "source_size", "target", "rate", "copies"),
                (col("copies") * col("size")).alias("taken"),
                DOCUMENT_KEY,
            )
        )


def apply_mix(docs: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate the rows of ``docs`` according to the copy counts from ``plan_mix``, preserving all columns."""
    return replicate_documents(
        docs,
        plan.groupBy(DOCUMENT_KEY).agg(F.sum("copies").alias("copies")),
        _mix_key(),
    )


def _mix_key() -> Column:
    return document_key("source")


def _sampling_rate(max_copies: int) -> Column:
    capped_rate = least(exp(col("tilt") * col("size")), lit(float(max_copies)))
    return when(col("target") > 0, capped_rate).otherwise(0.0)


def _allocate_word_budget(
    sources: DataFrame, share: float, max_copies: int
) -> DataFrame:
    """Allocate the word budget across sources using weighted water-filling.

    Sources saturate in order of capacity per unit weight. Assuming the first k are saturated gives a lower bound on the
    fill level of the rest. The bound is exact for some k, so the maximum over all k is the true level.
    """
    capacity = col("source_size") * max_copies
    active_sources = sources.where("weight > 0").withColumn(
        "height", capacity / col("weight")
    )
    running_totals = OrderedGroups.of(active_sources, [], ["height", "source"]).scan(
        sums=["source_size", "weight"]
    )
    budget = share * (sources.agg(F.sum("source_size")).first()[0] or 0)
    allocated = (col("source_size_running") - col("source_size")) * max_copies
    remaining_weight = col("weight_total") - col("weight_running") + col("weight")
    fill_level = (
        running_totals.agg(F.max((budget - allocated) / remaining_weight)).first()[0]
        or 0.0
    )
    target = least(capacity, greatest("weight", lit(0)) * fill_level)
    return sources.select("source", "source_size", target.alias("target"))


def _solve_tilts(
    histogram: DataFrame, targets: DataFrame, max_copies: int, scratch: ScratchDirectory
) -> DataFrame:
    """Solve for each source's tilt with Newton's method, falling back to bisection when a step leaves the bracket."""
    tilt = col("tilt")
    target = col("target")
    expected = col("expected")
    max_tilt = math.log(max_copies) + 1
    initial_tilt = when(target >= col("source_size") * max_copies, max_tilt).otherwise(
        0.0
    )
    state = targets.withColumns(
        {"tilt": initial_tilt, "low": lit(MIN_TILT), "high": lit(max_tilt)}
    )

    sampled_words = col("words") * _sampling_rate(max_copies)
    curvature = when(
        tilt * col("size") <= math.log(max_copies), sampled_words * col("size")
    )
    is_converged = F.abs(expected - target) <= TOLERANCE * target
    low = when(expected < target, tilt).otherwise(col("low"))
    high = when(expected > target, tilt).otherwise(col("high"))
    newton_tilt = tilt + try_divide(target - expected, col("curvature"))
    next_tilt = (
        when(is_converged, tilt)
        .when((newton_tilt > low) & (newton_tilt < high), newton_tilt)
        .otherwise((low + high) / 2)
    )

    for _ in range(MAX_NEWTON_STEPS):
        by_source = join_null_safe(histogram, state, ["source"]).groupBy(*state.columns)
        dual = scratch.store(
            by_source.agg(
                F.sum(sampled_words).alias("expected"),
                F.sum(curvature).alias("curvature"),
            )
        )
        if dual.where(~is_converged).isEmpty():
            return dual.select("source", "source_size", "target", "tilt")
        # Round to single precision to mask Spark's nondeterministic summation order and keep reruns reproducible.
        state = dual.withColumns(
            {"tilt": next_tilt.cast("float").cast("double"), "low": low, "high": high}
        )
        state = state.drop("expected", "curvature")
    raise UnusableDataError(
        f"The rates of the mix did not settle in {MAX_NEWTON_STEPS} steps."
    )


def _round_sampling_rates(
    rows_with_rates: DataFrame, seed: int, scratch: ScratchDirectory
) -> DataFrame:
    """Round every rate down, then round rows up until each source reaches its target word count.

    Rows are ranked as in Pareto sampling (Rosén, 1997), so each is rounded up with probability close to the
    fractional part of its rate. A long document can end a pass early, so a second pass covers the rows that still fit.
    Any remaining gap is closed by rounding up the best-fitting row, then rounding down the row that best fits the surplus.
    """
    fraction = col("rate") - floor("rate")
    draw = uniform(DOCUMENT_KEY, lit(seed))
    priority = try_divide(draw * (1 - fraction), (1 - draw) * fraction)
    rows = rows_with_rates.withColumns({"copies": floor("rate"), "priority": priority})
    for select_adjustments in (
        _select_round_ups,
        _select_round_ups,
        _find_best_addition,
        _find_best_removal,
    ):
        gaps = rows.groupBy("source").agg(
            (first("target") - F.sum(col("copies") * col("size"))).alias("gap")
        )
        adjustments = select_adjustments(
            join_null_safe(rows, scratch.store(gaps), ["source"])
        )
        joined = rows.join(adjustments, "row", "left").fillna({"change": 0})
        rows = scratch.store(
            joined.withColumn("copies", col("copies") + col("change")).drop("change")
        )
    return rows


def _select_round_ups(rows: DataFrame) -> DataFrame:
    candidates = rows.where("copies < rate AND size <= gap").select(
        "source", "priority", "row", "size", "gap"
    )
    running_totals = OrderedGroups.of(candidates, ["source"], ["priority", "row"]).scan(
        sums=["size"]
    )
    return running_totals.where("size_running <= gap").selectExpr("row", "1 AS change")


def _find_best_addition(rows: DataFrame) -> DataFrame:
    return _find_best_adjustment(rows.where("copies < rate AND gap > 0.5"), 1)


def _find_best_removal(rows: DataFrame) -> DataFrame:
    return _find_best_adjustment(rows.where("copies > rate AND size < -2 * gap"), -1)


def _find_best_adjustment(rows: DataFrame, delta: int) -> DataFrame:
    sort_key = struct(F.abs(delta * col("size") - col("gap")), "priority", "row")
    return (
        rows.groupBy("source")
        .agg(F.min(sort_key)["row"].alias("row"))
        .selectExpr("row", f"{delta} AS change")
    )
