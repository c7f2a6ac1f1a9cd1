"""Mix sources to target weights using entropy balancing (Hainmueller, 2012).

Among all sampling rates that give each source its target word count and preserve the shares of the strata (usually
languages), the ones closest to uniform in relative entropy are exponentially tilted:

    rate = min(max_rate, exp(source multiplier + stratum multiplier))

The multipliers are found by solving the convex dual with Newton's method. The number of sources is unbounded, so each
source multiplier is solved within that source's row. The stratum multipliers use Newton-CG, with Spark aggregating each
Hessian-vector product over the sources, so only a few values per stratum are ever collected to the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chartmill.cluster.skew import skew_join, unique_column_name
from chartmill.functions.arrays import constant_array, let
from chartmill.llm.corpus import key_columns, materialise, sanitize_text, words_of
from chartmill.operators.ranking import with_rank

MAX_NEWTON_STEPS = 200
TOLERANCE = 1e-4
# Conjugate gradient stops at this residual relative to the gradient, or after this many Hessian-vector products.
STEP_RESIDUAL = 0.02
MAX_HESSIAN_PRODUCTS = 30
_MIN_EXPONENT = -300.0
_CELL_COLUMNS = ["group", "stratum"]
_PREFIX_BITS = (8, 16, 64)


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    total_rate: float = 1.0,
    max_rate: int = 2,
    balance: str | None = "lang",
    softness: float = 0.05,
    seed: int = 0,
) -> DataFrame:
    """Add ``size`` in words, ``source_size``, the source's ``target``, and the document's ``rate`` and ``copies``.

    A budget of ``total_rate`` times the total word count is split across sources by ``weights`` (columns ``source``
    and ``weight``; a source without a positive weight gets nothing). Each target is capped at ``max_rate`` times its
    source's size, and the excess is redistributed to the other sources. A source's sampled word count differs from
    its target by at most half its longest document. Duplicate rows are all counted, are rounded as one longer
    document and get the same ``copies``. A null source is treated as a regular source, and null or empty text has
    size 0.

    Every value of the ``balance`` column, including null, keeps its share of the words. This can conflict with the
    targets, so it is a soft constraint: a larger ``softness`` allows more deviation. Raises ``ArithmeticError`` if
    the multipliers have not converged after ``MAX_NEWTON_STEPS``.
    """
    stratum = F.struct(
        (F.col(balance) if balance else F.lit(None)).cast("string").alias("name")
    )
    group = F.struct(F.col("source").alias("name"))
    sample_hash = F.xxhash64(F.lit(seed), *key_columns())
    size = F.size(words_of(sanitize_text())).cast("long")
    doc_sizes = docs.select(
        group.alias("group"),
        stratum.alias("stratum"),
        sample_hash.alias("draw"),
        size.alias("size"),
    )
    sampling_units = materialise(
        doc_sizes.groupBy(*_CELL_COLUMNS, "draw").agg(F.sum("size").alias("size")),
        "sizes",
    ).frame

    source_weights = weights.groupBy(group.alias("group")).agg(
        F.max("weight").cast("double").alias("weight")
    )
    sources = materialise(
        _aggregate_source_masses(sampling_units).join(source_weights, "group", "left"),
        "sources",
    ).frame
    source_rates = _solve_balanced_rates(
        _with_targets(sources, total_rate, max_rate), max_rate, softness
    )
    cells = source_rates.select(
        "group",
        "source_size",
        "target",
        F.inline(F.arrays_zip("strata", "masses", "rates")),
    )
    cells = cells.withColumnsRenamed(
        {"strata": "stratum", "masses": "mass", "rates": "rate"}
    )
    plans = materialise(
        cells.join(
            _compute_rounding_thresholds(sampling_units, cells), _CELL_COLUMNS, "left"
        ),
        "mix-plan",
    ).frame

    cell_col = unique_column_name("cell", docs)
    plan_col = unique_column_name("plan", docs)
    keyed_docs = docs.withColumn(
        cell_col, F.struct(group.alias("group"), stratum.alias("stratum"))
    )
    plans = plans.select(
        F.struct(*_CELL_COLUMNS).alias(cell_col), F.struct("*").alias(plan_col)
    )
    joined = skew_join(keyed_docs, plans, [cell_col], ["doc_id"])
    plan = F.col(plan_col)
    copies = F.floor(plan["rate"]) + F.when(
        sample_hash <= plan["last_draw"], 1
    ).otherwise(0)
    output_columns = {
        "size": size,
        **{name: plan[name] for name in ("source_size", "target", "rate")},
        "copies": copies,
    }
    return joined.withColumns(output_columns).drop(cell_col, plan_col)


def explode_copies(mixed: DataFrame) -> DataFrame:
    """Repeat each row from :func:`mix_sources` ``copies`` times, adding a zero-based ``copy`` index."""
    copy_indices = F.when(
        F.col("copies") > 0, F.sequence(F.lit(0), F.col("copies") - 1)
    )
    return mixed.withColumn("copy", F.explode(copy_indices))


def _aggregate_source_masses(sampling_units: DataFrame) -> DataFrame:
    """Return one row per source with its ``strata``, their zero-based indices (``numbers``) and word counts (``masses``)."""
    cells = materialise(
        sampling_units.groupBy(*_CELL_COLUMNS).agg(F.sum("size").alias("mass")), "cells"
    ).frame
    ranked_cells = skew_join(
        cells,
        with_rank(cells.select("stratum").distinct(), "rank", "stratum"),
        ["stratum"],
        _CELL_COLUMNS,
    )
    sorted_strata = F.sort_array(
        F.collect_list(
            F.struct((F.col("rank") - 1).cast("int").alias("number"), "stratum", "mass")
        )
    )
    by_source = ranked_cells.groupBy("group").agg(
        F.sum("mass").alias("source_size"), sorted_strata.alias("own")
    )
    array_exprs = (
        "own.stratum AS strata",
        "own.number AS numbers",
        "own.mass AS masses",
    )
    return by_source.selectExpr("group", "source_size", *array_exprs)


def _with_targets(sources: DataFrame, total_rate: float, max_rate: int) -> DataFrame:
    """Add ``target`` by water-filling: raise the words per unit of weight until uncapped sources absorb the excess."""
    weight = F.greatest("weight", F.lit(0.0))
    capacity = max_rate * F.col("source_size")
    level = 0.0
    while True:
        is_capped = capacity <= level * weight
        remaining_budget = total_rate * F.sum("source_size") - F.sum(
            F.when(is_capped, capacity).otherwise(0)
        )
        next_level = sources.agg(
            F.try_divide(remaining_budget, F.sum(F.when(~is_capped, weight)))
        ).first()[0]
        if next_level is None or next_level <= level:
            return sources.withColumn(
                "target", F.least(capacity.cast("double"), level * weight)
            )
        level = next_level


def _array_sum(values: Column) -> Column:
    return F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)


def _expected_word_counts(rates: Column) -> Column:
    return F.zip_with("masses", rates, lambda mass, rate: mass * rate)


def _gather_source_entries(vector: np.ndarray) -> Column:
    """Select the entries for each source's strata from a vector indexed by stratum."""
    entries = constant_array(map(repr, vector.tolist()), "double")
    return F.transform("numbers", lambda index: entries[index])


def _with_rates(
    sources: DataFrame, multipliers: np.ndarray, max_rate: int
) -> DataFrame:
    """Add each source's per-stratum ``rates``, solving for the source multiplier that meets its target.

    The expected word count is concave and piecewise linear in the exponential of that multiplier, so Newton's method
    starting from zero is exact after at most one step per stratum, and usually needs very few.
    """

    def compute_tilts(exponents: Column) -> Column:
        return let(
            F.array_max(exponents),
            lambda x_max: F.transform(
                exponents, lambda x: F.exp(F.greatest(x - x_max, min_exponent))
            ),
        )

    def solve_rates(tilts: Column) -> Column:
        def rates_at(state: Column) -> Column:
            return F.transform(
                tilts, lambda tilt: F.least(state[0] * tilt, F.lit(float(max_rate)))
            )

        def newton_step(state: Column, _stratum_tilt: Column) -> Column:
            """Advance ``state``, which holds ``[current scale, previous scale]``, by one Newton step."""
            slopes = F.transform(
                tilts,
                lambda tilt: F.when(state[0] * tilt < max_rate, tilt).otherwise(0.0),
            )
            shortfall = F.col("target") - _array_sum(
                _expected_word_counts(rates_at(state))
            )
            step = F.when(
                shortfall > 1e-12 * F.col("target"),
                _safe_divide(shortfall, _array_sum(_expected_word_counts(slopes))),
            )
            return F.when(
                state[0] > state[1], F.array(state[0] + step.otherwise(0.0), state[0])
            ).otherwise(state)

        return F.aggregate(tilts, F.lit([0.0, -1.0]), newton_step, rates_at)

    min_exponent = F.lit(_MIN_EXPONENT)
    rates = let(let(_gather_source_entries(multipliers), compute_tilts), solve_rates)
    return sources.withColumn(
        "rates", F.transform(rates, lambda rate: F.round(rate, 14))
    )


def _sum_by_stratum(sources: DataFrame, *arrays: Column) -> np.ndarray:
    """Sum each per-stratum array column across all sources, returning one vector of stratum totals per column."""
    value_columns = [array.alias(f"value_{i}") for i, array in enumerate(arrays)]
    cells = sources.select("numbers", *value_columns).select(
        F.inline(F.arrays_zip("*"))
    )
    rows = sorted(cells.groupBy("numbers").sum(*cells.columns[1:]).collect())
    return np.array(rows, float).reshape(-1, len(cells.columns)).T[1:]


@dataclass(frozen=True)
class _DualPoint:
    """The dual evaluated at ``multipliers``. ``rated`` holds each source's ``rates`` and uncapped (``free``) word counts."""

    multipliers: np.ndarray
    rated: DataFrame
    gradient: np.ndarray
    diagonal: np.ndarray


def _solve_balanced_rates(
    sources: DataFrame, max_rate: int, softness: float
) -> DataFrame:
    """Solve the dual and return the sources with their optimal ``rates``.

    The dual is convex, so its directional derivative never decreases along a step. A step is shortened if that
    derivative is too large at its end, and the step size limit doubles whenever a full-length step is accepted.
    """
    scale = (
        sources.agg(F.try_divide(F.sum("target"), F.sum("source_size"))).first()[0]
        or 0.0
    )
    stratum_targets = scale * _sum_by_stratum(sources, F.col("masses"))[0]
    ridge = softness * np.maximum(stratum_targets, 1.0)

    def evaluate_dual(multipliers: np.ndarray) -> _DualPoint:
        # Round away floating-point noise from the order of partial aggregation, so that reruns take the same steps.
        multipliers = np.round(multipliers, 7)
        uncapped_words = _expected_word_counts(
            F.transform(
                "rates", lambda rate: F.when(rate < max_rate, rate).otherwise(0.0)
            )
        )
        source_rates = _with_rates(sources, multipliers, max_rate).withColumn(
            "free", uncapped_words
        )
        curvature = let(
            _array_sum(F.col("free")),
            lambda total: F.transform("free", lambda x: x - _safe_divide(x * x, total)),
        )
        expected_words, diagonal = _sum_by_stratum(
            source_rates, _expected_word_counts(F.col("rates")), curvature
        )
        return _DualPoint(
            multipliers,
            source_rates,
            expected_words - stratum_targets + ridge * multipliers,
            diagonal + ridge,
        )

    point = evaluate_dual(np.zeros(len(stratum_targets)))
    step = None
    max_step = 1.0
    for _ in range(MAX_NEWTON_STEPS):
        if np.all(
            np.abs(point.gradient) < TOLERANCE * np.maximum(stratum_targets, 1.0)
        ):
            return point.rated
        step = _compute_newton_step(point, ridge) if step is None else step
        step = step * min(1.0, max_step / np.abs(step).max())
        trial = evaluate_dual(point.multipliers + step)
        descent_rate = -point.gradient @ step
        trial_slope = trial.gradient @ step
        if trial_slope <= 0.2 * descent_rate:
            point, step, max_step = trial, None, max(max_step, 2 * np.abs(step).max())
        else:
            max_step = np.abs(step).max() * np.clip(
                descent_rate / (descent_rate + trial_slope), 0.2, 0.7
            )
    raise ArithmeticError(
        f"Entropy balancing has not converged after {MAX_NEWTON_STEPS} steps. Try a higher softness."
    )


def _compute_newton_step(point: _DualPoint, ridge: np.ndarray) -> np.ndarray:
    """Solve for the step by Jacobi-preconditioned conjugate gradient. Stopping early still gives a descent direction."""
    step = np.zeros(len(ridge))
    residual = -point.gradient
    direction = residual / point.diagonal
    norm_sq = initial_norm_sq = residual @ direction
    for _ in range(MAX_HESSIAN_PRODUCTS):
        hessian_product = (
            _sum_by_stratum(
                point.rated, let(_gather_source_entries(direction), _word_count_deltas)
            )[0]
            + ridge * direction
        )
        step_size = norm_sq / (direction @ hessian_product)
        step = step + step_size * direction
        residual = residual - step_size * hessian_product
        norm_sq, prev_norm_sq = residual @ (residual / point.diagonal), norm_sq
        if norm_sq <= STEP_RESIDUAL**2 * initial_norm_sq:
            break
        direction = residual / point.diagonal + norm_sq / prev_norm_sq * direction
    return step


def _word_count_deltas(changes: Column) -> Column:
    """Return the first-order effect of stratum multiplier ``changes`` on a source's word counts, with its total fixed."""
    mean = _safe_divide(
        _array_sum(F.zip_with("free", changes, lambda words, change: words * change)),
        _array_sum(F.col("free")),
    )
    return let(
        mean,
        lambda offset: F.zip_with(
            "free", changes, lambda words, change: words * (change - offset)
        ),
    )


def _safe_divide(numerator: Column, denominator: Column) -> Column:
    return F.when(denominator > 0, numerator / denominator).otherwise(0.0)


def _compute_rounding_thresholds(
    sampling_units: DataFrame, cells: DataFrame
) -> DataFrame:
    """Return each cell's ``last_draw``, the hash threshold up to which documents get ``floor(rate) + 1`` copies.

    Documents are selected in hash (``draw``) order until they cover the fractional part of the rate. The cutoff is
    refined with progressively longer hash prefixes, so only a small fraction of each cell is sorted. A source's
    boundary documents, one per stratum, are then rounded jointly so that their rounding errors don't accumulate.
    """
    parent_prefix = F.lit(0).cast("long")
    cutoffs = cells.select(
        *_CELL_COLUMNS,
        parent_prefix.alias("prefix"),
        (F.col("rate") % 1 * F.col("mass")).alias("wanted"),
    )
    for bits in _PREFIX_BITS:
        prefix = F.shiftright("draw", 64 - bits)
        bucketed = sampling_units.select(
            *_CELL_COLUMNS, "size", parent_prefix.alias("known"), prefix.alias("prefix")
        )
        bucket_sizes = bucketed.groupBy(*_CELL_COLUMNS, "known", "prefix").agg(
            F.sum("size").alias("size")
        )
        candidates = bucket_sizes.join(
            cutoffs.selectExpr(*_CELL_COLUMNS, "prefix AS known", "wanted"),
            [*_CELL_COLUMNS, "known"],
        )
        preceding_size = F.sum("size").over(
            Window.partitionBy(*_CELL_COLUMNS, "known").orderBy("prefix")
        ) - F.col("size")
        cutoffs = candidates.withColumn(
            "wanted", F.col("wanted") - preceding_size
        ).filter("wanted > 0 AND wanted <= size")
        parent_prefix = prefix

    source_window = Window.partitionBy("group")
    remainder_window = source_window.orderBy(
        (F.col("wanted") / F.col("size")).desc(), "stratum"
    )
    rounds_up = F.sum("size").over(remainder_window) - F.col("size") / 2 <= F.round(
        F.sum("wanted").over(source_window), 3
    )
    return cutoffs.select(
        *_CELL_COLUMNS,
        F.when(rounds_up, F.col("prefix"))
        .otherwise(F.col("prefix") - 1)
        .alias("last_draw"),
    )
