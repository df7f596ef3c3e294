"""Ridge regression on categorical factors.

With only categorical factors, the normal equations consist of level co-occurrence counts, which
are computed in a single aggregation pass over the records. The system is stored and solved in
Spark, regardless of the factors' cardinality.
"""

import itertools
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count,
    desc,
    expr,
    lit,
    nvl,
)

from payatlas.operators.joins import Lookup, join_lookup, materialize_lookup
from payatlas.operators.linear_systems import solve_symmetric
from payatlas.workspace import checkpoint_as_table, checkpoint_with_metrics

NESTED_FAMILIES = 16


def fit_additive_effects(
    df: DataFrame,
    target: str,
    penalties: Mapping[str, float],
    tolerance: float = 0.001,
    nested: tuple[str, str] | None = None,
) -> DataFrame:
    """Fit an additive model of ``target``; return ``factor``, ``level``, ``n`` and ``effect``.

    ``penalties`` maps each factor column to its L2 penalty, which may be 0 for one factor. Null
    levels have no effect. The effects are solved iteratively, to within ``tolerance``.

    ``nested`` optionally names a child factor and its parent, such as job title and category.
    This hint speeds up convergence and does not change the effects.
    """
    factors = list(penalties)
    weights = [float(weight) for weight in penalties.values()]
    cross_products, metrics = checkpoint_with_metrics(
        _compute_cross_products(df, target, factors),
        checkpoint_as_table,
        largest=F.max("n"),
    )
    levels = (
        cross_products.where("a = b")
        .selectExpr("a AS id", "i AS family", "n", "total")
        .withColumn("diagonal", col("n") + lit(weights)[col("family")])
    )
    # The scaled matrix has no eigenvalue far below min_penalty / largest count. Use that bound to
    # convert the tolerance on the effects into a tolerance on the residual.
    min_penalty = min((weight for weight in weights if weight > 0), default=1.0)
    target_error = (min_penalty * tolerance) ** 2 / (metrics["largest"] or 1)
    unknowns = levels
    off_diagonal = cross_products.where("a <> b")
    n_families = len(factors)
    if nested:
        child_index, parent_index = map(factors.index, nested)
        unknowns, n_families = _split_family(
            levels, off_diagonal, n_families, child_index, parent_index
        )
    effects = solve_symmetric(unknowns, off_diagonal, n_families, target_error)
    return levels.join(effects, "id").select(
        lit(factors)[col("family")].alias("factor"),
        expr("substr(id, instr(id, '=') + 1) AS level"),
        "n",
        col("solution").alias("effect"),
    )


def with_summed_effects(
    df: DataFrame, effects: Lookup, levels: Mapping[str, Column], name: str
) -> DataFrame:
    """Add column ``name`` with the sum of the ``effect`` values for each row's factor levels.

    Levels that are null or missing from ``effects`` contribute 0.
    """
    effect_columns = {factor: f"_effect_{i}" for i, factor in enumerate(levels)}
    lookups = {factor: _get_factor_effects(effects, factor) for factor in levels}
    large_factors = [factor for factor in levels if not lookups[factor].is_small]
    for factor in sorted(levels, key=lambda factor: factor not in large_factors):
        # Joining a large lookup reads the input twice, so checkpoint between such joins to keep
        # the query plan from doubling each time.
        if factor in large_factors[1:]:
            df = checkpoint_as_table(df)
        keyed = df.withColumn("level", levels[factor].cast("string"))
        joined = join_lookup(keyed, lookups[factor], ["level"], "left")
        df = joined.withColumnRenamed("effect", effect_columns[factor]).drop("level")
    total = sum((nvl(column, lit(0.0)) for column in effect_columns.values()), lit(0.0))
    return df.withColumn(name, total).drop(*effect_columns.values())


def _get_factor_effects(effects: Lookup, factor: str) -> Lookup:
    """Return one factor's effects, which may be broadcastable even if the full lookup is not."""
    lookup = effects.where(col("factor") == factor).select("level", "effect")
    return (
        lookup
        if lookup.is_small
        else materialize_lookup(lookup.table, checkpoint_as_table)
    )


def _split_family(
    levels: DataFrame,
    off_diagonal: DataFrame,
    n_families: int,
    child_index: int,
    parent_index: int,
) -> tuple[DataFrame, int]:
    """Assign the child levels of each of the most frequent parent levels to a new family.

    Raising a parent's effect while lowering those of its children barely changes the fit. The
    solver converges slowly in that direction unless it can update the children as a block.
    Returns the updated levels and the new number of families.
    """
    parents_by_count = levels.where(col("family") == parent_index).orderBy(
        desc("n"), "id"
    )
    parent_ids = [row.id for row in parents_by_count.take(NESTED_FAMILIES)]
    position = array_position(lit(parent_ids).cast("array<string>"), col("parent"))
    children = (
        off_diagonal.selectExpr("stack(2, a, b, b, a) AS (id, parent)")
        .where(col("id").startswith(f"{child_index}=") & (position > 0))
        .groupBy("id")
        .agg((F.min(position) + n_families - 1).cast("int").alias("split"))
    )
    joined = levels.join(children, "id", "left")
    return joined.withColumn("family", coalesce("split", "family")), n_families + len(
        parent_ids
    )


def _compute_cross_products(
    df: DataFrame, target: str, factors: list[str]
) -> DataFrame:
    """Compute count ``n`` and target ``total`` per level (``a = b``) and co-occurring level pair.

    ``i`` is the factor index of ``a``. Level IDs have the form ``<factor index>=<level>``.
    """
    cells = df.groupBy(*factors).agg(
        count(target).alias("n"), F.sum(target).alias("total")
    )
    ids_sql = ", ".join(
        f"'{i}=' || string(`{factor}`)" for i, factor in enumerate(factors)
    )
    factor_pairs = itertools.combinations_with_replacement(range(len(factors)), 2)
    pairs_sql = ", ".join(f"struct({i} AS i, {j} AS j)" for i, j in factor_pairs)
    return (
        cells.selectExpr(f"array({ids_sql}) AS ids", "n", "total")
        .selectExpr("*", f"inline(array({pairs_sql}))")
        .selectExpr("i", "ids[i] AS a", "ids[j] AS b", "n", "total")
        .where("a IS NOT NULL AND b IS NOT NULL AND n > 0")
        .groupBy("i", "a", "b")
        .agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    )
