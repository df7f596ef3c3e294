"""Distributed preconditioned conjugate gradient solver for sparse positive definite systems.

Each iteration is one join and one aggregation. The Chronopoulos and Gear (1989) recurrences need
both inner products at the same point, so they are collected as metrics of the iteration's checkpoint.

Iterations are expensive, so a strong two-level preconditioner is used. It solves a coarse system of
bounded size, in which the heavy unknowns (those with the largest diagonal entries) each have their
own variable and the remaining light unknowns are aggregated by family. The coarse size affects only
the iteration count, never the solution.

The coarse solve also provides the values of the heavy unknowns, so their entries need no join.
The other entries are grouped into arrays once, so each iteration joins about one row per unknown.
"""

import json
from dataclasses import replace

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    collect_list,
    concat,
    desc,
    expr,
    greatest,
    inline,
    lit,
    struct,
    to_json,
)

from payatlas.literals import create_literal_df
from payatlas.operators.joins import (
    Lookup,
    join_evenly,
    join_lookup,
    materialize_lookup,
)
from payatlas.operators.rows import union_by_name_with_nulls
from payatlas.workspace import checkpoint_as_table, checkpoint_with_metrics

COARSE_UNKNOWNS = 1024

_STATE_COLUMNS = (
    "part",
    "diagonal",
    "solution",
    "residual",
    "direction",
    "image",
    "scaled",
)
_TRACKED_VECTORS = ("residual", "product", "image")


def solve_symmetric(
    unknowns: DataFrame, off_diagonal: DataFrame, n_families: int, tolerance: float
) -> DataFrame:
    """Return the ``solution`` per ``id`` once the scaled squared residual is within ``tolerance``.

    ``unknowns`` holds each equation's ``id``, zero-based ``family``, ``diagonal`` entry and
    right-hand side ``total``. ``off_diagonal`` holds the other entries ``n``, once per pair ``a, b``.
    """
    heavy_unknowns = (
        unknowns.orderBy(desc("diagonal"), "id").select("id").take(COARSE_UNKNOWNS)
    )
    part_rows = [(part, row.id) for part, row in enumerate(heavy_unknowns, n_families)]
    parts = create_literal_df(unknowns.sparkSession, part_rows, "part int, id string")
    n_parts = n_families + len(heavy_unknowns)
    # Assign each unknown a numeric node ID. Heavy unknowns reuse their coarse index, ``part``.
    nodes = materialize_lookup(
        unknowns.join(broadcast(parts), "id", "left").selectExpr(
            "id",
            f"coalesce(part, {n_parts} + monotonically_increasing_id()) AS node",
            "coalesce(part, family) AS part",
            "diagonal",
            "total AS residual",
        ),
        checkpoint_as_table,
    )
    entries = _build_matrix_entries(off_diagonal, nodes)
    coarse_inverse, coarse_residuals = _build_coarse_system(
        nodes.table, entries, n_parts
    )
    heavy_entries, light_entries = _split_entries(entries, n_parts)
    # The lookup vector has the same size in every iteration, so measure it only once.
    vector = materialize_lookup(
        nodes.table.selectExpr("node AS neighbour", "residual AS scaled")
    )

    state_aggs = [F.max(name).alias(name) for name in _STATE_COLUMNS] + [
        F.sum("product").alias("product")
    ]
    metric_aggs = _step_aggregates(n_families)
    fine_correction = expr(f"IF(part < {n_families}, residual / diagonal, 0)")

    state = nodes.table.selectExpr(
        "* EXCEPT (id)", "0D AS solution", "0D AS direction", "0D AS image"
    )
    prev_error = alpha = None
    while True:
        coarse_correction = expr(_part_lookup_sql(coarse_inverse @ coarse_residuals))
        state = state.withColumn("scaled", fine_correction + coarse_correction)
        vector = replace(vector, table=state.selectExpr("node AS neighbour", "scaled"))
        joined = join_evenly(light_entries, vector, ["neighbour"]).select(
            "scaled", inline("bundle")
        )
        terms = union_by_name_with_nulls(
            state.selectExpr("*", "diagonal * scaled AS product"),
            heavy_entries.select(
                "node", (col("n") * coarse_correction).alias("product")
            ),
            joined.selectExpr("node", "n * scaled AS product"),
        )
        state, metrics = checkpoint_with_metrics(
            terms.groupBy("node").agg(*state_aggs), **metric_aggs
        )
        error = metrics["error"]
        if error <= tolerance:
            return state.join(nodes.table.select("node", "id"), "node").select(
                "id", "solution"
            )

        beta = error / prev_error if prev_error else 0.0
        alpha = error / (metrics["curvature"] - (beta * error / alpha if beta else 0.0))
        prev_error = error
        coarse_residuals, coarse_products, coarse_images = np.array(
            json.loads(metrics["tracked"])
        ).T
        coarse_residuals = coarse_residuals - alpha * (
            coarse_products + beta * coarse_images
        )
        beta_sql, alpha_sql = (
            _part_lookup_sql(np.full(len(coarse_inverse), scalar))
            for scalar in (beta, alpha)
        )
        state = state.selectExpr(
            "* EXCEPT (direction, image, scaled, product)",
            f"scaled + {beta_sql} * direction AS direction",
            f"product + {beta_sql} * image AS image",
        ).selectExpr(
            "* EXCEPT (solution, residual)",
            f"solution + {alpha_sql} * direction AS solution",
            f"residual - {alpha_sql} * image AS residual",
        )


def _build_matrix_entries(off_diagonal: DataFrame, nodes: Lookup) -> DataFrame:
    """Return entries ``n`` in both directions, from ``node, part`` to ``neighbour, other``."""
    for side in "ab":
        table = nodes.table.selectExpr(
            f"id AS {side}",
            f"node AS {side}_node",
            f"part AS {side}_part",
            "diagonal AS _weight",
        )
        joined = join_lookup(
            off_diagonal, replace(nodes, table=table), [side], frequency="_weight"
        )
        off_diagonal = joined.drop("_weight")
    materialized = checkpoint_as_table(
        off_diagonal.select("a_node", "a_part", "b_node", "b_part", "n")
    )
    a, b = "a_node, a_part", "b_node, b_part"
    return materialized.selectExpr(
        f"stack(2, {a}, {b}, {b}, {a}) AS (node, part, neighbour, other)", "n"
    )


def _split_entries(entries: DataFrame, n_parts: int) -> tuple[DataFrame, DataFrame]:
    """Split entries by neighbour: heavy ones keyed by its ``part``, light ones grouped into arrays.

    Each ``bundle`` array holds a light neighbour's entries for all heavy nodes or for one light node.
    """
    is_heavy = col("neighbour") < n_parts
    heavy_entries = entries.where(is_heavy).selectExpr("node", "other AS part", "n")
    light_entries = (
        entries.where(~is_heavy)
        .groupBy("neighbour", greatest("node", lit(n_parts - 1)))
        .agg(collect_list(struct("node", "n")).alias("bundle"))
        .select("neighbour", "bundle")
    )
    # Co-locate each node's entries so they are summed map-side before each iteration's shuffle.
    sorted_heavy_entries = heavy_entries.repartition("node").sortWithinPartitions(
        "node", "part"
    )
    return checkpoint_as_table(sorted_heavy_entries), checkpoint_as_table(light_entries)


def _build_coarse_system(
    unknowns: DataFrame, entries: DataFrame, n_parts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sum the equations by ``part`` and return the inverse coarse matrix and right-hand side."""
    diagonal_entries = unknowns.selectExpr(
        "part", "part AS other", "diagonal AS n", "residual"
    )
    grouped = diagonal_entries.union(
        entries.selectExpr("part", "other", "n", "0D")
    ).groupBy("part", "other")
    row_idx, col_idx, values, residual = (
        c.to_numpy() for c in grouped.sum("n", "residual").toArrow().columns
    )
    matrix = np.eye(n_parts)
    matrix[row_idx, col_idx] = values
    return np.linalg.inv(matrix), np.bincount(row_idx, residual, n_parts)


def _step_aggregates(n_families: int) -> dict[str, Column]:
    """Build aggregates for an iteration's inner products and per-part ``_TRACKED_VECTORS`` sums."""
    family_sums = (
        array(
            *(expr(f"sum(IF(part = {family}, {name}, 0))") for name in _TRACKED_VECTORS)
        )
        for family in range(n_families)
    )
    heavy_struct_sql = f"IF(part >= {n_families}, struct(part, array({', '.join(_TRACKED_VECTORS)}) AS own), NULL)"
    heavy_values = expr(f"sort_array(collect_list({heavy_struct_sql})).own")
    return {
        "error": expr("coalesce(sum(residual * scaled), 0)"),
        "curvature": expr("sum(product * scaled)"),
        "tracked": to_json(concat(array(*family_sums), heavy_values)),
    }


def _part_lookup_sql(values: np.ndarray) -> str:
    """Return SQL indexing ``values`` by ``part``. Unlike a plain literal, it avoids recompilation."""
    return f"from_json('{json.dumps(values.tolist())}', 'array<double>')[part]"
