"""Least-squares effects of categorical columns, one of which may have very many levels.

The column with many levels (``group``) is taken out first: every other column's indicators
are measured as departures from their means within the group. What is left to solve has one
unknown per level of the other columns, however many rows or groups there are.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Directions this weak beside the strongest are rounding errors: the rows don't determine them.
UNDETERMINED = 1e-10


def fit_effects(df: DataFrame, value: str, cols: Sequence[str], group: str) -> dict[tuple[str, str], tuple[int, float]]:
    """Rows and additive effect on ``value`` of each ``(column, level as text)`` of ``cols``.

    The effects are those of the model ``constant + effect of group + effects of cols`` with the
    least sum of squared errors. Only differences between the effects of one column have a
    meaning. Nulls are not allowed; no rows give no effects.
    """
    cells = df.groupBy(group, *cols).agg(F.count(F.lit(1)).alias("n"), F.sum(value).alias("total"))
    levels = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("level")) for c in cols])
    cells = cells.select(F.col(group).alias("g"), "n", "total", levels.alias("levels")).persist()
    groups = cells.groupBy("g").agg(F.sum("n").alias("size"), (F.sum("total") / F.sum("n")).alias("mean"))
    inside = (cells.select("g", "n", "total", F.explode("levels").alias("a")).groupBy("g", "a")
              .agg(F.sum("n").alias("n"), F.sum("total").alias("total")).join(groups, "g"))
    sums = inside.groupBy("a").agg(F.sum("n").alias("n"), F.sum(F.col("total") - F.col("n") * F.col("mean")).alias("departure")).collect()
    together = cells.select("n", "levels", F.explode("levels").alias("a")).select("n", "a", F.explode("levels").alias("b"))
    by_chance = inside.select("g", "a", (F.col("n") / F.col("size")).alias("share")).join(
        inside.select("g", F.col("a").alias("b"), F.col("n").alias("n_b")), "g").select((-F.col("share") * F.col("n_b")).alias("n"), "a", "b")
    products = together.union(by_chance.select("n", "a", "b")).groupBy("a", "b").agg(F.sum("n").alias("n")).collect()
    cells.unpersist()
    at = {tuple(r["a"]): i for i, r in enumerate(sums)}
    if not at:
        return {}
    matrix = np.zeros((len(at), len(at)))
    for r in products:
        matrix[at[tuple(r["a"])], at[tuple(r["b"])]] = r["n"]
    scale = np.sqrt([r["n"] for r in sums])
    solved = np.linalg.lstsq(matrix / np.outer(scale, scale), np.array([r["departure"] for r in sums]) / scale, rcond=UNDETERMINED)[0]
    return {key: (sums[i]["n"], float(solved[i] / scale[i])) for key, i in at.items()}
