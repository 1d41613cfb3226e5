"""Whether the difference between two models is real or chance.

Redrawing the shared requests with replacement shows how much a difference owes
to which requests happened to be scored.  What a request adds to the difference
is one number, and requests that add about the same are counted in one cell, so
one pass over the requests leaves a table of bounded size that is redrawn
thousands of times, whatever the number of requests.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnwise.operators.metrics import score_points

#: Cells for each unit of a request's effect, which lies between -1 and 1.  A cell keeps its exact sum.
CELLS = 2048


def _accuracy_cells(shared: DataFrame, by: Sequence[str]) -> DataFrame:
    effect = F.col("right_a").cast("int") - F.col("right_b").cast("int")
    return (shared.groupBy(*by, effect.alias("effect")).agg(F.count(F.lit(1)).alias("n"))
            .select(*by, F.lit("accuracy").alias("metric"), F.lit(True).alias("leaver"), "n", (F.col("effect") * F.col("n")).cast("double").alias("total")))


def _area_cells(shared: DataFrame, by: Sequence[str]) -> DataFrame:
    """A leaver's effect on the ROC area is the share of stayers that score lower, a stayer's the share of leavers that score higher."""
    scored = shared.select(*by, "label", F.explode(F.create_map(F.lit("a"), F.col("score_a"), F.lit("b"), F.col("score_b"))).alias("side", "score"))
    places = score_points(scored, (*by, "side")).select(
        *by, "side", "score", F.try_divide(F.col("N") - F.col("fp") + F.col("neg") / 2, F.col("N").cast("double")).alias("leaver"),
        F.try_divide(F.col("tp") - F.col("pos") / 2, F.col("P").cast("double")).alias("stayer"))

    def of(side: str) -> DataFrame:
        return places.filter(F.col("side") == side).select(*by, F.col("score").alias(f"score_{side}"), F.struct("leaver", "stayer").alias(side))

    counted = shared.groupBy(*by, "label", "score_a", "score_b").agg(F.count(F.lit(1)).alias("n"))
    leaver = F.col("label") == 1
    effect = F.when(leaver, F.col("a.leaver") - F.col("b.leaver")).otherwise(F.col("a.stayer") - F.col("b.stayer"))
    found = counted.join(of("a"), [*by, "score_a"]).join(of("b"), [*by, "score_b"]).select(*by, leaver.alias("leaver"), "n", effect.alias("effect"))
    return (found.groupBy(*by, "leaver", F.floor(F.col("effect") * CELLS)).agg(F.sum("n").alias("n"), F.sum(F.col("n") * F.col("effect")).alias("total"))
            .select(*by, F.lit("auc").alias("metric"), "leaver", "n", "total"))


def _redrawn(by: Sequence[str], redraws: int, seed: int) -> Callable[[pd.DataFrame], pd.DataFrame]:
    def of(cells: pd.DataFrame) -> pd.DataFrame:
        cells = cells.sort_values(["leaver", "total", "n"])
        kinds = [True] if cells["metric"].iloc[0] == "accuracy" else [True, False]
        n, total, leaver = cells["n"].to_numpy(), cells["total"].to_numpy(), cells["leaver"].to_numpy(bool)
        row = {**cells[[*by, "metric"]].iloc[0], "n_shared": n.sum(), "difference": None, "low": None, "high": None, "is_significant": None}
        if all((leaver == kind).any() for kind in kinds):
            difference = total[leaver].sum() / n[leaver].sum()
            drawn = np.random.default_rng(seed).multinomial(n.sum(), n / n.sum(), redraws)
            counts = [drawn[:, leaver == kind].sum(axis=1) for kind in kinds]
            whole = np.all([c > 0 for c in counts], axis=0)
            # Leavers and stayers each move the area by the mean of their effects.
            values = sum((drawn[:, leaver == kind] @ (total / n)[leaver == kind])[whole] / c[whole] for kind, c in zip(kinds, counts))
            low, high = np.quantile(values - difference * (len(kinds) - 1), [0.025, 0.975])
            row |= {"difference": difference, "low": low, "high": high, "is_significant": bool(low > 0 or high < 0)}
        return pd.DataFrame([row])
    return of


def difference_intervals(shared: DataFrame, by: Sequence[str] = ("model_a", "model_b"), redraws: int = 4000, seed: int = 42) -> DataFrame:
    """Model a's accuracy and ROC area less model b's, each with the range that
    holds 95% of the differences when the shared requests are redrawn.

    ``shared`` has a row for each request that both scored: ``label``,
    ``score_a``, ``score_b``, ``right_a`` and ``right_b``.  Without both labels
    the ROC area has no difference."""
    cells = _accuracy_cells(shared, by).unionByName(_area_cells(shared, by))
    keys = ", ".join(f"{c} {cells.schema[c].dataType.simpleString()}" for c in by)
    return cells.groupBy(*by, "metric").applyInPandas(
        _redrawn(by, redraws, seed), f"{keys}, metric string, n_shared long, difference double, low double, high double, is_significant boolean")
