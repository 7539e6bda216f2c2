"""Models fitted with Spark ML: k-means clusters and logistic regression.

Both run distributed; only model parameters (a handful of centres or weights) reach
the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablekit.operators.ranking import with_positions


def kmeans_fixed_point(
    points: DataFrame,
    features: Sequence[str],
    k: int = 5,
    seed: int = 7,
    id_col: str = "id",
    max_rounds: int = 1000,
) -> DataFrame:
    """Cluster rows into ``k`` groups and return ``id``, ``cluster`` and ``distance``.

    Spark ML's k-means (k-means|| start) gives the initial centres; Lloyd rounds
    then continue until assignments stop changing, so every centre is exactly the
    mean of its members and every point is nearest to its own centre.  A round is
    one pass with the ``k`` centres as literals and a grouped mean; emptied
    clusters are reseeded at the points farthest from their centres.  Raises if rows
    still change cluster after ``max_rounds``.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import VectorAssembler
    from pyspark.storagelevel import StorageLevel

    cols = list(features)
    pts = points.select(id_col, *[F.col(c).cast("double").alias(c) for c in cols]).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    vec = VectorAssembler(inputCols=cols, outputCol="_tk_vec").transform(pts)
    model = KMeans(k=k, seed=seed, featuresCol="_tk_vec", maxIter=50, tol=0.0).fit(vec)
    centres = [list(map(float, c)) for c in model.clusterCenters()]

    def assign(cs):
        d2 = [
            sum((F.col(c) - F.lit(ctr[j])) * (F.col(c) - F.lit(ctr[j])) for j, c in enumerate(cols))
            for ctr in cs
        ]
        best = F.lit(0)
        best_d = d2[0]
        for i in range(1, len(cs)):
            closer = d2[i] < best_d
            best = F.when(closer, F.lit(i)).otherwise(best)
            best_d = F.when(closer, d2[i]).otherwise(best_d)
        return best, best_d

    previous = None
    for _ in range(max_rounds):
        cluster, dist2 = assign(centres)
        moved = cluster != assign(previous)[0] if previous else F.lit(True)
        assigned = pts.select("*", cluster.alias("cluster"), dist2.alias("_tk_d2"), moved.alias("_tk_moved"))
        stats = assigned.groupBy("cluster").agg(
            *[F.avg(c).alias(c) for c in cols], F.count_if("_tk_moved").alias("_tk_moves")
        ).collect()
        means = {r.cluster: [float(r[c]) for c in cols] for r in stats}
        empty = [i for i in range(len(centres)) if i not in means]
        if empty and stats:
            far = assigned.select("_tk_d2", *cols).distinct().orderBy(F.desc("_tk_d2"), *cols).limit(len(empty)).collect()
            far = [r for r in far if r["_tk_d2"] > 0]  # fewer different points than clusters leave some empty
            means |= {i: [float(r[c]) for c in cols] for i, r in zip(empty, far)}
            empty = far
        settled = not empty and not any(r["_tk_moves"] for r in stats)
        previous, centres = centres, [means.get(i, c) for i, c in enumerate(centres)]
        if settled:
            break
    else:
        pts.unpersist()
        raise RuntimeError(f"clusters still change after {max_rounds} rounds")
    cluster, dist2 = assign(centres)
    result = pts.select(id_col, cluster.cast("int").alias("cluster"), F.sqrt(dist2).alias("distance"))
    pts.unpersist()
    return result


def _newton_logistic(design: DataFrame, dims: int, l2: float, max_iter: int, tol: float):
    """Newton's method for L2-regularised logistic regression on a persisted design.

    ``design`` has ``_tk_label`` (0/1) and ``_tk_x`` (array of ``dims`` doubles).
    Each iteration is one pass: every task folds its Arrow batches into a partial
    gradient and Hessian (``dims + 1`` squared numbers, intercept included),
    Spark adds the partials element-wise, and the driver solves the small system.  The
    objective is strictly convex, so the steps converge quadratically to the
    unique optimum.
    """
    import numpy as np
    import pandas as pd

    k = dims + 1
    w = np.zeros(k)
    penalty = np.full(k, 2.0 * l2)
    penalty[0] = 0.0
    for _ in range(max_iter):
        current = w.copy()

        def partials(batches, current=current):
            g = np.zeros(k)
            h = np.zeros((k, k))
            n = 0
            for b in batches:
                if len(b) == 0:
                    continue
                x = np.column_stack([np.ones(len(b)), np.stack(b["_tk_x"].to_numpy())])
                y = b["_tk_label"].to_numpy(dtype=float)
                p = 1.0 / (1.0 + np.exp(-(x @ current)))
                g += x.T @ (p - y)
                h += (x.T * (p * (1.0 - p))) @ x
                n += len(b)
            yield pd.DataFrame({"n": [n], "g": [g.tolist()], "h": [h.ravel().tolist()]})

        parts = design.mapInPandas(partials, "n long, g array<double>, h array<double>")
        flat = parts.select(
            F.posexplode(F.concat(F.array(F.col("n").cast("double")), "g", "h")).alias("i", "v")
        )
        # Partial sums are added element-wise by Spark; only 1 + k + k*k totals return.
        totals = np.zeros(1 + k + k * k)
        for r in flat.groupBy("i").agg(F.sum("v").alias("v")).collect():
            totals[r.i] = r.v
        n = totals[0]
        g = totals[1 : 1 + k] / n + penalty * w
        h = totals[1 + k :].reshape(k, k) / n + np.diag(penalty)
        step = np.linalg.solve(h, g)
        w = w - step
        if np.abs(step).max() < tol:
            return w
    raise RuntimeError(f"weights still change after {max_iter} steps")


class LogisticModel(NamedTuple):
    """A fitted logistic regression: the intercept, then one weight per feature, and how features are made."""

    numeric: dict[str, tuple[float, float]]
    levels: dict[str, list[str]]
    weights: list[float]

    @property
    def names(self) -> list[str]:
        """Feature names in weight order: numeric fields, then ``field=value`` for each indicator."""
        return [*self.numeric, *[f"{c}={v}" for c, values in self.levels.items() for v in values]]

    def features(self) -> Column:
        """A row's features as an array; values not seen in fitting set no indicator."""
        scaled = [(F.col(c) - F.lit(mean)) / F.lit(deviation) for c, (mean, deviation) in self.numeric.items()]
        flags = [F.when(F.col(c) == F.lit(v), 1.0).otherwise(0.0) for c, values in self.levels.items() for v in values]
        return F.array(*[f.cast("double") for f in [*scaled, *flags]])

    def probability(self) -> Column:
        """The probability of label 1 for a row."""
        weights = F.array(*[F.lit(float(w)) for w in self.weights[1:]])
        terms = F.zip_with(self.features(), weights, lambda x, w: x * w)
        score = F.aggregate(terms, F.lit(float(self.weights[0])), lambda a, x: a + x)
        return 1 / (1 + F.exp(-score))


def fit_logistic(
    rows: DataFrame,
    label: str,
    numeric: Sequence[str],
    categorical: Sequence[str],
    l2: float,
    tol: float = 1e-12,
    max_iter: int = 100,
    max_levels: int = 1000,
) -> LogisticModel:
    """Fit L2-regularised logistic regression; everything in the model comes from ``rows``.

    The objective is mean log-loss plus ``l2`` times the sum of squared weights,
    with the intercept unpenalised.  Numeric features are standardised by their
    mean and population standard deviation, and left out where they don't vary; each
    observed categorical value becomes a 0/1 indicator.  The design rows are persisted once and
    solved by distributed Newton steps (see ``_newton_logistic``); only partial
    sums with one row per partition reach the driver.  Raises if the categorical fields
    have more than ``max_levels`` different values, as the solved system grows with
    their square, or if the steps do not converge.
    """
    from pyspark.storagelevel import StorageLevel

    moments = rows.agg(
        *[F.avg(c).alias(f"m_{c}") for c in numeric],
        *[F.stddev_pop(c).alias(f"s_{c}") for c in numeric],
    ).first()
    pairs = rows.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("f"), F.col(c).cast("string").alias("v")) for c in categorical])).alias("p")
    ).select("p.f", "p.v").where(F.col("v").isNotNull()).distinct()
    levels: dict[str, list[str]] = {c: [] for c in categorical}
    found = pairs.limit(max_levels + 1).collect()
    if len(found) > max_levels:
        raise ValueError(f"categorical fields have over {max_levels} different values")
    for r in found:
        levels[r.f].append(r.v)
    scales = {c: (moments[f"m_{c}"], moments[f"s_{c}"]) for c in numeric if moments[f"s_{c}"]}
    model = LogisticModel(scales, {c: sorted(v) for c, v in levels.items()}, [])
    design = rows.select(F.col(label).cast("double").alias("_tk_label"), model.features().alias("_tk_x")).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    try:
        weights = _newton_logistic(design, len(model.names), l2, max_iter, tol)
    finally:
        design.unpersist()
    return model._replace(weights=[float(w) for w in weights])


def logistic_weights(rows: DataFrame, label: str, numeric: Sequence[str], categorical: Sequence[str], l2: float) -> DataFrame:
    """Weights of ``fit_logistic`` as (feature, weight), the intercept first; 0 for a field that doesn't vary."""
    model = fit_logistic(rows, label, numeric, categorical, l2)
    weights = list(zip(["intercept", *model.names], model.weights, strict=True))
    weights += [(c, 0.0) for c in numeric if c not in model.numeric]
    return rows.sparkSession.createDataFrame(weights, "feature string, weight double")


def held_out_scores(
    rows: DataFrame, fold: str, folds: int, label: str, numeric: Sequence[str], categorical: Sequence[str], l2: float
) -> DataFrame:
    """Add ``probability``, each row's score by a model fitted to the rows of all other folds.

    ``fold`` holds whole numbers from 0 to ``folds`` - 1.  Scales, categories and weights come
    from the other folds alone.
    """
    parts = []
    for k in range(folds):
        model = fit_logistic(rows.where(F.col(fold) != k), label, numeric, categorical, l2)
        parts.append(rows.where(F.col(fold) == k).withColumn("probability", model.probability()))
    return reduce(DataFrame.unionAll, parts)


def score_quality(scored: DataFrame, label: str, probability: str = "probability") -> DataFrame:
    """One row that judges scores by their 0/1 ``label``: ``lines``, ``log_loss`` and ``auc``.

    ``auc``, the area under the ROC curve, is the chance that a row of label 1 scores above
    one of label 0, ties counting half.  It follows from the mean position of each
    score in the sorted table, which is built without gathering the rows.
    """
    p = F.greatest(F.least(F.col(probability), F.lit(1 - 1e-15)), F.lit(1e-15))
    loss = -F.when(F.col(label) == 1, F.ln(p)).otherwise(F.ln(1 - p))
    placed = with_positions(scored.select(F.col(label).alias("y"), F.col(probability).alias("p"), loss.alias("loss")), [F.asc("p")])
    ties = placed.groupBy("p").agg(
        F.count("*").alias("n"), F.sum("y").alias("ones"), F.avg("position").alias("rank"), F.sum("loss").alias("loss")
    )
    ones, n = F.sum("ones"), F.sum("n")
    above = F.sum(F.col("ones") * F.col("rank")) - ones * (ones + 1) / 2
    return ties.agg(n.alias("lines"), (F.sum("loss") / n).alias("log_loss"), F.try_divide(above, ones * (n - ones)).alias("auc"))
