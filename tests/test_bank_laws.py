"""Bank quantiles meet their rank bound; the model weights are the unique optimum."""

import numpy as np
import pytest

from tablekit.plans import bank
from tests import oracle


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_quantiles_within_rank_error(spark, scale):
    folder = oracle.data_dir(scale)
    balances = sorted(r.balance for r in bank.bank_export_load(spark, folder).collect())
    n = len(balances)
    for r in bank.bank_balance_quantiles(spark, folder).collect():
        ranks = [i + 1 for i, b in enumerate(balances) if b == r.balance]
        lo = max(1, int(np.floor((r.p - 0.001) * n)))
        hi = min(n, int(np.ceil((r.p + 0.001) * n)))
        assert ranks and any(lo <= k <= hi for k in ranks), (r.p, r.balance)


def _newton(x, y, l2):
    n, d = x.shape
    w = np.zeros(d + 1)
    xb = np.hstack([np.ones((n, 1)), x])
    pen = np.full(d + 1, 2 * l2)
    pen[0] = 0.0
    for _ in range(100):
        p = 1 / (1 + np.exp(-xb @ w))
        grad = xb.T @ (p - y) / n + pen * w
        hess = (xb.T * (p * (1 - p))) @ xb / n + np.diag(pen)
        step = np.linalg.solve(hess, grad)
        w -= step
        if np.abs(step).max() < 1e-12:
            break
    return w


def test_subscription_model_is_the_optimum(spark):
    folder = oracle.data_dir("sf0.01")
    got = {r.feature: r.weight for r in bank.bank_subscription_model(spark, folder).collect()}
    from tablekit.operators.lines import BANK_FIELDS, quoted_export

    rows, _ = quoted_export(spark.read.parquet(f"{folder}/bank_lines.parquet"), keep=tuple(BANK_FIELDS), require_all=True)
    data = rows.toPandas()
    cols = []
    names = []
    for c in bank.SUBSCRIPTION_NUMERIC:
        v = data[c].astype(float)
        cols.append((v - v.mean()) / v.std(ddof=0))
        names.append(c)
    for c in bank.SUBSCRIPTION_CATEGORICAL:
        for level in sorted(data[c].dropna().unique()):
            cols.append((data[c] == level).astype(float))
            names.append(f"{c}={level}")
    x = np.column_stack(cols)
    y = (data["y"] == "yes").astype(float).to_numpy()
    w = _newton(x, y, 0.005)
    want = dict(zip(["intercept"] + names, w))
    assert set(got) == set(want)
    for k, v in want.items():
        assert abs(got[k] - v) <= max(1e-4, 1e-3 * abs(v)), (k, got[k], v)
