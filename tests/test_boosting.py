"""Boosted trees against a tree found by trying every split. All rows are made up for these tests."""

import numpy as np
import pytest

from test_training import synthetic
from txrisk.operators import training as tr


def gain(g, h):
    return g.sum() ** 2 / (h.sum() + 1)


def test_a_first_split_is_the_best_of_all(spark):
    df = synthetic(spark, 500)
    prep = tr.learn_preprocessing(df)
    model = tr.fit_boosted_trees(df, prep, trees=1, depth=1, subsample=1.0, feature_fraction=1.0, bins=1000)
    rows = tr.design_matrix(df, prep, tr.TREE, ["trans_num", "is_fraud"]).collect()
    x, y = np.array([r["features"] for r in rows]), np.array([r["is_fraud"] for r in rows])
    w = np.where(y == 1, (y == 0).sum() / y.sum(), 1.0)
    g, h = w * (0.5 - y), w / 4
    gains = {(f, t): gain(g[x[:, f] <= t], h[x[:, f] <= t]) + gain(g[x[:, f] > t], h[x[:, f] > t])
             for f in range(x.shape[1]) for t in np.unique(x[:, f])[:-1]}
    f, t = max(gains, key=gains.get)
    left = x[:, f] <= t
    value = np.where(left, *(-g[part].sum() / (h[part].sum() + 1) for part in (left, ~left)))
    scores = {r["trans_num"]: r["fraud_score"] for r in tr.score(model, df).collect()}
    assert [scores[r["trans_num"]] for r in rows] == pytest.approx(1 / (1 + np.exp(-0.1 * value)), abs=1e-6)
