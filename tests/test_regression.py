import os

import numpy as np
import pytest

from hypewatch.operators import regression

ROWS = "model int, day int, x double, y double"


def newey_west(x, y):
    z = np.column_stack([np.ones(len(x)), x])
    a = np.linalg.inv(z.T @ z)
    b = a @ z.T @ y
    g = z * (y - z @ b)[:, None]
    lags = int(4 * (len(x) / 100) ** (2 / 9))
    s = g.T @ g
    for k in range(1, lags + 1):
        s += (1 - k / (lags + 1)) * (g[k:].T @ g[:-k] + g[:-k].T @ g[k:])
    return lags, np.sqrt(np.diag(a @ s @ a))


def test_several_predictors_match_numpy(spark):
    rng = np.random.default_rng(2)
    x = rng.normal(size=(60, 3)) * [1, 100, 0.01] + [0, 5000, 1]
    y = x @ [1, -0.2, 30] + 4 + rng.normal(size=60)
    twin = np.column_stack([x[:, 0], 2 * x[:, 0] + 1, x[:, 2]])
    data = [(1, [*map(float, a)], float(b)) for a, b in zip(x, y, strict=True)]
    data += [(1, [1.0, None, 2.0], 1.0), (1, [1.0, 1.0, 1.0], None)]
    data += [(2, [*map(float, a)], float(b)) for a, b in zip(twin, y, strict=True)]
    data += [(3, [*map(float, a)], float(a @ [1, 2, 3])) for a in x[:20]]
    data += [(4, [*map(float, a)], float(b)) for a, b in zip(x[:4], y, strict=False)]
    df = spark.createDataFrame(data, "model int, x array<double>, y double")
    terms = ["a", "b", "c"]
    got = {(r.model, r.term): r for r in regression.multiple_fits(df, {m: terms for m in range(1, 6)}).collect()}
    z = np.column_stack([np.ones(60), x])
    b = np.linalg.lstsq(z, y, rcond=None)[0]
    sse = ((y - z @ b) ** 2).sum()
    error = np.sqrt(sse / 56 * np.diag(np.linalg.inv(z.T @ z)))
    for i, term in enumerate(["intercept", *terms]):
        row = got[1, term]
        assert row.n == 60 and row.estimate == pytest.approx(b[i], rel=1e-7) and row.std_error == pytest.approx(error[i], rel=1e-6)
        assert row.r2 == pytest.approx(1 - sse / ((y - y.mean()) ** 2).sum(), rel=1e-9) and row.t == pytest.approx(b[i] / error[i], rel=1e-5)
        assert (got[2, term].n, got[2, term].estimate, got[2, term].r2) == (60, None, None)
        assert got[3, term].std_error is None and got[3, term].r2 == 1
        assert got[4, term].estimate is not None and got[4, term].p is None
        assert (got[5, term].n, got[5, term].estimate) == (0, None)
