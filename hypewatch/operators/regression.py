"""Regressions beyond the plain line: errors that allow for autocorrelation, and several predictors."""

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hypewatch.functions.distributions import t_two_sided_p
from hypewatch.operators.stats import misfit


def robust_errors(resid: DataFrame, moments: DataFrame, by=("model",)) -> DataFrame:
    """Newey-West standard errors of slope and intercept, with their t statistics and p-values.

    ``resid`` comes from ``stats.residuals``, ``moments`` from ``stats.ols_moments``. Products of
    residuals up to ``lags = floor(4 (n/100)^(2/9))`` rows apart count, those far apart with less
    weight; each pair of rows meets by an equi-join on its place. Errors are NULL with fewer
    than three rows, a constant predictor or only zero residuals.
    """
    by = list(by)
    lags = F.floor(4 * F.pow(F.col("n") / 100, F.lit(2 / 9))).cast("int")
    models = moments.withColumn("lags", lags)
    e = misfit(F.col("y"), F.col("intercept"), F.col("slope") * F.col("x"))
    rows = (resid.join(models.select(*by, "slope", "intercept", "avgx", "lags"), by)
            .select(*by, "idx", "lags", e.alias("a"), (e * (F.col("x") - F.col("avgx"))).alias("b")))
    earlier = rows.select(*by, "lags", F.col("a").alias("a0"), F.col("b").alias("b0"), F.posexplode(F.sequence("idx", F.col("idx") + F.col("lags")))
                          .alias("lag", "idx"))
    weight = F.when(F.col("lag") == 0, 0.5).otherwise(1 - F.col("lag") / (F.col("lags") + 1))
    sums = (earlier.join(rows.drop("lags"), [*by, "idx"]).groupBy(*by)
            .agg(F.sum(weight * 2 * F.col("a") * F.col("a0")).alias("aa"), F.sum(weight * 2 * F.col("b") * F.col("b0")).alias("bb"),
                 F.sum(weight * (F.col("a") * F.col("b0") + F.col("b") * F.col("a0"))).alias("ab")))
    # Predictors are measured from their mean, where slope and intercept separate; the last term moves the intercept back to 0.
    n, sxx, mean = F.col("n"), F.col("sxx"), F.col("avgx")
    slope = F.col("bb") / (sxx * sxx)
    intercept = F.col("aa") / (n * n) - 2 * mean * F.col("ab") / (n * sxx) + mean * mean * slope
    ok = (n >= 3) & (sxx > 0) & (F.col("sse") > 0)
    out = models.join(sums, by, "left").withColumn("df", n - 2)
    for name, variance in (("slope", slope), ("intercept", intercept)):
        out = (out.withColumn(f"se_{name}", F.when(ok, F.sqrt(F.greatest(variance, F.lit(0.0)))))
               .withColumn(f"t_{name}", F.try_divide(F.col(name), F.col(f"se_{name}")))
               .withColumn(f"p_{name}", t_two_sided_p(F.col(f"t_{name}"), F.col("df"))))
    return out.select(*by, "n", "lags", "slope", "intercept", "se_slope", "se_intercept", "t_slope", "t_intercept", "p_slope", "p_intercept")


def _solve(sums, terms: list[str]) -> list[tuple[str, float | None, float | None]]:
    """Estimate of each term, and its variance as a multiple of that of the residuals; None if they are not unique."""
    k, n = len(terms), sums["n"]
    mean = np.array([sums[f"m{i}"] or 0 for i in range(k + 1)])
    cross = np.array([[sums[f"c{min(i, j)}_{max(i, j)}"] or 0 for j in range(k + 1)] for i in range(k + 1)]) * n
    scale = np.sqrt(np.diag(cross)[:k])
    if n <= k or not scale.all():
        return [(t, None, None) for t in ("intercept", *terms)]
    alike = cross[:k, :k] / np.outer(scale, scale)
    if np.linalg.eigvalsh(alike)[0] < 1e-11:
        return [(t, None, None) for t in ("intercept", *terms)]
    inverse = np.linalg.inv(alike) / np.outer(scale, scale)
    slopes = inverse @ cross[:k, k]
    return [("intercept", float(mean[k] - slopes @ mean[:k]), float(1 / n + mean[:k] @ inverse @ mean[:k])),
            *[(t, float(b), float(v)) for t, b, v in zip(terms, slopes, np.diag(inverse), strict=True)]]


def multiple_fits(rows: DataFrame, models: dict[int, list[str]]) -> DataFrame:
    """Least squares with intercept on several predictors, one row for each model and term.

    ``rows`` has columns model, x (array of the predictors) and y; rows with a NULL among them are
    left out. ``models`` names the predictors of each model; all have equally many. One
    aggregate finds all cross products; of these a few numbers for each model go to the driver,
    which solves the equations. Residuals are summed up in a second pass.
    """
    k = len(next(iter(models.values())))
    used = rows.where(F.col("y").isNotNull() & F.forall("x", lambda v: v.isNotNull()))
    z = [*[F.col("x")[i] for i in range(k)], F.col("y")]
    sums = used.groupBy("model").agg(
        F.count("*").alias("n"), *[F.avg(v).alias(f"m{i}") for i, v in enumerate(z)],
        *[F.covar_pop(z[i], z[j]).alias(f"c{i}_{j}") for i in range(k + 1) for j in range(i, k + 1)])
    found = {r["model"]: r.asDict() for r in sums.collect()}
    none = {"n": 0, **{f"m{i}": 0 for i in range(k + 1)}, **{f"c{i}_{j}": 0 for i in range(k + 1) for j in range(i, k + 1)}}
    solved = {m: _solve(found.get(m, none), terms) for m, terms in models.items()}
    spark = rows.sparkSession
    terms = spark.createDataFrame([(m, found.get(m, none)["n"], *t) for m, all_ in solved.items() for t in all_],
                                  "model int, n bigint, term string, estimate double, factor double")
    lines = spark.createDataFrame([(m, [t[1] for t in all_]) for m, all_ in solved.items()], "model int, b array<double>")
    e = misfit(F.col("y"), F.col("b")[0], *[F.col("b")[i + 1] * F.col("x")[i] for i in range(k)])
    spread = F.col("y") - F.col("mean")
    errors = (used.join(lines, "model").join(sums.select("model", F.col(f"m{k}").alias("mean")), "model").groupBy("model")
              .agg(F.sum(e * e).alias("sse"), F.when(F.min("y") < F.max("y"), F.sum(spread * spread)).alias("sst")))
    df = F.col("n") - k - 1
    error = F.when((df > 0) & (F.col("sse") > 0), F.sqrt(F.col("sse") / df * F.col("factor")))
    return (terms.join(errors, "model", "left").withColumn("std_error", error).withColumn("t", F.col("estimate") / F.col("std_error"))
            .select("model", "term", "n", "estimate", "std_error", "t", t_two_sided_p(F.col("t"), df).alias("p"),
                    F.when(F.col("estimate").isNotNull(), 1 - F.col("sse") / F.col("sst")).alias("r2")))


def forecasts_from_earlier_rows(rows: DataFrame, order: str, y: str, models: dict[str, list[str]]) -> DataFrame:
    """For each row and model a forecast of ``y``, by least squares on the rows before it alone.

    ``models`` names the predictors of each forecast. Returns ``order``, n_train (number of
    earlier rows), ``y`` and the forecasts, which are NULL where the fit is not unique. ``rows`` must be
    complete and few, such as one per day: running sums in one task carry what a fit needs.
    """
    terms = list(dict.fromkeys(t for xs in models.values() for t in xs))
    z, k = [*terms, y], len(terms)
    earlier = Window.orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    sums = rows.select(order, *z, F.count("*").over(earlier).alias("n"), *[F.avg(v).over(earlier).alias(f"m{i}") for i, v in enumerate(z)],
                       *[F.covar_pop(z[i], z[j]).over(earlier).alias(f"c{i}_{j}") for i in range(k + 1) for j in range(i, k + 1)])
    places = {name: [*[terms.index(x) for x in xs], k] for name, xs in models.items()}

    def forecast(batches):
        for batch in batches:
            out = batch[[order, "n", y]].rename(columns={"n": "n_train"})
            for name, at in places.items():
                out[name] = [_forecast(r, at, [r[terms[i]] for i in at[:-1]]) for r in batch.fillna(0).to_dict("records")]
            yield out

    fields = ", ".join(f"{name} double" for name in models)
    return sums.mapInPandas(forecast, f"{order} {rows.schema[order].dataType.simpleString()}, n_train bigint, {y} double, {fields}")


def _forecast(sums: dict, at: list[int], x: list[float]) -> float | None:
    """The fit of the variables at the places ``at`` (the response comes last), at the point ``x``."""
    chosen = {"n": sums["n"], **{f"m{i}": sums[f"m{a}"] for i, a in enumerate(at)},
              **{f"c{i}_{j}": sums[f"c{min(a, b)}_{max(a, b)}"] for i, a in enumerate(at) for j, b in enumerate(at) if i <= j}}
    (_, intercept, _), *slopes = _solve(chosen, [str(a) for a in at[:-1]])
    return None if intercept is None else intercept + sum(b * v for (_, b, _), v in zip(slopes, x, strict=True))
