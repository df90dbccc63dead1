"""Class breaks: distributed exact percentiles and natural breaks against NumPy."""

from __future__ import annotations

import numpy as np
import pytest

from streetcanopy.plans import classes
from streetcanopy.plans.classes import classify_upper, exact_quantile_breaks, natural_breaks


def test_exact_breaks_equal_numpy_percentiles(spark):
    rng = np.random.default_rng(3)
    vals = list(rng.uniform(0, 100, 997).round(3)) + [5.0] * 40 + [-1.0] * 7  # ties and unscored rows
    df = spark.createDataFrame([(i, float(v)) for i, v in enumerate(vals)] + [(5000, None)],
                               "road_id long, gsv_gvi double").repartition(5)
    got = exact_quantile_breaks(df, 9)
    scored = np.array([v for v in vals if v != -1.0])
    want = sorted(set(np.percentile(scored, [100 * i / 9 for i in range(1, 10)]).tolist()))
    assert np.allclose(got, want, rtol=0, atol=1e-9)


def test_values_one_to_eighteen_give_two_per_class(spark):
    df = spark.createDataFrame([(i, float(i)) for i in range(1, 19)], "road_id long, gsv_gvi double")
    breaks = exact_quantile_breaks(df, 9)
    assert abs(breaks[0] - 2.888889) < 1e-6
    classes = classify_upper(df, breaks).groupBy("gvi_class").count().collect()
    assert sorted(r["count"] for r in classes) == [2] * 9


def test_natural_breaks_cover_all_scores(spark):
    vals = [1.0, 1.5, 2.0, 40.0, 41.0, 42.0, 80.0, 81.0, 99.0]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "road_id long, gsv_gvi double")
    uppers = natural_breaks(df, 3)
    assert uppers == [2.0, 42.0, 99.0]


def test_natural_breaks_equal_those_of_the_single_scores(spark):
    scores = np.random.default_rng(6).normal([20, 22, 50, 71], [1, 0.3, 9, 0.05], (80, 4)).ravel()
    scored = spark.createDataFrame([(float(v),) for v in scores] + [(-1.0,), (None,)], "gsv_gvi double")
    one = np.sort(scores)
    exact = [one[e] for e in classes.jenks_on_bins(np.ones(len(one)), one, one * one, 5)]
    assert classes.natural_breaks(scored, 5, width=2.0) == pytest.approx(exact, abs=1e-12)
