"""Estimates for unscored roads: neighbour gap fill and the imputation model."""

from __future__ import annotations

import numpy as np

from streetcanopy.plans.estimates import fit_imputation, gap_fill, held_out_errors, imputation, neighbour_links


def test_gap_fill_spreads_round_by_round(spark):
    rows = [
        (1, 10.0, 0.0, 0.0),
        (5, 30.0, 150.0, 100.0),
        (2, None, 150.0, 0.0),       # neighbours 1 and 5
        (3, None, 300.0, 0.0),       # neighbour 2 (and 5 at 180 m)
        (4, None, 5000.0, 5000.0),   # nobody within reach
        (6, None, 450.0, 0.0),       # reaches only 3
    ]
    roads = spark.createDataFrame(rows, "road_id long, score double, cx double, cy double")
    links = neighbour_links(roads, 200.0)
    pairs = {(r[0], r[1]) for r in links.collect()}
    assert (2, 1) in pairs and (1, 2) in pairs and (3, 1) not in pairs
    out = {r["road_id"]: (r["filled_gvi"], r["fill_round"]) for r in gap_fill(roads, links).collect()}
    assert out[1] == (10.0, 0) and out[5] == (30.0, 0)
    assert out[2] == (20.0, 1)
    assert out[3][1] == 1 and abs(out[3][0] - 30.0) < 1e-12   # only 5 held a value after round 0
    assert out[6] == (out[3][0], 2)
    assert out[4] == (None, None)


def test_imputation_learns_a_clear_signal(spark):
    rng = np.random.default_rng(11)
    rows = []
    for i in range(600):
        lu = float(rng.uniform(0, 100))
        label = 0.6 * lu + 10 + float(rng.normal(0, 2))
        scored = i % 6 != 0
        rows.append((i, label if scored else -1.0, label if scored else None, lu, float(rng.uniform(10, 300)),
                     float(i % 2), ["residential", "footway", "primary"][i % 3], i % 5 == 0))
    table = spark.createDataFrame(rows, "road_id long, gsv_gvi double, label double, lu_gvi double, "
                                        "length_m double, oneway double, road_class string, held_out boolean")
    pred = imputation(table, fit_imputation(table, reg=0.01))
    err = held_out_errors(pred).collect()[0]
    assert err["n_test"] > 50
    assert err["rmse_model"] < 0.2 * err["rmse_mean"]
    unscored = pred.where("NOT is_scored")
    assert unscored.count() == 100
    assert unscored.where("imputed_gvi IS NULL OR imputed_gvi < 0 OR imputed_gvi > 100").count() == 0
