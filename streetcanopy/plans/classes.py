"""Map class breaks for the street-view index, computed without gathering the scores.

* Exact quantile breaks: the scored values are range-partitioned and sorted
  by Spark, every row gets its global rank from per-partition counts (one
  small number per partition), and only the rows at the ranks that the
  interpolated percentiles need are brought back.
* Natural breaks (Jenks): the scores are binned into a bounded histogram by
  a grouped aggregate, and the dynamic programme that minimises the summed
  within-class variance runs over the bins.  Bins at the breaks are then cut
  finer until each break lies between two scores.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streetcanopy.plans import street_view
from streetcanopy.session import output_path
from streetcanopy.sources.layers import load_layers


def scored_values(scored: DataFrame, value: str = "gsv_gvi") -> DataFrame:
    """One double per scored row (-1 and null are unscored)."""
    v = F.col(value)
    return scored.where((v != -1) & v.isNotNull()).select(v.cast("double").alias("v"))


def values_at_ranks(values: DataFrame, ranks: list[int]) -> dict[int, float]:
    """The values at 0-based ``ranks`` of the ascending order of ``values.v``.

    The sorted rows are checkpointed once so the per-partition counts and
    the rank lookup see the same partitioning.
    """
    sorted_rows = values.orderBy("v").select(
        "v", F.spark_partition_id().alias("pid"), F.monotonically_increasing_id().alias("mid"))
    sorted_rows = sorted_rows.checkpoint(eager=True)
    sizes = {r["pid"]: (r["n"], r["lo"]) for r in
             sorted_rows.groupBy("pid").agg(F.count(F.lit(1)).alias("n"), F.min("mid").alias("lo")).collect()}
    offsets, run = {}, 0
    for pid in sorted(sizes):
        offsets[pid] = run
        run += sizes[pid][0]
    base = F.create_map(*[x for pid in sorted(sizes) for x in (F.lit(pid), F.lit(offsets[pid] - sizes[pid][1]))])
    ranked = sorted_rows.withColumn("rank", base[F.col("pid")] + F.col("mid"))
    wanted = sorted(set(ranks))
    return {int(r["rank"]): float(r["v"]) for r in ranked.where(F.col("rank").isin(wanted)).collect()}


def exact_quantile_breaks(scored: DataFrame, k: int = 9, value: str = "gsv_gvi") -> list[float]:
    """Linearly interpolated percentiles at 1/k … k/k, duplicates removed, without a single-task buffer."""
    vals = scored_values(scored, value)
    n = vals.count()
    if n == 0:
        return []
    positions = [(i / k) * (n - 1) for i in range(1, k + 1)]
    need = [r for p in positions for r in (math.floor(p), math.ceil(p))]
    at = values_at_ranks(vals, need)
    breaks = []
    for p in positions:
        lo, hi = math.floor(p), math.ceil(p)
        breaks.append(at[lo] + (p - lo) * (at[hi] - at[lo]))
    return sorted(set(breaks))


# ---------------------------------------------------------------------------
# Natural breaks
# ---------------------------------------------------------------------------

def score_histogram(scored: DataFrame, width: float = 0.1, value: str = "gsv_gvi", finer: list[list[str]] | None = None,
                    parts: int = 50) -> DataFrame:
    """Count, sum, sum of squares and range of scored values per bin of ``width`` (a grouped aggregate).

    ``finer`` names bins to cut into ``parts`` smaller ones, level by level.
    """
    vals = scored_values(scored, value)
    key = F.floor(F.col("v") / width).cast("string")
    for names in finer or []:
        width /= parts
        key = F.when(key.isin(names), F.concat_ws("/", key, F.floor(F.col("v") / width).cast("string"))).otherwise(key)
    return vals.groupBy(key.alias("bin")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("v").alias("s"), F.sum(F.col("v") * F.col("v")).alias("ss"),
        F.min("v").alias("lo"), F.max("v").alias("hi"))


def jenks_on_bins(n: np.ndarray, s: np.ndarray, ss: np.ndarray, k: int) -> list[int]:
    """Indices of the last bin of each class that minimise the summed within-class squared deviation."""
    m = len(n)
    k = min(k, m)
    cn, cs, css = (np.concatenate([[0.0], np.cumsum(a)]) for a in (n, s, ss))

    def cost(i: np.ndarray, j: int) -> np.ndarray:
        # squared deviation of bins i..j-1 (vectorised over i)
        cnt = cn[j] - cn[i]
        tot = cs[j] - cs[i]
        with np.errstate(divide="ignore", invalid="ignore"):
            return np.where(cnt > 0, (css[j] - css[i]) - tot * tot / cnt, 0.0)

    best = np.full((k + 1, m + 1), np.inf)
    back = np.zeros((k + 1, m + 1), dtype=np.int64)
    best[0, 0] = 0.0
    for c in range(1, k + 1):
        for j in range(c, m + 1):
            i = np.arange(c - 1, j)
            tot = best[c - 1, i] + cost(i, j)
            a = int(np.argmin(tot))
            best[c, j], back[c, j] = tot[a], i[a]
    ends, j = [], m
    for c in range(k, 0, -1):
        ends.append(j - 1)
        j = int(back[c, j])
    return sorted(ends)


def natural_breaks(scored: DataFrame, k: int = 9, width: float = 0.1, value: str = "gsv_gvi", levels: int = 6) -> list[float]:
    """Upper bounds of ``k`` natural-breaks classes (the largest score in each class).

    A first pass finds the breaks between bins. The bins at each break are then cut
    finer and the breaks placed anew, until every break lies between two single scores.
    Few bins are cut, so the driver sees some thousands however many roads there are.
    """
    finer: list[list[str]] = []
    while True:
        rows = score_histogram(scored, width, value, finer).orderBy("lo").collect()
        if not rows:
            return []
        n, s, ss = (np.array([r[c] for r in rows], dtype=float) for c in ("n", "s", "ss"))
        ends = jenks_on_bins(n, s, ss, k)
        beside = {e + d for e in ends[:-1] for d in (0, 1)} | {e - 1 for e in ends[:-1] if e}
        wide = [rows[e]["bin"] for e in sorted(beside) if rows[e]["lo"] < rows[e]["hi"]]
        if not wide or len(finer) == levels:
            return [float(rows[e]["hi"]) for e in ends]
        finer.append(wide)


def classify_upper(scored: DataFrame, uppers: list[float], value: str = "gsv_gvi",
                   out: str = "gvi_class") -> DataFrame:
    """Class = number of upper bounds strictly below the value (0-based); unscored rows get null."""
    arr = F.array(*[F.lit(b) for b in uppers]) if uppers else F.array().cast("array<double>")
    v = F.col(value)
    cls = F.when((v == -1) | v.isNull(), F.lit(None)).otherwise(F.size(F.filter(arr, lambda b: b < v)))
    return scored.withColumn(out, cls.cast("int"))


def natural_breaks_classes_job(spark: SparkSession, folder: str, k: int = 9) -> DataFrame:
    """Street-view index in nine natural-breaks classes; the class bounds go to a side table."""
    layers = load_layers(spark, folder, trees=False)
    scored = street_view.street_view_index(layers.roads, layers.points, layers.catalogue)
    target = output_path(spark, "natural_breaks_classes", "scored")
    scored.select("road_id", "gsv_gvi").write.mode("overwrite").parquet(target)
    stored = spark.read.parquet(target)
    uppers = natural_breaks(stored, k)
    side = spark.createDataFrame([(i, b) for i, b in enumerate(uppers)], "gvi_class int, upper_bound double")
    side.write.mode("overwrite").parquet(output_path(spark, "natural_breaks_classes", "breaks"))
    return classify_upper(stored, uppers)
