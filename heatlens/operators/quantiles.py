"""Exact and approximate quantiles that scale to very large groups.

Spark's exact ``percentile`` keeps every distinct value of a group in one
task, which breaks on columns with billions of distinct values.  The exact
quantile here brackets each wanted order statistic with an approximate
(Greenwald-Khanna) sketch, keeps only the rows strictly inside the bracket,
and repeats until the bracket holds few enough values to sort in one task.
Each round is one distributed pass; only a small table of per-target bounds
(groups × quantiles rows) is carried between rounds.

Quantiles use linear interpolation between order statistics at position
``q·(n − 1)`` counted from 0, the usual ``linear`` method.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heatlens.sources.stored import written

# Relative rank error of the bracketing sketch.
SKETCH_ACCURACY = 10000
# Fractions at which the sketch is read: 0, 0.001, ..., 1.
GRID_STEPS = 1000
# A bracket with at most this many values is sorted in one task.
SORT_LIMIT = 200_000


def _grid() -> list[float]:
    return [i / GRID_STEPS for i in range(GRID_STEPS + 1)]


def order_statistics(long: DataFrame, keys: list[str], value: str, targets: DataFrame) -> DataFrame:
    """Exact k-th smallest non-null ``value`` per group, for given ranks.

    ``targets`` has the ``keys`` columns, a target id ``tid`` and a 1-based
    rank ``k`` (1 ≤ k ≤ group count).  Returns ``keys``, ``tid``, ``k`` and
    ``stat``.  Ties are handled by counting equal values, so a value shared
    by a large part of the group never has to be collected.
    """
    vals = long.select(*keys, F.col(value).cast("double").alias("_v")).where(F.col("_v").isNotNull())
    state = targets.select(*keys, "tid", "k", F.col("k").alias("_kr"),
                           F.lit(None).cast("double").alias("_lo"),
                           F.lit(None).cast("double").alias("_hi"),
                           F.lit(None).cast("double").alias("_stat"))
    state = written(state, "quantile-targets")
    grid = _grid()
    done = None
    # every round leaves out at least the bracket's ends, so all targets are settled in the end
    while True:
        open_t = state.where(F.col("_stat").isNull())
        cand = (vals.join(open_t.select(*keys, "tid", "_lo", "_hi"), keys)
                .where((F.col("_lo").isNull() | (F.col("_v") > F.col("_lo")))
                       & (F.col("_hi").isNull() | (F.col("_v") < F.col("_hi")))))
        sizes = cand.groupBy(*keys, "tid").agg(F.count("*").alias("_m"))
        sized = written(open_t.join(sizes, keys + ["tid"], "left").fillna(0, ["_m"]), "quantile-brackets")
        small = sized.where(F.col("_m") <= SORT_LIMIT)
        large = sized.where(F.col("_m") > SORT_LIMIT)
        # Brackets small enough to sort: pick the value directly.
        picked = (cand.join(small.select(*keys, "tid", "_kr"), keys + ["tid"])
                  .groupBy(*keys, "tid", "_kr").agg(F.sort_array(F.collect_list("_v")).alias("_s"))
                  .select(*keys, "tid", F.element_at("_s", F.col("_kr").cast("int")).alias("_pick")))
        finished = (small.join(picked, keys + ["tid"], "left")
                    .select(*keys, "tid", "k", F.col("_pick").alias("stat")))
        done = finished if done is None else done.unionByName(finished)
        if large.isEmpty():
            break
        # Large brackets: read the sketch, narrow the bracket, count ties.
        sketch = (cand.join(large.select(*keys, "tid"), keys + ["tid"])
                  .groupBy(*keys, "tid")
                  .agg(F.percentile_approx("_v", grid, SKETCH_ACCURACY).alias("_g")))
        margin = 1.0 / SKETCH_ACCURACY
        frac = F.col("_kr") / F.col("_m")
        lo_idx = F.greatest(F.floor((frac - margin) * GRID_STEPS), F.lit(0)).cast("int") + 1
        hi_idx = F.least(F.ceil((frac + margin) * GRID_STEPS), F.lit(GRID_STEPS)).cast("int") + 1
        bounds = (large.join(sketch, keys + ["tid"])
                  .select(*keys, "tid", "k", "_kr", "_lo", "_hi",
                          F.element_at("_g", lo_idx).alias("_nlo"),
                          F.element_at("_g", hi_idx).alias("_nhi")))
        tally = (cand.join(bounds.select(*keys, "tid", "_nlo", "_nhi"), keys + ["tid"])
                 .groupBy(*keys, "tid").agg(
                     F.count_if(F.col("_v") < F.col("_nlo")).alias("_a"),
                     F.count_if(F.col("_v") == F.col("_nlo")).alias("_b"),
                     F.count_if(F.col("_v") < F.col("_nhi")).alias("_c"),
                     F.count_if(F.col("_v") == F.col("_nhi")).alias("_d")))
        t = bounds.join(tally, keys + ["tid"])
        kr, a, b, c, d = (F.col(n) for n in ("_kr", "_a", "_b", "_c", "_d"))
        state = written(t.select(
            *keys, "tid", "k",
            F.when(kr <= a, kr).when(kr <= c, kr - a - b).otherwise(kr - c - d).alias("_kr"),
            F.when(kr <= a, F.col("_lo")).when(kr <= c, F.col("_nlo"))
             .otherwise(F.col("_nhi")).alias("_lo"),
            F.when(kr <= a, F.col("_nlo")).when(kr <= c, F.col("_nhi"))
             .otherwise(F.col("_hi")).alias("_hi"),
            F.when((kr > a) & (kr <= a + b), F.col("_nlo"))
             .when((kr > c) & (kr <= c + d), F.col("_nhi")).alias("_stat")), "quantile-targets")
        resolved = state.where(F.col("_stat").isNotNull()).select(
            *keys, "tid", "k", F.col("_stat").alias("stat"))
        done = done.unionByName(resolved)
    return done


def exact_quantiles(long: DataFrame, keys: list[str], value: str, qs: list[float]) -> DataFrame:
    """Linear-interpolation quantiles of ``value`` per group of ``keys``.

    Returns ``keys``, ``q`` and ``quantile``; groups without values are
    absent (callers left-join their group list to get nulls).  Groups of any
    size go through the rounds of :func:`order_statistics`.
    """
    long = written(long.select(*keys, value).where(F.col(value).isNotNull()), "quantile-values")
    counts = long.groupBy(*keys).agg(F.count("*").alias("_n"))
    qarr = F.array(*[F.struct(F.lit(i).alias("qi"), F.lit(float(q)).alias("q"))
                     for i, q in enumerate(qs)])
    pos = F.col("q") * (F.col("_n") - 1)
    base = (counts.select(*keys, "_n", F.explode(qarr).alias("_q")).select(*keys, "_n", "_q.*")
            .select(*keys, "qi", "q", "_n", F.floor(pos).cast("long").alias("_f"),
                    (pos - F.floor(pos)).alias("_frac")))
    lo_t = base.select(*keys, (F.col("qi") * 2).alias("tid"), (F.col("_f") + 1).alias("k"))
    hi_t = base.select(*keys, (F.col("qi") * 2 + 1).alias("tid"),
                       F.least(F.col("_f") + 2, F.col("_n")).alias("k"))
    stats = order_statistics(long, keys, value, lo_t.unionByName(hi_t))
    lo_s = stats.where(F.col("tid") % 2 == 0).select(
        *keys, (F.col("tid") / 2).cast("int").alias("qi"), F.col("stat").alias("_lo"))
    hi_s = stats.where(F.col("tid") % 2 == 1).select(
        *keys, ((F.col("tid") - 1) / 2).cast("int").alias("qi"), F.col("stat").alias("_hi"))
    out = base.join(lo_s, keys + ["qi"]).join(hi_s, keys + ["qi"])
    return out.select(*keys, "q", (F.col("_lo") + (F.col("_hi") - F.col("_lo")) * F.col("_frac"))
                      .alias("quantile"))


def approx_rank_quantiles(long: DataFrame, keys: list[str], value: str, qs: list[float],
                          accuracy: int = SKETCH_ACCURACY) -> DataFrame:
    """Approximate quantiles from one Greenwald-Khanna sketch per group.

    The returned value is one of the group's values, with a rank within
    ``n / accuracy`` of ``ceil(q·n)``.  One partial aggregate per group; no
    value list is ever collected.
    """
    agg = long.where(F.col(value).isNotNull()).groupBy(*keys).agg(
        F.percentile_approx(F.col(value).cast("double"), list(qs), accuracy).alias("_qs"))
    return agg.select(*keys, F.posexplode("_qs").alias("_i", "value")).select(
        *keys, F.element_at(F.array(*[F.lit(float(q)) for q in qs]), F.col("_i") + 1).alias("q"),
        "value")
