"""Analytics over a log of timed job runs: per-configuration times, speedups
over a single-machine baseline and over one executor, Amdahl's parallel
fraction and predicted speedup, run statistics and late log entries.

Every report first reduces the log to one row per (workload, method,
workers) configuration with a partially aggregated ``groupBy``; baselines
are then attached with windows over that small table (partitioned by
workload), so no raw run is shuffled more than once and no join is needed.
"""

from __future__ import annotations

from bisect import insort
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelkit.operators.ranking import rank_within
from reelkit.session import scratch_dir

#: Runs of a configuration whose running medians one task finds, about.
BLOCK = 1 << 16
#: Tasks among which the times around a median are dealt.
SHARES = 16
CONFIG = ("workload", "method", "workers")
BASELINE_METHOD = "Pandas"
CLUSTER_METHOD = "PySpark"


def workers_of(col: Column | str = "executor_instances") -> Column:
    """Executor count as an integer; 'local' (or anything non-numeric) is null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c != F.lit("local"), c.try_cast("int"))


def distinct_runs(log: DataFrame) -> DataFrame:
    """Each run_id once. Entries sharing a run_id are identical copies of one
    log line, so removing duplicate rows keeps one per run_id; as a hash
    aggregation it combines copies map-side before the shuffle."""
    return log.distinct()


def usable_runs(log: DataFrame) -> DataFrame:
    """Distinct runs with a time and an executor setting, with integer ``workers``."""
    return (distinct_runs(log)
            .where(F.col("time_seconds").isNotNull() & F.col("executor_instances").isNotNull())
            .withColumn("workers", workers_of("executor_instances")))


def config_times(runs: DataFrame) -> DataFrame:
    """Mean time per configuration, keeping the sum and count for re-weighting."""
    return runs.groupBy(*CONFIG).agg(
        F.sum("time_seconds").alias("_sum"), F.count("time_seconds").alias("_n"),
        F.avg("time_seconds").alias("time_seconds"))


def speedup_fraction(speedup: Column, workers: Column) -> Column:
    """Amdahl parallel fraction implied by a speedup S at n workers:
    (1 - 1/S) / (1 - 1/n); null when S is null or not positive, or n is 0 or 1."""
    serial = 1 - F.try_divide(F.lit(1.0), workers)
    return F.when(speedup > 0, F.try_divide(1 - 1 / speedup, serial))


def clamp01(c: Column) -> Column:
    """Clamp to [0, 1], keeping null as null."""
    return F.when(c.isNotNull(), F.least(F.greatest(c, F.lit(0.0)), F.lit(1.0)))


def amdahl_speedup(fraction: Column, workers: Column) -> Column:
    """Predicted speedup 1 / ((1 - f) + f / n); null when n is 0."""
    return F.try_divide(F.lit(1.0), (1 - fraction) + F.try_divide(fraction, workers))


def _with_speedups(configs: DataFrame, baseline: str) -> DataFrame:
    by_workload = Window.partitionBy("workload")
    by_method = Window.partitionBy("workload", "method")
    is_base = F.col("method") == F.lit(baseline)
    base = F.try_divide(F.sum(F.when(is_base, F.col("_sum"))).over(by_workload),
                        F.sum(F.when(is_base, F.col("_n"))).over(by_workload).cast("double"))
    one = F.max(F.when(F.col("workers") == 1, F.col("time_seconds"))).over(by_method)
    return (configs.withColumn("_base", base).withColumn("_one", one)
            .withColumn("baseline_speedup",
                        F.when(is_base, F.try_divide(F.col("_base"), F.col("_base")))
                         .otherwise(F.try_divide(F.col("_base"), F.col("time_seconds"))))
            .withColumn("scaling_speedup",
                        F.when(F.col("workers").isNotNull(),
                               F.try_divide(F.col("_one"), F.col("time_seconds")))))


def speedup_vs_baseline(runs: DataFrame, baseline: str = BASELINE_METHOD) -> DataFrame:
    """Per configuration: mean time and speedup B / T over the workload's
    mean baseline-method time B ('local' runs form their own group)."""
    s = _with_speedups(config_times(runs), baseline)
    return s.select(*CONFIG, "time_seconds", F.col("baseline_speedup").alias("speedup"))


def scaling_speedup(runs: DataFrame) -> DataFrame:
    """Per configuration with an integer executor count: T(1) / T(n) within
    the same workload and method."""
    s = _with_speedups(config_times(runs.where(F.col("workers").isNotNull())),
                       BASELINE_METHOD)
    return s.select(*CONFIG, "time_seconds", F.col("scaling_speedup").alias("speedup"))


def parallel_fraction(runs: DataFrame, baseline: str = BASELINE_METHOD) -> DataFrame:
    """For n > 1: both speedups and their implied parallel fractions, the
    self-scaling one clamped to [0, 1], the baseline one not."""
    s = _with_speedups(config_times(runs), baseline).where(F.col("workers") > 1)
    n = F.col("workers")
    return s.select(
        *CONFIG, "scaling_speedup",
        clamp01(speedup_fraction(F.col("scaling_speedup"), n)).alias("scaling_fraction"),
        "baseline_speedup",
        speedup_fraction(F.col("baseline_speedup"), n).alias("baseline_fraction"))


def amdahl_summary(runs: DataFrame, fit_workers: int = 2,
                   baseline: str = BASELINE_METHOD,
                   cluster: str = CLUSTER_METHOD) -> DataFrame:
    """Per configuration of the runs with an integer executor count: mean
    time, measured speedup over one executor, the parallel fraction fitted
    at ``fit_workers`` (clamped, shared by the workload's rows) and the
    speedup Amdahl's law predicts from it."""
    s = _with_speedups(config_times(runs.where(F.col("workers").isNotNull())), baseline)
    is_cluster = F.col("method") == F.lit(cluster)
    fitted = F.max(F.when(is_cluster & (F.col("workers") == fit_workers),
                          clamp01(speedup_fraction(F.col("scaling_speedup"),
                                                   F.lit(float(fit_workers))))))
    s = s.withColumn("parallel_fraction", fitted.over(Window.partitionBy("workload")))
    n = F.col("workers")
    return s.select(
        *CONFIG, "time_seconds",
        F.when(F.col("method") == F.lit(baseline), F.lit(1.0))
         .when(is_cluster, F.col("scaling_speedup")).alias("measured_speedup"),
        "parallel_fraction",
        F.when(is_cluster, amdahl_speedup(F.col("parallel_fraction"), n)).alias("amdahl_speedup"))


def run_time_stats(log: DataFrame) -> DataFrame:
    """Per workload, method and raw executor setting: runs, failures (no time)
    and time statistics over the recorded times."""
    runs = distinct_runs(log).where(F.col("executor_instances").isNotNull())
    t = F.col("time_seconds")
    return runs.groupBy("workload", "method", "executor_instances").agg(
        F.count(F.lit(1)).alias("runs"), F.count_if(t.isNull()).alias("failed"),
        F.avg(t).alias("mean_time"), F.min(t).alias("min_time"), F.max(t).alias("max_time"),
        F.stddev_samp(t).alias("stddev_time"))


def run_time_quantiles(log: DataFrame, quantiles=(0.5, 0.95), accuracy: int = 10_000) -> DataFrame:
    """Approximate time quantiles per workload kind (text before the first
    '/') and method, from mergeable sketches."""
    runs = distinct_runs(log).where(F.col("time_seconds").isNotNull())
    q = F.percentile_approx("time_seconds", list(quantiles), accuracy)
    names = [f"p{round(x * 100)}" for x in quantiles]
    agg = (runs.withColumn("kind", F.substring_index("workload", "/", 1))
               .groupBy("kind", "method").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")))
    return agg.select("kind", "method", "n", *[F.col("_q")[i].alias(nm) for i, nm in enumerate(names)])


def late_runs(log: DataFrame, threshold_seconds: float = 3600.0) -> DataFrame:
    """Entries logged more than ``threshold_seconds`` after their run ended
    (a missing time counts as zero)."""
    gap = (F.unix_micros("logged_at") - F.unix_micros("started_at")) / 1e6
    delay = gap - F.coalesce(F.col("time_seconds"), F.lit(0.0))
    return (distinct_runs(log).withColumn("delay_seconds", delay)
            .where(F.col("delay_seconds") > threshold_seconds)
            .select("run_id", "workload", "started_at", "logged_at", "delay_seconds"))


def latest_runs(log: DataFrame) -> DataFrame:
    """Per workload, method and raw executor setting, the usable run with the
    latest start (highest run_id among equal starts). Associative and
    idempotent, so merging batches in any order gives the same table."""
    usable = log.where(F.col("time_seconds").isNotNull() & F.col("executor_instances").isNotNull())
    best = F.max(F.struct("started_at", "run_id", "time_seconds")).alias("_b")
    return (usable.groupBy("workload", "method", "executor_instances").agg(best)
            .select("workload", "method", "executor_instances",
                    F.col("_b.run_id").alias("run_id"),
                    F.col("_b.time_seconds").alias("time_seconds"),
                    F.col("_b.started_at").alias("started_at")))


def published_timings(log: DataFrame, baseline: str = BASELINE_METHOD,
                      cluster: str = CLUSTER_METHOD) -> DataFrame:
    """For each workload and executor setting with a mean baseline time and a
    mean cluster time above zero: a line for either, with the speedup over the
    baseline. Numbers are rounded half away from zero to four decimals from the
    exact quotients of the summed times."""
    usable = usable_runs(log).where(~F.isnan("time_seconds"))
    times = usable.groupBy("workload", "method", "executor_instances").agg(
        F.sum(F.col("time_seconds").cast("decimal(20,6)")).alias("s"),
        F.count(F.lit(1)).alias("n"))
    base = (times.where(F.col("method") == baseline).groupBy("workload")
            .agg(F.sum("s").alias("bs"), F.sum("n").alias("bn")))
    both = (times.where(F.col("method") == cluster).join(base, "workload")
            .where("s > 0 AND bs > 0"))

    def quotient(a: str, b: str) -> Column:
        return F.expr(f"CAST(((20000 * {a} + {b}) div (2 * {b})) * 0.0001BD AS decimal(24,4))")

    def line(method: str, executors: Column, seconds: Column, speedup: Column) -> Column:
        return F.struct(F.lit(method).alias("method"), executors.alias("executor_instances"),
                        seconds.alias("time_seconds"), speedup.alias("speedup_vs_pandas"))

    return both.select("workload", F.col("executor_instances").alias("file_executors"), F.inline(
        F.array(line(baseline, F.lit("1"), quotient("bs", "bn"),
                     F.lit(1).cast("decimal(24,4)")),
                line(cluster, F.col("executor_instances"), quotient("s", "n"),
                     quotient("(bs * n)", "(s * bn)")))))


def regressions(log: DataFrame, factor: float = 1.5, size: int = BLOCK) -> DataFrame:
    """Runs that took over ``factor`` times the median of their configuration's
    earlier runs, with the number and median of those.

    Runs started at the same instant are not earlier than each other; runs
    without a start are left out. Each configuration is cut into blocks of about
    ``size`` runs in the order of time. Within a block the median moves by no
    more places than the block has runs, so of all runs before it, only the times
    around their median are sent to it (``_windows``).
    """
    usable = distinct_runs(log).where(
        F.col("time_seconds").isNotNull() & ~F.isnan("time_seconds")
        & F.col("executor_instances").isNotNull() & F.col("started_at").isNotNull())
    config = ["workload", "method", "executor_instances"]
    runs = usable.select(F.struct(*config).alias("config"), "run_id", "started_at", "time_seconds")
    runs = rank_within(runs, ["config"], [F.asc("started_at")], "at")
    runs = rank_within(runs, ["config"], [F.asc("time_seconds")], "place")
    instants = (runs.groupBy(F.col("config").alias("_config"), F.col("started_at").alias("_start"))
                .agg((F.min("at") - 1).cast("long").alias("earlier")))
    path = scratch_dir(log.sparkSession, "placed-runs")
    (runs.join(instants, (F.col("config") == F.col("_config"))
               & (F.col("started_at") == F.col("_start")))
     .select("config", "run_id", "started_at", "time_seconds", "earlier",
             F.expr(f"earlier div {size}").alias("block"),
             F.expr(f"(place - 1) div {size}").alias("bucket")).write.parquet(path))
    placed = log.sparkSession.read.parquet(path)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, instant, below, times, waiting = None, None, 0, [], []
        for batch in batches:
            medians = []
            starts = batch.column("started_at").cast(pa.int64()).to_pylist()
            for own, block, start, seconds, earlier in zip(
                    *(batch.column(c).to_pylist() for c in ("config", "block")), starts,
                    *(batch.column(c).to_pylist() for c in ("time_seconds", "earlier"))):
                if (own, block) != current:
                    current, below, times, waiting = (own, block), 0, [], []
                if start is None:
                    below = earlier
                    times.append(seconds)
                    medians.append(None)
                    continue
                if start != instant:
                    for t in waiting:
                        insort(times, t)
                    waiting = []
                instant = start
                medians.append((times[(earlier - 1) // 2 - below] + times[earlier // 2 - below]) / 2
                               if earlier else None)
                # After an instant with this many runs its block ends.
                if len(waiting) < size:
                    waiting.append(seconds)
            found = batch.append_column("median_earlier", pa.array(medians, pa.float64()))
            limit = pc.multiply(found.column("median_earlier"), factor)
            yield (found.filter(pc.greater(found.column("time_seconds"), limit))
                   .select(["config", "run_id", "started_at", "time_seconds", "earlier",
                            "median_earlier"]))

    kind = placed.schema["config"].dataType.simpleString()
    order = ["config", "block"]
    slow = (placed.drop("bucket").unionByName(_windows(placed, size), allowMissingColumns=True)
            .repartition(*order)
            .sortWithinPartitions(*order, F.asc_nulls_first("started_at"), "time_seconds")
            .mapInArrow(compare, f"config {kind}, run_id long, started_at timestamp, "
                        "time_seconds double, earlier long, median_earlier double"))
    return slow.select("run_id", "config.*", "started_at", "time_seconds",
                       F.col("earlier").alias("earlier_runs"), "median_earlier")


def _windows(placed: DataFrame, size: int) -> DataFrame:
    """(config, block, time_seconds, earlier): for each block but a
    configuration's first, the times of all runs before it that its medians can
    fall on; ``earlier`` is how many shorter ones were left out.

    Runs are dealt into buckets of ``size`` by the time they took. How many runs of
    each block are in each bucket tells which few buckets hold a block's medians.
    """
    counts = placed.groupBy("config", "block", "bucket").agg(F.count(F.lit(1)).alias("n"))

    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        config, block, held = None, None, np.zeros(0, np.int64)
        for batch in batches:
            made = []
            for row in batch.to_pylist():
                if row["config"] != config:
                    config, block, held = row["config"], row["block"], np.zeros(0, np.int64)
                elif row["block"] != block:
                    block, upto, total = row["block"], np.cumsum(held), int(held.sum())
                    ends = [max(0, (total - size) // 2 - 1), min(total - 1, (total + size) // 2 + 1)]
                    first, last = np.searchsorted(upto, ends, side="right").tolist()
                    below = int(upto[first] - held[first])
                    made += [{"_config": config, "to": block, "_bucket": b, "below": below}
                             for b in range(first, last + 1)]
                if row["bucket"] >= len(held):
                    held = np.pad(held, (0, row["bucket"] + 1 + len(held)))
                held[row["bucket"]] += row["n"]
            yield pa.RecordBatch.from_pylist(made, pa.schema([
                ("_config", batch.schema.field("config").type), ("to", pa.int64()),
                ("_bucket", pa.int64()), ("below", pa.int64())]))

    kind = placed.schema["config"].dataType.simpleString()
    wanted = (counts.repartition("config").sortWithinPartitions("config", "block")
              .mapInArrow(choose, f"_config {kind}, to long, _bucket long, below long"))
    # Most blocks want the same few buckets, so each bucket is dealt to several tasks.
    wanted = wanted.withColumn("_share", F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))))
    return (placed.withColumn("share", F.pmod(F.xxhash64("run_id"), F.lit(SHARES)))
            .join(wanted, (F.col("config") == F.col("_config")) & (F.col("bucket") == F.col("_bucket"))
                  & (F.col("share") == F.col("_share")) & (F.col("block") < F.col("to")))
            .select("config", F.col("to").alias("block"), "time_seconds",
                    F.col("below").alias("earlier")))
