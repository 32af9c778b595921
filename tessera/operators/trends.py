"""Quality and latency over time, prompt versions and whole runs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.judges import HARD_REQUIREMENTS, deployment_gate, latest_verdicts, model_verdicts
from tessera.operators.traces import latest_params, unique_spans, utc_day

# A fall of the pass rate counts as a regression below this z score (5 % two-sided).
REGRESSION_Z = -1.96


def run_deployment_gate(runs: DataFrame, traces: DataFrame, assessments: DataFrame) -> DataFrame:
    """A run passes when it has judged traces and all of them meet every hard requirement.

    ``blockers`` names the requirements that some judged trace doesn't meet.
    """
    met = (latest_verdicts(assessments.where(F.col("name").isin(HARD_REQUIREMENTS)))
           .where(F.col("value") == "yes").groupBy("trace_id").agg(F.collect_set("name").alias("met")))
    missed = {name: ~F.array_contains(F.coalesce("met", F.array().cast("array<string>")), name)
              for name in sorted(HARD_REQUIREMENTS)}
    per_run = (deployment_gate(assessments, traces).join(met, "trace_id", "left").groupBy("run_id").agg(
        F.count(F.lit(1)).alias("evaluated"), F.count_if(~F.col("gate_passed")).alias("failed"),
        *(F.max(F.when(unmet, F.lit(name))).alias(name) for name, unmet in missed.items())))
    zero = F.lit(0).cast("bigint")
    return (runs.select("run_id").join(per_run, "run_id", "left")
            .select("run_id", F.coalesce("evaluated", zero).alias("evaluated_traces"),
                    F.coalesce("failed", zero).alias("failed_traces"),
                    F.array_compact(F.array(*missed)).alias("blockers"))
            .withColumn("run_passed", F.expr("evaluated_traces > 0 and failed_traces = 0")))


def judge_drift(assessments: DataFrame) -> DataFrame:
    """Pass rate of each model judge per week (from Monday) and its change from the week before."""
    weekly = model_verdicts(assessments).groupBy(
        "name", F.to_date(F.date_trunc("week", "created_at")).alias("week_start")).agg(
            F.count_if(F.col("value") == "yes").alias("passed"), F.count_if(F.col("value") == "no").alias("failed"))
    rated = weekly.withColumn("pass_rate", F.expr("passed / nullif(passed + failed, 0)"))
    # One row per judge and week is left, so a judge's history is short.
    history = Window.partitionBy("name").orderBy("week_start")
    before = F.when(F.lag("week_start").over(history) == F.date_sub("week_start", 7), F.lag("pass_rate").over(history))
    return rated.withColumn("change", F.col("pass_rate") - before)


def prompt_version_regressions(runs: DataFrame, params: DataFrame, traces: DataFrame, assessments: DataFrame) -> DataFrame:
    """Each judge's pass rate per prompt version, tested against the version before.

    Versions follow each other by the start of their first run. The z score is that of two
    proportions with a pooled rate.
    """
    used = (latest_params(params).where(F.col("key") == "prompt_version")
            .join(runs.select("run_id", "start_time"), "run_id").select("run_id", F.col("value").alias("version"), "start_time"))
    begun = used.groupBy("version").agg(F.min("start_time").alias("begun"))
    verdicts = latest_verdicts(assessments).where(F.col("value").isin("yes", "no")).select("trace_id", "name", "value")
    rates = (verdicts.join(traces.select("trace_id", "run_id"), "trace_id").join(used.select("run_id", "version"), "run_id")
             .groupBy(F.col("name").alias("judge"), "version")
             .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("value") == "yes").alias("passed"))
             .join(begun, "version"))
    order = Window.partitionBy("judge").orderBy("begun", "version")
    both = rates.withColumn("before", F.lag(F.struct("version", "n", "passed")).over(order)).withColumns({
        "pass_rate": F.col("passed") / F.col("n"),
        "p": (F.col("passed") + F.col("before.passed")) / (F.col("n") + F.col("before.n"))})
    change = F.col("pass_rate") - F.col("before.passed") / F.col("before.n")
    spread = F.sqrt(F.col("p") * (1 - F.col("p")) * (1 / F.col("n") + 1 / F.col("before.n")))
    z = F.when((F.col("p") > 0) & (F.col("p") < 1), change / spread)
    return both.select("judge", "version", "n", "pass_rate", F.col("before.version").alias("previous_version"),
                       change.alias("change"), z.alias("z"),
                       F.coalesce(z < REGRESSION_Z, F.lit(False)).alias("regressed"))


def tool_latency_by_name(spans: DataFrame) -> DataFrame:
    """Calls, error rate, median and 95th percentile duration of each tool and UTC day.

    Equal durations are counted before percentiles are taken, so a busy tool's group holds
    one entry per distinct number of milliseconds.
    """
    calls = (unique_spans(spans, ["name", "span_type", "start_ms", "status"])
             .where((F.col("span_type") == "TOOL") & F.col("end_ms").isNotNull())
             .groupBy(utc_day(F.col("start_ms")).alias("day"), "name", (F.col("end_ms") - F.col("start_ms")).alias("ms"))
             .agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("status") == "ERROR").alias("errors")))
    return (calls.groupBy("day", "name").agg(
        F.sum("n").alias("calls"), F.sum("errors").alias("errors"),
        F.percentile("ms", 0.5, F.col("n")).alias("p50_ms"), F.percentile("ms", 0.95, F.col("n")).alias("p95_ms"))
        .select("day", "name", "calls", "errors", (F.col("errors") / F.col("calls")).alias("error_rate"),
                "p50_ms", "p95_ms"))


def span_self_time(spans: DataFrame) -> DataFrame:
    """Time that spans of each name spend themselves, outside their children.

    Children that overlap count once, and only as far as they lie within their parent.
    Unfinished spans, and those that end before they start, are left out.
    """
    done = (unique_spans(spans, ["parent_span_id", "name", "start_ms"])
            .where("end_ms >= start_ms").select("trace_id", "span_id", "parent_span_id", "name", "start_ms", "end_ms"))
    parents = done.select("trace_id", F.col("span_id").alias("parent_span_id"), F.col("name").alias("parent"),
                          F.col("start_ms").alias("from_ms"), F.col("end_ms").alias("to_ms"))
    inside = (done.where("parent_span_id != span_id").join(parents, ["trace_id", "parent_span_id"])
              .select("trace_id", "parent_span_id", "parent", F.greatest("start_ms", "from_ms").alias("start"),
                      F.least("end_ms", "to_ms").alias("end")).where("end > start"))
    earlier = (Window.partitionBy("trace_id", "parent_span_id").orderBy("start", "end")
               .rowsBetween(Window.unboundedPreceding, -1))
    # What a child adds to the time that the ones before it cover.
    fresh = F.greatest(F.lit(0), F.col("end") - F.greatest("start", F.max("end").over(earlier)))
    covered = (inside.withColumn("fresh", fresh).groupBy(F.col("parent").alias("name"))
               .agg(F.sum("fresh").alias("covered")))
    totals = done.groupBy("name").agg(F.count(F.lit(1)).alias("n_spans"),
                                      F.sum(F.col("end_ms") - F.col("start_ms")).alias("total_ms"))
    own = totals.join(covered, "name", "left").select(
        "name", "n_spans", "total_ms", (F.col("total_ms") - F.coalesce("covered", F.lit(0))).alias("self_ms"))
    everything = own.agg(F.sum("self_ms").alias("everything"))
    return own.crossJoin(everything).select("*", F.expr("self_ms / nullif(everything, 0)").alias("self_share")).drop("everything")
