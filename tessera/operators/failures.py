"""Combinations of run settings and tools whose answers fail more often than others."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.judges import latest_verdicts
from tessera.operators.traces import latest_params, trace_tool_sequence

# A pattern covers at least one in so many of a judge's verdicts.
LEAST_SHARE = 20


def trace_traits(traces: DataFrame, runs: DataFrame, params: DataFrame, spans: DataFrame) -> DataFrame:
    """``trace_id, traits``: the sorted settings (``key=value``) and tools (``tool=name``) of each trace that has any."""
    settings = (latest_params(params).join(runs.select("run_id").distinct(), "run_id", "left_semi")
                .groupBy("run_id").agg(F.collect_set(F.concat_ws("=", "key", "value")).alias("traits")))
    of_runs = traces.join(settings, "run_id").select("trace_id", "traits")
    of_tools = trace_tool_sequence(spans).select(
        "trace_id", F.transform("tools", lambda t: F.concat(F.lit("tool="), t)).alias("traits"))
    both = of_runs.unionByName(of_tools).groupBy("trace_id").agg(F.flatten(F.collect_list("traits")).alias("traits"))
    return both.select("trace_id", F.sort_array(F.array_distinct("traits")).alias("traits"))


def _after(items: Column, place: Column) -> Column:
    return F.slice(items, place + 2, F.size(items))


def subsets(items: Column) -> Column:
    """All subsets of one to three entries of a sorted array, each sorted."""
    def pairs(rest: Column) -> Column:
        return F.flatten(F.transform(rest, lambda a, i: F.transform(_after(rest, i), lambda b: F.array(a, b))))
    triples = F.flatten(F.transform(items, lambda a, i: F.transform(
        pairs(_after(items, i)), lambda pair: F.concat(F.array(a), pair))))
    return F.concat(F.transform(items, lambda a: F.array(a)), pairs(items), triples)


def more_often(failed: str, n: str, other_failed: str, other_n: str) -> Column:
    """Whether ``failed / n`` is greater than ``other_failed / other_n``, exactly."""
    big = "decimal(19,0)"
    return F.col(failed).cast(big) * F.col(other_n).cast(big) > F.col(other_failed).cast(big) * F.col(n).cast(big)


def failure_patterns(traces: DataFrame, traits: DataFrame, assessments: DataFrame) -> DataFrame:
    """For each judge, the sets of one to three traits that make a failing verdict likelier.

    A pattern counts if it covers a twentieth of the judge's verdicts and fails more often
    than all of them together and than every smaller pattern within it, so each trait
    adds to the trouble. ``z`` compares its fail rate with that of the judge's other verdicts.

    Traces with equal traits are counted together first, and traits that are too rare for
    any pattern leave before sets are formed. A judge has at most twenty times as many
    frequent traits as a trace has on average.
    """
    verdicts = latest_verdicts(assessments).where(F.col("value").isin("yes", "no"))
    judged = (verdicts.join(traces.select("trace_id"), "trace_id").join(traits, "trace_id", "left")
              .select(F.col("name").alias("judge"), F.coalesce("traits", F.array().cast("array<string>")).alias("traits"),
                      (F.col("value") == "no").cast("bigint").alias("failed")))
    counts = [F.sum("n").alias("n"), F.sum("failed").alias("failed")]
    alike = (judged.groupBy("judge", "traits").agg(F.count("*").alias("n"), F.sum("failed").alias("failed"))
             .checkpoint())
    total = alike.groupBy("judge").agg(F.sum("n").alias("all_n"), F.sum("failed").alias("all_failed"))
    covers = F.col("n") * LEAST_SHARE >= F.col("all_n")
    frequent = (alike.select("judge", "n", F.explode("traits").alias("trait")).groupBy("judge", "trait")
                .agg(F.sum("n").alias("n")).join(total, "judge").where(covers)
                .groupBy("judge").agg(F.collect_list("trait").alias("frequent")))
    left = (alike.join(frequent, "judge")
            .select("judge", F.array_intersect("traits", "frequent").alias("traits"), "n", "failed")
            .groupBy("judge", "traits").agg(*counts))
    patterns = (left.select("judge", F.explode(subsets(F.col("traits"))).alias("traits"), "n", "failed")
                .groupBy("judge", "traits").agg(*counts).join(total, "judge").where(covers).checkpoint())
    worse = patterns.where(more_often("failed", "n", "all_failed", "all_n"))
    within = (worse.select("judge", "traits", "n", "failed", F.explode(subsets(F.col("traits"))).alias("part"))
              .where(F.size("part") < F.size("traits")))
    parts = patterns.select("judge", F.col("traits").alias("part"), F.col("n").alias("part_n"), F.col("failed").alias("part_failed"))
    beaten = (within.join(parts, ["judge", "part"]).where(~more_often("failed", "n", "part_failed", "part_n"))
              .select("judge", "traits"))
    rate, p = F.col("failed") / F.col("n"), F.col("all_failed") / F.col("all_n")
    others = F.col("all_n") - F.col("n")
    z = (rate - (F.col("all_failed") - F.col("failed")) / others) / F.sqrt(p * (1 - p) * (1 / F.col("n") + 1 / others))
    return worse.join(beaten, ["judge", "traits"], "left_anti").select(
        "judge", "traits", "n", "failed", rate.alias("fail_rate"), z.alias("z"))
