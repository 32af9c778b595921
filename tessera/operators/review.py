"""Human review: label validity, sessions, progress, distributions and consensus.

Reviewer labels are ``HUMAN`` assessments named after a label schema. The
current schema of a name is its highest version. "Counted" labels keep, per
(trace, question, reviewer), only the latest answer, and only when it is a
valid option.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.judges import latest_verdicts

# Label options that raise an issue, by schema name.
ISSUES = [
    ("accuracy_check", "Partially Accurate", "hallucination"),
    ("accuracy_check", "Inaccurate", "hallucination"),
    ("completeness_check", "Incomplete", "missing_data"),
    ("completeness_check", "Missing Key Info", "missing_data"),
    ("compliance_check", "Non-Compliant", "non_compliance"),
    ("compliance_check", "Needs Disclaimer", "non_compliance"),
]
# Judge name, the label schema it is compared with, and the options that pass.
JUDGE_TO_SCHEMA = [
    ("relevance", "quality_rating", ["Excellent", "Good"]),
    ("accuracy", "accuracy_check", ["Accurate"]),
    ("completeness", "completeness_check", ["Complete", "Mostly Complete"]),
    ("tool_usage", "tool_usage", ["Correct Tools"]),
    ("regulatory_compliance", "compliance_check", ["Compliant"]),
    ("professional_tone", "tone_check", ["Highly Professional", "Professional"]),
]
# Options that carry no human verdict.
NO_VERDICT = ["Cannot Verify", "Unsure"]
LABEL_NAMES = ["quality_rating", "accuracy_check", "completeness_check", "tool_usage",
               "compliance_check", "tone_check"]


def current_schemas(schemas: DataFrame) -> DataFrame:
    """``name, version, options, type, title``: the highest version of each schema name."""
    best = schemas.groupBy("name").agg(
        F.max(F.struct("version", "options", "type", "title", "instruction",
                       "enable_comment")).alias("_s"))
    return best.select("name", F.col("_s.version").alias("version"),
                       F.col("_s.options").alias("options"), F.col("_s.type").alias("type"),
                       F.col("_s.title").alias("title"),
                       F.col("_s.instruction").alias("instruction"),
                       F.col("_s.enable_comment").alias("enable_comment"))


def validate_labels(assessments: DataFrame, schemas: DataFrame) -> DataFrame:
    """Every reviewer label with its schema version and whether it is a current option.

    Spark picks the join by the size of the schema table. Extra columns
    ``session_id`` and ``created_at`` are kept for the jobs below.
    """
    cur = current_schemas(schemas).select("name", F.col("version").alias("schema_version"),
                                          "options")
    labels = (assessments.where(F.col("source_type") == "HUMAN")
              .dropDuplicates(["assessment_id"])
              .join(cur, "name"))
    valid = F.coalesce(F.array_contains("options", F.col("value")), F.lit(False))
    return labels.select("assessment_id", "trace_id", "name", "assessor", "value",
                         F.col("schema_version").cast("int").alias("schema_version"),
                         valid.alias("valid"), "session_id", "created_at")


def counted_labels(labels: DataFrame) -> DataFrame:
    """Latest label per (trace, name, assessor), kept only when valid."""
    latest = labels.groupBy("trace_id", "name", "assessor").agg(
        F.max(F.struct("created_at", "assessment_id", "value", "valid")).alias("_l"))
    return (latest.where(F.col("_l.valid"))
            .select("trace_id", "name", "assessor", F.col("_l.value").alias("value"),
                    F.col("_l.created_at").alias("created_at")))


def labeling_tasks(recent: DataFrame, schemas: DataFrame) -> DataFrame:
    """Each chosen trace paired with every current schema."""
    cur = current_schemas(schemas).select(F.col("name").alias("schema_name"),
                                          F.col("version").cast("int").alias("schema_version"),
                                          "options").withColumn("_k", F.lit(1))
    return (recent.withColumn("_k", F.lit(1)).join(cur, "_k")
            .select("experiment_id", "trace_id", "rank", "schema_name", "schema_version",
                    "options"))


def labeling_sessions(tasks: DataFrame, assigned_users: list[str] | None = None) -> DataFrame:
    """One session per experiment: name, reviewers (possibly none) and schema names."""
    users = F.array(*[F.lit(u) for u in (assigned_users or [])]).cast("array<string>")
    return (tasks.groupBy("experiment_id").agg(
        F.sort_array(F.collect_set("schema_name")).alias("schema_names"),
        F.count_if(F.col("schema_name").isNotNull()).alias("n_tasks"))
        .select(F.concat(F.lit("review-"), F.col("experiment_id")).alias("session_name"),
                "experiment_id", users.alias("assigned_users"), "schema_names", "n_tasks"))


def review_progress(labels: DataFrame, schemas: DataFrame) -> DataFrame:
    """Answered and open questions per (session, trace)."""
    n_names = current_schemas(schemas).agg(F.count(F.lit(1)).alias("_n")).withColumn("_k", F.lit(1))
    in_session = labels.where(F.col("session_id").isNotNull())
    per = in_session.groupBy("session_id", "trace_id").agg(
        F.count_distinct(F.when(F.col("valid"), F.col("name"))).cast("int").alias("answered"))
    out = per.withColumn("_k", F.lit(1)).join(F.broadcast(n_names), "_k")
    open_q = (F.col("_n") - F.col("answered")).cast("int")
    return out.select("session_id", "trace_id", "answered", open_q.alias("open"),
                      (open_q == 0).alias("complete"))


def thumbs_feedback(traces: DataFrame, thumbs: DataFrame) -> DataFrame:
    """Up and down counts and ordered comments per trace (zeros and [] when none)."""
    per = thumbs.groupBy("trace_id").agg(
        F.count_if(F.col("value") == "true").alias("up"),
        F.count_if(F.col("value") == "false").alias("down"),
        F.sort_array(F.collect_list(F.when(F.col("rationale").isNotNull(), F.struct(
            "created_at", "assessment_id", "rationale")))).alias("_c"))
    out = traces.select("trace_id").join(per, "trace_id", "left")
    return out.select("trace_id", F.coalesce("up", F.lit(0)).cast("bigint").alias("up"),
                      F.coalesce("down", F.lit(0)).cast("bigint").alias("down"),
                      F.coalesce(F.transform("_c", lambda c: c["rationale"]),
                                 F.array().cast("array<string>")).alias("comments"))


def label_distribution(counted: DataFrame, schemas: DataFrame) -> DataFrame:
    """Count and share of every current option, unused options included."""
    options = current_schemas(schemas).select("name", F.explode("options").alias("option"))
    counts = counted.groupBy("name", F.col("value").alias("option")).agg(
        F.count(F.lit(1)).alias("n"))
    totals = counted.groupBy("name").agg(F.count(F.lit(1)).alias("_total"))
    out = (options.join(counts, ["name", "option"], "left").join(totals, "name", "left"))
    n = F.coalesce("n", F.lit(0)).cast("bigint")
    return out.select("name", "option", n.alias("n"),
                      (n / F.nullif(F.col("_total"), F.lit(0))).alias("share"))


def reviewer_agreement(counted: DataFrame, schemas: DataFrame) -> DataFrame:
    """How far reviewers agree on each label question, beyond what chance would give.

    Only traces with two counted labels or more take part. ``observed`` is the share of
    equal pairs among the labels of a trace, averaged with the numbers of labels as weights;
    ``expected`` is that share among all labels, whatever their trace; ``alpha`` is
    Krippendorff's alpha for unordered categories. Pairs are counted from the number of
    labels of each value, never formed.
    """
    def equal_pairs(n: str) -> Column:
        return F.sum(F.col(n) * (F.col(n) - 1))

    votes = counted.groupBy("name", "trace_id", "value").agg(F.count("*").alias("v"))
    traces = (votes.groupBy("name", "trace_id").agg(F.sum("v").alias("m"), equal_pairs("v").alias("equal"))
              .where(F.col("m") >= 2))
    within = (traces.groupBy("name", "m").agg(F.count("*").alias("traces"), F.sum("equal").alias("equal"))
              .groupBy("name").agg(F.sum("traces").alias("n_traces"), F.sum(F.col("traces") * F.col("m")).alias("n_labels"),
                                   F.sum(F.col("equal") / (F.col("m") - 1)).alias("equal")))
    overall = (votes.join(traces.select("name", "trace_id"), ["name", "trace_id"], "left_semi")
               .groupBy("name", "value").agg(F.sum("v").alias("v")).groupBy("name").agg(equal_pairs("v").alias("any_equal")))
    n = F.col("n_labels")
    out = (current_schemas(schemas).select("name").join(within, "name", "left").join(overall, "name", "left")
           .withColumn("observed", F.col("equal") / n).withColumn("expected", F.col("any_equal") / (n * (n - 1))))
    return out.select("name", F.coalesce("n_traces", F.lit(0)).alias("n_traces"), F.coalesce(n, F.lit(0)).alias("n_labels"),
                      "observed", "expected",
                      (1 - (1 - F.col("observed")) / F.nullif(1 - F.col("expected"), F.lit(0.0))).alias("alpha"))


def review_issues(spark: SparkSession, counted: DataFrame) -> DataFrame:
    """Traces reviewers flagged as hallucinated, missing data or non-compliant."""
    issues = spark.createDataFrame(ISSUES, "name string, value string, issue string")
    return (counted.join(F.broadcast(issues), ["name", "value"])
            .groupBy("trace_id", "issue").agg(F.count_distinct("assessor").alias("n_reviewers")))


def majority_labels(counted: DataFrame, schemas: DataFrame) -> DataFrame:
    """``trace_id, name, option``: the option most counted labels chose; ties to the later option."""
    pos = current_schemas(schemas).select(
        "name", F.posexplode("options").alias("_pos", "value"))
    votes = (counted.groupBy("trace_id", "name", "value").agg(F.count(F.lit(1)).alias("_v"))
             .join(pos, ["name", "value"], "left"))
    best = votes.groupBy("trace_id", "name").agg(
        F.max(F.struct("_v", "_pos", "value")).alias("_b"))
    return best.select("trace_id", "name", F.col("_b.value").alias("option"))


def dataset_from_labels(majority: DataFrame, questions: DataFrame) -> DataFrame:
    """One evaluation case per reviewed trace, with its majority label per schema."""
    wide = majority.groupBy("trace_id").pivot("name", LABEL_NAMES).agg(F.first("option"))
    return (wide.join(questions.select("trace_id", F.col("question").alias("query")), "trace_id",
                      "left")
            .select("trace_id", "query", *LABEL_NAMES))


def judge_agreement(spark: SparkSession, majority: DataFrame, assessments: DataFrame) -> DataFrame:
    """Confusion counts and agreement of each model judge against reviewers' majority labels."""
    mapping = spark.createDataFrame(
        [(j, s, p) for j, s, p in JUDGE_TO_SCHEMA],
        "judge string, name string, passing array<string>")
    human = (majority.join(F.broadcast(mapping), "name")
             .where(~F.col("option").isin(NO_VERDICT))
             .select("trace_id", "judge", F.array_contains("passing", F.col("option")).alias("h")))
    judged = (latest_verdicts(assessments)
              .select("trace_id", F.col("name").alias("judge"),
                      F.when(F.col("value") == "yes", True).when(F.col("value") == "no", False)
                      .alias("j"))
              .where(F.col("j").isNotNull()))
    both = human.join(judged, ["trace_id", "judge"])
    agg = both.groupBy("judge").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("j") & F.col("h")).alias("both_pass"),
        F.count_if(~F.col("j") & ~F.col("h")).alias("both_fail"),
        F.count_if(F.col("j") & ~F.col("h")).alias("judge_pass_human_fail"),
        F.count_if(~F.col("j") & F.col("h")).alias("judge_fail_human_pass"))
    out = mapping.select("judge").join(agg, "judge", "left")
    z = F.lit(0).cast("bigint")
    cols = ["n", "both_pass", "both_fail", "judge_pass_human_fail", "judge_fail_human_pass"]
    out = out.select("judge", *[F.coalesce(c, z).alias(c) for c in cols])
    return out.withColumn("agreement", (F.col("both_pass") + F.col("both_fail"))
                          / F.nullif(F.col("n"), F.lit(0)))


def reviewer_activity(labels: DataFrame) -> DataFrame:
    """Per reviewer: labels, traces, invalid labels, revised questions, first and last label."""
    per_q = labels.groupBy("assessor", "trace_id", "name").agg(F.count(F.lit(1)).alias("_r"))
    revised = per_q.groupBy("assessor").agg(F.count_if(F.col("_r") > 1).alias("revised"))
    agg = labels.groupBy("assessor").agg(
        F.count(F.lit(1)).alias("labels"),
        F.count_distinct("trace_id").alias("traces"),
        F.count_if(~F.col("valid")).alias("invalid"),
        F.min("created_at").alias("first_at"),
        F.max("created_at").alias("last_at"))
    return (agg.join(revised, "assessor", "left")
            .select("assessor", "labels", "traces", "invalid",
                    F.coalesce("revised", F.lit(0)).cast("bigint").alias("revised"),
                    "first_at", "last_at"))


def reviewer_consensus(counted: DataFrame, rounds: int = 5) -> DataFrame:
    """Reliability-weighted label per (trace, question), in the spirit of Dawid and Skene.

    Start from the plain majority. Each round estimates every reviewer's
    reliability as the smoothed share of their labels that agree with the
    current consensus, turns it into a log-odds weight, and re-votes. All steps
    are grouped aggregates and joins; each round is checkpointed.
    """
    votes = counted.select("trace_id", "name", "assessor", "value").checkpoint()
    weights = votes.select("assessor").distinct().withColumn("w", F.lit(1.0))
    consensus = None
    for _ in range(rounds):
        scored = (votes.join(weights, "assessor")
                  .groupBy("trace_id", "name", "value").agg(F.sum("w").alias("_s"),
                                                           F.count(F.lit(1)).alias("_n")))
        total = scored.groupBy("trace_id", "name").agg(F.sum("_s").alias("_t"),
                                                       F.sum("_n").alias("n_labels"))
        best = scored.groupBy("trace_id", "name").agg(
            F.max(F.struct("_s", "value")).alias("_b"))
        consensus = (best.join(total, ["trace_id", "name"])
                     .select("trace_id", "name", F.col("_b.value").alias("label"),
                             (F.col("_b._s") / F.nullif(F.col("_t"), F.lit(0.0))).alias("confidence"),
                             "n_labels")).checkpoint()
        agree = (votes.join(consensus.select("trace_id", "name", "label"), ["trace_id", "name"])
                 .groupBy("assessor").agg(F.count_if(F.col("value") == F.col("label")).alias("_a"),
                                          F.count(F.lit(1)).alias("_c")))
        r = (F.col("_a") + 1) / (F.col("_c") + 2)
        weights = agree.select("assessor", F.greatest(F.lit(0.01), F.log(r / (1 - r)))
                               .alias("w")).checkpoint()
    return consensus
