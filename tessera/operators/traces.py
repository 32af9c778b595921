"""Runs, traces and spans: roll-ups, rankings and request-field extraction.

Spans arrive re-sent (once unfinished, again complete) and out of order; every
span-level job first keeps one row per ``(trace_id, span_id)``: the latest
``ingested_at``, ties to a finished row. That choice is an aggregate over an
ordering struct, so it combines map-side even for the run holding a tenth of
all spans.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.columns import dedupe_latest

SPAN_KEY = ["trace_id", "span_id"]


def unique_spans(spans: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per span: latest arrival, ties to a row with an end time.

    ``columns`` names the span columns the caller needs; only those (plus the
    key and ordering columns) are carried through the aggregate, so the
    Parquet scan skips the rest (the large ``inputs``/``outputs`` texts in
    particular).
    """
    if columns is not None:
        keep = SPAN_KEY + [c for c in ["ingested_at", "end_ms"] + columns
                           if c not in SPAN_KEY]
        spans = spans.select(*dict.fromkeys(keep))
    ordered = spans.withColumn("_finished", F.col("end_ms").isNotNull())
    return dedupe_latest(ordered, SPAN_KEY, ["ingested_at", "_finished"]).drop("_finished")


def utc_day(ms: F.Column) -> F.Column:
    """UTC calendar day of epoch milliseconds (the session time zone is UTC)."""
    return F.to_date(F.timestamp_millis(ms))


TRACE_SUMMARY_COLUMNS = ["trace_id", "run_id", "start_ms", "end_ms", "latency_ms", "n_spans",
                         "model_calls", "tool_calls", "total_tokens", "error_spans",
                         "open_spans", "status"]


def assemble_traces(spans: DataFrame) -> DataFrame:
    """One summary row per trace: time span, counts, tokens, errors and status."""
    s = unique_spans(spans, ["run_id", "start_ms", "span_type", "input_tokens", "output_tokens",
                             "status"])
    agg = s.groupBy("trace_id").agg(
        F.max("run_id").alias("run_id"),
        F.min("start_ms").alias("start_ms"),
        F.max("end_ms").alias("end_ms"),
        F.count(F.lit(1)).alias("n_spans"),
        F.count_if(F.col("span_type") == "CHAT_MODEL").alias("model_calls"),
        F.count_if(F.col("span_type") == "TOOL").alias("tool_calls"),
        F.sum(F.coalesce("input_tokens", F.lit(0)).cast("bigint")
              + F.coalesce("output_tokens", F.lit(0)).cast("bigint")).alias("total_tokens"),
        F.count_if(F.col("status") == "ERROR").alias("error_spans"),
        F.count_if(F.col("end_ms").isNull()).alias("open_spans"))
    status = (F.when(F.col("error_spans") > 0, "ERROR")
              .when(F.col("open_spans") > 0, "OPEN").otherwise("OK"))
    return agg.select("trace_id", "run_id", "start_ms", "end_ms",
                      (F.col("end_ms") - F.col("start_ms")).alias("latency_ms"),
                      "n_spans", "model_calls", "tool_calls", "total_tokens", "error_spans",
                      "open_spans", status.alias("status"))


def write_trace_table(summary: DataFrame, path: str) -> None:
    """Write trace summaries partitioned by UTC day of start.

    With dynamic partition overwrite a rerun replaces only the days it touches.
    """
    (summary.withColumn("day", utc_day(F.col("start_ms")))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day").parquet(path))


def trace_tool_sequence(spans: DataFrame) -> DataFrame:
    """Tool names each trace called, in call order, with the count of failed calls."""
    tools = unique_spans(spans, ["span_type", "start_ms", "name", "status"]) \
        .where(F.col("span_type") == "TOOL")
    agg = tools.groupBy("trace_id").agg(
        F.sort_array(F.collect_list(F.struct("start_ms", "span_id", "name"))).alias("_t"),
        F.count_if(F.col("status") == "ERROR").cast("int").alias("n_failed"))
    return agg.select("trace_id", F.transform("_t", lambda t: t["name"]).alias("tools"),
                      F.size("_t").cast("int").alias("n_tools"), "n_failed")


# Distinct values that are ranked within one task, at most.
RANK_BLOCK = 1000


def exact_percentiles(counts: DataFrame, key: str, value: str, shares: dict[str, float]) -> DataFrame:
    """Percentiles of an integer column per key, interpolated between neighbours.

    ``counts`` holds ``n``, the number of rows, for each key and value; ``shares`` maps names of
    new columns to shares. Blocks of neighbouring values are ranked by their totals first, and
    only those blocks in which a percentile lies are looked into, so no task gets all values of a key.
    """
    rows = counts.where(F.col(value).isNotNull()).select(
        key, value, "n", (F.col(value) - F.pmod(F.col(value), F.lit(RANK_BLOCK))).alias("_block"))
    blocks = (rows.groupBy(key, "_block").agg(F.sum("n").alias("_size"))
              .withColumn("_end", F.sum("_size").over(Window.partitionBy(key).orderBy("_block")))
              .withColumn("_total", F.sum("_size").over(Window.partitionBy(key))))
    places = []
    for name, share in shares.items():
        place = (F.col("_total") - 1) * F.lit(share)
        low = F.floor(place)
        places += [F.struct(F.lit(name).alias("name"), low.alias("rank"), (1 - (place - low)).alias("part")),
                   F.struct(F.lit(name).alias("name"), F.ceil(place).alias("rank"), (place - low).alias("part"))]
    wanted = (blocks.select(key, "_block", "_size", "_end", F.explode(F.array(*places)).alias("_p"))
              .where((F.col("_p.rank") < F.col("_end")) & (F.col("_p.rank") >= F.col("_end") - F.col("_size")))
              .select(key, "_block", (F.col("_end") - F.col("_size")).alias("_before"), "_p"))
    upto = F.col("_before") + F.sum("n").over(Window.partitionBy(key, "_block", "_p").orderBy(value))
    at = (wanted.join(rows, [key, "_block"]).withColumn("_upto", upto)
          .where((F.col("_p.rank") < F.col("_upto")) & (F.col("_p.rank") >= F.col("_upto") - F.col("n"))))
    return at.groupBy(key).agg(*[F.sum(F.when(F.col("_p.name") == name, F.col(value) * F.col("_p.part"))).alias(name)
                                 for name in shares])


def compare_runs(summary: DataFrame) -> DataFrame:
    """Trace count, errors, latency (mean, p50, p95) and tokens per run.

    Traces are counted per run and latency once, and all figures follow from these counts.
    """
    counts = (summary.where(F.col("run_id").isNotNull()).groupBy("run_id", "latency_ms").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("status") == "ERROR").alias("errors"),
        F.sum("total_tokens").alias("tokens")).checkpoint())
    timed = F.when(F.col("latency_ms").isNotNull(), F.col("n"))
    totals = counts.groupBy("run_id").agg(
        F.sum("n").alias("n_traces"), F.sum("errors").alias("error_traces"),
        (F.sum(F.col("latency_ms") * F.col("n")) / F.sum(timed)).alias("avg_latency_ms"),
        F.sum("tokens").alias("total_tokens"))
    middle = exact_percentiles(counts, "run_id", "latency_ms", {"p50_latency_ms": 0.5, "p95_latency_ms": 0.95})
    return totals.join(middle, "run_id", "left").select(
        "run_id", "n_traces", "error_traces", "avg_latency_ms", "p50_latency_ms", "p95_latency_ms", "total_tokens")


def span_tree_depth(spark: SparkSession, spans: DataFrame) -> DataFrame:
    """Depth and root of every span, by pointer jumping over parent links.

    Each round replaces a span's pointer with its pointer's pointer, so a tree
    of depth d is resolved in about log2(d) joins. A chain that reaches a
    missing parent is broken (null depth and root); a chain still unresolved
    after log2(largest trace) + 2 rounds sits on a cycle and is broken too.
    Each round is checkpointed to cut the lineage.
    """
    nodes = unique_spans(spans, ["parent_span_id"]).select("trace_id", "span_id",
                                                            "parent_span_id")
    parents = nodes.select("trace_id", F.col("span_id").alias("parent_span_id"),
                           F.lit(True).alias("_found"))
    state = (nodes.join(parents, ["trace_id", "parent_span_id"], "left")
             .select("trace_id", "span_id",
                     F.when(F.col("parent_span_id").isNull(), F.col("span_id"))
                     .otherwise(F.col("parent_span_id")).alias("ptr"),
                     F.when(F.col("parent_span_id").isNull(), 0).otherwise(1).alias("dist"),
                     F.when(F.col("parent_span_id").isNull(), "done")
                     .when(F.col("_found").isNull(), "broken").otherwise("pending")
                     .alias("st")))
    largest = nodes.groupBy("trace_id").count().agg(F.max("count")).first()[0] or 1
    rounds = int(math.ceil(math.log2(max(largest, 2)))) + 2
    state = state.checkpoint()
    for _ in range(rounds):
        if state.where(F.col("st") == "pending").limit(1).count() == 0:
            break
        p = state.select("trace_id", F.col("span_id").alias("ptr"), F.col("ptr").alias("_pp"),
                         F.col("dist").alias("_pd"), F.col("st").alias("_ps"))
        pending = state.where(F.col("st") == "pending").join(p, ["trace_id", "ptr"], "left")
        stepped = pending.select(
            "trace_id", "span_id",
            F.when(F.col("_ps") == "broken", F.col("ptr")).otherwise(F.col("_pp")).alias("ptr"),
            (F.col("dist") + F.coalesce(F.col("_pd"), F.lit(0))).alias("dist"),
            F.coalesce(F.col("_ps"), F.lit("broken")).alias("st"))
        state = state.where(F.col("st") != "pending").unionByName(stepped).checkpoint()
    ok = F.col("st") == "done"
    return state.select("trace_id", "span_id",
                        F.when(ok, F.col("dist")).cast("int").alias("depth"),
                        F.when(ok, F.col("ptr")).alias("root_span_id"))


def token_usage_daily(spans: DataFrame) -> DataFrame:
    """Model calls and tokens per UTC day and model."""
    calls = unique_spans(spans, ["span_type", "start_ms", "model", "input_tokens",
                                 "output_tokens"]).where(F.col("span_type") == "CHAT_MODEL")
    return (calls.groupBy(utc_day(F.col("start_ms")).alias("day"), "model").agg(
        F.count(F.lit(1)).alias("calls"),
        F.sum(F.coalesce("input_tokens", F.lit(0)).cast("bigint")).alias("input_tokens"),
        F.sum(F.coalesce("output_tokens", F.lit(0)).cast("bigint")).alias("output_tokens")))


def latency_percentiles(spans: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50/p95/p99 of finished span durations per span name.

    ``percentile_approx`` keeps a bounded quantile sketch per group (rank error
    about 1/accuracy of n) and merges sketches map-side.
    """
    done = unique_spans(spans, ["name", "start_ms"]).where(F.col("end_ms").isNotNull())
    dur = F.col("end_ms") - F.col("start_ms")
    agg = done.groupBy("name").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(dur, [0.5, 0.95, 0.99], accuracy).alias("_p"))
    return agg.select("name", "n", F.col("_p")[0].alias("p50"), F.col("_p")[1].alias("p95"),
                      F.col("_p")[2].alias("p99"))


# ---------------------------------------------------------------------------
# Loosely typed request fields -> display question

_NUMERIC_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT", "DECIMAL")


def _v_empty(v: F.Column) -> F.Column:
    """Python-style falsiness of a JSON value: null, '', [], {}, false or 0."""
    t = F.schema_of_variant(v)
    numeric = F.lit(False)
    for name in _NUMERIC_TYPES:
        numeric = numeric | t.startswith(name)
    return (v.isNull() | (t == "NULL")
            | ((t == "STRING") & (F.try_variant_get(v, "$", "string") == ""))
            | (t.startswith("ARRAY") & (F.size(F.try_variant_get(v, "$", "array<variant>")) == 0))
            | (t.startswith("OBJECT") & (F.to_json(v) == "{}"))
            | ((t == "BOOLEAN") & (F.to_json(v) == "false"))
            | (numeric & (F.try_variant_get(v, "$", "double") == 0)))


def _text_of(fv: F.Column, raw: F.Column, path: str) -> F.Column:
    """A non-empty JSON value as text: strings as themselves, other values as compact
    JSON in their original key order; null when empty."""
    text = F.when(F.schema_of_variant(fv) == "STRING", F.try_variant_get(fv, "$", "string")) \
        .otherwise(F.get_json_object(raw, path))
    return F.when(~_v_empty(fv), text)


def _is_object(v: F.Column) -> F.Column:
    return F.coalesce(F.schema_of_variant(v).startswith("OBJECT"), F.lit(False))


_FIELDS = [("inputs", "_vi", "query"), ("inputs", "_vi", "question"), ("inputs", "_vi", "messages"),
           ("request", "_vr", "query"), ("request", "_vr", "question")]


def trace_questions(traces: DataFrame) -> DataFrame:
    """``trace_id, question, query``: the question before the cut (null on fallback) and its display form.

    Order: ``inputs`` (query, question, messages; plain text as itself), then
    ``request`` (query, question), then the first element of a non-empty
    ``request_metadata`` list (its query when the key exists, else its
    question). Empty or ``N/A`` falls back to ``Trace `` plus the first 8
    characters of the id; anything else is cut to 80 characters. Each field
    is parsed once into a variant column, and each candidate value is its own
    column, before the rules run.
    """
    parsed = traces.select(
        "trace_id", "inputs", "request", "request_metadata",
        F.try_parse_json("inputs").alias("_vi"), F.try_parse_json("request").alias("_vr"),
        F.try_parse_json("request_metadata").alias("_vm"))
    first = F.try_variant_get(F.col("_vm"), "$[0]", "variant")
    fields = parsed.select(
        "trace_id", "inputs", "request", "request_metadata",
        _is_object(F.col("_vi")).alias("_oi"), _is_object(F.col("_vr")).alias("_or"),
        F.coalesce(F.schema_of_variant(F.col("_vm")).startswith("ARRAY")
                   & F.schema_of_variant(first).startswith("OBJECT"), F.lit(False)).alias("_om"),
        F.try_variant_get(F.col("_vm"), "$[0].query", "variant").alias("_mq"),
        F.try_variant_get(F.col("_vm"), "$[0].question", "variant").alias("_mqu"),
        *[F.try_variant_get(F.col(v), "$." + f, "variant").alias(f"_{v}_{f}")
          for _, v, f in _FIELDS])
    texts = fields.select(
        "trace_id", "inputs", "request", "_oi", "_or", "_om",
        F.col("_mq").isNotNull().alias("_has_q"),
        _text_of(F.col("_mq"), F.col("request_metadata"), "$[0].query").alias("_t_mq"),
        _text_of(F.col("_mqu"), F.col("request_metadata"), "$[0].question").alias("_t_mqu"),
        *[_text_of(F.col(f"_{v}_{f}"), F.col(raw), "$." + f).alias(f"_t{v}_{f}")
          for raw, v, f in _FIELDS])
    step1 = F.when(F.col("_oi"), F.coalesce("_t_vi_query", "_t_vi_question", "_t_vi_messages")) \
        .otherwise(F.when(F.col("inputs") != "", F.col("inputs")))
    step2 = F.when(F.col("_or"), F.coalesce("_t_vr_query", "_t_vr_question")) \
        .otherwise(F.when(F.col("request") != "", F.col("request")))
    step3 = F.when(F.col("_om"), F.when(F.col("_has_q"), F.col("_t_mq")).otherwise(F.col("_t_mqu")))
    steps = texts.select("trace_id", F.coalesce(step1, step2, step3).alias("_value"))
    value = F.col("_value")
    full = F.when(value.isNotNull() & (value != "N/A"), value)
    shown = F.coalesce(F.substring(full, 1, 80),
                       F.concat(F.lit("Trace "), F.substring("trace_id", 1, 8)))
    return steps.select("trace_id", full.alias("question"), shown.alias("query"))


def answer_preview(traces: DataFrame, n: int = 200) -> DataFrame:
    """First ``n`` characters of the response plus ``...`` when it is longer."""
    r = F.col("response")
    preview = F.when(F.length(r) > n, F.concat(F.substring(r, 1, n), F.lit("..."))).otherwise(r)
    return traces.select("trace_id", preview.alias("preview"))


# ---------------------------------------------------------------------------
# Runs and rankings


def latest_params(run_params: DataFrame) -> DataFrame:
    """Latest value of each (run_id, key): greatest logged_at, then greatest value."""
    return (run_params.groupBy("run_id", "key")
            .agg(F.max(F.struct("logged_at", "value")).alias("_v"))
            .select("run_id", "key", F.col("_v.value").alias("value")))


def run_params(runs: DataFrame, params: DataFrame) -> DataFrame:
    """Each run with a map of its parameters (latest value per key); empty map when none."""
    per_run = (latest_params(params).groupBy("run_id")
               .agg(F.map_from_entries(F.collect_list(F.struct("key", "value"))).alias("params")))
    empty = F.create_map().cast("map<string,string>")
    return (runs.join(per_run, "run_id", "left")
            .select("run_id", "experiment_id", "run_name", "start_time",
                    F.coalesce("params", empty).alias("params")))


def recent_runs(runs: DataFrame, params: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` newest runs per experiment whose latest scenario is not empty."""
    scen = (latest_params(params).where((F.col("key") == "scenario") & (F.col("value") != ""))
            .select("run_id", F.col("value").alias("scenario")))
    w = Window.partitionBy("experiment_id").orderBy(F.col("start_time").desc(), "run_id")
    return (runs.join(scen, "run_id").withColumn("rank", F.row_number().over(w))
            .where(F.col("rank") <= n)
            .select("experiment_id", F.col("rank").cast("int").alias("rank"), "run_id",
                    "run_name", "scenario", "start_time"))


def recent_traces(traces: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` newest traces of each experiment, all states."""
    w = Window.partitionBy("experiment_id").orderBy(F.col("timestamp_ms").desc(), "trace_id")
    return (traces.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
            .select("experiment_id", F.col("rank").cast("int").alias("rank"), "trace_id",
                    "timestamp_ms", "state"))


def traces_in_run(runs: DataFrame, traces: DataFrame, assessments: DataFrame) -> DataFrame:
    """Per run: traces, traces with assessments, and distinct assessments on them."""
    per_trace = (assessments.select("trace_id", "assessment_id").distinct()
                 .groupBy("trace_id").agg(F.count(F.lit(1)).alias("_a")))
    t = (traces.where(F.col("run_id").isNotNull()).select("trace_id", "run_id")
         .join(per_trace, "trace_id", "left"))
    per_run = t.groupBy("run_id").agg(
        F.count(F.lit(1)).alias("n_traces"),
        F.count_if(F.col("_a") > 0).alias("n_assessed_traces"),
        F.coalesce(F.sum("_a"), F.lit(0)).cast("bigint").alias("n_assessments"))
    return (runs.select("run_id").join(per_run, "run_id", "left")
            .select("run_id", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                                for c in ["n_traces", "n_assessed_traces", "n_assessments"]]))


def top_questions(traces: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` most frequent normalized display questions (fallbacks skipped)."""
    q = trace_questions(traces)
    norm = F.regexp_replace(
        F.regexp_replace(F.lower(F.col("query")), r"(?U)^[\s\p{Z}]+|[\s\p{Z}]+$", ""),
        r"(?U)[\s\p{Z}]+", " ")
    counts = (q.select(norm.alias("_norm"), F.col("question").isNotNull().alias("_real"))
              .groupBy(F.col("_norm").alias("question"))
              .agg(F.count_if(F.col("_real")).alias("n_traces"))
              .where(F.col("n_traces") > 0))
    top = counts.orderBy(F.col("n_traces").desc(), F.col("question").asc()).limit(n)
    w = Window.orderBy(F.col("n_traces").desc(), F.col("question").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "question", "n_traces")


def dense_row_number(df: DataFrame, group: list[str], order: list[F.Column],
                     partitions: int | None = None) -> DataFrame:
    """Number rows from 1 within ``group`` by ``order`` without a one-task window.

    Rows are range-partitioned on (group, order) and sorted within partitions;
    a row's global position is its partition's offset plus its position inside
    the partition. The offsets come from one count per partition (a table as
    long as the partition count, never as long as the data). A hot group is
    therefore spread over many tasks. Adds column ``row_number``.
    """
    keys = [F.col(g) for g in group] + order
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    sorted_df = (df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
                 .withColumn("_pid", F.spark_partition_id())
                 .withColumn("_mid", F.monotonically_increasing_id()))
    sorted_df = sorted_df.checkpoint()
    counts = (sorted_df.groupBy("_pid").agg(F.count(F.lit(1)).alias("_c"),
                                            F.min("_mid").alias("_first"))
              .orderBy("_pid").collect())
    running, table = 0, []
    for row in counts:
        table.append((row["_pid"], row["_first"], running))
        running += row["_c"]
    offsets = df.sparkSession.createDataFrame(table, "_pid int, _first bigint, _off bigint")
    indexed = (sorted_df.join(F.broadcast(offsets), "_pid")
               .withColumn("_g", F.coalesce("_off", F.lit(0)) + F.col("_mid") - F.col("_first")))
    if group:
        starts = indexed.groupBy(*group).agg(F.min("_g").alias("_s"))
        indexed = indexed.join(starts, group)
    else:
        indexed = indexed.withColumn("_s", F.lit(0))
    return (indexed.withColumn("row_number", (F.col("_g") - F.col("_s") + 1))
            .drop("_pid", "_mid", "_first", "_off", "_g", "_s"))


def eval_dataset(cases: DataFrame) -> DataFrame:
    """Nested evaluation cases as numbered question rows (per dataset, by creation)."""
    rows = (cases.dropDuplicates(["case_key"]).where(F.col("inputs").isNotNull())
            .select("case_key", "dataset", F.col("inputs.query").alias("query"),
                    F.try_element_at("tags", F.lit(1)).alias("kind"), "created_at"))
    numbered = dense_row_number(rows, ["dataset"], [F.col("created_at"), F.col("case_key")])
    return numbered.select("case_key", "dataset", F.col("row_number").cast("int").alias("case_id"),
                           "query", "kind")
