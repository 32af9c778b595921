"""Models learned from the recorded data with Spark MLlib.

* Tool intent: from the question text alone, which tools a trace will call.
  One logistic regression per tool over hashed word and word-pair counts.
* Judge alignment: from trace and span columns, the probability that reviewers
  rate a response as good. Gradient-boosted trees over response, tool-use,
  latency and rule-judge features.

Held-out traces (ids ending in ``e`` or ``f``) are never used for training, so
their scores measure generalisation. Training is deterministic (fixed seeds).
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.feature import HashingTF, IDF, NGram, RegexTokenizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators import judges as jd
from tessera.operators.traces import assemble_traces, trace_questions, trace_tool_sequence

SEED = 7
HOLDOUT_SUFFIXES = ("e", "f")


def is_holdout(trace_id: F.Column) -> F.Column:
    return F.lower(F.substring(trace_id, -1, 1)).isin(list(HOLDOUT_SUFFIXES))


def _text_features() -> list:
    return [
        RegexTokenizer(inputCol="text", outputCol="words", pattern=r"[\p{L}\p{N}/]+", gaps=False,
                       toLowercase=True),
        NGram(n=2, inputCol="words", outputCol="pairs"),
        HashingTF(inputCol="words", outputCol="tf_words", numFeatures=1 << 14),
        HashingTF(inputCol="pairs", outputCol="tf_pairs", numFeatures=1 << 14),
        VectorAssembler(inputCols=["tf_words", "tf_pairs"], outputCol="tf"),
        IDF(inputCol="tf", outputCol="features", minDocFreq=2),
    ]


def tool_intent_labels(traces: DataFrame, spans: DataFrame) -> DataFrame:
    """``trace_id, text, tools``: finished traces, their question and distinct tools called."""
    ok = traces.where(F.col("state") == "OK")
    q = trace_questions(ok).select("trace_id", F.coalesce("question", F.lit("")).alias("text"))
    called = trace_tool_sequence(spans).select(
        "trace_id", F.array_sort(F.array_distinct("tools")).alias("tools"))
    return (q.join(called, "trace_id", "left")
            .withColumn("tools", F.coalesce("tools", F.array().cast("array<string>"))))


def tool_intent_model(traces: DataFrame, spans: DataFrame) -> DataFrame:
    """Predicted sorted tool list for every finished trace, trained on non-held-out traces."""
    rows = tool_intent_labels(traces, spans).checkpoint()
    train = rows.where(~is_holdout(F.col("trace_id")))
    featurizer = Pipeline(stages=_text_features()).fit(train)
    train_f = featurizer.transform(train).select("trace_id", "tools", "features").checkpoint()
    all_f = featurizer.transform(rows).select("trace_id", "features").checkpoint()
    tool_names = sorted(r[0] for r in train.select(F.explode("tools")).distinct().collect())
    predicted = all_f.select("trace_id")
    for i, tool in enumerate(tool_names):
        labeled = train_f.withColumn("label", F.array_contains("tools", tool).cast("double"))
        lr = LogisticRegression(maxIter=50, regParam=0.01, elasticNetParam=0.0)
        model = lr.fit(labeled)
        col = f"_t{i}"
        scored = (model.transform(all_f)
                  .select("trace_id", F.when(F.col("prediction") == 1.0, F.lit(tool)).alias(col)))
        predicted = predicted.join(scored, "trace_id")
    cols = [F.col(f"_t{i}") for i in range(len(tool_names))]
    tools = F.array_sort(F.array_compact(F.array(*cols))) if cols else F.array().cast("array<string>")
    return predicted.select("trace_id", tools.cast("array<string>").alias("tools"))


# Judges that need no quote table.
TEXT_JUDGES = [n for n in jd.JUDGES if n not in ("data_quality", "completeness")]
ALIGNMENT_FEATURES = ["resp_len", "resp_words", "resp_numbers", "q_len", "has_unavailable",
                      "n_spans", "model_calls", "tool_calls", "total_tokens", "error_spans",
                      "latency_ms", "n_tools", "n_failed_tools"] + [f"j_{n}" for n in TEXT_JUDGES]


def alignment_features(traces: DataFrame, spans: DataFrame, quotes: DataFrame) -> DataFrame:
    """One numeric feature row per finished trace from trace and span columns only."""
    ok = traces.where(F.col("state") == "OK")
    rows = jd.eval_rows(ok)
    r, q = F.col("response"), F.coalesce(F.col("question"), F.lit(""))
    base = rows.select(
        "trace_id",
        F.length(r).cast("double").alias("resp_len"),
        F.size(F.split(F.trim(r), r"\s+")).cast("double").alias("resp_words"),
        F.size(jd.canonical_numbers(r)).cast("double").alias("resp_numbers"),
        F.length(q).cast("double").alias("q_len"),
        jd.unavailable(r).cast("double").alias("has_unavailable"))
    summary = assemble_traces(spans).select(
        "trace_id", *[F.col(c).cast("double").alias(c) for c in
                      ["n_spans", "model_calls", "tool_calls", "total_tokens", "error_spans",
                       "latency_ms"]])
    seq = trace_tool_sequence(spans).select("trace_id", F.col("n_tools").cast("double"),
                                            F.col("n_failed").cast("double").alias("n_failed_tools"))
    verdicts = (jd.evaluate(ok, spans, quotes)
                .groupBy("trace_id").pivot("name", TEXT_JUDGES)
                .agg(F.max(F.col("passed").cast("double"))))
    verdicts = verdicts.select("trace_id", *[F.col(n).alias(f"j_{n}") for n in TEXT_JUDGES])
    out = (base.join(summary, "trace_id", "left").join(seq, "trace_id", "left")
           .join(verdicts, "trace_id", "left"))
    return out.fillna(0.0, subset=ALIGNMENT_FEATURES)


def judge_alignment_model(features: DataFrame, labels: DataFrame) -> DataFrame:
    """``trace_id, p_pass`` for every feature row; trained on labeled, non-held-out traces.

    ``labels`` has ``trace_id, label`` (1.0 good, 0.0 not).
    """
    assembler = VectorAssembler(inputCols=ALIGNMENT_FEATURES, outputCol="features")
    data = assembler.transform(features).select("trace_id", "features").checkpoint()
    train = (data.join(labels, "trace_id").where(~is_holdout(F.col("trace_id"))))
    gbt = GBTClassifier(maxIter=40, maxDepth=3, stepSize=0.15, seed=SEED, subsamplingRate=0.8)
    model = gbt.fit(train)
    scored = model.transform(data)
    return scored.select("trace_id", vector_to_array("probability")[1].alias("p_pass"))
