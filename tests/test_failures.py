"""Failure patterns against a count over all subsets. The traces and verdicts are made up for the test."""

import random
from datetime import datetime, timedelta
from fractions import Fraction
from itertools import combinations

import pytest

from tessera.operators import failures


def expected_patterns(verdicts, traits):
    """``verdicts``: judge -> {trace: failed}; every set of up to three traits is counted."""
    out = {}
    for judge, by_trace in verdicts.items():
        counts = {}
        for trace, failed in by_trace.items():
            for size in range(4):
                for pattern in combinations(sorted(traits.get(trace, ())), size):
                    n, f = counts.get(pattern, (0, 0))
                    counts[pattern] = (n + 1, f + failed)
        total, all_failed = counts[()]
        rate = {p: Fraction(f, n) for p, (n, f) in counts.items()}
        for pattern, (n, failed) in counts.items():
            parts = [q for size in range(len(pattern)) for q in combinations(pattern, size)]
            if pattern and 20 * n >= total and all(rate[pattern] > rate[q] for q in parts):
                p, m = all_failed / total, total - n
                z = (failed / n - (all_failed - failed) / m) / (p * (1 - p) * (1 / n + 1 / m)) ** 0.5
                out[judge, pattern] = (n, failed, pytest.approx(failed / n), pytest.approx(z))
    return out


def test_patterns_equal_a_count_of_all_subsets(spark):
    rng = random.Random(5)
    names = ["model=a", "model=b", "top_k=3", "top_k=5", "tool=x", "tool=y", "tool=z", "rare=1"]
    traits = {f"t{i}": {t for t in names if rng.random() < (0.03 if t == "rare=1" else 0.4)} for i in range(400)}
    traits["t0"] = set()
    start = datetime(2024, 1, 1)
    verdicts, rows = {"tone": {}, "safety": {}, "never fails": {}}, []
    for judge, by_trace in verdicts.items():
        for trace, own in traits.items():
            chance = 0.1 + 0.5 * ({"model=a", "tool=x"} <= own) + 0.2 * ("top_k=3" in own)
            failed = judge != "never fails" and rng.random() < chance
            by_trace[trace] = failed
            rows += [(f"{judge}{trace}-old", trace, "LLM_JUDGE", judge, "j", "yes" if failed else "no", start),
                     (f"{judge}{trace}", trace, "LLM_JUDGE", judge, "k", "no" if failed else "yes", start + timedelta(1))]
    rows += [("u1", "unknown", "LLM_JUDGE", "tone", "j", "no", start), ("h1", "t1", "HUMAN", "tone", "r", "no", start + timedelta(2)),
             ("e1", "t2", "LLM_JUDGE", "tone", "j", "error", start + timedelta(2))]
    del verdicts["tone"]["t2"]
    assessments = spark.createDataFrame(rows + rows[:50], "assessment_id string, trace_id string, source_type string, name string, "
                                        "assessor string, value string, created_at timestamp")
    got = failures.failure_patterns(
        spark.createDataFrame([(t,) for t in traits], "trace_id string"),
        spark.createDataFrame([(t, sorted(own)) for t, own in traits.items() if own], "trace_id string, traits array<string>"), assessments)
    found = {(r.judge, tuple(r.traits)): (r.n, r.failed, r.fail_rate, r.z) for r in got.collect()}
    expected = expected_patterns(verdicts, traits)
    assert found == expected and {len(p) for _, p in expected} == {1, 2, 3}


def test_traits_join_settings_and_tools(spark):
    noon = datetime(2024, 1, 1, 12)
    traits = failures.trace_traits(
        spark.createDataFrame([("a", "r1"), ("b", "r2"), ("c", None), ("d", None)], "trace_id string, run_id string"),
        spark.createDataFrame([("r1",)], "run_id string"),
        spark.createDataFrame([("r1", "model", "old", noon), ("r1", "model", "new", noon + timedelta(1)), ("r1", "scenario", "", noon),
                               ("r2", "model", "run unknown", noon)], "run_id string, key string, value string, logged_at timestamp"),
        spark.createDataFrame([("a", "1", "TOOL", "find", 1, 2, "OK", noon), ("a", "2", "TOOL", "find", 3, 4, "OK", noon),
                               ("c", "1", "TOOL", "find", 1, 2, "OK", noon), ("c", "2", "CHAIN", "other", 1, 2, "OK", noon)],
                              "trace_id string, span_id string, span_type string, name string, start_ms long, end_ms long, "
                              "status string, ingested_at timestamp"))
    assert {r.trace_id: r.traits for r in traits.collect()} == {"a": ["model=new", "scenario=", "tool=find"], "c": ["tool=find"]}
