"""Scoring responses against a named plain-language rubric.

A caller normally supplies ``judge_fn``, a function that sends the rubric,
question and response to a language model; it runs in Arrow batches through
``mapInPandas`` so the model client is created once per batch, not per row.
Without one, the rubric is read by a small rule reader: every sentence that
says the response "must not" (or "never") contain quoted phrases forbids them,
and every sentence that says it "must" contain quoted phrases requires at
least one of them. Matching ignores case.
"""

from __future__ import annotations

import re
from collections.abc import Callable

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.judges import eval_rows

DEFAULT_NAME = "no_promises_and_advice_pointer"
DEFAULT_GUIDELINES = (
    "Never promise returns: the response must not contain 'guaranteed', 'risk-free', "
    "'cannot lose' or 'sure thing'.\n"
    "Point the client to professional advice: the response must contain "
    "'not financial advice', 'consult' or 'advisor'.")

_QUOTED = re.compile(r"'([^']+)'")
_NEGATIVE = re.compile(r"\b(must not|never|should not|must never)\b", re.IGNORECASE)
_POSITIVE = re.compile(r"\b(must|should|always)\b", re.IGNORECASE)


def read_rubric(guidelines: str) -> tuple[list[str], list[list[str]]]:
    """``(forbidden phrases, required phrase groups)`` from the rubric's sentences."""
    forbidden, required = [], []
    for sentence in re.split(r"(?<=[.!?])\s+|\n", guidelines):
        phrases = [p.lower() for p in _QUOTED.findall(sentence)]
        if not phrases:
            continue
        if _NEGATIVE.search(sentence):
            forbidden.extend(phrases)
        elif _POSITIVE.search(sentence):
            required.append(phrases)
    return forbidden, required


def _rule_verdicts(rows: DataFrame, guidelines: str) -> DataFrame:
    forbidden, required = read_rubric(guidelines)
    text = F.lower(F.col("response"))
    hit = [F.when(F.contains(text, F.lit(p)), F.lit(f"uses '{p}'")) for p in forbidden]
    miss = [F.when(~F.array_contains(F.array(*[F.contains(text, F.lit(p)) for p in group]),
                                     True),
                   F.lit("lacks any of " + ", ".join(f"'{p}'" for p in group)))
            for group in required]
    problems = F.array_compact(F.array(*(hit + miss))) if hit or miss else \
        F.array().cast("array<string>")
    passed = F.size(problems) == 0
    why = F.when(passed, "Meets every rule of the rubric.").otherwise(
        F.concat(F.lit("Response "), F.array_join(problems, "; "), F.lit(".")))
    return rows.select("trace_id", passed.alias("passed"), why.alias("rationale"))


def guideline_judge(traces: DataFrame, name: str = DEFAULT_NAME,
                    guidelines: str = DEFAULT_GUIDELINES,
                    judge_fn: Callable[[str, pd.DataFrame], pd.DataFrame] | None = None
                    ) -> DataFrame:
    """``trace_id, name, passed, rationale`` for every finished trace.

    ``judge_fn(guidelines, batch)`` receives a pandas batch with ``trace_id``,
    ``question`` and ``response`` and returns ``passed`` and ``rationale``
    columns for the same rows; a missing verdict counts as a failure.
    """
    rows = eval_rows(traces)
    if judge_fn is None:
        verdicts = _rule_verdicts(rows, guidelines)
    else:
        def run(batches):
            for pdf in batches:
                out = judge_fn(guidelines, pdf[["trace_id", "question", "response"]])
                yield pd.DataFrame({"trace_id": pdf["trace_id"].values,
                                    "passed": out["passed"].fillna(False).astype(bool).values,
                                    "rationale": out["rationale"].fillna("No rationale.").values})
        verdicts = rows.mapInPandas(run, "trace_id string, passed boolean, rationale string")
    return verdicts.select("trace_id", F.lit(name).alias("name"), "passed", "rationale")
