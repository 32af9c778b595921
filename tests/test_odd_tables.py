"""Every job runs on the small odd tables (nulls, repeated rows, repeated keys) with the
same result schema it has on regular tables, and keys stay unique where they must."""

import os

import pytest

from tessera.plans.registry import JOBS

# Result keys that must be unique, per job.
KEYS = {
    "portfolio_risk": ["client_id"], "risk_tool_lookup": ["client_id"],
    "top_holdings": ["client_id", "rank"], "sector_allocation": ["client_id", "sector"],
    "latest_earnings": ["ticker"], "ticker_concentration": ["ticker"],
    "client_risk_report": ["client_id"], "report_net_changes": ["doc_id"],
    "earnings_index_build": ["doc_id"], "earnings_index_sync": ["doc_id"],
    "earnings_search": ["case_key", "rank"], "tool_call_answers": ["conv_id", "call_id"],
    "build_requests": ["conv_id"], "route_conversations": ["conv_id"],
    "final_answer": ["conv_id"], "assemble_traces": ["trace_id"],
    "trace_tool_sequence": ["trace_id"], "span_tree_depth": ["trace_id", "span_id"],
    "span_ingest": ["trace_id", "span_id"], "trace_display_query": ["trace_id"],
    "deployment_gate": ["trace_id"], "validate_labels": ["assessment_id"],
    "thumbs_feedback": ["trace_id"], "label_distribution": ["name", "option"],
    "dataset_from_labels": ["trace_id"], "review_queue": ["trace_id"],
    "eval_dataset": ["case_key"], "run_params": ["run_id"], "recent_runs": ["experiment_id", "rank"],
    "recent_traces": ["experiment_id", "rank"], "stream_message_chunks": ["msg_id"],
    "assessment_merge": ["trace_id", "source_type", "name", "assessor"],
    "evaluate_traces": ["trace_id", "name"], "top_questions": ["rank"],
    "deidentified_conversations": ["msg_id"], "report_search_quality": ["case_key"], "reviewer_agreement": ["name"],
    "compare_runs": ["run_id"],
}


@pytest.fixture(scope="module")
def odd_root():
    return os.path.join(os.environ["TEST_DATA_DIR"], "odd")


@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_on_odd_tables(spark, odd_root, name):
    if name in ("tool_intent_model", "judge_alignment_model"):
        pytest.skip("models need enough labeled traces; covered at sf0.01")
    regular = JOBS[name](spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"))
    odd = JOBS[name](spark, odd_root)
    assert odd.schema.simpleString() == regular.schema.simpleString()
    rows = odd.collect()
    if name in KEYS:
        idx = [odd.columns.index(k) for k in KEYS[name]]
        keys = [tuple(r[i] for i in idx) for r in rows]
        assert len(keys) == len(set(keys))
