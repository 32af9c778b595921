"""Names of all jobs, for the command line and for tests."""

from __future__ import annotations

from tessera.plans import agent_jobs as gj
from tessera.plans import assistant_jobs as aj
from tessera.plans import evaluation_jobs as ej
from tessera.plans import function_catalog as fc
from tessera.plans import history_jobs as hj
from tessera.plans import model_jobs as mj
from tessera.plans import portfolio_jobs as pj
from tessera.plans import retrieval_jobs as vj
from tessera.plans import review_jobs as rj
from tessera.plans import source_jobs as oj
from tessera.plans import sql_functions as qf
from tessera.plans import streaming_jobs as sj
from tessera.plans import text_jobs as xj
from tessera.plans import trace_jobs as tj
from tessera.plans import trend_jobs as nj

JOBS = {
    "priced_holdings": pj.priced_holdings,
    "portfolio_risk": pj.portfolio_risk,
    "portfolio_summary": pj.portfolio_summary,
    "market_data_lookup": pj.market_data_lookup,
    "risk_tool_lookup": pj.risk_tool_lookup,
    "top_holdings": pj.top_holdings,
    "sector_allocation": pj.sector_allocation,
    "allocation_compare": pj.allocation_compare,
    "latest_earnings": pj.latest_earnings,
    "sector_earnings": pj.sector_earnings,
    "missing_data": pj.missing_data,
    "ticker_concentration": pj.ticker_concentration,
    "client_risk_report": pj.client_risk_report,
    "holdings_validation": pj.holdings_validation,
    "market_quotes_validation": pj.market_quotes_validation,
    "client_exposure_history": hj.client_exposure_history,
    "client_return_risk": hj.client_return_risk,
    "position_gains": hj.position_gains,
    "holding_risk_share": hj.holding_risk_share,
    "tool_function_catalog": fc.tool_function_catalog,
    "uncovered_questions": xj.uncovered_questions,
    "earnings_revenue_facts": xj.earnings_revenue_facts,
    "deidentified_conversations": xj.deidentified_conversations,
    "build_requests": aj.build_requests,
    "prepend_system_prompt": aj.prepend_system_prompt,
    "route_conversations": aj.route_conversations,
    "final_answer": aj.final_answer,
    "agent_responses": aj.agent_responses,
    "tool_call_answers": aj.tool_call_answers,
    "tool_error_report": aj.tool_error_report,
    "assemble_traces": tj.assemble_traces,
    "trace_tool_sequence": tj.trace_tool_sequence,
    "compare_runs": tj.compare_runs,
    "span_tree_depth": tj.span_tree_depth,
    "token_usage_daily": tj.token_usage_daily,
    "latency_percentiles_approx": tj.latency_percentiles_approx,
    "daily_distinct_clients_approx": tj.daily_distinct_clients_approx,
    "top_questions": tj.top_questions,
    "trace_display_query": tj.trace_display_query,
    "answer_preview": tj.answer_preview,
    "run_params": tj.run_params,
    "recent_runs": tj.recent_runs,
    "recent_traces": tj.recent_traces,
    "traces_in_run": tj.traces_in_run,
    "eval_dataset": tj.eval_dataset,
    "judge_non_empty": ej.judge_non_empty,
    "judge_minimum_length": ej.judge_minimum_length,
    "judge_no_placeholders": ej.judge_no_placeholders,
    "judge_relevance": ej.judge_relevance,
    "judge_tool_usage": ej.judge_tool_usage,
    "judge_accuracy": ej.judge_accuracy,
    "judge_safety": ej.judge_safety,
    "judge_data_quality": ej.judge_data_quality,
    "judge_professional_tone": ej.judge_professional_tone,
    "judge_regulatory_compliance": ej.judge_regulatory_compliance,
    "judge_completeness": ej.judge_completeness,
    "evaluate_traces": ej.evaluate_traces,
    "pass_rates": ej.pass_rates,
    "deployment_gate": ej.deployment_gate,
    "run_deployment_gate": nj.run_deployment_gate,
    "judge_drift": nj.judge_drift,
    "prompt_version_regressions": nj.prompt_version_regressions,
    "tool_latency_by_name": nj.tool_latency_by_name,
    "span_self_time": nj.span_self_time,
    "failure_patterns": nj.failure_patterns,
    "run_quality_scorecard": ej.run_quality_scorecard,
    "validate_labels": rj.validate_labels,
    "labeling_session": rj.labeling_session,
    "review_progress": rj.review_progress,
    "thumbs_feedback": rj.thumbs_feedback,
    "label_distribution": rj.label_distribution,
    "review_issues": rj.review_issues,
    "dataset_from_labels": rj.dataset_from_labels,
    "judge_agreement": rj.judge_agreement,
    "reviewer_agreement": rj.reviewer_agreement,
    "reviewer_activity": rj.reviewer_activity,
    "review_queue": rj.review_queue,
    "reviewer_consensus": rj.reviewer_consensus,
}

JOBS.update({
    "earnings_index_build": vj.earnings_index_build,
    "earnings_search": vj.earnings_search,
    "earnings_search_approx": vj.earnings_search_approx,
    "report_search_quality": vj.report_search_quality,
    "near_duplicate_reports": vj.near_duplicate_reports,
    "report_net_changes": vj.report_net_changes,
    "report_snapshot_diff": vj.report_snapshot_diff,
    "assessment_stream_pass_rates": sj.assessment_stream_pass_rates,
    "assessment_merge": sj.assessment_merge,
    "span_ingest": sj.span_ingest,
    "span_stream_minute_stats": sj.span_stream_minute_stats,
    "stream_message_chunks": sj.stream_message_chunks,
    "earnings_index_sync": sj.earnings_index_sync,
})

JOBS.update({
    "sql_table_functions": qf.sql_table_functions,
    "load_portfolio_tables": oj.load_portfolio_tables,
    "table_export_csv": oj.table_export_csv,
    "table_row_counts": oj.table_row_counts,
    "tool_intent_model": mj.tool_intent_model,
    "judge_alignment_model": mj.judge_alignment_model,
})

JOBS.update({
    "agent_loop": gj.agent_loop,
    "batch_predict": gj.batch_predict,
    "guideline_judge": gj.guideline_judge_job,
})
