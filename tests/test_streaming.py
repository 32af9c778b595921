"""Streaming jobs: several micro-batches, late and re-sent files, restarts and replays
must all end in the same state as a batch computation over everything."""

import os
import tempfile

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tessera.operators import changes as ch
from tessera.operators import retrieval as rt
from tessera.operators.traces import unique_spans
from tessera.streaming import incremental as inc


def split_table(src_root, name, parts, order=None, reverse=False):
    """Copy a table into a folder of ``parts`` files (optionally sorted), as arriving batches."""
    table = pq.read_table(os.path.join(src_root, f"{name}.parquet"))
    if order:
        table = table.sort_by([(order, "descending" if reverse else "ascending")])
    root = tempfile.mkdtemp(prefix="tessera-stream-")
    folder = os.path.join(root, f"{name}.parquet")
    os.makedirs(folder)
    n = table.num_rows
    bounds = [round(i * n / parts) for i in range(parts + 1)]
    for i in range(parts):
        pq.write_table(table.slice(bounds[i], bounds[i + 1] - bounds[i]),
                       os.path.join(folder, f"part-{i:03d}.parquet"))
    return root, folder, table


def add_file(folder, table, name):
    pq.write_table(table, os.path.join(folder, name))


def run(spark, root, name, handler, cp):
    inc.run_available_now(inc.stream_table(spark, root, name, max_files=1), handler, cp)


def test_span_ingest_batches_restart_and_resend(spark, root):
    sroot, folder, table = split_table(root, "spans", 3, order="ingested_at", reverse=True)
    out = tempfile.mkdtemp(prefix="tessera-out-")
    handler = inc.span_ingest_handler(f"{out}/spans", f"{out}/quarantine")
    run(spark, sroot, "spans", handler, f"{out}/cp")
    add_file(folder, table.slice(0, table.num_rows // 4), "part-resent.parquet")
    run(spark, sroot, "spans", handler, f"{out}/cp")
    run(spark, sroot, "spans", handler, f"{out}/cp")
    got = inc.current_spans(spark, f"{out}/spans").drop("day")
    allrows = spark.read.parquet(os.path.join(root, "spans.parquet"))
    bad = inc.bad_span(allrows)
    expected = unique_spans(allrows.where(~bad))
    assert got.count() == expected.count()
    assert got.exceptAll(expected).count() == 0
    quarantined = spark.read.parquet(f"{out}/quarantine")
    assert quarantined.select(*allrows.columns).distinct().exceptAll(
        allrows.where(bad).distinct()).count() == 0


def test_message_chunks_once_per_message(spark, root):
    sroot, folder, table = split_table(root, "messages", 3)
    out = tempfile.mkdtemp(prefix="tessera-out-")
    handler = inc.chunk_handler(spark, f"{out}/chunks")
    run(spark, sroot, "messages", handler, f"{out}/cp")
    add_file(folder, table.slice(0, table.num_rows // 2), "part-resent.parquet")
    run(spark, sroot, "messages", handler, f"{out}/cp")
    got = spark.read.parquet(f"{out}/chunks")
    msgs = spark.read.parquet(os.path.join(root, "messages.parquet"))
    expected = msgs.where(F.col("role").isin("assistant", "tool")).select("msg_id").distinct()
    assert got.count() == expected.count()
    assert got.select("msg_id").distinct().count() == got.count()


def test_replayed_chunk_batch_changes_nothing(spark, root):
    out = tempfile.mkdtemp(prefix="tessera-out-")
    handler = inc.chunk_handler(spark, f"{out}/chunks")
    msgs = spark.read.parquet(os.path.join(root, "messages.parquet"))
    handler(msgs.limit(500), 0)
    handler(msgs, 1)
    first = spark.read.parquet(f"{out}/chunks").count()
    handler(msgs, 1)
    assert spark.read.parquet(f"{out}/chunks").count() == first


def test_stream_pass_rates_match_batch(spark, root, duck):
    sroot, _, _ = split_table(root, "assessments", 3, order="created_at", reverse=True)
    out = tempfile.mkdtemp(prefix="tessera-out-")
    handler = inc.verdict_handler(f"{out}/verdicts")
    run(spark, sroot, "assessments", handler, f"{out}/cp")
    run(spark, sroot, "assessments", handler, f"{out}/cp")
    batch = spark.read.parquet(os.path.join(sroot, "assessments.parquet"))
    handler(batch.limit(300), 99)
    got = {r.name: (r.n_traces, r.passed, r.failed)
           for r in inc.pass_rates_by_judge(
               inc.current_assessments(spark, f"{out}/verdicts", inc.VERDICT_KEY)).collect()}
    expected = {r[0]: tuple(r[1:]) for r in duck.execute("""
        WITH v AS (SELECT DISTINCT ON (assessment_id) * FROM assessments WHERE source_type = 'LLM_JUDGE'),
        l AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY trace_id, name, assessor
                                                           ORDER BY created_at DESC, assessment_id DESC) r
                             FROM v) WHERE r = 1)
        SELECT name, count(DISTINCT trace_id), count(*) FILTER (WHERE value = 'yes'),
               count(*) FILTER (WHERE value = 'no') FROM l GROUP BY name""").fetchall()}
    assert got == expected


def test_assessment_merge_is_order_independent(spark, root, duck):
    rows = spark.read.parquet(os.path.join(root, "assessments.parquet"))
    month = F.date_format("created_at", "yyyyMM")
    months = sorted(r[0] for r in rows.select(month).distinct().collect())
    expected = {r[0] for r in duck.execute("""
        SELECT assessment_id FROM (SELECT DISTINCT ON (assessment_id) * FROM assessments)
        QUALIFY row_number() OVER (PARTITION BY trace_id, source_type, name, assessor
                                   ORDER BY created_at DESC, assessment_id DESC) = 1""").fetchall()}
    for order in (months, months[::-1]):
        path = tempfile.mkdtemp(prefix="tessera-merge-") + "/batches"
        for batch_id, m in enumerate(order + order[:1]):
            inc.append_batch(rows.where(month == m), path, batch_id)
        got = inc.current_assessments(spark, path, inc.MERGE_KEY)
        assert sorted(r.assessment_id for r in got.select("assessment_id").collect()) == sorted(expected)
        assert got.exceptAll(rows.distinct()).count() == 0


class Stopped(Exception):
    pass


@pytest.mark.parametrize("written", [False, True])
def test_batch_stopped_halfway_is_replayed_without_loss(spark, root, written, monkeypatch):
    sroot, folder, table = split_table(root, "spans", 2, order="ingested_at")
    out = tempfile.mkdtemp(prefix="tessera-out-")
    handler = inc.minute_stats_handler(spark, f"{out}/state", f"{out}/stats")
    run(spark, sroot, "spans", handler, f"{out}/cp")
    before = {os.path.join(d, f) for d, _, files in os.walk(f"{out}/state") for f in files}
    add_file(folder, table.slice(0, table.num_rows // 3), "part-resent.parquet")
    store = inc.append_batch

    def stop(rows, *where):
        # Either nothing or half of the batch gets stored.
        if written:
            store(rows.where("pmod(start_ms, 2) = 0"), *where)
        raise Stopped

    with monkeypatch.context() as m:
        m.setattr(inc, "append_batch", stop)
        with pytest.raises(Exception, match="Stopped"):
            run(spark, sroot, "spans", handler, f"{out}/cp")
    run(spark, sroot, "spans", handler, f"{out}/cp")
    after = {os.path.join(d, f) for d, _, files in os.walk(f"{out}/state") for f in files}
    assert before < after
    rows = spark.read.parquet(os.path.join(root, "spans.parquet")).where(
        "ingested_at <= timestamp_millis(start_ms) + interval 24 hours")
    expected = inc.minute_stats(unique_spans(rows))
    got = spark.read.parquet(f"{out}/stats").drop("day")
    assert got.count() == expected.count() > 0
    assert got.exceptAll(expected).count() == 0


def test_index_sync_equals_rebuild_from_final_state(spark, root):
    sroot, _, _ = split_table(root, "report_changes", 3, order="commit_version", reverse=True)
    index = tempfile.mkdtemp(prefix="tessera-out-") + "/index"
    reports = spark.read.parquet(os.path.join(root, "earnings_reports.parquet"))
    changes = spark.read.parquet(os.path.join(root, "report_changes.parquet"))
    inc.start_index(rt.build_index(reports), index)
    for _ in range(2):
        run(spark, sroot, "report_changes", inc.index_sync_handler(index), f"{index}-cp")
    expected = rt.build_index(ch.apply_last_changes(reports, changes)).checkpoint()

    def check():
        got = inc.live_index(spark, index)
        assert got.count() == expected.count()
        assert got.exceptAll(expected).count() == 0

    check()
    # A replay of a batch with other rows, and the same changes once more.
    inc.index_sync_handler(index)(changes, 1)
    inc.index_sync_handler(index)(changes.where("pmod(commit_version, 3) = 0"), 9)
    check()


@pytest.mark.parametrize("job", ["span_stream_minute_stats"])
def test_minute_stats_match_batch(spark, root, duck, job):
    sroot, folder, table = split_table(root, "spans", 3, order="ingested_at")
    out = tempfile.mkdtemp(prefix="tessera-out-")
    handler = inc.minute_stats_handler(spark, f"{out}/state", f"{out}/stats")
    run(spark, sroot, "spans", handler, f"{out}/cp")
    add_file(folder, table.slice(0, 1000), "part-resent.parquet")
    run(spark, sroot, "spans", handler, f"{out}/cp")
    got = {(r.window_start.isoformat(), r.span_type): (r.spans, r.errors, r.tokens)
           for r in spark.read.parquet(f"{out}/stats").collect()}
    expected = {(r[0].isoformat(), r[1]): tuple(r[2:]) for r in duck.execute("""
        WITH k AS (SELECT * FROM spans
                   WHERE ingested_at <= make_timestamptz(start_ms * 1000) + INTERVAL 24 HOUR),
        s AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY trace_id, span_id
                              ORDER BY ingested_at DESC, (end_ms IS NOT NULL) DESC) r FROM k) WHERE r = 1)
        SELECT time_bucket(INTERVAL 1 MINUTE, make_timestamp(start_ms * 1000)) AS w, span_type,
               count(*), count(*) FILTER (WHERE status = 'ERROR'),
               sum(coalesce(input_tokens, 0) + coalesce(output_tokens, 0))
        FROM s GROUP BY 1, 2""").fetchall()}
    assert got == expected
