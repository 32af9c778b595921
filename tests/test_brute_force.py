"""Jobs without exact reference SQL, checked against plain-Python readings of their rules."""

import json
import random
import unicodedata
from decimal import Decimal

import pytest
import regex

from tessera.operators import retrieval
from tessera.plans.registry import JOBS
from tessera.sources.tables import read_table

TOKEN = regex.compile(r"[\p{L}\p{N}]+")
NUMBER = regex.compile(r"[0-9]+(?:,[0-9]{3})*(?:\.[0-9]+)?")
PLACEHOLDER = regex.compile(r"\[(INSERT|TODO|TBD|PLACEHOLDER)\b[^\]]*\]|<PLACEHOLDER[^>]*>"
                            r"|\{\s*[A-Z_][A-Z0-9_]*\s*\}|X{4,}|_{4,}", regex.IGNORECASE)
GREETINGS = {"ok", "okay", "hi", "hello", "hey", "thanks", "thank you", "sure", "yes", "no",
             "got it", "understood"}
# White space as the judges define it: Unicode separators plus tabs and line breaks.
WS = "".join(chr(c) for c in range(0x3001)
             if unicodedata.category(chr(c)) in ("Zs", "Zl", "Zp") or chr(c) in "\t\n\x0b\x0c\r\x85")


def empty(v):
    if v is None or v == "" or v == [] or v == {} or v is False:
        return True
    return isinstance(v, (int, float)) and not isinstance(v, bool) and v == 0


def as_text(v, raw_path_value):
    return v if isinstance(v, str) else raw_path_value


def step(raw, fields):
    if raw is None:
        return None
    try:
        obj = json.loads(raw)
    except ValueError:
        obj = None
    if isinstance(obj, dict):
        for f in fields:
            v = obj.get(f)
            if not empty(v):
                return v if isinstance(v, str) else json.dumps(v, separators=(",", ":"),
                                                               ensure_ascii=False)
        return None
    return raw if raw != "" else None


def display_question(row):
    value = step(row.inputs, ["query", "question", "messages"])
    if value is None:
        value = step(row.request, ["query", "question"])
    if value is None and row.request_metadata is not None:
        try:
            meta = json.loads(row.request_metadata)
        except ValueError:
            meta = None
        if isinstance(meta, list) and meta and isinstance(meta[0], dict):
            v = meta[0]["query"] if "query" in meta[0] else meta[0].get("question")
            if not empty(v):
                value = v if isinstance(v, str) else json.dumps(v, separators=(",", ":"),
                                                                ensure_ascii=False)
    if value is None or value == "N/A":
        return None, "Trace " + row.trace_id[:8]
    return value, value[:80]


def test_display_question_follows_the_field_order(spark, root):
    traces = read_table(spark, root, "traces").collect()
    expected = {r.trace_id: display_question(r)[1] for r in traces}
    got = {r.trace_id: r.query for r in JOBS["trace_display_query"](spark, root).collect()}
    assert got == expected


def test_display_question_on_made_up_requests(spark):
    # Made-up request fields covering each step of the rule.
    rows = [
        ("abcdef123456", '{"query": "a"}', "b", None, "a"),
        ("abcdef123456", '{"query": "", "question": "a"}', None, None, "a"),
        ("abcdef123456", '{"messages": []}', "b", None, "b"),
        ("abcdef123456", None, '{"messages": ["b"]}', None, "Trace abcdef12"),
        ("abcdef123456", None, None, '[{"question": "c"}]', "c"),
        ("abcdef123456", None, None, '[{"query": "", "question": "c"}]', "Trace abcdef12"),
        ("abcdef123456", None, None, '{"query": "c"}', "Trace abcdef12"),
        ("abcdef123456", "N/A", "b", None, "Trace abcdef12"),
        ("abcdef123456", "x" * 100, None, None, "x" * 80),
        ("abcdef123456", '{"messages": [{"role": "user", "content": "hi"}]}', None, None,
         '[{"role":"user","content":"hi"}]'),
        ("abcdef123456", '{"query": 0, "question": false}', "z", None, "z"),
    ]
    from tessera.operators.traces import trace_questions
    df = spark.createDataFrame(
        [(f"{i}{r[0]}", r[1], r[2], r[3]) for i, r in enumerate(rows)],
        "trace_id string, inputs string, request string, request_metadata string")
    got = {r.trace_id: r.query for r in trace_questions(df).collect()}
    for i, r in enumerate(rows):
        want = r[4] if not r[4].startswith("Trace ") else "Trace " + f"{i}{r[0]}"[:8]
        assert got[f"{i}{r[0]}"] == want, (i, got[f"{i}{r[0]}"], want)


def _unique_spans(spark, root):
    best = {}
    for s in read_table(spark, root, "spans").collect():
        k = (s.trace_id, s.span_id)
        rank = (s.ingested_at, s.end_ms is not None)
        if k not in best or rank > best[k][0]:
            best[k] = (rank, s)
    return [v[1] for v in best.values()]


def _numbers(text):
    out = set()
    for n in NUMBER.findall(text or ""):
        out.add(Decimal(n.replace(",", "")).normalize())
    return out


def test_rule_judges_match_plain_python(spark, root):
    traces = [t for t in read_table(spark, root, "traces").collect() if t.state == "OK"]
    spans = _unique_spans(spark, root)
    tools, context = {}, {}
    for s in sorted(spans, key=lambda s: (s.start_ms, s.span_id)):
        if s.span_type == "TOOL":
            tools.setdefault(s.trace_id, set()).add(s.name)
            context.setdefault(s.trace_id, set()).update(_numbers(s.outputs))
    keywords = {"get_portfolio_summary": ["hold", "position"],
                "get_market_data": ["price", "market data", "p/e"],
                "search_earnings_reports": ["earning", "revenue"],
                "calculate_portfolio_risk": ["risk", "concentrat"]}
    expected = {}
    for t in traces:
        r = t.response or ""
        question = display_question(t)[0]
        blank = r.strip(WS) == ""
        greeting = r.lower().strip(WS + ".!?,;:") in GREETINGS
        sentence = regex.search(r"[.!?][\"')\]]*(\s|$)", r) is not None
        words = {w for w in TOKEN.findall((question or "").lower()) if len(w) >= 4}
        shared = words & set(TOKEN.findall(r.lower()))
        q = (question or "").lower()
        implied = {tool for tool, kws in keywords.items() if any(k in q for k in kws)}
        allowed = _numbers(question) | context.get(t.trace_id, set())
        expected[t.trace_id] = {
            "non_empty_response": not (blank or greeting),
            "minimum_length": len(r) >= 50 and sentence,
            "no_placeholders": PLACEHOLDER.search(r) is None,
            "relevance": not words or 5 * len(shared) >= len(words),
            "tool_usage": implied <= tools.get(t.trace_id, set()),
            "accuracy": _numbers(r) <= allowed,
        }
    verdicts = JOBS["evaluate_traces"](spark, root).collect()
    assert len(verdicts) == 11 * len(traces)
    assert all(v.passed is not None and v.rationale for v in verdicts)
    mismatches = [(v.trace_id, v.name) for v in verdicts
                  if v.name in expected[v.trace_id] and expected[v.trace_id][v.name] != v.passed]
    assert not mismatches, mismatches[:10]
    outcomes = {(v.name, v.passed) for v in verdicts}
    for name in ["non_empty_response", "minimum_length", "no_placeholders", "accuracy"]:
        assert (name, True) in outcomes and (name, False) in outcomes


def _shingles(text):
    toks = [t.lower() for t in TOKEN.findall(text.lower())]
    return {" ".join(toks[i:i + 5]) for i in range(len(toks) - 4)}


def test_near_duplicates_against_all_pairs(spark, root):
    rows = {(r.doc_id, r.indexed_doc) for r in read_table(spark, root, "earnings_reports").collect()
            if r.indexed_doc is not None}
    sets = [(d, _shingles(t)) for d, t in rows if len(TOKEN.findall(t.lower())) >= 5]
    exact = {}
    for i in range(len(sets)):
        for j in range(i + 1, len(sets)):
            (a, sa), (b, sb) = sets[i], sets[j]
            if a == b:
                continue
            jac = len(sa & sb) / len(sa | sb)
            key = (min(a, b), max(a, b))
            exact[key] = max(exact.get(key, 0.0), jac)
    got = {(r.doc_a, r.doc_b): r.jaccard for r in JOBS["near_duplicate_reports"](spark, root).collect()}
    for pair, jac in got.items():
        assert exact[pair] >= 0.7 and abs(exact[pair] - jac) < 1e-9
    strong = [p for p, j in exact.items() if j >= 0.8]
    assert sum(p in got for p in strong) >= 0.9 * len(strong)


def test_approximate_search_recall(spark, root):
    exact = JOBS["earnings_search"](spark, root).collect()
    approx = JOBS["earnings_search_approx"](spark, root).collect()
    exact_score = {(r.case_key, r.doc_id): r.score for r in exact}
    rank2 = {r.case_key: r.score for r in exact if r.rank == 2}
    hits = 0
    approx_pairs = {(r.case_key, r.doc_id): r.score for r in approx}
    for (case, doc), score in exact_score.items():
        if (case, doc) in approx_pairs:
            hits += 1
        elif any(c == case and abs(s - rank2.get(case, -1)) < 1e-12
                 for (c, _), s in approx_pairs.items()):
            hits += 1
    assert hits >= 0.9 * len(exact_score)
    by_case = {}
    for r in approx:
        by_case.setdefault(r.case_key, {})[r.rank] = r.score
    for ranks in by_case.values():
        if 1 in ranks and 2 in ranks:
            assert ranks[1] >= ranks[2] - 1e-12


@pytest.mark.parametrize("n_reports", [300, 3000])
def test_approximate_search_keeps_recall_as_reports_grow(spark, n_reports):
    """Made-up reports of equally common words: the best match is no word's heaviest report."""
    rng = random.Random(8)
    words = [f"w{i}" for i in range(30)]
    text = lambda: "report of " + " ".join(rng.sample(words, 6))
    docs = spark.createDataFrame([(f"d{i:05}", text()) for i in range(n_reports)], "doc_id string, indexed_doc string")
    asked = spark.createDataFrame([(f"q{i}", text()) for i in range(40)] + [("q40", "of"), ("q41", "unknown")],
                                  "case_key string, query string")
    exact, found = ({(r.case_key, r.rank, r.doc_id, r.score) for r in search(asked, "case_key", "query", docs).collect()}
                    for search in (retrieval.cosine_search, retrieval.approx_cosine_search))
    assert len(exact) == 84 and found == exact


def test_latency_percentiles_rank_error(spark, root):
    durations = {}
    for s in _unique_spans(spark, root):
        if s.end_ms is not None:
            durations.setdefault(s.name, []).append(s.end_ms - s.start_ms)
    for r in JOBS["latency_percentiles_approx"](spark, root).collect():
        values = sorted(durations[r.name])
        n = len(values)
        assert r.n == n
        for q, got in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            target = max(1, -(-int(q * n * 1000) // 1000))
            tolerance = max(1, int(0.01 * n))
            positions = [i + 1 for i, v in enumerate(values) if v == got]
            assert positions and min(abs(p - target) for p in positions) <= tolerance


def test_daily_distinct_clients_within_two_percent(spark, root, duck):
    exact = dict(duck.execute("""
        WITH m AS (SELECT DISTINCT ON (msg_id) * FROM messages),
        c AS (SELECT CAST(created_at AS DATE) AS day, unnest(tool_calls) AS c FROM m)
        SELECT day, count(DISTINCT CASE WHEN json_valid(c.arguments) THEN
                 CASE WHEN json_type(c.arguments) = 'OBJECT'
                       AND json_type(c.arguments, '$.client_id') = 'VARCHAR'
                      THEN json_extract_string(c.arguments, '$.client_id') END END)
        FROM c GROUP BY day""").fetchall())
    exact = {d: n for d, n in exact.items() if n}
    got = {r.day: r.clients for r in JOBS["daily_distinct_clients_approx"](spark, root).collect()}
    assert set(got) == set(exact)
    for day, n in exact.items():
        assert abs(got[day] - n) <= max(1, round(0.02 * n))


def test_top_questions_against_plain_python(spark, root):
    counts = {}
    for t in read_table(spark, root, "traces").collect():
        full, shown = display_question(t)
        if full is None:
            continue
        norm = regex.sub(r"[\s\p{Z}]+", " ", shown.lower().strip(WS))
        counts[norm] = counts.get(norm, 0) + 1
    expected = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:20]
    got = [(r.question, r.n_traces) for r in JOBS["top_questions"](spark, root).orderBy("rank").collect()]
    assert got == expected
