"""Companies named in questions, and whether search finds them. All texts are made up for the test."""

from datetime import date

from tessera.operators import retrieval as rt

OLD, NEW = date(2024, 1, 1), date(2024, 4, 1)


def test_names_hits_and_newest_reports(spark):
    docs = spark.createDataFrame([
        ("d1", "General Mills", OLD), ("d2", "GENERAL-MILLS!", NEW), ("d3", "General Mills Europe", OLD), ("d4", "Europe", NEW),
        ("d5", "...", NEW), ("d6", "Acme", OLD), ("d7", "acme", OLD)], "doc_id string, company string, report_date date")
    texts = {
        "both": "general mills, Europe?", "longest": "About General Mills Europe", "apart": "general and mills", "none": "", "twice": "Acme or acme: ACME",
        "inside and outside": "General Mills Europe and Europe", "unfound": "acme again",
    }
    hits = [("both", 1, "d6"), ("both", 2, "d1"), ("longest", 1, "d2"), ("longest", 2, "d3"), ("twice", 1, "d7"), ("twice", 2, "d6"),
            ("inside and outside", 1, "d4"), ("apart", 1, "d1"), ("unfound", 1, "d2")]
    got = rt.search_quality(spark.createDataFrame(list(texts.items()), "case_key string, query string"), "case_key", "query", docs,
                            spark.createDataFrame(hits, "case_key string, rank int, doc_id string"))
    assert {r[0]: tuple(r)[1:] for r in got.collect()} == {
        "both": (["general mills europe"], None, False), "longest": (["general mills europe"], 2, True),
        "twice": (["acme"], 1, True), "inside and outside": (["europe", "general mills europe"], 1, True), "unfound": (["acme"], None, False),
    }


def test_equal_scores_tie_and_close_ones_do_not(spark):
    def text(counts):
        return " ".join(w for w, n in counts.items() for _ in range(n))
    # a and b have equal direction; c differs from them too little for a score rounded to a few places.
    n = 600_000
    docs = spark.createDataFrame([
        ("b", text({"x": 2, "y": 2})), ("a", text({"x": 7, "y": 7})), ("z", text({"x": 1})), ("0", text({"x": n, "y": n + 1}))],
        "doc_id string, indexed_doc string")
    questions = spark.createDataFrame([("q", "x y"), ("r", text({"x": 3, "y": 3}))], "case_key string, query string")
    for search in (rt.cosine_search, rt.approx_cosine_search):
        rows = sorted((r.case_key, r["rank"], r.doc_id) for r in search(questions, "case_key", "query", docs, k=3).collect())
        assert rows == [(q, i, d) for q in "qr" for i, d in enumerate(["a", "b", "0"], 1)]
