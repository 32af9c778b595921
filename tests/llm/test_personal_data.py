"""Personal data by form and by context. All names, numbers and addresses are made up for the test."""

import re

import pytest

from tessera.llm import personal_data

FORMS = {"email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         "card": r"[0-9]([ -]?[0-9])+", "phone": r"\+[0-9][ ().0-9-]+[0-9]"}


def seeds(text):
    """A plain reading of the fixed forms."""
    for kind, form in FORMS.items():
        for match in re.finditer(form, text or ""):
            digits = re.sub("[^0-9]", "", match[0])
            luhn = sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(reversed(digits)))
            if {"email": True, "ip": max(map(int, re.findall("[0-9]+", match[0])), default=0) <= 255,
                    "card": 13 <= len(digits) <= 19 and luhn % 10 == 0, "phone": 9 <= len(digits) <= 15}[kind]:
                yield kind, match.start(), match.end()


TEXTS = [None, "", "a@b.c_d@e.f g@h.i.j. @x.y a@@b.c", "1.2.3.4.5.6.7.8 256.1.1.1 0255.001.0.0",
         "4111 1111 1111 1111 4111-1111-1111-1112", "+1 (555) 010-9999. +12345678 +1 2 3 4 5 6 7 8 9 0 1 2 3 4 5 6",
         "\U0001f389 é a@b.cé \U0001f389+1 555 010 9999", "a" * 4000 + "@" + "b." * 4000 + "c", "1" * 999, "x" * 50_000,
         *(f"my direct line +1 555 010 {i:04}" for i in range(9)), "my direct line (555-0199), ok",
         "ask the team desk 555-0199 now", "build number 77123", "my direct line none"]


@pytest.fixture(scope="module")
def found(spark):
    docs = spark.createDataFrame([(i, t, "") for i, t in enumerate(TEXTS)], "doc_id long, text string, kind string")
    return {r.doc_id: r for r in personal_data.personal_data(docs).collect()}


def test_fixed_forms(found):
    assert len(found) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        assert [(s.kind, s.start, s.end) for s in found[i].seeds] == list(seeds(text)), text


def test_contexts_lead_to_unseen_identifiers(found):
    more = {i: [TEXTS[i][s.start:s.end] for s in r.spans if s not in r.seeds] for i, r in found.items()}
    assert {i: m for i, m in more.items() if m} == {19: ["555-0199"], 20: ["555-0199"]}


def test_digests(spark):
    docs = spark.createDataFrame([(1, "x@y.zz 1.2.3.4"), (1, None), (None, "x@y.zz")], "doc_id long, text string")
    rows = personal_data.personal_data_digests(docs).collect()
    assert sorted((r.n_email, r.n_ip, r.spans) for r in rows) == [(0, 0, ""), (1, 0, "email:0:6"), (1, 1, "email:0:6,ip:7:14")]
    assert personal_data.personal_data_digests(docs.limit(0)).count() == 0
