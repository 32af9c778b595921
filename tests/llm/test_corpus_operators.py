"""Corpus operators against brute force, exact round trips and held-out labels.

All texts are made up for the tests.
"""

import hashlib
import os
import random
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from tessera.llm import (byte_bpe, decontamination, language_id, license_scan, near_duplicates, packed_ids,
                         suffix_array, suffix_tree, toxicity, vector_duplicates)
from tessera.session import job_folder

LOW = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})
SPACED = re.compile(r"[^\x20\x09-\x0D]+")
ALNUM = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def digest(data):
    return hashlib.sha256(data if isinstance(data, bytes) else data.encode()).hexdigest()


def corpus():
    """Copies, near copies, shared passages, periodic, empty, null and odd texts."""
    rng = random.Random(3)
    base = ["".join(rng.choices("abcdeé", k=rng.randint(1, 6))) for _ in range(600)]
    texts = [None, "", " \t\n", "one two", "one two", "x " * 400, "ab" * 300, "é" * 101, " ".join(base), " ".join(base).upper(),
             " ".join(base[:300] + ["new"] + base[301:]), "\n".join(base[100:330])]
    texts += [" ".join(base[i * 7:i * 7 + 70] + [str(i)] * 12 + base[300:370 + i]) for i in range(30)]
    return list(enumerate(texts, 1))


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(corpus(), "doc_id long, text string").repartition(3)


@pytest.mark.parametrize("group_slices", [20_000, 3])
def test_repeated_bytes(docs, group_slices):
    texts = {k: (t or "").encode() for k, t in corpus()}
    often = Counter(t[i:i + 200] for t in texts.values() for i in range(len(t) - 199))
    got = {r.doc_id: r for r in suffix_array.remove_repeated_bytes(docs, group_slices=group_slices).collect()}
    assert set(got) == set(texts)
    for key, text in texts.items():
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - 199):
            gone[i:i + 200] |= often[text[i:i + 200]] > 1
        spans = int((gone & ~np.append(False, gone[:-1])[:len(gone)]).sum())
        assert (got[key].n_bytes, got[key].n_removed, got[key].n_spans) == (len(text), gone.sum(), spans)
        assert bytes(got[key].kept_bytes) == np.frombuffer(text, np.uint8)[~gone].tobytes()


@pytest.mark.parametrize("group_slices", [20_000, 3])
def test_repeated_passages(docs, group_slices):
    words, first = {k: SPACED.findall(t or "") for k, t in corpus()}, {}
    for key in sorted(words):
        for i in range(len(words[key]) - 49):
            first.setdefault(tuple(words[key][i:i + 50]), key)
    for row in suffix_tree.remove_repeated_passages(docs, group_slices=group_slices).collect():
        own = words[row.doc_id]
        gone = [False] * len(own)
        for i in range(len(own) - 49):
            if first[tuple(own[i:i + 50])] < row.doc_id:
                gone[i:i + 50] = [True] * 50
        assert (row.n_words, row.n_removed) == (len(own), sum(gone))
        assert row.kept_text == " ".join(w for w, g in zip(own, gone) if not g)


@pytest.mark.parametrize("piece", [1 << 18, 300])
def test_near_duplicates(docs, monkeypatch, piece):
    monkeypatch.setattr(near_duplicates, "PIECE", piece)  # small pieces cut every band
    sets = {}
    for key, text in corpus():
        words = SPACED.findall((text or "").translate(LOW))
        sets[key] = {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    group = {k: k for k in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    got = near_duplicates.near_duplicates(docs).collect()
    assert {(r.doc_id, r.n_shingles, r.component_id, r.kept) for r in got} == {
        (k, len(s), group[k], group[k] == k) for k, s in sets.items()}


def test_near_duplicates_in_a_crowd(spark):
    """Few linked pairs among many texts that share much, but not enough, with each other."""
    rng = random.Random(9)
    word = lambda: "".join(rng.choices("abcdefgh", k=7))
    common = [word() for _ in range(140)]
    texts = [common + [word() for _ in range(60)] for _ in range(150)]
    texts += [t[:-8] + [word() for _ in range(8)] for t in texts[::10]]
    rows = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in near_duplicates.near_duplicates(rows).collect()}
    assert got == {i: i if i < 150 else (i - 150) * 10 for i in range(len(texts))}


def test_contamination(spark, docs):
    passage = corpus()[8][1].split()
    items = [(1, " ".join(passage[20:45])), (2, "One, TWO!"), (3, None), (4, ""), (10, "nowhere to be found"), (None, "two"),
             (12, " ".join(passage[40:52])), (12, " ".join(passage[40:52]))]
    windows = defaultdict(set)
    for item, text in items:
        words = ALNUM.findall((text or "").translate(LOW))
        for i in range(max(1, len(words) - 9) if words else 0):
            windows[tuple(words[i:i + 10])] |= {item} - {None}
    bench = spark.createDataFrame(items, "item_id long, text string")
    for row in decontamination.contamination(docs, bench).collect():
        words = ALNUM.findall((row.text or "").translate(LOW))
        hit, found = [False] * len(words), set()
        for window, owners in windows.items():
            for i in range(len(words) - len(window) + 1):
                if tuple(words[i:i + len(window)]) == window:
                    hit[i:i + len(window)] = [True] * len(window)
                    found |= owners
        assert (row.n_words, row.n_hit, row.contaminated) == (len(words), sum(hit), any(hit))
        assert row["items"] == sorted(map(str, found))


def test_byte_bpe_equals_library(spark):
    import tiktoken
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    library = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=byte_bpe.read_ranks(path), special_tokens={})
    texts = [t for _, t in corpus()] + ["aaaaaaa aaaa", " \x1c\x1d a\x85b  \t\n x", "日本語 🎉🎉", "<|endoftext|> don't DON'T", "the " * 99]
    rows = spark.createDataFrame(list(enumerate(texts)), "decoded int, text string")  # a clashing name
    for row in byte_bpe.decode(byte_bpe.encode(rows, path), path).collect():
        assert row.token_ids == library.encode_ordinary(row.text or "")
        assert bytes(row.decoded) == (row.text or "").encode()


def test_packed_ids_round_trip(spark, docs):
    from tokenizers import Tokenizer
    for bits in (1, 5, 16, 17, 31):
        ids = np.random.default_rng(bits).integers(0, 1 << bits, 1000).astype(np.uint32)
        assert (packed_ids.unpack(packed_ids.pack(ids, bits), bits, 130, 777) == ids[130:777]).all()
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library, folder, start = Tokenizer.from_file(path), job_folder(spark, "ids"), 0
    packed_ids.write_ids(docs, path, folder)
    got = {r.doc_id: r for r in packed_ids.read_index(spark, folder).collect()}
    for key, text in corpus():
        ids = np.array(library.encode(text or "", add_special_tokens=False).ids + [1], "<u4")
        assert (got[key].start, got[key].n_tokens, got[key].ids_crc32) == (start, len(ids), zlib.crc32(ids))
        start += len(ids)


def test_packed_ids_equal_whole_texts():
    """Words are encoded one by one, but the ids are those of the whole text."""
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library, rng = Tokenizer.from_file(path), random.Random(6)
    # Made-up text: separators, white space, marks, and letters that normalizing takes apart.
    odd = [*"abK19.,.,' \n\t\x1c\x1d\x1e\x1f\x85\xa0\u2003\u3000\u200b\u0301\u0327\u09bc\u09df\u095e\u212a\u0130\u1100\u1161", "'s"]
    texts = ["a\x1fb", "\u0995\u09df, \u0995", "\u0915\u095e. x", None, ""]
    texts += ["".join(rng.choices(odd, k=rng.randint(1, 20))) for _ in range(3000)]
    ids, ends = packed_ids.WordEncoder(path).encode(texts, 1)
    for text, start, end in zip(texts, np.append(0, ends), ends):
        assert ids[start:end].tolist() == library.encode(text or "", add_special_tokens=False).ids + [1], ascii(text)


def test_vector_duplicates(spark):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(8, 16))
    rows = [(i, (centres[i % 8] + 0.1 * rng.normal(size=16)).tolist(), i % 2) for i in range(300)]
    rows += [(300 + i, rows[3][1], 1) for i in range(5)]
    odd = [(400, None, 1), (401, [0.0] * 16, 1), (402, [1.0, None], 1), (403, [float("nan")] * 16, 1), (404, rows[0][1], None), (405, [], 0)]
    got = {r.vec_id: r for r in vector_duplicates.vector_duplicates(
        spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int")).collect()}
    unit = np.array([v for _, v, _ in rows])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    label = np.array([x for _, _, x in rows])
    near = (unit @ unit.T >= 0.93) & (label[:, None] == label)
    links = near.sum(axis=1) - 1
    found = np.array([got[r[0]].n_links for r in rows])
    assert (found <= links).all() and found.sum() >= 0.9 * links.sum() > 0
    assert all(got[k[0]].n_links == 0 and got[k[0]].kept for k in odd)


def test_vector_duplicates_of_a_rare_length(spark):
    rng = np.random.default_rng(7)
    rows = [(i, rng.normal(size=8).tolist()) for i in range(2000)] + [(2000, [1.0, 2.0, 3.0]), (2001, [1.0, 2.0, 3.1])]
    got = vector_duplicates.vector_duplicates(spark.createDataFrame(rows, "vec_id long, embedding array<double>").selectExpr("*", "1 as label"))
    assert [(r.n_links, r.component_id) for r in got.where("vec_id >= 2000").collect()] == [(1, 2000)] * 2


def test_license_scan(spark):
    texts = ["Released under the MIT License.", "a permit, licensed", None, "", "mit-LICENSE apache\nlicense", "a summit license"]
    rows = license_scan.scan(spark.createDataFrame(list(enumerate(texts)), "id int, text string")).orderBy("id").collect()
    assert [r.base_labels for r in rows] == [["mit"], [], [], [], ["apache", "mit"], []]
    assert [r.labels for r in rows] == [["mit"], [], [], [], ["apache", "mit"], []]
    assert (rows[4].n_words, rows[4].n_base, rows[4].first_word, rows[4].last_word) == (4, 2, 0, 2)
    near = license_scan.scan(spark.createDataFrame([("so: released undr the mit licence!",)], "text string")).first()
    assert near.labels == ["mit"] and near.notices[0].errors == 2 and 0 < near.score < 1


def test_license_phrases_equal_a_word_by_word_search(spark):
    rng = random.Random(11)
    words = ["MIT", "mit", "license", "License", "apache", "general", "public", "other", "é", "mitlicense"]
    texts = [rng.choice([" ", ", ", "\n- "]).join(rng.choices(words, k=rng.randint(0, 60))) for _ in range(200)] + [None, "license"]
    for row in license_scan.scan(spark.createDataFrame(list(enumerate(texts)), "id int, text string")).collect():
        own = ALNUM.findall((texts[row.id] or "").translate(LOW))
        places = [(i, label) for phrase, label in license_scan.PHRASES.items() for i in range(len(own))
                  if own[i:i + len(phrase.split())] == phrase.split()]
        assert (row.n_words, row.n_base) == (len(own), len(places))
        assert (row.first_word, row.last_word) == ((min(places)[0], max(places)[0]) if places else (None, None))
        assert row.base_labels == sorted({label for _, label in places})


def test_every_notice_is_found_once():
    """Notices with random errors, side by side and far apart."""
    rng = random.Random(12)
    scanner = license_scan.Scanner(license_scan.NOTICES)
    for _ in range(60):
        text, planted = "", []
        for _ in range(rng.randint(1, 12)):
            notice, label = rng.choice(list(license_scan.NOTICES.items()))
            letters, errors = list(notice), rng.randint(0, len(notice) // license_scan.CHARACTERS_PER_ERROR)
            for _ in range(errors):
                at = rng.randrange(1, len(letters) - 1)
                letters[at:at + 1] = rng.choice(["", "#", letters[at] + "#"])
            text += rng.choice(["", " ", "; ", " some other words, " * rng.randint(1, 9)])
            planted.append((label, len(text), len(text) + len(letters), errors))
            text += "".join(letters)
        found = scanner.find(text)
        assert len(found) == len(planted), (found, planted)
        for (label, start, end, errors), (wanted, begin, stop, most) in zip(found, planted):
            assert label == wanted and errors <= most and abs(start - begin) <= most and abs(end - stop) <= most
    repeated = "released under the mit license " * 20_000
    assert len(scanner.find(repeated)) == 20_000


def test_nearest_examples_equal_plain_cosine():
    rng = np.random.default_rng(3)
    examples = rng.random((500, 40)) * (rng.random((500, 40)) < 0.15)
    examples[:50] = examples[50:100]  # ties
    examples /= np.maximum(np.linalg.norm(examples, axis=1, keepdims=True), 1e-9)
    owner, term = np.nonzero(examples)
    index = toxicity.Neighbours(owner, term, examples[owner, term], *examples.shape)
    for query in rng.random((100, 40)) * (rng.random((100, 40)) < 0.2):
        own = np.flatnonzero(query)
        found, near = index.nearest(own, query[own], 15)
        cosine = examples @ query
        best = np.sort(cosine[cosine > 0])[::-1][:15]
        assert np.allclose(near, best) and np.allclose(cosine[found], near) and len(set(found)) == len(found)


def test_toxicity_on_held_out_rows(spark):
    rng = random.Random(1)
    words = ["".join(rng.choices("abcdefgh", k=6)) for _ in range(400)]
    rows = [(i, " ".join(rng.choices(words, k=40) + (["zorkish", "zorking"][i % 2:][:1] if i % 5 == 0 else []))) for i in range(600)]
    docs = spark.createDataFrame(rows + [(900, None), (901, "")], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(600)], "doc_id long, toxic int")
    got = toxicity.toxicity_scores(docs, labels).where("held_out and doc_id < 600").collect()
    assert np.mean([r.predicted == int(r.doc_id % 5 == 0) for r in got]) > 0.95
    empty = toxicity.toxicity_scores(docs.limit(0), labels.limit(0))
    assert empty.count() == 0


def test_language_spans(spark):
    texts = {"xx": "kato nemi sulo rati " * 20, "yy": "brgh schtrum pfolz krint " * 20}
    docs = spark.createDataFrame([(i, texts[k], k) for i, k in enumerate(["xx", "yy"] * 20)], "doc_id long, text string, lang string")
    model = language_id.fit(docs)
    mixed = spark.createDataFrame([(texts["xx"] + texts["yy"],), (None,), ("12 !",)], "text string")
    rows = language_id.label(mixed, model).collect()
    assert [(s.language, s.words) for s in rows[0].spans] == [("xx", 80), ("yy", 80)]
    assert [r.language for r in rows[1:]] == ["und", "und"]
