"""The corpus pipeline on small tables with odd rows. All texts are made up for the test."""

import random

import pytest

import corpus_pipeline
from tessera.session import job_folder


def text(seed, n=80):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghij", k=6)) for _ in range(n))


@pytest.fixture
def folder(spark):
    """A function that writes tables and returns their folder."""
    def write(docs, labels=(), items=()):
        path = job_folder(spark, "pipeline-test")
        rows = [(k, t, "en", "web", len(t) if t is not None else None) for k, t in docs]
        for name, data, schema in (("documents", rows, "doc_id long, text string, lang string, source string, n_chars long"),
                                   ("labels", list(labels), "doc_id long, quality int, toxic int"),
                                   ("benchmark", list(items), "item_id long, text string")):
            spark.createDataFrame(data, schema).write.parquet(f"{path}/{name}.parquet")
        return path
    return write


def stages(spark, path):
    """Ids that each stage leaves."""
    docs, left = spark.read.parquet(f"{path}/documents.parquet"), []
    for number, (_, stage) in enumerate(corpus_pipeline.STAGES):
        docs = corpus_pipeline.stored(stage(spark, docs, path), f"test{number}")
        left.append(sorted((r.doc_id for r in docs.select("doc_id").collect()), key=str))
    return left, docs


def test_nothing_learned_and_repeated_rows(spark, folder):
    docs = [(i, text(i)) for i in range(8)] + [(3, text(3)), (3, text(3)), (None, text(50)), (None, text(50)), (9, None), (10, "")]
    left, tokens = stages(spark, folder(docs))
    assert len(left[0]) == len(docs)
    assert left[1] == left[2] == left[3] == left[4] == sorted([*range(8), 9, 10, None], key=str)
    assert tokens.where("n_tokens > 0").count() == 9


def test_each_stage_decides(spark, folder):
    toxic = [(100 + i, text(100 + i, 30) + " zorkish grumpfel" * 2) for i in range(20)]
    clean = [(i, text(i)) for i in range(30)]
    near = (40, text(1) + " more")
    leaked = (41, text(41) + " " + text(900, 12))
    shared = [(i, f"{text(i)} {text(901, 60)}") for i in (42, 43)]
    labels = [(k, 1, 0) for k, _ in clean[:25]] + [(k, 0, 1) for k, _ in toxic[:15]]
    left, _ = stages(spark, folder([*toxic, *clean, near, leaked, *shared], labels, [(1, text(900, 12))]))
    assert not {k for k, _ in toxic} & set(left[0]) and {k for k, _ in clean} <= set(left[0])
    assert 40 in left[0] and 40 not in left[1] and {1, 41, 42, 43} <= set(left[2])
    assert 41 not in left[3] and {k for k, _ in clean} | {42, 43} == set(left[4])


def test_empty_tables(spark, folder):
    assert corpus_pipeline.run(spark, folder([])).count() == 0
