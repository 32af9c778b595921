"""Earnings-report retrieval: text vectors, the report index, search and near copies.

Search scores are the cosine similarity of token-count vectors. Blocks of questions
are compared with blocks of reports, and only each question's best reports in a block
leave a task: most questions share some common word with most reports, so pairs are never
written out. Dot products and squared norms are integers, so a score does not depend on
summation order.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, FloatType, LongType

from tessera.functions.columns import tokens
from tessera.functions.shared_words import Choice, WordIndex, compare_words, joined_tokens

# Executors need the libraries above, not this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

EMBED_DIM = 256


def _bucket_vector_udf(dim: int):
    """Pandas UDF: unit-length histogram of hashed token buckets (feature hashing).

    Built in a factory so the function and its constants travel to the Python
    workers by value; workers need numpy and pandas, not this package.
    """
    @F.pandas_udf(ArrayType(FloatType()))
    def bucket_vector(buckets: pd.Series) -> pd.Series:
        out = []
        for b in buckets:
            if b is None:
                out.append(None)
                continue
            # Text without tokens gets the first axis, so that it still has a direction.
            v = np.bincount(np.asarray(b if len(b) else [0], dtype=np.int64), minlength=dim).astype(np.float64)
            v /= np.sqrt((v * v).sum())
            out.append(v.astype(np.float32))
        return pd.Series(out)
    return bucket_vector


def embed_text(df: DataFrame, text_col: str, out_col: str = "embedding") -> DataFrame:
    """Add a unit-length float vector of the text's hashed tokens (null for null text).

    Tokens are hashed on the JVM (``xxhash64`` into ``EMBED_DIM`` buckets);
    only the bucket ids cross to Python, in Arrow batches, for the histogram.
    Equal texts always give equal vectors.
    """
    buckets = F.transform(tokens(F.col(text_col)),
                          lambda t: F.pmod(F.xxhash64(t), F.lit(EMBED_DIM)).cast("int"))
    return df.withColumn(out_col, _bucket_vector_udf(EMBED_DIM)(
        F.when(F.col(text_col).isNotNull(), buckets)))


INDEX_COLUMNS = ["doc_id", "ticker", "company", "report_date", "embedding"]
REPORT_COLUMNS = ["doc_id", "ticker", "company", "report_date", "indexed_doc"]


def index_sources(reports: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Split reports into indexable rows, conflicting keys and rows without text.

    Exact copies count once. A ``doc_id`` left with more than one distinct row
    is a key conflict and none of its rows is indexed.
    """
    conflicts = (reports.select(*REPORT_COLUMNS).distinct().groupBy("doc_id").agg(F.count(F.lit(1)).alias("n_rows"))
                 .where(F.col("n_rows") > 1))
    # All rows of a key are equal if the first and the last in order are; so texts are shuffled once only.
    row = F.struct(*REPORT_COLUMNS[1:])
    per_key = reports.groupBy("doc_id").agg(F.min(row).alias("_first"), F.max(row).alias("_row"))
    # Null ids belong to no key.
    unique = per_key.where(F.col("_first").eqNullSafe(F.col("_row")) & F.col("doc_id").isNotNull()).select("doc_id", "_row.*")
    empty = F.col("indexed_doc").isNull() | (F.col("indexed_doc") == "")
    no_text = unique.where(empty).select("doc_id")
    return unique.where(~empty), conflicts, no_text


def build_index(reports: DataFrame) -> DataFrame:
    """One vector per unique, non-empty report key."""
    rows, _, _ = index_sources(reports)
    return embed_text(rows, "indexed_doc").select(*INDEX_COLUMNS)


# Reports are ranked by these integers, and a score is only computed from them.
PRODUCTS = ["dot", "dn2"]


def _exact_order() -> list[Column]:
    """Keys that order scores within a question exactly: the digits of ``dot * dot / dn2``.

    The whole part and 36 decimal places tell any two different fractions apart as long as
    squared lengths stay below 10^18, and equal ones always tie. Texts too long for 64-bit
    products are divided as decimals.
    """
    def quotients(kind: str) -> list[Column]:
        length, step = F.col("dn2").cast(kind), F.lit(10 ** 9).cast(kind)
        rest = (F.col("dot").cast(kind) * F.col("dot").cast(kind)).cast(kind)
        out = []
        for _ in range(5):
            out.append(F.call_function("div", rest, length))
            rest = ((rest % length).cast(kind) * step).cast(kind)
        return out

    short = (F.col("dot") < 3 * 10 ** 9) & (F.col("dn2") < 9 * 10 ** 9)
    return [F.when(short, a).otherwise(b).desc() for a, b in zip(quotients("bigint"), quotients("decimal(38,0)"))]


def _rank_top(scored: DataFrame, qkey: str, k: int) -> DataFrame:
    w = Window.partitionBy(qkey).orderBy(*_exact_order(), F.col("doc_id").asc())
    return (scored.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select(qkey, F.col("rank").cast("int").alias("rank"), "doc_id", "score", *PRODUCTS))


def _with_zero_fill(questions: DataFrame, positive: DataFrame, docs: DataFrame, qkey: str,
                    k: int) -> DataFrame:
    """Add zero-score candidates so a question with fewer than ``k`` matches still gets ``k``.

    Among zero-score reports the smallest ``doc_id`` ranks first, so the ``k``
    smallest ids of the index are the only candidates needed.
    """
    smallest = docs.select("doc_id").orderBy("doc_id").limit(k)
    fill = (questions.select(qkey).withColumn("_k", F.lit(1))
            .join(F.broadcast(smallest.withColumn("_k", F.lit(1))), "_k").drop("_k")
            .join(positive.select(qkey, "doc_id"), [qkey, "doc_id"], "left_anti")
            .select("*", F.lit(0.0).alias("score"), F.lit(0).cast("bigint").alias("dot"), F.lit(1).cast("bigint").alias("dn2")))
    return positive.select(qkey, "doc_id", "score", *PRODUCTS).unionByName(fill)


def _best(texts: np.ndarray, dots: np.ndarray, squares: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` best of some reports in order of id, and all whose rank among them only exact numbers can tell."""
    shared = np.flatnonzero(dots)
    texts, dots, squares = texts[shared], dots[shared], squares[shared]
    if len(texts) > k:
        weights = dots / np.sqrt(squares)
        near = np.flatnonzero(weights >= np.partition(weights, -k)[-k] * (1 - 1e-9))
        near = near[np.lexsort((near, squares[near], dots[near]))]
        # Of reports with equal numbers the first k by id suffice.
        if len(near) > k:
            again = (dots[near[k:]] == dots[near[:-k]]) & (squares[near[k:]] == squares[near[:-k]])
            near = near[np.concatenate([np.ones(k, bool), ~again])]
        texts, dots = texts[near], dots[near]
    return texts, dots


def _best_of_all(k: int) -> Choice:
    """Scores every report that shares a word."""
    def choose(index: WordIndex, words: np.ndarray, n: np.ndarray, square: int) -> tuple[np.ndarray, np.ndarray]:
        dots = index.dots(words, n)
        weights = dots / index.lengths
        # Few reports come near the best, and only these are looked at closely.
        least = np.partition(weights, -k)[-k] * (1 - 1e-9) if len(weights) > k else 0
        near = np.flatnonzero(weights >= least)
        return _best(near, dots[near], index.squares[near], k)
    return choose


def _best_of_likely(k: int) -> Choice:
    """Scores only reports in which a shared word weighs enough; see ``approx_cosine_search``."""
    def choose(index: WordIndex, words: np.ndarray, n: np.ndarray, square: int) -> tuple[np.ndarray, np.ndarray]:
        texts = [index.texts[index.starts[w]:index.starts[w + 1]] for w in words]
        weights = [index.n[index.starts[w]:index.starts[w + 1]] / np.sqrt(index.squares[t]) for w, t in zip(words, texts)]
        most = np.array([w.max() for w in weights])
        share = 0.0
        if common := [t for t in texts if len(t) >= k]:
            rarest = min(common, key=len)
            scores = index.dots_of(rarest, words, n) / np.sqrt(index.squares[rarest])
            # The factor keeps rounding from leaving out a tie.
            share = np.partition(scores, -k)[-k] / (n * most).sum() * (1 - 1e-9)
        likely = np.unique(np.concatenate([t[w >= m * share] for t, w, m in zip(texts, weights, most)]))
        return _best(likely, index.dots_of(likely, words, n), index.squares[likely], k)
    return choose


def _search(questions: DataFrame, qkey: str, qtext: str, docs: DataFrame, dtext: str, k: int, choose: Choice) -> DataFrame:
    asked = questions.select(F.col(qkey).alias("key"), joined_tokens(F.col(qtext)).alias("words")).checkpoint()
    texts = docs.select(F.col("doc_id").alias("id"), joined_tokens(F.col(dtext)).alias("words")).checkpoint()
    found = compare_words(asked, texts, choose)
    scored = found.select(
        F.col("key").alias(qkey), F.col("id").alias("doc_id"), "dot", F.col("id_squares").alias("dn2"),
        (F.col("dot") / F.sqrt(F.col("key_squares").cast("double") * F.col("id_squares").cast("double"))).alias("score"))
    # Read twice below; a checkpoint keeps the texts from being compared again.
    top = _rank_top(scored, qkey, k).checkpoint()
    keys, ids = asked.select(F.col("key").alias(qkey)), texts.select(F.col("id").alias("doc_id"))
    return _rank_top(_with_zero_fill(keys, top, ids, qkey, k), qkey, k).drop(*PRODUCTS)


def cosine_search(questions: DataFrame, qkey: str, qtext: str, docs: DataFrame,
                  dtext: str = "indexed_doc", k: int = 2) -> DataFrame:
    """Exact top-``k`` reports per question by token-count cosine; ties to smaller doc_id.

    ``questions`` and ``docs`` have each key once. Every question is scored against every report
    that shares a token with it; only its best ones in each block of reports are ranked across blocks.
    """
    return _search(questions, qkey, qtext, docs, dtext, k, _best_of_all(k))


def approx_cosine_search(questions: DataFrame, qkey: str, qtext: str, docs: DataFrame,
                         dtext: str = "indexed_doc", k: int = 2) -> DataFrame:
    """Top-``k`` search that scores only reports in which a shared token weighs enough.

    In each block, the reports of the rarest token that at least ``k`` of them have are scored
    first; the ``k``-th best of them is a score the answer can't fall below. If a
    question's tokens all had their largest weight (count / vector length) in one
    report, its score would be the sum of these. A report whose weights all stay
    below the share ``lowest score / sum`` of the largest can't reach the lowest
    score. Every other report is scored exactly over all shared tokens, so no
    answer is lost, however many reports there are.
    """
    return _search(questions, qkey, qtext, docs, dtext, k, _best_of_likely(k))


def companies_named(questions: DataFrame, qkey: str, qtext: str, names: DataFrame) -> DataFrame:
    """``qkey, company``: the companies whose words stand in a question one after another.

    ``names`` holds each company once, as its words joined by spaces. A name within the place
    of a longer one doesn't count. Only runs with as many words as some name has are looked up.
    """
    lengths = sorted(r[0] for r in names.select(F.size(F.split("company", " "))).distinct().collect())
    words = questions.select(qkey, tokens(F.col(qtext)).alias("words"))
    runs = words.select(qkey, "words", F.explode(F.array(*map(F.lit, lengths)).cast("array<int>")).alias("n")).where(
        F.size("words") >= F.col("n"))
    places = (runs.select(qkey, "n", F.posexplode(F.transform(
        F.sequence(F.lit(1), F.size("words") - F.col("n") + 1),
        lambda i: F.array_join(F.slice("words", i, F.col("n")), " "))).alias("start", "company"))
        .join(names, "company").withColumn("end", F.col("start") + F.col("n")))
    before = Window.partitionBy(qkey).orderBy("start", F.col("end").desc()).rowsBetween(Window.unboundedPreceding, -1)
    inside = F.coalesce(F.max("end").over(before) >= F.col("end"), F.lit(False))
    return places.withColumn("_inside", inside).where(~F.col("_inside")).select(qkey, "company").distinct()


def search_quality(questions: DataFrame, qkey: str, qtext: str, docs: DataFrame, hits: DataFrame) -> DataFrame:
    """Whether search finds the companies that each question names, and their newest reports.

    ``hits`` are the ranked results for the questions (``qkey, rank, doc_id``). Questions that
    name no company have no row.
    """
    about = (docs.select("doc_id", "report_date", F.array_join(tokens(F.col("company")), " ").alias("company"))
             .where(F.col("company") != "").checkpoint())
    newest = about.groupBy("company").agg(F.max("report_date").alias("newest"))
    named = companies_named(questions, qkey, qtext, newest.select("company"))
    # Merged: tables of all reports are too large to send to every executor.
    found = (hits.join(about.hint("merge"), "doc_id").join(newest.hint("merge"), "company").join(named, [qkey, "company"])
             .groupBy(qkey).agg(F.min("rank").alias("hit_rank"), F.max(F.col("report_date") == F.col("newest")).alias("newest_found")))
    return (named.groupBy(qkey).agg(F.sort_array(F.collect_list("company")).alias("companies")).join(found, qkey, "left")
            .select(qkey, "companies", "hit_rank", F.coalesce("newest_found", F.lit(False)).alias("newest_found")))


# MinHash banding: 20 bands of 5 hashes. A pair with Jaccard 0.8 becomes a
# candidate with probability 0.9996, one with 0.7 with probability 0.975.
SHINGLE = 5
BANDS = 20
ROWS_PER_BAND = 5


def _shingles(token_col: str) -> F.Column:
    """Distinct runs of ``SHINGLE`` consecutive tokens of an already tokenized column.

    The tokens must be a column, not an expression: the lambda reads them once
    per position, and an expression there would re-tokenize the whole text
    every time.
    """
    t = F.col(token_col)
    return F.array_distinct(F.transform(
        F.sequence(F.lit(1), F.size(t) - SHINGLE + 1),
        lambda i: F.concat_ws(" ", F.slice(t, i, SHINGLE))))


def _band_keys_udf(bands: int, rows: int):
    """Pandas UDF: MinHash signature of 64-bit shingle hashes, folded to one key per band.

    Hash functions are splitmix64 finalizers of the hash xor a fixed random
    seed; everything the UDF needs is captured here and shipped by value.
    """
    seeds = np.random.default_rng(20240101).integers(
        0, np.iinfo(np.int64).max, bands * rows, dtype=np.int64).astype(np.uint64)
    band_seeds = np.random.default_rng(20240102).integers(
        0, np.iinfo(np.int64).max, rows, dtype=np.int64).astype(np.uint64)

    def mix(z):
        with np.errstate(over="ignore"):
            z = (z ^ (z >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
            z = (z ^ (z >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
            return z ^ (z >> np.uint64(31))

    @F.pandas_udf(ArrayType(LongType()))
    def band_keys(hashes: pd.Series) -> pd.Series:
        out = []
        for h in hashes:
            if h is None or len(h) == 0:
                out.append(None)
                continue
            x = np.asarray(h, dtype=np.int64).astype(np.uint64)
            sig = mix(x[None, :] ^ seeds[:, None]).min(axis=1).reshape(bands, rows)
            with np.errstate(over="ignore"):
                keys = mix((sig * band_seeds[None, :]).sum(axis=1, dtype=np.uint64))
            out.append(keys.astype(np.int64))
        return pd.Series(out)
    return band_keys


def near_duplicates(reports: DataFrame, threshold: float = 0.7) -> DataFrame:
    """Pairs of report keys whose 5-token shingle sets have Jaccard >= ``threshold``.

    Identical texts are first collapsed to one unit, so copies never blow up the
    LSH buckets. Shingles are hashed to 64 bits on the JVM; the MinHash
    signature (100 hash functions, 20 bands of 5) is computed with vectorized
    numpy in Arrow batches. Distinct texts meet only when a band matches, and
    every candidate pair is verified with the exact Jaccard of its shingle sets.
    """
    texts = (reports.select("doc_id", "indexed_doc").distinct()
             .where(F.size(tokens(F.col("indexed_doc"))) >= SHINGLE)
             .select("doc_id", F.sha2(F.col("indexed_doc"), 256).alias("unit"), "indexed_doc")
             .checkpoint())
    units = (texts.groupBy("unit").agg(F.first("indexed_doc").alias("indexed_doc"))
             .withColumn("_tok", tokens(F.col("indexed_doc")))
             .withColumn("_sh", _shingles("_tok"))
             .select("unit", F.array_distinct(F.transform("_sh", lambda s: F.xxhash64(s)))
                     .alias("sh"))
             .checkpoint())
    band_keys = _band_keys_udf(BANDS, ROWS_PER_BAND)
    bands = units.select("unit", F.posexplode(band_keys("sh")).alias("band", "bucket"))
    b2 = bands.select(F.col("unit").alias("unit_b"), "band", "bucket")
    # Merged throughout: these tables grow with the reports and must not pass through the driver.
    cand = (bands.join(b2.hint("merge"), ["band", "bucket"]).where(F.col("unit") < F.col("unit_b"))
            .select(F.col("unit").alias("unit_a"), "unit_b").distinct())
    sa = units.select(F.col("unit").alias("unit_a"), F.col("sh").alias("sa"))
    sb = units.select(F.col("unit").alias("unit_b"), F.col("sh").alias("sb"))
    inter = F.size(F.array_intersect("sa", "sb"))
    union = F.size("sa") + F.size("sb") - inter
    verified = (cand.join(sa.hint("merge"), "unit_a").join(sb.hint("merge"), "unit_b")
                .select("unit_a", "unit_b", (inter / union).alias("jaccard"))
                .where(F.col("jaccard") >= threshold))
    same = (texts.select(F.col("unit").alias("unit_a")).distinct()
            .select("unit_a", F.col("unit_a").alias("unit_b"), F.lit(1.0).alias("jaccard")))
    unit_pairs = verified.unionByName(same)
    da = texts.select(F.col("unit").alias("unit_a"), F.col("doc_id").alias("d1"))
    db = texts.select(F.col("unit").alias("unit_b"), F.col("doc_id").alias("d2"))
    docs = (unit_pairs.join(da.hint("merge"), "unit_a").join(db.hint("merge"), "unit_b")
            .where(F.col("d1") != F.col("d2"))
            .select(F.least("d1", "d2").alias("doc_a"), F.greatest("d1", "d2").alias("doc_b"),
                    "jaccard"))
    return docs.groupBy("doc_a", "doc_b").agg(F.max("jaccard").alias("jaccard"))
