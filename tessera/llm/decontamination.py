"""Find benchmark passages in documents with a prefix-filtered join.

A passage of ten words can only stand where its rarest word stands. So words are ordered
by how often the corpus uses them, only the rarest word of each passage is joined with the
documents, positions rule out passages that would not fit, and the rest is compared word
by word. Everything runs on built-in column functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.llm.graph import stored

WINDOW = 10
CAPITALS, SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
GAPS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
LAST = (1 << 63) - 1


def words(text: Column) -> Column:
    """Words of ASCII letters (lower-cased), digits and all other characters beyond ASCII."""
    parts = F.split(F.translate(text, CAPITALS, SMALL), GAPS)
    return F.coalesce(F.array_remove(parts, ""), F.array().cast("array<string>"))


def contamination(docs: DataFrame, benchmark: DataFrame, key: str = "doc_id", text: str = "text",
                  item: str = "item_id", item_text: str = "text") -> DataFrame:
    """Mark the words of each document that belong to a benchmark passage.

    A passage is ten consecutive words of an item, or the whole item if it has fewer. Adds
    ``n_words``, ``n_hit`` (words inside any occurrence of a passage), ``items`` (sorted
    distinct ids, as text, of the items found) and ``contaminated`` to the rows of
    ``docs``; input columns with these names are replaced. Null or word-free texts hold
    nothing and match nothing; an item with a null id marks words but isn't listed.
    """
    rows = docs.drop("n_words", "n_hit", "items", "contaminated").select(
        F.struct("*").alias("row"), F.coalesce(F.col(key).cast("long"), F.lit(LAST)).alias("id"),
        F.xxhash64(text).alias("print"), F.col(text).alias("text"))
    spoken = rows.select("id", "print", F.posexplode(words(F.col("text"))).alias("at", "word"))

    items = stored(benchmark.select(F.col(item).cast("string").alias("item"), words(F.col(item_text)).alias("words"))
                   .distinct().where("size(words) > 0").withColumn("number", F.monotonically_increasing_id()), "items")
    known = stored(items.select(F.explode("words").alias("word")).distinct(), "vocabulary")
    used = stored(spoken.select("word").join(known, "word").groupBy("word").agg(F.count("*").alias("uses")), "uses")
    # Words that no document uses leave a gap, and passages with a gap can't occur.
    placed = (items.select("number", "item", F.size("words").alias("size"), F.posexplode("words").alias("at", "word"))
              .join(used, "word"))
    starts = placed.select(
        "number", "item", "at", "word", "uses", F.least("size", F.lit(WINDOW)).alias("length"),
        F.explode(F.expr(f"sequence(greatest(0, at - {WINDOW - 1}), least(at, greatest(0, size - {WINDOW})))")).alias("start"))
    passages = (starts.groupBy("number", "item", "start", "length").agg(
        F.sort_array(F.collect_list(F.struct("at", "word"))).alias("words"),
        F.min(F.struct("uses", "word", "at")).alias("rarest"))
        .where("size(words) = length")
        .groupBy(F.array_join("words.word", " ").alias("phrase"), "length", F.col("rarest.word").alias("word"),
                 (F.col("rarest.at") - F.col("start")).alias("lead"))
        .agg(F.collect_set("item").alias("items")))
    passages = stored(passages, "passages")

    seeds = (spoken.join(stored(passages.select("word").distinct(), "seeds"), "word").join(passages, "word")
             .where("at >= lead")
             .groupBy("id", "print").agg(F.collect_set(F.struct(
                 (F.col("at") - F.col("lead")).alias("start"), "length", "phrase", "items")).alias("seeds")))
    found = F.expr("""array_sort(filter(coalesce(seeds, array()), s -> s.start + s.length <= size(words)
        and array_join(slice(words, s.start + 1, s.length), ' ') = s.phrase))""")
    covered = F.expr("""aggregate(found, named_struct('reach', 0, 'hit', 0), (a, s) -> named_struct(
        'reach', greatest(a.reach, s.start + s.length),
        'hit', a.hit + greatest(0, s.start + s.length - greatest(a.reach, s.start)))).hit""")
    # As a generated column, the words are split once; a later filter would else repeat the
    # split for each seed.
    return (rows.join(seeds, ["id", "print"], "left").select("*", F.explode(F.array(words(F.col("text")))).alias("words"))
            .select("row", F.size("words").cast("long").alias("n_words"), found.alias("found"))
            .select("row.*", "n_words", covered.cast("long").alias("n_hit"),
                    F.array_sort(F.array_distinct(F.flatten("found.items"))).alias("items"),
                    (F.size("found") > 0).alias("contaminated")))


def contamination_digests(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Hit words, number of items and a digest of their ids for each document."""
    return contamination(docs.select("doc_id", "text"), benchmark).select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"), "contaminated")
