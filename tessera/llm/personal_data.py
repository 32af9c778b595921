r"""Personal data in texts: fixed forms, and identifiers that are found by their context.

E-mail and IP addresses, card and phone numbers have forms that regular expressions find.
These are the seeds. The two words before a seed are a pattern, and so are the two words
before any other token with a digit. A pattern that mostly stands before known identifiers of
one kind is trusted, an unknown token that trusted patterns vouch for becomes known, and that
in turn makes more patterns trusted, until nothing new is found. So once "direct line:" has
stood before enough phone numbers, "direct line: 555-0199" is found as well.

All steps are built-in Spark functions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.graph import stored

KINDS = ("email", "ip", "card", "phone")
# Each form with a cheap test that most texts fail. Where a run of characters can only match
# as a whole, it is never tried again from within, so that long runs take linear time.
FORMS = {
    "email": ("@", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"),
    "ip": (r"[0-9]\.[0-9]", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++"),
    "card": (r"[0-9](?:[ -]?[0-9]){12}", r"[0-9](?:[ -]?[0-9])++"),
    "phone": (r"\+[0-9]", r"\+[0-9][ ().0-9-]+[0-9]"),
    "other": (r"[0-9]", r"(?<!\S)[^\s0-9]*+[0-9]\S*+"),
}
AROUND = ".,;:!?()[]\"''"
# A pattern is two words within this many characters, and after the match before.
CONTEXT = 80
# Share of a pattern's different fillers that are known, counting one unknown filler more.
TRUSTED = 0.5
# How sure all trusted patterns together must be of a new identifier.
ACCEPTED = 0.75


PIECE = "array<struct<kind:string,value:string,gap:bigint,before:string>>"


def _pieces(kind: str) -> Column:
    """All matches of a form, each with the length and the end of the text between it and the one before."""
    test, form = FORMS[kind]
    gaps = F.transform(F.split("__text", form, -1), lambda g: F.struct(
        F.length(g).alias("size"), F.right(g, F.lit(CONTEXT)).alias("end")))
    found = F.regexp_extract_all("__text", F.lit(form), F.lit(0))
    pieces = F.zip_with(found, F.slice(gaps, 1, F.size(found)), lambda value, gap: F.struct(
        F.lit(kind).alias("kind"), value.alias("value"), gap["size"].alias("gap"), gap["end"].alias("before")))
    has = F.contains("__text", F.lit(test)) if kind == "email" else F.col("__text").rlike(test)
    return F.when(has, pieces.cast(PIECE)).otherwise(F.array().cast(PIECE))


def _valid() -> Column:
    """Whether a match has the right numbers for its kind."""
    def small(part):
        digits = F.ltrim(part, F.lit("0"))
        return (F.length(digits) < 3) | (F.length(digits) == 3) & (digits <= "255")

    digits = F.regexp_replace("value", "[^0-9]", "")
    doubled = F.translate(digits, "0123456789", "0246813579")  # with both digits of 10 .. 18 added up
    luhn = F.aggregate(F.sequence(F.lit(1), F.length(digits)), F.lit(0), lambda total, i: total + F.substring(
        F.when(i % 2 == 1, digits).otherwise(doubled), -i, F.lit(1)).cast("int")) % 10 == 0
    return (F.when(F.col("kind") == "ip", F.forall(F.split("value", r"\."), small))
            .when(F.col("kind") == "card", F.when(F.length(digits).between(13, 19), luhn).otherwise(False))
            .when(F.col("kind") == "phone", F.length(digits).between(9, 15)).otherwise(True))


def _occurrences(found: DataFrame) -> DataFrame:
    """Valid seeds, and tokens with a digit outside of them: (row, kind, value, start, end, pattern)."""
    before = Window.partitionBy("row", "kind").orderBy("place").rowsBetween(Window.unboundedPreceding, 0)
    bare = F.ltrim("value", F.lit(AROUND))
    other = F.col("kind") == "other"
    words = F.filter(F.split(F.lower("before"), r"\s+"), lambda w: w != "")
    each = (found.select("row", F.posexplode("pieces").alias("place", "piece")).select("row", "place", "piece.*")
            .withColumn("end", F.sum(F.col("gap") + F.length("value")).over(before)).where(_valid())
            .withColumn("start", F.col("end") - F.length(F.when(other, bare).otherwise(F.col("value"))))
            .withColumn("value", F.when(other, F.rtrim(bare, F.lit(AROUND))).otherwise(F.col("value")))
            .withColumn("end", F.col("start") + F.length("value"))
            .withColumn("pattern", F.when(F.size(words) > 1, F.concat_ws(" ", F.slice(words, -2, 2)))))
    # A token is free if earlier seeds end before it and later ones start behind it.
    row, earlier = Window.partitionBy("row"), (Window.unboundedPreceding, -1)
    up, down = (row.orderBy(*order).rowsBetween(*earlier) for order in (("start", "end"), (F.desc("start"), F.desc("end"))))
    free = (F.coalesce(F.max(F.when(~other, F.col("end"))).over(up), F.lit(0)) <= F.col("start")) & (
        F.coalesce(F.min(F.when(~other, F.col("start"))).over(down), F.col("end")) >= F.col("end"))
    return (each.withColumn("free", free).where(~other | F.col("free") & F.col("pattern").isNotNull() & (F.col("value") != ""))
            .select("row", "kind", "value", "start", "end", "pattern"))


def learn(found: DataFrame, trusted: float = TRUSTED, accepted: float = ACCEPTED) -> tuple[DataFrame, DataFrame]:
    """Trusted patterns (pattern, kind, trust) and the new identifiers they vouch for (value, kind).

    ``found`` has (kind, value, pattern) of each occurrence, with kind "other" for unknown
    tokens. A pattern's trust in a kind is the share of its different fillers that are known to
    be of that kind. The trust of several patterns in one token adds up like independent evidence.
    """
    edges = found.where("pattern is not null").groupBy("pattern", "value").agg(F.max(F.col("kind") == "other").alias("open"))
    # Only patterns with both known and unknown fillers can teach anything.
    sizes = edges.groupBy("pattern").agg(F.count("*").alias("fillers"), F.count_if("open").alias("n_open")).where("n_open > 0")
    edges = stored(edges.join(sizes.select("pattern", "fillers"), "pattern"), "edges")
    known = found.where("kind != 'other'").select("value", "kind").distinct()
    new = known.limit(0)
    while True:
        patterns = (edges.join(known.union(new), "value").groupBy("pattern", "kind")
                    .agg((F.count("*") / (F.first("fillers") + 1)).alias("trust")).where(F.col("trust") >= trusted))
        patterns = stored(patterns, "patterns")
        votes = (edges.where("open").join(patterns, "pattern").groupBy("value", "kind")
                 .agg((1 - F.exp(F.sum(F.log(1 - F.col("trust"))))).alias("sure")).where(F.col("sure") >= accepted - 1e-9)
                 .groupBy("value").agg(F.max_by("kind", F.struct("sure", "kind")).alias("kind")))
        more = stored(votes.join(new, "value", "left_anti"), "identifiers")
        if more.isEmpty():
            return patterns, new
        new = new.union(more)


def personal_data(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Find personal data in every whole text.

    Returns per row its key, ``seeds`` and ``spans``: arrays of (kind number, start, end, kind),
    in that order, with positions in characters and the end exclusive. ``seeds`` holds the matches
    of the fixed forms, leftmost first and without overlap within a kind; ``spans`` also holds
    identifiers found by context, which never overlap a seed. Null and empty texts have neither.
    Rows that repeat a key, or have none, keep their own results.
    """
    pieces = F.concat(*(_pieces(kind) for kind in FORMS))
    found = stored(docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("__text"))
                   .select(F.monotonically_increasing_id().alias("row"), "key", pieces.alias("pieces")), "matches")
    each = stored(_occurrences(found.where("size(pieces) > 0")), "occurrences")
    patterns, new = learn(each)
    taught = (each.where("kind = 'other'").drop("kind").join(new, "value").join(patterns, ["pattern", "kind"])
              .select("row", "kind", "start", "end", F.lit(False).alias("seed")))
    span = F.struct(F.array_position(F.lit(list(KINDS)), F.col("kind")).cast("int").alias("number"), "start", "end", "kind")
    spans = (each.where("kind != 'other'").select("row", "kind", "start", "end", F.lit(True).alias("seed")).union(taught)
             .groupBy("row").agg(F.sort_array(F.collect_list(F.when(F.col("seed"), span))).alias("seeds"),
                                 F.sort_array(F.collect_list(span)).alias("spans")))
    none = F.array().cast(spans.schema["spans"].dataType)
    return found.select("row", "key").join(spans, "row", "left").select(
        F.col("key").alias(key), F.coalesce("seeds", none).alias("seeds"), F.coalesce("spans", none).alias("spans"))


def personal_data_digests(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: how many seeds of each kind, a hash of their places, and all spans as text."""
    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    counts = [F.expr(f"cast(size(filter(seeds, s -> s.kind = '{kind}')) as long) as n_{kind}") for kind in KINDS]
    return personal_data(docs, key, text).select(
        key, *counts, F.sha2(listed("seeds"), 256).alias("base_sha256"), listed("spans").alias("spans"))
