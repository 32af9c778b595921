"""Report change log: the net effect of each key's last change.

The log is not in commit order and may repeat rows; the last change of a key is
its greatest ``commit_version``, found with a ``max`` over an ordering struct
(combined map-side, so a key changed many times costs no sort).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CHANGE_FIELDS = ["ticker", "company", "report_date", "indexed_doc"]


def last_changes(changes: DataFrame) -> DataFrame:
    """Last change per doc_id, ignoring pre-images: doc_id, change_type, fields, commit_version."""
    c = changes.where(F.col("change_type") != "update_preimage").distinct()
    last = c.groupBy("doc_id").agg(F.max(F.struct(
        "commit_version", "commit_ts", "change_type", *CHANGE_FIELDS)).alias("_l"))
    return last.select("doc_id", F.col("_l.change_type").alias("change_type"),
                       *[F.col("_l")[f].alias(f) for f in CHANGE_FIELDS],
                       F.col("_l.commit_version").alias("commit_version"))


def net_changes(reports: DataFrame, changes: DataFrame) -> DataFrame:
    """Inserted, updated or deleted per changed key, judged against the current reports."""
    existing = reports.select("doc_id").distinct().withColumn("_exists", F.lit(True))
    last = last_changes(changes).join(existing, "doc_id", "left")
    exists = F.coalesce(F.col("_exists"), F.lit(False))
    is_delete = F.col("change_type") == "delete"
    kind = (F.when(is_delete & exists, "deleted").when(~is_delete & exists, "updated")
            .when(~is_delete, "inserted"))
    out = last.withColumn("_kind", kind).where(F.col("_kind").isNotNull())
    deleted = F.col("_kind") == "deleted"
    return out.select("doc_id", F.col("_kind").alias("change_type"),
                      *[F.when(~deleted, F.col(f)).alias(f) for f in CHANGE_FIELDS],
                      "commit_version")


def snapshot_diff(old: DataFrame, new: DataFrame, key: list[str],
                  values: list[str]) -> DataFrame:
    """Rows that differ between two snapshots of a table with a unique ``key``.

    A full outer join on the key, with values compared null-safely: a key only
    in ``new`` is ``insert``, only in ``old`` is ``delete``, in both with any
    value changed is ``update``. Inserted and updated rows carry the new
    values, deleted rows the old ones. Both snapshots are shuffled once on the
    key; nothing is gathered per key.
    """
    o = old.select(*key, *[F.col(v).alias(f"_old_{v}") for v in values]).withColumn("_o", F.lit(True))
    n = new.select(*key, *[F.col(v).alias(f"_new_{v}") for v in values]).withColumn("_n", F.lit(True))
    joined = o.join(n, key, "full_outer")
    same = F.lit(True)
    for v in values:
        same = same & F.col(f"_old_{v}").eqNullSafe(F.col(f"_new_{v}"))
    kind = (F.when(F.col("_o").isNull(), "insert").when(F.col("_n").isNull(), "delete")
            .when(~same, "update"))
    out = joined.withColumn("change_type", kind).where(F.col("change_type").isNotNull())
    pick = [F.when(F.col("change_type") == "delete", F.col(f"_old_{v}"))
            .otherwise(F.col(f"_new_{v}")).alias(v) for v in values]
    return out.select(*key, "change_type", *pick)


def apply_last_changes(reports: DataFrame, changes: DataFrame) -> DataFrame:
    """The reports after each changed key's last change (deletes removed)."""
    last = last_changes(changes)
    untouched = reports.join(last.select("doc_id"), "doc_id", "left_anti")
    kept = last.where(F.col("change_type") != "delete").select("doc_id", *CHANGE_FIELDS)
    return untouched.select("doc_id", *CHANGE_FIELDS).unionByName(kept)
