"""Conversations made fit for outside readers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.functions.columns import TOKEN_PATTERN, tokens

# Runs of letters or digits, and what stands between them.
PIECES = TOKEN_PATTERN + r"|[^\p{L}\p{N}]+"


def deidentified_conversations(messages: DataFrame, clients: DataFrame) -> DataFrame:
    """Every message once, with neutral labels in place of client ids.

    ``clients`` holds the ids (``client_id``, repeats allowed). An id counts in any case, but
    only as a whole run of letters or digits. The first client that a conversation mentions
    is ``CLIENT-1`` in all of its messages, the next one ``CLIENT-2``. Tool calls keep only
    the names of the tools, since their arguments name clients too. Null content stays null.
    """
    rows = messages.dropDuplicates(["msg_id"])
    known = clients.select(F.lower("client_id").alias("client")).distinct()
    said = rows.select("conv_id", "turn", "msg_id", F.posexplode(tokens(F.col("content"))).alias("place", "client"))
    # One row for each client of a message, however often it is named.
    named = (said.groupBy("conv_id", "turn", "msg_id", "client").agg(F.min("place").alias("place"))
             .join(known, "client"))
    first = named.groupBy("conv_id", "client").agg(F.min(F.struct("turn", "msg_id", "place")).alias("first"))
    number = F.row_number().over(Window.partitionBy("conv_id").orderBy("first"))
    labels = first.select("conv_id", "client", F.concat(F.lit("CLIENT-"), number).alias("label"))
    by_message = (named.join(labels, ["conv_id", "client"]).groupBy("msg_id")
                  .agg(F.map_from_entries(F.collect_list(F.struct("client", "label"))).alias("labels")))
    pieces = F.regexp_extract_all("content", F.lit(PIECES), F.lit(0))
    relabelled = F.array_join(F.transform(pieces, lambda p: F.coalesce(F.col("labels")[F.lower(p)], p)), "")
    tools = F.coalesce(F.transform("tool_calls", lambda call: call["name"]), F.array().cast("array<string>"))
    return rows.join(by_message, "msg_id", "left").select(
        "conv_id", "turn", "msg_id", "role",
        F.when(F.col("labels").isNull(), F.col("content")).otherwise(relabelled).alias("content"), tools.alias("tools"))
