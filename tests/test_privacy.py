"""Client ids leave conversations. All conversations are made up for the test."""

from tessera.operators.privacy import deidentified_conversations

MESSAGES = "conv_id long, turn int, msg_id string, role string, content string, tool_calls array<struct<name:string,arguments:string>>"


def test_each_client_has_one_label_in_a_conversation(spark):
    rows = [
        (1, 5, "m3", "assistant", "c17 beats C9;\n\tC17.", [("find", '{"client":"C17"}'), ("find", "{}")]),
        (1, 2, "m2", "user", "Compare C9 and C17, not XC17, C17X, C1７ or C-9!", None),
        (1, 2, "m1", "user", "  is C_17 there?  ", []),
        (2, 1, "n1", "user", "C17_C9", None), (2, 3, "n2", "tool", None, None), (2, 4, "n3", "tool", "", None),
        (3, 1, "o1", "user", "CLIENT-1 is nobody; É1 is", None),
    ]
    clients = spark.createDataFrame([("C17",), ("c17",), ("C9",), ("é1",), ("C555",)], "client_id string")
    got = {r.msg_id: (r.content, r.tools) for r in
           deidentified_conversations(spark.createDataFrame(rows + rows[:2], MESSAGES), clients).collect()}
    assert got == {
        "m1": ("  is C_17 there?  ", []),
        "m2": ("Compare CLIENT-1 and CLIENT-2, not XC17, C17X, C1７ or C-9!", []),
        "m3": ("CLIENT-2 beats CLIENT-1;\n\tCLIENT-2.", ["find", "find"]),
        "n1": ("CLIENT-1_CLIENT-2", []), "n2": (None, []), "n3": ("", []),
        "o1": ("CLIENT-1 is nobody; CLIENT-1 is", []),
    }


def test_no_client_id_is_left(spark, root):
    from tessera.plans.text_jobs import deidentified_conversations as job
    import re
    clients = {r[0].lower() for t in ("holdings", "holdings_history")
               for r in spark.read.parquet(f"{root}/{t}.parquet").select("client_id").distinct().collect()}
    before = {r.msg_id: r.content for r in spark.read.parquet(f"{root}/messages.parquet").select("msg_id", "content").collect()}
    rows = job(spark, root).collect()
    assert len(rows) == len(before) and any("CLIENT-2" in (r.content or "") for r in rows)
    for r in rows:
        words = [w for w in re.findall(r"[^\W_]+", before[r.msg_id] or "")]
        assert not clients & {w.lower() for w in re.findall(r"[^\W_]+", r.content or "")}
        if not clients & {w.lower() for w in words}:
            assert r.content == before[r.msg_id]
