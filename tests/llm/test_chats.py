"""Chat formatting and conversation repair on small made-up chats."""

import random
from functools import lru_cache

import pytest
from pyspark.sql import functions as F

from triage.llm import edit_search as search
from triage.llm.chat_format import canonical_turns, escape, format_chats, joined, learned_text, read_turns, unescape
from triage.llm.conversation_repair import repair_conversations

CHATS = """id long, messages array<struct<role:string,content:string>>, conversations array<struct<`from`:string,value:string>>,
 system string, prompt string, response string, instruction string, output string, extra string"""


def chat(number, **given):
    return (number, *(given.get(c) for c in ("messages", "conversations", "system", "prompt", "response", "instruction", "output", "extra")))


def test_each_layout_gives_its_turns(spark):
    # Made-up chats in different layouts.
    rows = [chat(1, messages=[("system", "Be kind."), ("user", "Hi"), ("assistant", None)], extra="x"),
            chat(2, conversations=[("human", "Hi"), ("gpt", "Hello"), ("tool", "1")]),
            chat(3, prompt="Hi", response="Hello", system="Be kind."), chat(4, prompt="Hi", response=""),
            chat(5, instruction="Add 1 and 1", output="2"), chat(6, messages=[]), chat(7, messages=[(None, None)]),
            chat(8, prompt="Hi"), chat(9), chat(10, messages=[("user", "Hi")], prompt="Hi", response="Hello")]
    got = {r.id: (r.layout, r.turns and [tuple(t) for t in r.turns]) if r.turns is not None else (r.layout, None)
           for r in canonical_turns(spark.createDataFrame(rows, CHATS)).collect()}
    hello = [("user", "Hi"), ("assistant", "Hello")]
    assert got == {1: ("messages", [("system", "Be kind."), ("user", "Hi"), ("assistant", "")]), 2: ("shares", hello + [("tool", "1")]),
                   3: ("prompt", [("system", "Be kind."), *hello]), 4: ("prompt", [("user", "Hi"), ("assistant", "")]),
                   5: ("instruction", [("user", "Add 1 and 1"), ("assistant", "2")]), 6: ("messages", []), 7: ("messages", [("", "")]),
                   8: (None, None), 9: (None, None), 10: (None, None)}


def test_tables_with_few_columns_or_clashing_names_keep_them(spark):
    plain = spark.createDataFrame([("Hi", "Hello", 1, "a", "b", "c")], "prompt string, response string, turns int, layout string, segments string, _layout string")
    row = format_chats(plain).first().asDict()
    assert row["layout"] == "prompt" and len(row["segments"]) == 6
    assert [row[c] for c in ("input_turns", "input_layout", "input_segments", "_layout", "prompt")] == [1, "a", "b", "c", "Hi"]
    assert format_chats(spark.range(2)).where("turns IS NULL AND segments IS NULL").count() == 2
    assert format_chats(plain.limit(0)).count() == 0


def test_formatted_chats_read_back_whatever_they_say(spark):
    draw = random.Random(7)
    # Bits of the template's own markers, put together at random to confuse it.
    bits = ["<turn>", "<turn:says>", "</turn>\n", "</turn", "\\", "\\\\", "<", "\\<\\turn>", "\n", "é😀", "", "$1", "assistant"]
    rows = [chat(n, messages=[(draw.choice(["user", "assistant", "<turn:says>", "\\"]), "".join(draw.choices(bits, k=draw.randint(0, 8))))
                              for _ in range(draw.randint(0, 6))]) for n in range(300)]
    rows.append(chat(999, messages=[("user", "x" * 2_000_000), ("assistant", "\\" * 500_000)]))
    chats = format_chats(spark.createDataFrame(rows, CHATS)).select("id", "messages", "segments")
    read = chats.select("id", "messages", read_turns(joined(F.col("segments"))).alias("turns"), learned_text(F.col("segments")).alias("learned"))
    for r in read.collect():
        assert [tuple(t) for t in r.turns] == [tuple(m) for m in r.messages]
        assert r.learned == "".join(m.content for m in r.messages if m.role == "assistant")
    texts = spark.createDataFrame([("".join(draw.choices(bits, k=9)),) for _ in range(200)], "t string").withColumn("e", escape(F.col("t")))
    assert texts.where((unescape(F.col("e")) != F.col("t")) | F.col("e").contains("<turn") | F.col("e").contains("</turn")).count() == 0


# ---------------------------------------------------------------- repair

def every_way(rows):
    """Least (cost, audit) over all audits with at most two inserts in a row."""
    @lru_cache(None)
    def onward(at, state, inserts):
        found = [(0, "")] if at == len(rows) and state in search.ENDS else []
        for letter, cost, (then, after) in search.edits_from(rows, (at, state)):
            rest = onward(then, after, inserts + 1 if letter == "I" else 0) if letter != "I" or inserts < 2 else None
            if rest:
                found.append((cost + rest[0], letter + rest[1]))
        return min(found) if found else None
    return onward(0, search.NOTHING, 0)


def test_search_finds_the_first_of_the_cheapest_audits():
    draw = random.Random(2)
    for size in range(12):
        for _ in range(150):
            rows = "".join(draw.choices("suaoSUAOx", k=size))
            assert search.cheapest_audit(rows) == every_way(rows), rows


@pytest.mark.parametrize("rows,cost,audit", [
    ("", 0, ""), ("sua", 0, "KKK"), ("s", 2, "D"), ("u", 2, "D"), ("uu", 1, "KR"), ("au", 2, "RR"), ("x", 2, "D"), ("uaU", 2, "KKD"),
    ("uaua" * 6 + "a" + "ua" * 6, 2, None)])
def test_known_repairs(rows, cost, audit):
    got = search.cheapest_audit(rows)
    assert got[0] == cost and audit in (None, got[1])


def test_long_conversations_are_repaired_in_order():
    rows = "ua" * 20_000 + "u" + "ua" * 5_000
    cost, audit, sources, roles = search.repair(rows)
    assert cost == 2 and audit.count("D") == 1 and len(sources) == 50_000 and set(roles) == {None}
    assert sources == sorted(sources)


def test_conversations_are_described_and_repaired(spark):
    # Made-up conversations with faults.
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi."), (1, 2, "assistant", "Hello!"), (1, 2, "assistant", "Hello!"),
            (1, 5, "user", " \t\n"), (1, 6, "user", "And then"), (1, 7, "user", "Why? "), (1, 8, "assistant", "So."),
            (2, None, None, None), (3, 4, "tool", "Yes."), (3, 9, "Assistant", "No.\u2028"), (None, 1, "user", "Hi.")]
    table = spark.createDataFrame([(*r, "kept out") for r in rows], "conv_id long, turn int, role string, text string, seen string")
    got = {r.conv_id: r for r in repair_conversations(table).collect()}
    one = got[1]
    assert (one.gaps, one.blank, one.duplicate, one.truncated, one.illegal, one.cost, one.audit) == (2, 1, 1, 1, 3, 6, "KKKDDDKK")
    assert [tuple(t) for t in one.repaired] == [("system", "Be kind."), ("user", "Hi."), ("assistant", "Hello!"), ("user", "Why? "), ("assistant", "So.")]
    assert (got[2].gaps, got[2].blank, got[2].audit, got[2].repaired) == (0, 1, "D", [])
    assert (got[3].gaps, got[3].truncated, got[3].illegal, got[3].cost, got[3].audit) == (4, 1, 1, 4, "DD")
    assert got[None].audit == "D"
    assert repair_conversations(table.limit(0)).count() == 0


def test_columns_may_have_other_names(spark):
    table = spark.createDataFrame([(1, t, role, f"{t}.") for t, role in enumerate(["user", "assistant"] * 2)], "c long, n int, who string, said string")
    row = repair_conversations(table, "c", "n", "who", "said").first()
    assert (row.c, row.audit) == (1, "KKKK") and [t.text for t in row.repaired] == ["0.", "1.", "2.", "3."]


def test_inserted_turns_come_from_no_row():
    assert search.repaired_turns("aa", "IKIK") == ([-1, 0, -1, 1], ["user", None, "user", None])
