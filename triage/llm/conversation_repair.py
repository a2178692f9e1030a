"""Repair of conversations whose turns are missing, repeated, blank, cut off or out of order.

Faults are found by Spark expressions.  Only one character for each row goes to Python, where the
cheapest edits are searched; the texts stay with Spark, which puts the repaired turns together.
A conversation is repaired as one row, because its order is that of all its turns.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from triage.llm.edit_search import MUST_GO, OTHER_ROLE, repair

BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
SPACE = r"\x20\x09-\x0D"
LEGAL_PAIRS = ["su", "ua", "au"]
REPAIR = T.StructType([T.StructField("cost", T.LongType()), T.StructField("audit", T.StringType()),
                       T.StructField("sources", T.ArrayType(T.IntegerType())), T.StructField("roles", T.ArrayType(T.StringType()))])


@F.pandas_udf(REPAIR)
def cheapest_repair(rows: pd.Series) -> pd.DataFrame:
    return pd.DataFrame([repair(r) for r in rows], columns=["cost", "audit", "sources", "roles"])


def with_faults(rows: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    """One row per conversation with ``rows``: its turns in order, each with its first fault or null."""
    copies = Window.partitionBy(conversation, "role", "text").orderBy(F.col("turn").asc_nulls_first())
    plain = rows.select(F.col(conversation), F.col(turn).alias("turn"), F.coalesce(role, F.lit(" ")).alias("role"), F.coalesce(text, F.lit(" ")).alias("text"))
    # Dealt by conversation once; neither the window nor the grouping needs another shuffle.
    numbered = plain.repartition(conversation).withColumn("seen", F.row_number().over(copies) > 1)
    fault = (F.when(~F.col("text").rlike(f"[^{SPACE}]"), BLANK).when(F.col("seen"), DUPLICATE)
             .when(~F.col("text").rlike(rf"[.!?][{SPACE}]*\z"), TRUNCATED))
    return numbered.groupBy(conversation).agg(F.sort_array(F.collect_list(
        F.struct("turn", "role", "text", "seen", fault.alias("fault")))).alias("rows"))


def repair_conversations(rows: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """One row per conversation: its faults, the cheapest repair and the repaired turns.

    Turns are taken in order (null first, equal ones by role and text); a null role or text is one
    space.  A turn is blank, else a duplicate of an earlier one with the same role and text, else cut
    off if it doesn't end in a full stop, exclamation or question mark.  A repaired conversation
    is empty, or user and assistant take turns from user to assistant, after a system turn or none.

    Columns: the conversation; ``gaps`` (turn numbers missing between the first and last); ``blank``,
    ``duplicate``, ``truncated`` turns; ``illegal`` pairs of neighbours; ``cost`` and ``audit`` (a letter
    for each edit: Keep, Rerole, Delete, Insert); ``repaired`` (role and text of each turn).
    An empty table gives an empty one; other columns are left out.
    """
    chats = with_faults(rows, conversation, turn, role, text)
    initials = F.transform("rows", lambda r: F.substring(r["role"], 1, 1))
    pairs = F.zip_with("initials", F.slice("initials", 2, F.size("initials")), lambda a, b: F.concat(a, b))
    turns = F.array_distinct(F.filter(F.transform("rows", lambda r: r["turn"].cast("long")), lambda t: t.isNotNull()))
    missing = F.array_max("turns") - F.array_min("turns") + 1 - F.size("turns")
    codes = F.array_join(F.transform("rows", _code), "")
    found = (chats.select("*", initials.alias("initials"), turns.alias("turns"))
             .select(conversation, "rows", F.coalesce(missing, F.lit(0)).alias("gaps"),
                     *(_faults(name).alias(name) for name in (BLANK, DUPLICATE, TRUNCATED)),
                     F.size(F.filter(pairs, lambda p: p.isNotNull() & ~p.isin(LEGAL_PAIRS))).cast("long").alias("illegal"),
                     cheapest_repair(codes).alias("repair")))
    repaired = F.zip_with("repair.sources", "repair.roles", lambda row, new_role: F.struct(
        F.coalesce(new_role, F.get("rows", row)["role"]).alias("role"), F.coalesce(F.get("rows", row)["text"], F.lit("")).alias("text")))
    return found.select(conversation, "gaps", BLANK, DUPLICATE, TRUNCATED, "illegal", "repair.cost", "repair.audit", repaired.alias("repaired"))


def _faults(name: str) -> Column:
    return F.size(F.filter("rows", lambda r: r["fault"] == name)).cast("long")


def _code(row: Column) -> Column:
    """What the search has to know of a turn, as one character."""
    initial = F.substring(row["role"], 1, 1)
    known = F.when(initial.isin("s", "u", "a"), initial).otherwise(OTHER_ROLE)
    return (F.when(row["fault"].isin(BLANK, DUPLICATE), MUST_GO).when(row["fault"] == TRUNCATED, F.upper(known)).otherwise(known))
