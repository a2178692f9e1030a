"""Shards and source mixtures on small made-up tables."""

from pyspark.sql import functions as F

from triage.llm.mixture import alternating_schedule, in_training_order, mix_sources
from triage.llm.shards import assign_shards

ROWS = [(i, "word " * (i % 40 + 1), f"s{i % 3}" if i % 7 else None) for i in range(400)] + [(900, None, "s1"), (901, "", "s2")]
DOCS = "doc_id long, text string, source string"


def test_shards_split_only_where_they_are_too_large(spark):
    docs = spark.createDataFrame(ROWS + [(1000, "x" * 9000, "s0")], DOCS)
    rows = assign_shards(docs, max_bytes=4000).withColumn("n", F.coalesce(F.octet_length("text"), F.lit(0))).collect()
    sizes, counts = {}, {}
    for r in rows:
        sizes[r["shard"]] = sizes.get(r["shard"], 0) + r["n"]
        counts[r["shard"]] = counts.get(r["shard"], 0) + 1
    assert len(rows) == len(ROWS) + 1
    assert all(sizes[s] <= 4000 or counts[s] == 1 for s in sizes)
    assert not any(a != b and b.startswith(a) for a in sizes for b in sizes)
    parents = {s[:-1] for s in sizes if s}
    assert all(sum(n for s, n in sizes.items() if s.startswith(p)) > 4000 for p in parents)
    assert {r["shard"] for r in assign_shards(docs).collect()} == {""} and assign_shards(docs.limit(0)).count() == 0


def test_mixture_meets_targets_and_repeats_documents_in_order(spark):
    docs = spark.createDataFrame(ROWS, DOCS)
    mixed = mix_sources(docs, alternating_schedule(docs)).collect()
    sizes, taken, target = {}, {}, {}
    for r in mixed:
        m = r["mixture"]
        assert m["size"] == len((r["text"] or "").split()) and 0 <= m["taken"] <= 3 * m["size"]
        assert len(m["positions"]) == -(-m["taken"] // m["size"]) if m["size"] else not m["positions"]
        assert all(0 <= p < 1 for p in m["positions"])
        sizes[r["source"]] = sizes.get(r["source"], 0) + m["size"]
        taken[r["source"]] = taken.get(r["source"], 0) + m["taken"]
        target[r["source"]] = m["target"]
    weights = {"s0": 1, "s1": 2, "s2": 3, None: 1}
    left, free, expected = sum(sizes.values()), set(sizes), {}
    while free:
        level = left / sum(weights[s] for s in free)
        full = {s for s in free if level * weights[s] > 3 * sizes[s]}
        for s in full or free:
            expected[s] = 3 * sizes[s] if full else level * weights[s]
        left, free = left - sum(expected[s] for s in full), free - full if full else set()
    assert all(abs(target[s] - expected[s]) < 1e-6 and abs(taken[s] - target[s]) <= 0.5 for s in sizes)
    assert in_training_order(docs).count() == sum(len(r["mixture"]["positions"]) for r in mixed)
    assert in_training_order(docs).columns == docs.columns and in_training_order(docs.limit(0)).count() == 0


def test_no_operator_loses_a_column_whose_name_it_uses_itself(spark):
    from datetime import date

    from triage.llm.page_text import extract_text
    from triage.llm.url_lists import match_url_lists

    names = ["_size", "_order", "_block", "_source", "_before", "_target", "_reached", "_position", "_cell", "_depth", "_host", "_fixed", "_url", "_day"]
    own = {n: i for i, n in enumerate(names)}
    docs = spark.createDataFrame(ROWS[:20], DOCS).withColumns({n: F.lit(i) for n, i in own.items()})
    pages = docs.selectExpr("*", "concat('http://a.example/', doc_id) AS url", "text AS html", "timestamp'2025-01-02' AS fetched_at").drop("text")
    changes = spark.createDataFrame([("spam", "a.example", date(2025, 1, 1), True)], "list string, entry string, changed_on date, listed boolean")
    for result in (mix_sources(docs, alternating_schedule(docs)), in_training_order(docs), assign_shards(docs), extract_text(pages), match_url_lists(pages, changes)):
        rows = result.collect()
        assert len(rows) >= 20 and all({n: r[n] for n in names} == own for r in rows)
