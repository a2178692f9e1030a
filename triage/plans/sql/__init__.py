"""Reference SQL for the queries whose result SQL can state exactly.

Each ``<query>.sql`` computes, over the tables registered as views under
their own names, what the query of the same name returns.  They are written
for DuckDB and serve as independent checks of the Spark jobs.
"""

from __future__ import annotations

from importlib import resources

# Spark's default English stop-word list (StopWordsRemover), one word per
# line in its own order; statements that need it say {{STOP_WORDS}}.
STOP_WORDS_FILE = "english_stop_words.txt"
# CTEs that hash each term the way the featurizer does; statements that
# bucket terms say {{MURMUR3_TERM_BUCKET}} after defining distinct_terms.
MURMUR3_FILE = "murmur3_term_bucket.sqlpart"


def names() -> list[str]:
    return sorted(p.name[:-4] for p in resources.files(__package__).iterdir()
                  if p.name.endswith(".sql"))


def stop_words() -> list[str]:
    text = resources.files(__package__).joinpath(STOP_WORDS_FILE).read_text(encoding="utf-8")
    return [w for w in text.split("\n") if w]


def load(name: str) -> str:
    sql = resources.files(__package__).joinpath(f"{name}.sql").read_text(encoding="utf-8")
    if "{{MURMUR3_TERM_BUCKET}}" in sql:
        part = resources.files(__package__).joinpath(MURMUR3_FILE).read_text(encoding="utf-8")
        body = "\n".join(line for line in part.splitlines() if not line.startswith("--"))
        sql = sql.replace("{{MURMUR3_TERM_BUCKET}}", body)
    if "{{STOP_WORDS}}" in sql:
        quoted = ", ".join("'" + w.replace("'", "''") + "'" for w in stop_words())
        sql = sql.replace("{{STOP_WORDS}}", f"[{quoted}]")
    return sql
