"""Judge page captures by the URL list entries that were active when they were fetched.

Lists change: entries are added, removed and added again.  The dated changes of an
entry become intervals in which it is valid, and an as-of join finds, for each capture,
the entries whose interval holds its fetch date.  So a crawl can be filtered as it would
have been at the time, and filtering it again gives the same result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from triage.llm.tables import hide

FOREVER = "9999-12-31"


def entry_intervals(changes: DataFrame) -> DataFrame:
    """Intervals in which list entries are valid: ``list``, ``entry``, ``valid_from``, ``valid_to`` (exclusive).

    ``changes`` has ``list``, ``entry``, ``changed_on`` (date) and ``listed`` (true: added,
    false: removed).  Of several changes on one day an addition wins.  Repeated changes
    count once; rows with a null in any of these columns say nothing.  Entries are compared
    in lower case, without white space around them or a slash at the end.
    """
    entry = F.rtrim(F.lower(F.trim("entry")), F.lit("/"))
    # One row for each day at most, so even an entry with countless changes is a short series.
    daily = (changes.select("list", entry.alias("entry"), F.col("changed_on").cast("date").alias("valid_from"), "listed")
             .dropna().where("entry != ''").groupBy("list", "entry", "valid_from").agg(F.max("listed").alias("listed")))
    order = Window.partitionBy("list", "entry").orderBy("valid_from")
    until = F.coalesce(F.lead("valid_from").over(order), F.lit(FOREVER).cast("date"))
    return daily.withColumn("valid_to", until).where("listed").drop("listed")


def url_keys(url: Column) -> Column:
    """All entries that would cover a URL: its host and the domains above, and its folders and page.

    ``http://a.example.com/x/y?q`` gives ``a.example.com``, ``example.com``, ``com``,
    ``a.example.com/x`` and ``a.example.com/x/y``.  A null or unusual URL gives none.
    """
    pattern = r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)(?::\d*)?([^?#]*)"
    host = F.lower(F.regexp_extract(url, pattern, 1))
    labels = F.split(host, r"\.")
    folders = F.array_remove(F.split(F.lower(F.regexp_extract(url, pattern, 2)), "/"), "")
    domains = F.transform(labels, lambda _, i: F.array_join(F.slice(labels, i + 1, F.size(labels)), "."))
    paths = F.transform(folders, lambda _, i: F.concat_ws("/", host, F.slice(folders, 1, i + 1)))
    return F.when(host != "", F.concat(domains, paths)).otherwise(F.array().cast("array<string>"))


def match_url_lists(captures: DataFrame, changes: DataFrame, url_column: str = "url",
                    fetched_column: str = "fetched_at") -> DataFrame:
    """``captures`` with ``matches``: list and entry of all that covered the URL on the day of its fetch.

    ``matches`` is an array of structs ``list``, ``entry``, in order, and empty where
    nothing matches, the URL is null or unusual, or the fetch time is null.  The day is
    that of the session's time zone.  A column ``matches`` of ``captures`` is replaced.
    """
    captures, named_back = hide(captures.drop("matches"), "_url", "_day")
    dated = (captures.withColumn("_url", F.col(url_column))
             .withColumn("_day", F.col(fetched_column).cast("date")))
    visits = dated.select("_url", "_day").dropna().distinct().withColumn("entry", F.explode(url_keys(F.col("_url"))))
    active = (visits.join(entry_intervals(changes), "entry").where("_day >= valid_from and _day < valid_to")
              .groupBy("_url", "_day").agg(F.array_sort(F.collect_set(F.struct("list", "entry"))).alias("matches")))
    nothing = F.array().cast("array<struct<list:string,entry:string>>")
    return named_back(dated.join(active, ["_url", "_day"], "left").withColumn("matches", F.coalesce("matches", nothing))
                      .drop("_url", "_day"))
