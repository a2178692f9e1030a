"""Main text of web pages, with what all pages of a host share taken out.

The pages of a host come from templates, often several.  Elements and text runs that
occur on the same pages form equivalence classes; a class on enough pages is part of a
template, and its text is boilerplate where it stands within the elements of its class.
What remains are the slots that pages fill in: those of the article are returned, those
of menus, adverts and the like are not.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from hashlib import blake2b

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from triage.llm.html import Run, runs
from triage.llm.tables import cut, hide, small

#: A template shows on this many different pages of a host.
MIN_PAGES = 8
#: A page is a copy if its longest text run of its own is this many times shorter than one it shares.
COPIED = 4
SPACE = re.compile(r"[\s\xa0]+")
NO_WORD = re.compile(r"[\W_]+")
#: Elements that hold sentences; a link may be all of one.
PROSE = re.compile(r"/(?:p|h[1-6]|blockquote)(?:/|$)")


def page_host(url: Column) -> Column:
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))


def host_templates(pages: DataFrame, min_pages: int = MIN_PAGES) -> DataFrame:
    """Templates of each host: ``host`` and ``fixed``, an array of token hashes, each followed by its class.

    ``pages`` has ``host`` and ``html``.  Pages with the same article are copies and count
    once, so a copied article does not pass for a template.  The article is told by the
    longest text run that few pages have, or, where that is but a date or the like, by the
    longest of all.
    """
    pages = pages.where("html is not null").select("host", F.xxhash64("host", "html").alias("page"), "html")

    # One short row per page: hashes of its text runs, then of the elements around them, and the lengths of the runs.
    def hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield _table(((host, page, *found) for host, page, html in zip(*(c.to_pylist() for c in batch.columns))
                          if (found := _tokens(runs(html)))[0]),
                         host=pa.string(), page=pa.int64(), tokens=pa.list_(pa.int64()), lengths=pa.list_(pa.int32()))

    read = cut(pages.mapInArrow(hashes, "host string, page long, tokens array<long>, lengths array<int>")
               .groupBy("host", "page").agg(F.first("tokens").alias("tokens"), F.first("lengths").alias("lengths")))
    texts = (read.select("host", "page", F.explode(F.arrays_zip(F.slice("tokens", F.lit(1), F.size("lengths")).alias("token"),
                                                                F.col("lengths").alias("length"))).alias("run"))
             .select("host", "page", "run.token", "run.length"))
    common = small(cut(texts.groupBy("host", "token").agg(F.count("*").alias("n")).where(F.col("n") >= min_pages)
                       .select("host", "token", F.lit(True).alias("common"))))
    longest = F.struct("length", "token")
    articles = (texts.join(common, ["host", "token"], "left").groupBy("host", "page")
                .agg(F.max(F.when(F.col("common").isNull(), longest)).alias("own"), F.max(longest).alias("any")))
    firsts = (articles.withColumn("article", F.when(F.col("own.length") * COPIED >= F.col("any.length"), F.col("own.token"))
                                  .otherwise(F.col("any.token")))
              .groupBy("host", "article").agg(F.min("page").alias("page")))

    # Hashes of pages, combined, stand for the set of pages that have a token.
    frequent = (read.join(firsts.select("host", "page"), ["host", "page"], "left_semi")
                .select("host", "page", F.size("lengths").alias("texts"), F.posexplode("tokens").alias("at", "token"))
                .groupBy("host", "token", (F.col("at") < F.col("texts")).alias("is_text"))
                .agg(F.count("*").alias("support"), F.bit_xor(F.xxhash64("page")).alias("class"))
                .where(F.col("support") >= min_pages))
    frequent = cut(frequent)
    classes = (frequent.groupBy("host", "class").agg(F.min("is_text").alias("all_text"), F.max("is_text").alias("text"))
               .where("text and not all_text").select("host", "class"))
    return (frequent.join(classes, ["host", "class"])
            .groupBy("host").agg(F.flatten(F.collect_list(F.array("token", "class"))).alias("fixed")))


def _table(rows: Iterator[tuple], **kinds: pa.DataType) -> pa.RecordBatch:
    columns = list(zip(*rows)) or [()] * len(kinds)
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds.values())], list(kinds))


def _hash(text: str) -> int:
    return int.from_bytes(blake2b(text.encode("utf-8", "surrogatepass"), digest_size=8).digest(), "big", signed=True)


_element = lru_cache(1 << 16)(_hash)


def _token(run: Run) -> int:
    return _hash(f"{run.path}\0{SPACE.sub(' ', run.text).strip()}")


def _candidates(page: list[Run]) -> list[Run]:
    """Text runs that are returned unless a template has them."""
    articles = any(r.article and not r.chrome and r.text.strip() for r in page)
    return [r for r in page if r.article >= articles and not r.chrome and r.text.strip()]


def _tokens(page: list[Run]) -> tuple[list[int], list[int]]:
    """Text runs, then the elements around them, each once; and the lengths of the text runs."""
    found = _candidates(page)
    texts = {_token(r): len(r.text) for r in found}
    return [*texts, *{_element(e) for e in {e for r in found for e in r.around}}], list(texts.values())


def _is_fixed(run: Run, classes: dict[int, int]) -> bool:
    """Whether a text run stands in an element of its class."""
    kind = classes.get(_token(run))
    if kind is None:
        return False
    # An id made from a heading is on the same pages as the heading, in any article.
    spelled = NO_WORD.sub("", run.text).lower()
    return any(classes.get(_element(e)) == kind and NO_WORD.sub("", re.split("[.#]", e, maxsplit=1)[-1]).lower() != spelled
               for e in run.around)


def extract_text(pages: DataFrame, html_column: str = "html", url_column: str = "url", **template) -> DataFrame:
    """``pages`` with ``text``, the main text of each whole page; a column of that name is replaced.

    That is the text of ``article`` or ``main`` elements, or of the body on pages without
    them, less menus, page headers, footers, sidebars, notices, adverts, forms, reader
    comments and the host's template.  Outside of articles, blocks made of links only are
    menus too, other than paragraphs and headings.  Character references are decoded, white space within a block becomes one
    space, and blocks are joined by a line feed.  Null and empty pages give "".  Pages
    with a null or unusual url share the host "".
    """
    pages, named_back = hide(pages.drop("text"), "_host", "_fixed")
    named = pages.withColumn("_host", page_host(F.col(url_column)))
    templates = small(cut(host_templates(named.select(F.col("_host").alias("host"), F.col(html_column).alias("html")), **template)))

    @F.pandas_udf("string")
    def text(html: pd.Series, fixed: pd.Series) -> pd.Series:
        return pd.Series([main_text(h, {} if f is None else dict(zip(f[::2], f[1::2]))) for h, f in zip(html, fixed)], dtype=object)

    return named_back(named.join(templates.select(F.col("host").alias("_host"), F.col("fixed").alias("_fixed")), "_host", "left")
                      .withColumn("text", text(F.col(html_column), F.col("_fixed"))).drop("_host", "_fixed"))


def main_text(html: str | None, fixed: dict[int, int]) -> str:
    """Text of one page's article, without that of the templates in ``fixed``, which has the class of each token."""
    page = runs(html)
    articles = any(r.article and not r.chrome and r.text.strip() for r in page)
    blocks: dict[int, list[Run]] = {}
    for run in page:
        if run.article >= articles and not run.chrome and not (fixed and _is_fixed(run, fixed)):
            blocks.setdefault(run.block, []).append(run)
    lines = []
    for block in blocks.values():
        line = SPACE.sub(" ", "".join(r.text for r in block)).strip()
        if line and (articles or not all(r.linked for r in block if r.text.strip()) or PROSE.search(block[0].path)):
            lines.append(line)
    return "\n".join(lines)


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Main text of every web page and its length in code points."""
    pages = spark.read.parquet(f"{data_dir}/pages.parquet")
    return extract_text(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
