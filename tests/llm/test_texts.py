"""Token counts, languages, page text, fingerprints and URL lists on small made-up inputs."""

import os
import random
from datetime import date, datetime

from pyspark.sql import functions as F

from triage.llm.fingerprints import digest, fingerprint, hashes, likeness
from triage.llm.language import fit_languages, identify_languages, keep_identified
from triage.llm.page_text import extract_text, host_templates, main_text
from triage.llm.token_counts import count_tokens
from triage.llm.url_lists import match_url_lists


def test_token_counts_equal_the_library(spark):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    draw = random.Random(1)
    pieces = [" ", "  ", "\n", "\t", "a", "the", "'s", "x1", "<|endoftext|>", "\xa0", "\x85", "é", "日本", "🙂", ".", "\x1c", "\r\n"]
    texts = ["".join(draw.choices(pieces, k=draw.randint(0, 12))) for _ in range(800)] + ["word " * 20_000]
    rows = [(i, t) for i, t in enumerate([*texts, None])]
    got = {r["doc_id"]: (r["n_bytes"], r["n_tokens"])
           for r in count_tokens(spark.createDataFrame(rows, "doc_id long, text string"), path).collect()}
    encode = Tokenizer.from_file(path).encode
    assert got == {i: (len((t or "").encode()), len(encode(t or "", add_special_tokens=False).ids)) for i, t in rows}


def test_languages_are_told_apart_in_held_out_and_mixed_texts(spark):
    draw = random.Random(2)
    parts = {"aa": ["ka", "to", "mi", "ra"], "bb": ["sch", "ung", "ver", "zu"]}  # made-up languages
    say = lambda lang, n: " ".join("".join(draw.choices(parts[lang], k=draw.randint(1, 4))) for _ in range(n))
    rows = [(lang, say(lang, 40)) for lang in parts for _ in range(60)] + [(None, "ka"), ("aa", None)]
    model = fit_languages(spark.createDataFrame(rows, "lang string, text string"))
    tests = [(lang, say(lang, 25)) for lang in parts for _ in range(30)]
    tests += [("aa", say("aa", 60) + " " + say("bb", 15)), ("und", None), ("und", ""), ("und", "12 ++ 3"), ("und", "½ ² ① _")]
    found = identify_languages(spark.createDataFrame(tests, "score string, text string"), model).collect()
    assert found[0].asDict().keys() == {"text", "lang_pred", "score"}
    assert [r["lang_pred"] for r in found] == [lang for lang, _ in tests]
    assert 0.7 < found[60]["score"] < 0.9 and found[-1]["score"] == 0.0


def test_tables_without_labels_have_no_language_and_lose_no_column(spark):
    docs = spark.createDataFrame([("Hello", None, 1, 2, 3)], "text string, lang string, lang_pred int, language int, input_language int")
    assert fit_languages(docs) is None and fit_languages(docs.limit(0)) is None
    assert identify_languages(docs, None).select("lang_pred", "score").collect() == [("und", 0.0)]
    assert keep_identified(docs).collect() == docs.collect() and keep_identified(docs.limit(0)).count() == 0
    labelled = docs.union(spark.createDataFrame([("hello you", "en", 4, 5, 6), ("12", "en", 7, 8, 9)], docs.schema))
    kept = keep_identified(labelled)
    assert kept.columns == docs.columns and sorted(r.lang_pred for r in kept.collect()) == [1, 4]


def test_copies_and_long_texts_leave_no_language_unlearned(spark):
    draw = random.Random(4)
    say = lambda parts, n: " ".join("".join(draw.choices(parts, k=3)) for _ in range(n))  # made-up languages
    aa, bb = ["ka", "to", "mi", "ra"], ["sch", "ung", "ver", "zu"]
    rows = [("aa", text) for text in [say(aa, 30) for _ in range(30)] for _ in range(40)]
    rows += [("bb", say(bb, 400)) for _ in range(30)]
    labelled = spark.createDataFrame(rows, "lang string, text string")
    model = fit_languages(labelled, rows_per_language=20, longest_text=1000)
    tests = [("aa", say(aa, 20)) for _ in range(20)] + [("bb", say(bb, 20)) for _ in range(20)]
    found = identify_languages(spark.createDataFrame(tests, "lang string, text string"), model).collect()
    assert model.labels == ["aa", "bb"] and all(r["lang_pred"] == r["lang"] for r in found)


def test_page_text():
    page = ("<head><title>T</title></head><body><header>Site</header><div class='top-menu'>M</div><article><h1>A &amp; B</h1>"
            "<p>One <b>two</b>\n three<p>Four<script>if (a<b) '</p>'</script><aside>S</aside><ul><li>x<li>y</ul>"
            "<section id='comments'>nice</section></article><footer>F</footer>")
    assert main_text(page, set()) == "A & B\nOne two three\nFour\nx\ny"
    assert main_text("<p>a < b &lt;i&gt;</p><div><a href=x>menu</a></div>", set()) == "a < b <i>"
    assert main_text(None, set()) == main_text("", set()) == ""


def test_wrappers_named_after_a_page_part_keep_the_article():
    side = "<div class='sidebar'><article>Teaser</article></div>"
    assert main_text(f"<div class='content-sidebar-wrap'>{side}<main><p>Text</p><div class='share'>S</div></main></div>", set()) == "Text"
    assert main_text(f"<div class='site has-sidebar'><article><p>Text</p></article>{side}</div>", set()) == "Text"
    assert main_text("<main><div id='with-menu'><article>Text</article></div><div class='related'>R</div></main>", set()) == "Text"
    assert main_text(f"{side}<article>A longer text</article>", set()) == "A longer text"


def test_article_parts_named_after_their_subject_stay():
    page = ("<article><div class='header'><h1>T</h1></div><h2 id='social-history'>Social history</h2><p>A</p><h2 id='sharing'>Sharing</h2>"
            "<section id='related-work'><p>Others</p></section><div class='share-buttons'>Share</div><div id='comments'>Nice</div>"
            "<div class='relatedPosts'><a>More</a></div></article>")
    assert main_text(page, {}) == "T\nSocial history\nA\nSharing\nOthers"
    assert main_text("<div><a>Home</a> <a>News</a></div><p><a>Read all of it</a></p><h2><a>Title</a></h2><ul><li><a>x</a></ul>", {}) == "Read all of it\nTitle"


def test_what_all_pages_of_a_host_repeat_is_left_out_but_copies_are_not(spark):
    rows = [(i, f"http://a.example/{i}", f"<article><h1>Title {i}</h1><p>Text {i} {'w' * i}</p><div>Join us</div></article>")
            for i in range(12)]
    rows += [(20 + i, "http://b.example/", "<article><p>copied</p></article>") for i in range(12)] + [(40, None, None)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    got = {r["page_id"]: r["text"] for r in extract_text(pages).collect()}
    assert got[3] == "Title 3\nText 3 www" and got[25] == "copied" and got[40] == ""
    assert extract_text(pages.limit(0)).count() == 0


def test_fixed_lines_beside_paragraphs_are_left_out(spark):
    parts = {i: [(tag, f"Text {k} in {tag} of page {i}") for tag, n in (("p", i % 4 + 1), ("h2", i // 2 % 3 + 1)) for k in range(n)]
             for i in range(24)}
    # A heading that many articles have, with an id made from it, is no part of the template.
    rows = [(i, f"http://a.example/{i}", f"<body class='page-{i}'>" + "".join(f"<{tag}>{text}</{tag}>" for tag, text in found)
             + "<h2 id='my-summary'>My summary</h2>" * (i % 2) + "<p>All rights reserved</p><p>Call us</p>")
            for i, found in parts.items()]
    got = extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert {r["page_id"]: r["text"].split("\n") for r in got} == {
        i: [text for _, text in found] + ["My summary"] * (i % 2) for i, found in parts.items()}


def test_each_layout_of_a_host_has_its_template_and_long_notices_hide_none(spark):
    notice = "This notice is longer than every paragraph around it. " * 2
    rows = [(i, "http://a.example/", f"<div class='{'wide' if i % 5 < 3 else 'slim'}'><p>The text of page number {i} is this.</p>"
             f"<p>{notice if i % 5 < 3 else 'Call us'}</p></div>") for i in range(40)]
    # Copies of one article that differ in their date only.
    rows += [(100 + i, "http://b.example/", f"<p>{'An article that many pages copy. ' * 3}</p><p>May {i}</p>") for i in range(12)]
    got = {r["page_id"]: r["text"] for r in extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert all(got[i] == f"The text of page number {i} is this." for i in range(40))
    assert all(got[100 + i].startswith("An article") for i in range(12))


def test_templates_are_found_in_one_reading_of_the_pages(spark, monkeypatch):
    pages = spark.createDataFrame([("a", f"<div><p>The text of page number {i}</p><p>Call us</p></div>") for i in range(10)] * 2,
                                  "host string, html string")
    readings, read = [], type(pages).mapInArrow
    monkeypatch.setattr(type(pages), "mapInArrow", lambda *args, **options: readings.append(args) or read(*args, **options))
    found = host_templates(pages).collect()
    assert len(readings) == 1 and [(r["host"], len(r["fixed"]) > 0) for r in found] == [("a", True)]


def test_fingerprints_keep_the_rightmost_minimum_of_each_window(spark):
    draw = random.Random(3)
    texts = [" ".join(draw.choices("abc", k=n)) for n in (*range(12), 40, 300)] + [None]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    for row in df.select("text", fingerprint(F.col("text")).alias("prints")).collect():
        words = (row["text"] or "").split()
        places = [p["position"] for p in row["prints"]]
        assert places == sorted(places) and bool(places) == bool(words)
        n = max(1, len(words) - 4)
        assert all(any(i <= p < i + 4 for p in places) for i in range(max(0, n - 3))) and all(p < n for p in places)
        by_run = {}
        for p in row["prints"]:
            assert by_run.setdefault(tuple(words[p["position"]:p["position"] + 5]), p["hash"]) == p["hash"]


def test_likeness_of_texts_that_share_words(spark):
    words = [f"w{i}" for i in range(200)]
    df = spark.createDataFrame([(" ".join(words), " ".join(words[:150] + ["x"] * 50)), ("a", "a"), ("", None)], "a string, b string")
    a, b = (hashes(fingerprint(F.col(c))) for c in "ab")
    got = df.select(likeness(a, b).alias("near"), (digest(a) == digest(b)).alias("same")).collect()
    assert 0.5 < got[0]["near"] < 1 and not got[0]["same"] and got[1]["near"] == got[2]["near"] == 1 and got[2]["same"]


def test_url_lists_count_on_the_day_of_the_fetch(spark):
    changes = spark.createDataFrame(
        [("spam", "Example.com/", date(2025, 1, 10), True), ("spam", "example.com", date(2025, 2, 1), False),
         ("spam", "example.com", date(2025, 3, 1), True), ("spam", "example.com", date(2025, 3, 1), False),
         ("ads", "a.example.com/x", date(2025, 1, 1), True), ("ads", None, date(2025, 1, 1), True)],
        "list string, entry string, changed_on date, listed boolean")
    url = "http://a.example.com/x/y?z"
    days = [(url, datetime(2025, m, d, 12)) for m, d in ((1, 9), (1, 10), (1, 31), (2, 1), (3, 1))]
    captures = spark.createDataFrame([*days, *days[:1], (None, days[0][1]), (url, None), ("mailto:x", days[0][1])],
                                     "url string, fetched_at timestamp")
    got = match_url_lists(captures, changes).collect()
    lists = {(r["url"], r["fetched_at"]): [m["list"] for m in r["matches"]] for r in got}
    assert len(got) == 9 and [lists[d] for d in days] == [["ads"], ["ads", "spam"], ["ads", "spam"], ["ads"], ["ads", "spam"]]
    assert sum(map(len, lists.values())) == 8
