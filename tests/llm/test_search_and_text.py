"""Top-k search, decontamination, page extraction and chat formatting on small made-up rows."""

from __future__ import annotations

import random

import numpy as np
import pytest

from ledgerline.llm.chat import maximal_conversations
from ledgerline.llm.decontamination import closest_match, find_items, without_items
from ledgerline.llm.pages import extract_pages, host_texts, page_blocks, repeated_words
from ledgerline.llm.topk import SortedLists, scaled, top_k


@pytest.mark.parametrize("spread", [3, 200])
def test_top_k_equals_brute_force(spark, spread):
    rng = np.random.default_rng(7)
    vectors = rng.integers(-spread, spread, (400, 12))  # a small spread makes many ties
    vectors[40:60] = vectors[0]
    rows = [(i, v) for i, v in enumerate(vectors.tolist())]
    df = spark.createDataFrame(rows + [(900, None), (901, [1, None]), (None, [1, 2])], "vec_id bigint, vector array<bigint>")
    got = {}
    for r in top_k(df, df.where("vec_id % 10 = 0"), 5).collect():
        got.setdefault(r.query_id, {})[r.rank] = (r.vec_id, r.score)
    assert set(got) == set(range(0, 400, 10))
    for q, found in got.items():
        scores = vectors @ vectors[q]
        want = sorted((i for i in range(400) if i != q), key=lambda i: (-scores[i], i))[:5]
        assert [found[k] for k in range(1, 6)] == [(i, scores[i]) for i in want]


def test_repeated_ids_give_no_repeated_neighbours(spark):
    rows = [(i, [i, 1]) for i in range(8)]
    df = spark.createDataFrame(rows * 2 + [(7, [0, 5])], "vec_id bigint, vector array<bigint>")
    got = top_k(df, df.where("vec_id = 1"), 3).orderBy("rank").collect()
    assert [tuple(r) for r in got] == [(1, 1, 7, 8), (1, 2, 6, 7), (1, 3, 5, 6)]


@pytest.mark.parametrize("spread", [0, 1, 500])
def test_bounds_narrow_the_candidates(spread):
    rng = np.random.default_rng(spread)
    vectors = rng.integers(-spread, spread + 1, (2000, 16))
    lists = SortedLists(vectors)
    for query in [*vectors[:20], np.zeros(16, np.int64)]:
        scores = vectors @ query
        able = lists.best(query, 6)
        assert set(np.flatnonzero(scores >= np.sort(scores)[-6])) <= set(able.tolist())
        assert spread < 500 or not query.any() or len(able) <= 100


def test_top_k_of_few_or_no_vectors(spark):
    df = spark.createDataFrame([(1, [0.5, float("nan")]), (2, [0.5, 0.25]), (3, [-0.001, 1.0])],
                               "vec_id bigint, embedding array<float>")
    df = df.select("vec_id", scaled().alias("vector"))
    rows = top_k(df, df).orderBy("query_id").collect()
    assert [tuple(r) for r in rows] == [(2, 1, 3, -128 + 64 * 256), (3, 1, 2, -128 + 64 * 256)]
    assert top_k(df.limit(0), df).count() == 0


def _edit_distance_in(item, text):
    row = [0] * (len(text) + 1)
    for i, a in enumerate(item, 1):
        new = [i]
        for j, b in enumerate(text, 1):
            new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (a != b)))
        row = new
    return min(row)


def test_bit_parallel_distance_equals_table():
    rng = random.Random(3)
    for _ in range(300):
        item = [rng.randrange(4) for _ in range(rng.randrange(1, 90))]
        text = [rng.randrange(4) for _ in range(rng.randrange(0, 60))]
        assert closest_match(item, text)[0] == _edit_distance_in(item, text)


def test_decontamination_finds_changed_items_only(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(3000)]
    item = rng.sample(words, 40)
    fill = lambda n: [rng.choice(words) for _ in range(n)]
    changed = list(item)
    for i in (3, 11, 19, 27, 35):
        changed[i] = "other"
    del changed[20]
    docs = [(1, " ".join(fill(300) + item + fill(50))), (2, " ".join(fill(10) + changed)),
            (3, " ".join(fill(5000))), (4, None), (5, ""), (6, ", ".join(item).upper()), (6, ", ".join(item).upper()),
            (7, " ".join(fill(30) + item[:20] + fill(30)))]
    docs = spark.createDataFrame([(*d, "kept") for d in docs], "doc_id bigint, text string, _id string")
    items = spark.createDataFrame([(9, " ".join(item)), (10, None), (11, "the"), (None, "")], "item_id bigint, text string")
    found = sorted(tuple(r) for r in find_items(docs, items).select("doc_id", "item_id", "distance").collect())
    assert found == [(1, 9, 0), (2, 9, 6), (6, 9, 0), (6, 9, 0)]
    place = find_items(docs, items).where("doc_id = 1").first()
    assert (place.first_word, place.n_words) == (300, 40)
    clean = without_items(docs, items)
    assert clean.columns == docs.columns and sorted(r.doc_id for r in clean.collect()) == [3, 4, 5, 7]
    assert find_items(docs, items.limit(0)).count() == 0


def test_short_items_and_scripts_without_spaces(spark):
    items = {1: "Who was the first king of Rome?", 2: "水の沸点は摂氏何度ですか。", 3: "What is photosynthesis?", 4: "in the end", 5: "中国"}
    docs = {1: "Asked: who was the first King of Rome, he left.", 2: "who was the second king of rome", 3: "問い：水の沸点は 摂氏何度ですか", 4: "中国 in the end",
            5: "what is  photosynthesis", 6: "水は百度で煮える"}
    docs = spark.createDataFrame(list(docs.items()), "doc_id bigint, text string")
    found = find_items(docs, spark.createDataFrame(list(items.items()), "item_id bigint, text string"))
    assert sorted((r.doc_id, r.item_id, r.distance) for r in found.collect()) == [(1, 1, 0), (3, 2, 0), (5, 3, 0)]


def test_matches_equal_a_table_of_distances(spark):
    rng = random.Random(11)
    words = [f"w{i}" for i in range(12)]  # few words, so that chance matches occur
    items = {i: rng.choices(words, k=rng.randrange(8, 26)) for i in range(12)}
    docs = {}
    for d in range(60):
        copy = list(items[d % 12])
        for _ in range(rng.randrange(8)):
            copy[rng.randrange(len(copy))] = rng.choice(words)
        docs[d] = rng.choices(words, k=rng.randrange(30)) + copy + rng.choices(words, k=rng.randrange(30))
    want = {(d, i): distance for d, text in docs.items() for i, item in items.items()
            if (distance := _edit_distance_in(item, text)) <= len(item) // 5}
    found = find_items(*(spark.createDataFrame([(k, " ".join(v)) for k, v in rows.items()], f"{name} bigint, text string")
                         for rows, name in ((docs, "doc_id"), (items, "item_id"))))
    assert {(r.doc_id, r.item_id): r.distance for r in found.collect()} == want and len(want) > 20


PAGE = ("<!DOCTYPE html><html><head><title>T</title><script>var a='</p>';</script></head><body class='has-sidebar'>"
        "<header><h2>Site</h2></header><nav><ul><li><a href='/'>Home</a></ul></nav><div class='cookie-notice'>Accept"
        "</div><article><header><h1>Title &amp; more</h1></header><p><b>One\n two&nbsp;three<br>four<p>Five"
        "<aside>Read on</aside><form><button>Send</button></form><section id='comments'><p>I say</section></article>"
        "<div class='ad'>Buy</div><footer>&copy; us</foo")


def test_page_with_declared_article(spark):
    pages = spark.createDataFrame(
        [(1, "https://a.example/x", PAGE), (1, "https://a.example/x", PAGE), (2, None, None), (3, "no url", ""),
         (4, "https://a.example/y", "plain text & so\non")], "page_id bigint, url string, html string")
    got = sorted((r.page_id, r.text) for r in extract_pages(pages).collect())
    article = "Title & more\nOne two three four\nFive"
    assert got == [(1, article), (1, article), (2, ""), (3, ""), (4, "plain text & so on")]
    assert extract_pages(pages.limit(0)).count() == 0


@pytest.mark.parametrize("page, text", [
    ("<html><head><title>T</title><body><article><p>Story</article>", "Story"),
    ("<head><meta charset=x><article>Story</article>", "Story"),
    ("<body><form action='/'><input><div><article><p>Story<p>More</article></div><button>Go</button></form>", "Story\nMore"),
    ("<div class='layout-with-sidebar'><article>Story</article><div class=sidebar>Links</div></div>", "Story"),
    ("<div class=sidebar-wrapper><main>Story</main></div>", "Story"),
    ("<article><p>One<p class=promo>Buy<p>Two<ul><li class=share>Tell<li>Three</ul>Four</article>", "One\nTwo\nThree\nFour"),
    ("<article><p class='comment-on-law'>One<p class='ad-hoc'>Two<p class='ad-box'>Buy<p id=cookieNotice>Yes</article>", "One\nTwo"),
    ("<article>Story<section class=comments><article><p>I say</article></section></article><article class=comment>No</article>", "Story"),
    ("<aside><article>Teaser</article></aside><article><dl><dt>A<dd class=ad>Buy<dd>B</dl><table><tr><td>C<td>D</table>", "A\nB\nC\nD")])
def test_article_is_found_as_browsers_read_it(page, text):
    assert host_texts([page_blocks(page)]) == [text]


def test_repetition_decides_about_doubtful_class_names():
    page = "<article><p>{}</p><div class='comment-on-law'>{}</div></article>"
    notice = "Sign up today for all our daily news"
    stories = [f"Story {i} of {i * 7}" for i in range(4)]
    assert host_texts([page_blocks(page.format(s, notice)) for s in stories]) == stories
    opinions = [f"In case {i} the judge was {i * 3} times right" for i in range(4)]
    assert host_texts([page_blocks(page.format(*x)) for x in zip(stories, opinions)]) == [f"{a}\n{b}" for a, b in zip(stories, opinions)]


def test_near_copies_keep_what_they_share():
    shared = [f"Paragraph {i} tells at length of {i * 7} things in town" for i in range(5)]
    pages = [shared + [f"Last words of edition {e} printed in the year {1990 + e}"] for e in range(2)]
    blocks = [page_blocks("".join(f"<p>{t}</p>" for t in page)) for page in pages]
    assert host_texts(blocks) == ["\n".join(page) for page in pages]


def test_repeated_words_equal_a_plain_search():
    rng = random.Random(4)
    for _ in range(40):
        streams = [[rng.choice("abc") for _ in range(rng.randrange(12))] for _ in range(rng.randrange(1, 7))]
        holders = {}
        for s in streams:
            for i in range(len(s) - 2):
                holders.setdefault(tuple(s[i:i + 3]), set()).add(tuple(s))
        for least, row in ((max(3, len(set(map(tuple, streams))) / 2), 0), (2, 1)):
            want = [[any(0 <= j <= len(s) - 3 and len(holders[tuple(s[j:j + 3])]) >= least for j in range(i - 2, i + 1))
                     for i in range(len(s))] for s in streams]
            assert [marks[row].tolist() for marks in repeated_words(streams, 3)] == want


def test_unmarked_boilerplate_is_found_by_repetition():
    page = "<div>All news in one place every day since long ago</div><div>{}</div><div>Write to us at the old " \
           "address in town</div>"
    own = [f"Story {i} tells of {i * 7} things and {i * 3} places" for i in range(5)]
    assert host_texts([page_blocks(page.format(o)) for o in own]) == own
    # Copies of one page are no sign of boilerplate.
    assert host_texts([page_blocks(page.format("Same story"))] * 2)[0].count("\n") == 2


def test_boilerplate_is_found_across_the_parts_of_a_large_host(spark, monkeypatch):
    monkeypatch.setattr("ledgerline.llm.pages.PAGES_TOGETHER", 2)
    notice = "<div>Our office stays closed on the first day of spring</div>"
    # Each story is its page's own; the notice stands on three of 60 pages.
    own = {i: f"Story {i} tells of {i * 7} things and {i * 3} places" for i in range(60)}
    pages = spark.createDataFrame([(i, f"https://a.example/{i}", f"<div>{t}</div>{notice if i % 20 == 0 else ''}")
                                   for i, t in own.items()], "page_id bigint, url string, html string")
    assert {r.page_id: r.text for r in extract_pages(pages).collect()} == own


def test_snapshots_collapse_to_the_longest_conversation(spark):
    # Made-up chat turns.
    turns = ["hi", "hello", None, "bye"]
    rows = [(1, i, "user", t) for i, t in enumerate(turns[:2])] + [(2, i, "user", t) for i, t in enumerate(turns)]
    rows += [(3, i, "user", t) for i, t in enumerate(turns)] + [(4, 0, "user", "hi"), (4, 1, "assistant", "hello")]
    rows += [(5, None, None, None), (5, None, None, None), (None, 0, "user", "lost"), (6, 0, "user", "")]
    df = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string")
    got = {r.conv_id: (r.n_turns, r.text) for r in maximal_conversations(df).collect()}
    assert set(got) == {2, 4, 5, 6}
    assert got[2] == (4, "<|user|>\nhi\n<|user|>\nhello\n<|user|>\n\n<|user|>\nbye\n")
    assert got[5] == (1, "<|unknown|>\n\n")
    assert maximal_conversations(df.limit(0)).count() == 0


def test_maximal_conversations_equal_a_plain_search(spark):
    rng = random.Random(9)
    # Made-up chat turns: few different ones, so that many conversations begin alike.
    talks = {c: [(rng.choice(["user", "assistant"]), rng.choice(["a", "b", ""])) for _ in range(rng.randrange(1, 6))] for c in range(150)}
    talks[500] = [("user", str(i)) for i in range(3000)]
    rows = [(c, i, *turn) for c, turns in talks.items() for i, turn in enumerate(turns)]
    df = spark.createDataFrame(rows, "conv_id bigint, turn bigint, role string, text string").repartition(5)
    want = {c for c, turns in talks.items() if not any(
        other[:len(turns)] == turns and (len(other) > len(turns) or d < c) for d, other in talks.items() if d != c)}
    assert {r.conv_id for r in maximal_conversations(df).collect()} == want
