"""Main texts of made-up pages, and personal data against plain regular expressions; all data is made up."""

import random
import re

from tributary.llm import html_text, personal_data


def page(i, words, extra=""):
    return (f"<!DOCTYPE html><html><head><title>T{i}</title><style>p{{}}</style><script>var t='</p>';</script></head><body>"
            f"<nav><ul><li><a href='/x'>Home {i}</a></li></ul></nav><div class='ad'>Buy {i}</div>{extra}"
            f"<article><h1>Title &amp; {i}</h1><p><b>{words}<br>next\n line<p>caf&eacute; &lt;{i}&gt;</p></article>"
            f"<div id='comments'>Nice {i}</div><footer>&copy; host</footer></body></html>")


def test_main_texts(spark):
    rows = [(i, f"https://a.example/{i}", page(i, f"word{i}")) for i in range(8)]
    plain = [(100 + i, f"http://b.example/{i}",
              f"<div><p>Welcome to the site</p></div><div class='x{i}'><p>story {i}</p><p>more {i}") for i in range(8)]
    odd = [(200, None, None), (201, "", ""), (202, "x", "only text &amp"), (0, "https://a.example/0", page(0, "word0"))]
    pages = spark.createDataFrame([(*r, "clash") for r in rows + plain + odd], "page_id long, url string, html string, text string")
    got = {r.page_id: r.text for r in html_text.main_texts(pages).collect()}
    assert all(got[i] == f"Title & {i} word{i} next line café <{i}>" for i in range(8))
    assert all(got[100 + i] == f"story {i} more {i}" for i in range(8))
    assert (got[200], got[201], got[202]) == ("", "", "only text &")
    assert html_text.main_texts(pages).count() == len(rows + plain + odd)
    assert html_text.main_texts(pages.limit(0)).count() == 0


def test_texts_that_differ_only_in_the_middle_are_content(spark):
    story = lambda i: f"The weekly report of this office, number {100 + i}, is now open to all readers."
    rows = [(i, f"http://c.example/{i}", f"<div><p>Welcome to the site</p></div><div><p>{story(i // 9)}</p></div><h4>{i}</h4>")
            for i in range(10)]
    got = {r.page_id: r.text for r in html_text.main_texts(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got[9] == f"{story(1)} 9"
    rows = [(i, url, page.replace(story(i // 9), story(i))) for i, url, page in rows]
    got = {r.page_id: r.text for r in html_text.main_texts(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: f"{story(i)} {i}" for i in range(10)}


def test_names_do_not_set_the_article_aside(spark):
    story = lambda i: f"Story {i} " + f"tells of day {i} " * 5
    forms = {
        "body": "<body class='single no-sidebar'><p>{0}</p><div class='sidebar'>side {1}</div></body>",
        "main": "<body><div class='sidebar-wrap'><main class='has-sidebar'><p>{0}</p></main></div></body>",
        "div": "<body><div class='widget-content'><p>{0}</p></div><div class='related'>other {1}</div></body>",
        "comment": "<body><article><p>{0}</p><article class='comment'>nice {1}</article></article></body>",
    }
    rows = [(100 * k + i, f"http://{name}{i if alone else ''}.example/{i}", form.format(story(i), i))
            for k, (name, form, alone) in enumerate((n, f, a) for n, f in forms.items() for a in (False, True)) for i in range(6)]
    got = {r.page_id: r.text for r in html_text.main_texts(
        spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {i: story(i % 100).strip() for i, _, _ in rows}


def brute_spans(text):
    out = [("email", *m.span()) for m in re.finditer(r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", text)]
    out += [("ip", *m.span()) for m in re.finditer(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", text)
            if all(int(p) <= 255 for p in m[0].split("."))]
    for kind, pattern, low, high in (("card", r"[0-9]([\x20-]?[0-9])+", 13, 19), ("phone", r"\+[0-9][\x20().0-9-]+[0-9]", 9, 15)):
        for m in re.finditer(pattern, text):
            digits = [int(d) for d in m[0] if d.isdigit()]
            total = sum(sum(divmod(d * (1 + i % 2), 10)) for i, d in enumerate(digits[::-1]))
            if low <= len(digits) <= high and (kind == "phone" or total % 10 == 0):
                out.append((kind, *m.span()))
    return out


def test_patterns_match_plain_expressions():
    rng = random.Random(4)
    parts = ["@", ".", "-", " ", "+", "(", ")", "1", "25", "4111 1111 1111 1111", "a", "é", "x.y@b.c", "10.0.0.1", "+1 (503) 555-0100", "\n"]
    for _ in range(4000):
        text = "".join(rng.choices(parts, k=rng.choice([3, 10, 25])))
        assert personal_data.pattern_spans(text) == brute_spans(text), text


def test_personal_data(spark):
    rng = random.Random(6)
    phone = lambda: f"+1 ({rng.randrange(200, 999)}) 555-{rng.randrange(1000, 9999)}"
    texts = [f"call {phone()} or write ab{i}.c@mail.example.com from 10.2.{i % 250}.9 version 2.{i} of item {i}" for i in range(200)]
    odd = [None, "", "no numbers", "ring (503) 555-0123 now", "1" * 200000, "a" * 200000 + "@" * 1000,
           "ring 01 23 45 67 89 now"]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts + odd)] + [(None, texts[0], "")], "doc_id long, text string, spans string")
    weights = personal_data.learn(docs)
    got = {r.doc_id: r for r in personal_data.personal_data(docs, weights).collect()}
    for i, text in enumerate(texts + odd):
        if text is None or len(text) < 1000:
            assert [tuple(s) for s in got[i].base] == brute_spans(text or "")
        assert {tuple(s) for s in got[i].base} <= {tuple(s) for s in got[i].spans}
    assert [tuple(s) for s in got[203].spans] == [("phone", 5, 19)]
    assert [tuple(s) for s in got[206].spans] == [("phone", 5, 19)]
    assert sum(len(got[i].spans) - len(got[i].base) for i in range(200)) <= 4
    assert None in got


def test_odd_pages_keep_their_text_and_end(spark):
    """Made-up pages: very deep, very long, with loose signs and quotes."""
    import time

    table = lambda word: "<table>" + "".join(f"<tr><td>{word}{i}</td><td><b>x</b></td></tr>" for i in range(10_000)) + "</table>"
    pages = {
        "<p>I</p><3 forever": "I <3 forever", "<p title=it's>one</p><p>it's two</p>": "one it's two",
        '<p title="a > b">one</p><p class=x>two <div cla': "one two", "<div>" * 100_000 + "deep" + "</ul></div>" * 100_000 + "end": "deep end",
        "<div>" * 100 + "<nav><div><div>menu</div></div></nav>" + "text": "text",
        table("a"): " ".join(f"a{i} x" for i in range(10_000)), table("b"): " ".join(f"b{i} x" for i in range(10_000))}
    rows = [(i, "http://odd.example/", page) for i, page in enumerate(pages)]
    start = time.time()
    got = html_text.main_texts(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert [r["text"] for r in sorted(got, key=lambda r: r.page_id)] == list(pages.values())
    assert time.time() - start < 60


def test_siblings_keep_their_order_in_lists_of_any_length():
    """An added first item shifts all others by one, in a short list and in a long one."""
    for length in (4, 400):
        items = [["div.item" if i % 2 else "section.item", "", [["b.", "", []]] * (i % 3 + 1)] for i in range(length)]
        added = ["div.item", "", []]
        size, pairs = html_text.matched(["", "", items], ["", "", [added, *map(list, items)]])
        assert size == 1 + sum(1 + len(item[2]) for item in items)
        assert not any(two is added for _, two in pairs)
