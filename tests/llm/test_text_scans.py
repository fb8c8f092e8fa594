"""Secrets, benchmark passages and page text against plain re-statements."""

import random
import re

import pyarrow as pa
import pytest

from credence.llm import page_text, passages, secret_scan
from credence.llm.automaton import compile_rules

DOCUMENTS = "doc_id long, text string, lang string, n_chars long, spans string, matches int"
ASSIGN = re.compile(r"""((?:(?i:password|passwd|secret|token|api_?key)))["']?\x20*[:=]\x20*["']?"""
                    r"([A-Za-z0-9+/_.=-]+)", re.A)


def expected_spans(text):
    return sorted([(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
                  + [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
                  + [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32])


def test_secret_spans_equal_regular_expressions():
    # Invented fragments; none is a real credential.
    parts = ["token", "Secret", "PASSWORD", "api_key", "apikey", "=", ":", " ", '"', "'", "abcdef12",
             "a" * 31, "0" * 32, "AKIA", "ABCDEFGH", "1234", "é", ",", "\n", "xyz", "-", ".", "ſ"]
    draw = random.Random(1)
    texts = ["".join(draw.choices(parts, k=draw.randint(0, 30))) for _ in range(1500)] + ["", "f" * 5000]
    found = secret_scan.scan_texts(pa.array(texts))
    assert [[s for s in spans if s[1] < secret_scan.BASE_KINDS] for spans in found] \
        == [expected_spans(t) for t in texts]


def test_signed_tokens_equal_regular_expressions():
    # Invented fragments; none is a real credential.
    kind = next(k for k, rule in enumerate(secret_scan.RULES) if rule.kind == "signed_token")
    pattern = re.compile(r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}")
    parts = ["eyJ", "eyJabcdefgh", ".", "x", "12345678", " ", "password=", "ab"]
    draw = random.Random(2)
    texts = ["".join(draw.choices(parts, k=draw.randint(1, 60))) for _ in range(3000)]
    found = [[(begin, end) for begin, k, end in spans if k == kind] for spans in secret_scan.scan_texts(pa.array(texts))]
    assert found == [[m.span() for m in pattern.finditer(text)] for text in texts] and any(found)
    # Quadratic time would take minutes here.
    assert secret_scan.scan_texts(pa.array(["eyJ" * 100_000])) == [[]]


def test_automaton_follows_quantifiers():
    draw = random.Random(2)
    for pattern in ("a{2,3}b?", "(ab|c)+", "[^a]a{2}", "a*b{1}c?", "(a|b{2,})c"):
        automaton, whole = compile_rules([pattern]), re.compile(pattern)
        for _ in range(300):
            text, state = "".join(draw.choices("abc", k=draw.randint(1, 7))), 1
            for byte in text.encode():
                state = automaton.table[state * automaton.width + automaton.byte_class[byte]]
            assert bool(automaton.accepts[state]) == bool(whole.fullmatch(text)), (pattern, text)


def test_redaction_keeps_rows_and_columns(spark):
    # Invented credential.
    secret = "x token = 'abcdefgh12' é"
    rows = [(1, secret, "en", 24, "own", 1), (2, None, None, None, None, None), (None, "", "en", 0, "s", 2),
            (1, secret, "en", 24, "own", 1)]
    docs = spark.createDataFrame(rows, DOCUMENTS)
    out = secret_scan.redact_secrets(docs)
    assert out.schema == docs.schema
    got = sorted(map(tuple, out.collect()), key=repr)
    clean = (1, "x [secret]' é", "en", 13, "own", 1)
    assert got == sorted([clean, rows[1], rows[2], clean], key=repr)
    assert secret_scan.find_secrets(docs.limit(0)).count() == 0


def test_no_line_of_a_private_key_survives(spark):
    # Made-up key text; it belongs to no real key.
    draw = random.Random(4)
    lines = ["".join(draw.choices("ABCdefGHIjkl0123+/", k=64)) for _ in range(24)] + ["Ab3+x9=="]
    begin, end = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    header = "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,0A1B\n\n"
    texts = {
        "é before\n" + "\n".join([begin, *lines, end]) + "\nafter it": "é before\n[secret]\nafter it",
        "x " + begin + "\n" + header + "\n".join([*lines, end]) + " y": "x [secret] y",
        'k = "' + "\\n".join([begin, *lines, end]) + '" z': 'k = "[secret]" z',
        "\n".join([begin, *lines]) + "\nno end here": "[secret]\nno end here",
        begin + "\n" + header + "\r\n".join(lines[:-1]): "[secret]",
        f"It begins with {begin} and then text.": "It begins with [secret] and then text.",
        " ".join([begin, *lines[:2]]) + " " + "\n".join([begin, *lines, end]) + "!": "[secret] [secret]!",
    }
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string")
    got = {r["doc_id"]: r["text"] for r in secret_scan.redact_secrets(docs).collect()}
    assert [got[i] for i in range(len(texts))] == list(texts.values())


def expected_hits(words, items, window):
    hit, found = set(), set()
    for item, text in items:
        size = min(window, len(text))
        grams = {tuple(text[i:i + size]) for i in range(len(text) - size + 1)} if size else set()
        for i in range(len(words) - size + 1 if size else 0):
            if tuple(words[i:i + size]) in grams:
                hit.update(range(i, i + size))
                found.add(item)
    return hit, found


def test_passages_equal_window_search():
    draw = random.Random(3)
    for _ in range(800):
        window = draw.choice([2, 3, 4])
        items = [(str(i), [draw.choice([b"a", b"b", b"c"]) for _ in range(draw.randint(0, 9))])
                 for i in range(draw.randint(0, 5))]
        words = [draw.choice([b"a", b"b", b"c", b"z"]) for _ in range(draw.randint(0, 40))]
        spans, found = passages.ItemAutomaton(items, window).match(words)
        assert ({i for b, e in spans for i in range(b, e)}, found) == expected_hits(words, items, window)


@pytest.mark.parametrize("block_words", [5, 200_000])
def test_contaminated_documents_go_and_long_passages_are_cut(spark, monkeypatch, block_words):
    monkeypatch.setattr(passages, "BLOCK_WORDS", block_words)
    passage = " ".join(f"w{i}" for i in range(13))
    items = spark.createDataFrame([(1, passage), (2, "Short one"), (3, None), (None, "")],
                                  "item_id int, text string")
    filler = " ".join(["filler"] * 500)
    rows = [(1, f"Intro, {passage.upper()}!", "en", 1, "s", 1), (2, f"{filler}; {passage}. End", "en", 1, "s", 1),
            (3, f"{filler} short ONE", "en", 1, "s", 1), (4, None, None, None, None, None), (5, "", "en", 0, "s", 1)]
    docs = spark.createDataFrame(rows, DOCUMENTS)
    kept = {r["doc_id"]: r["text"] for r in passages.remove_test_passages(docs, items).collect()}
    assert kept == {2: f"{filler}; . End", 3: rows[2][1], 4: None, 5: ""}
    found = passages.match_items(docs.drop("matches"), items).where("doc_id = 3").first()["matches"]
    assert (found["n_words"], found["items"]) == (502, ["2"])


PAGE = """<html><body class="with-sidebar"><header><h1>Site</h1></header><nav>menu</nav>
<div class="wrap"><div class="post-{n}"><h1>Title &amp; more</h1><div class="text"><p>One <b>two</b><br>three
<p>{text}</div></div><div id="comments"><p>reader</p></div></div>
<div class="cookie-notice">cookies</div><script>var a = "<p>no</p>";</script><footer>end</footer></body></html>"""


def test_page_text_leaves_furniture_out(spark):
    pages = [(n, f"http://a.example/{n}", PAGE.format(n=n, text="four " * 40)) for n in range(5)]
    # Most text of this page lies outside the article; its host knows better.
    odd = PAGE.format(n=9, text="four").replace("<nav>", "<div class='x'>" + "list " * 90 + "</div><nav>")
    pages += [(9, "http://a.example/9", odd), (10, None, None), (11, "no url", "plain <text"), (11, "", "")]
    frame = spark.createDataFrame(pages, "page_id long, url string, html string")
    texts = [(r["page_id"], r["text"]) for r in page_text.extract_pages(frame).collect()]
    assert dict(texts)[0] == "Title & more\nOne two three\n" + ("four " * 40).strip()
    assert dict(texts)[9] == "Title & more\nOne two three\nfour"
    assert dict(texts)[10] == "" and len(texts) == len(pages)
    assert page_text.extract_pages(frame.limit(0)).count() == 0


@pytest.mark.parametrize("body", [
    "<div class='content has-sidebar'><h2>Title</h2><p>One</p></div><div class='sidebar'>side</div>",
    "<div class='layout sidebar-right'><article><h1>Title</h1><p>One</p></article><div class='sidebar'>side</div></div>",
    "<div class='layout sidebar-right'><h1>Title</h1><p>One</p></div><div class='related'><article>x</article></div>",
])
def test_layout_wrapper_keeps_its_article(body):
    assert page_text.page_text(f"<html><body>{body}</body></html>") == "Title\nOne"


@pytest.mark.parametrize("start", ["<html><head><title>t</title><body>", "<head><meta charset='utf-8'><title>t</title>",
                                   "<title>t</title>"])
def test_head_may_stay_open(start):
    assert page_text.page_text(start + "<h1>Title</h1><p>One") == "Title\nOne"


@pytest.mark.parametrize("first, second", [("text", "more"), ("intro", "text")])
@pytest.mark.parametrize("tag", ["article", "div"])
def test_all_parts_of_an_article_stay(tag, first, second):
    long, short = "four " * 80, "five " * 20
    texts = [long, short] if first == "text" else [short, long]
    html = (f"<body><div class='links'><a href='/'>home</a></div><{tag}><div class='{first}'><h1>Title</h1><p>{texts[0]}"
            f"</div><div class='{second}'><p>{texts[1]}</div></{tag}>")
    assert page_text.page_text(html) == "\n".join(["Title", *map(str.strip, texts)])


def test_title_before_the_article_stays():
    html = "<body><div class='page'><h1>Title</h1><article><p>One</p></article></div><p>&copy; Site"
    assert page_text.page_text(html) == "Title\nOne"


@pytest.mark.parametrize("html, text", [
    ("<form id='all'><div><h1>Title</h1><p>One</p></div></form><div><form>User name</form></div>", "Title\nOne"),
    ("<article><h1>Title</h1><p>We <em class='search'>search</em> on</p><p><span class='share'>Share</span></p></article>",
     "Title\nWe search on"),
    ("<article><h1>Title</h1><div class='social-history'><p>Old times.</p></div><div class='related-posts'><a href='/'>More"
     "</a></div><div class='ad-slot'>Buy</div><div class='comments'><p>Nice</p></div></article>", "Title\nOld times."),
    ("<div class='post'><header><h1>Title</h1></header><p>One</p></div><footer>end</footer>", "Title\nOne"),
    ("<div><header><h1>Site</h1><nav>menu</nav></header><div class='text'><h2>Title</h2><p>One</p></div></div>", "Title\nOne"),
])
def test_names_and_tags_alone_do_not_drop_article_text(html, text):
    assert page_text.page_text(f"<html><body>{html}</body></html>") == text


@pytest.mark.parametrize("start, end, kept", [("<div>x", "", 30_000), ("<div class='ad'>x", "", 0), ("<div>", "</i>x", 30_000),
                                              ("<div class='login'><h1>x", "", 15_001)])
def test_deep_markup_takes_linear_time(start, end, kept):
    # Quadratic time would take minutes here.
    html = start * 30_000 + end * 30_000
    assert page_text.page_text(html, page_text.article_path(html)).count("x") == kept
