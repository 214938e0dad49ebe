import random

from pyspark.sql import functions as F

from tickwise.llm import webtext as W


def page(title, paragraphs, extra=""):
    """A made-up page without telling tags or names: only its host's other pages show the template."""
    body = "".join(f"<p>{p}</p>" for p in paragraphs)
    return (f"<html><head><title>{title}</title><style>p{{}}</style></head><body><div><p>Our site</p><p>All topics</p></div>"
            f"<div><h1>{title}</h1>{body}<p>Read more on our site</p></div>{extra}<script>var t='</p>'</script></body></html>")


def test_repeated_nodes_of_a_host_are_template():
    pages = [page(f"Title {i}", [f"Text {i} number {j}." for j in range(2 + i)]) for i in range(6)]
    texts = W.main_texts(pages)
    assert texts == ["\n\n".join([f"Title {i}", *(f"Text {i} number {j}." for j in range(2 + i))]) for i in range(6)]


def test_article_without_its_surroundings():
    html = """<!DOCTYPE html><html><body class="ad-free"><header><a href=/>Home</a></header><nav><ul><li>One<li>Two</ul></nav>
      <div class="cookie-notice">We use cookies</div><div id=ad1>Buy!</div><!-- note -->
      <article><header><h1>A &amp; B</h1></header><p><b>First <i>bold</i>
      line<br>goes&nbsp;on.<p>Second &eacute;&#233;.</b><ul><li>x<li>y</ul><form><input><button>Go</button></form>
      <div class="ad">Advert</div><pre> a
      b </pre></article><aside>More</aside><section class="comments"><p>Nice!</p></section><footer>&copy; us</footer></body></html>"""
    assert W.main_texts([html]) == ["A & B\n\nFirst bold line goes on.\n\nSecond éé.\n\nx\n\ny\n\na b"]
    assert W.main_texts(["", "plain words", "<p>unclosed <b>tag"]) == ["", "plain words", "unclosed tag"]


def test_near_copies_keep_their_shared_text():
    shared = [f"Shared sentence {j} of the notice." for j in range(9)]
    copies = [page("Notice", [*shared, f"Issued in town {i}."]) for i in range(30)]
    others = [page(f"Title {i}", [f"Text {i} number {j}." for j in range(5)]) for i in range(5)]
    expected = ["\n\n".join(["Notice", *shared, f"Issued in town {i}."]) for i in range(30)]
    assert W.main_texts(copies + others)[:30] == expected
    assert all("Shared sentence 8" in t for t in W.main_texts(copies))
    # Within an article element, text repeated by every page stays.
    articles = [f"<body><p>Our site</p><article><h1>Title {i}</h1><p>Free to copy.</p></article></body>" for i in range(9)]
    assert all("Free to copy." in t for t in W.main_texts(articles))


def test_title_and_lead_beside_a_long_body_are_kept():
    body = "".join(f"<p>Sentence {i} of a long body.</p>" for i in range(200))
    text = W.main_texts([f"<html><body><div><h1>Title</h1><p>Lead</p><div>{body}</div></div></body></html>"])[0]
    assert text.startswith("Title\n\nLead\n\nSentence 0 ") and text.endswith("Sentence 199 of a long body.")


def test_matching_keeps_order_and_counts_nodes():
    a, b = W.parse("<ul><li>x</li><p>q</p><li>y</li></ul>"), W.parse("<ul><li>x</li><li>z</li></ul>")
    same = set()
    assert W.match(a, b, same) == 6 and len(same) == 1


def test_rows(spark):
    rows = [(i, f"http://a.example/{i}", page(f"T{i}", [f"w{i}", "shared passage" if i % 9 == 0 else f"v{i}"])) for i in range(70)]
    rows += [(100, None, None), (101, "odd", ""), (0, rows[0][1], rows[0][2]), (None, "u", "<p>x</p>"), (103, "http://b.example", "<div>" * 300 + "deep"),
             (104, "http://b.example", "<p>" + "long " * 100_000)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("id", F.lit(1)).withColumn("host", F.lit("x"))
    found = W.extract_main_text(pages).collect()
    texts = {r.page_id: r.text for r in found}
    assert len(found) == len(rows)
    assert all(texts[i] == f"T{i}\n\nw{i}\n\n" + ("shared passage" if i % 9 == 0 else f"v{i}") for i in range(70))
    assert (texts[100], texts[101], texts[None], texts[103], len(texts[104])) == ("", "", "x", "deep", 499_999)
    assert W.extract_main_text(pages.limit(0)).count() == 0


def test_every_page_of_a_host_is_compared_however_the_rows_lie(spark):
    # Few pages, of which each host has a large share, and one host with many near copies.
    rows = [(h * 10 + i, f"http://h{h}.example/{i}", page(f"Title {h} {i}", [f"Text {i} number {j}." for j in range(4)])) for h in range(5) for i in range(6)]
    notice = [f"Shared sentence {j} of the notice." for j in range(9)]
    rows += [(1000 + i, f"http://h0.example/n{i}", page("Notice", [*notice, f"Issued in town {i}."])) for i in range(600)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    for parts in (1, 7):
        texts = {r.page_id: r.text for r in W.extract_main_text(pages.repartition(parts)).collect()}
        assert len(texts) == len(rows)
        assert all(texts[h * 10 + i] == "\n\n".join([f"Title {h} {i}", *(f"Text {i} number {j}." for j in range(4))]) for h in range(5) for i in range(6))
        assert all(texts[1000 + i] == "\n\n".join(["Notice", *notice, f"Issued in town {i}."]) for i in range(600))


def test_headings_and_paragraphs_of_an_article_stay():
    html = """<article><div class="article-header"><h1 class="header">Title</h1></div><p class="share-price">Up 3%.</p><p class="ad">Buy!</p>
      <div class="share">Tell friends</div><p id="comment-policy">We print comments.</p><div class="comments"><p>Nice!</p></div></article>"""
    assert W.main_texts([html]) == ["Title\n\nUp 3%.\n\nWe print comments."]


def test_deep_nesting():
    for tag in ("div", "font", "p", "span"):
        deep = f"<{tag}>" * 100_000
        assert W.main_texts([f"<p>One</p>{deep}two<script>no</script>{f'</{tag}>' * 100_000}<p>three"])[0].split() == ["One", "two", "three"]


def tree(rng, depth=3):
    node = W.Node(rng.choice("ab"), {}, None)
    node.children = [rng.choice(["x", "y"]) if depth == 0 or rng.random() < 0.4 else tree(rng, depth - 1) for _ in range(rng.randrange(5))]
    return node


def brute_match(a, b):
    """Size of the largest matching of two elements that keeps order and parents."""
    if isinstance(a, str) or isinstance(b, str):
        return int(isinstance(a, str) and isinstance(b, str))
    if a.tag != b.tag:
        return 0

    def best(x, y):
        return max(best(x[1:], y), best(x, y[1:]), best(x[1:], y[1:]) + brute_match(x[0], y[0])) if x and y else 0

    return 1 + best(a.children, b.children)


def test_matching_equals_brute_force():
    rng = random.Random(7)
    for _ in range(300):
        a, b = tree(rng), tree(rng)
        a.tag = b.tag
        assert W.match(a, b, set()) == brute_match(a, b)


def test_pages_with_an_article_element_are_aligned_too(spark, monkeypatch):
    # A made-up site: the article holds nearly all text of each page.
    site = "".join(f"<div><p>Section {i} of our site</p></div>" for i in range(3))
    rows = [(i, f"http://a.example/{i}", f"<body>{site}<article><h1>Title {i}</h1><p>{f'Own words {i}. ' * 20}</p></article></body>") for i in range(6)]
    aligned = []
    match = W.match
    monkeypatch.setattr(W, "match", lambda a, b, same, sized=True: aligned.append(a.tag) or match(a, b, same, sized))
    texts = W.main_texts([html for _, _, html in rows])
    assert aligned.count("html") == 6 * 5
    assert texts == [f"Title {i}\n\n{f'Own words {i}. ' * 20}".strip() for i in range(6)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    assert {r.page_id: r.text for r in W.extract_main_text(pages).collect()} == dict(enumerate(texts))


def test_what_is_left_out_anyway_is_not_aligned(monkeypatch):
    # A made-up site with a long menu on each page.
    menu = "".join(f"<li><a href='/{i}'>Topic {i}</a></li>" for i in range(50))
    pages = [f"<body><nav><ul>{menu}</ul></nav><div><p>Our site</p><p>Own words {i}</p></div></body>" for i in range(5)]
    aligned = []
    match = W.match
    monkeypatch.setattr(W, "match", lambda a, b, same, sized=True: aligned.append(a.tag) or match(a, b, same, sized))
    assert W.main_texts(pages) == [f"Own words {i}" for i in range(5)]
    assert set(aligned) == {"html", "body", "div", "p"}


def described(node):
    return node if isinstance(node, str) else (node.tag, node.names, node.role, [described(c) for c in node.children])


def test_plain_markup_gives_the_tree_of_the_general_parser(monkeypatch):
    plain = ['<p class="a b" id="">', "<DIV Role=\"menu\">", "<br/>", "<input disabled />", "<li>", "</li>", "</p>", "</DIV>", "<!-- a-b -->", "<!doctype html>",
             "<script>if (a </p> b)</script>", "<style></STYLE >", "x", "a &amp; b", "\n", '<a href="/?a=1&amp;b" title="a > b">']
    odd = ["<", "<p class=a>", "<!-->", "<!-- a -- b -->", "<script>", "</ script>", "<script/>", "<scripts>", "&am", "<x-y>", '<p a="', "</>", "<?x?>", "<p/ >"]
    rng = random.Random(3)

    def general(html):
        builder = W.Builder()
        builder.feed(html)
        builder.close()
        return described(builder.root)

    cases = [["".join(rng.choice(parts) for _ in range(rng.randrange(12))) for _ in range(2000)] for parts in (plain, plain + odd)]
    expected = [[general(html) for html in some] for some in cases]
    assert [described(W.parse(html)) for html in cases[1]] == expected[1]
    monkeypatch.setattr(W.Builder, "feed", None)  # plain markup does without it
    assert [described(W.parse(html)) for html in cases[0]] == expected[0]
