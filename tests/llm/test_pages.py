"""Main text of web pages. All pages are made up for the tests."""

from gridlake.llm.page_text import aligned, extract, main_text, nodes, parse

SCHEMA = "page_id long, url string, html string, text string"

PAGE = """<!DOCTYPE html><html><head><title>No</title><style>p{{}}</style><script>var t="</p>";</script></head>
<body class="has-sidebar"><header><h1>Site</h1></header><nav><ul><li><a href="/x">{k} Home</a></li></ul></nav>
<div class="cookie-notice">We use {k} cookies</div><aside>Side</aside><!-- <p>ad</p> -->
<article class="post"><header><h2>Title&nbsp;{k} &amp;amp; more</h2></header><p><b>First
  part<br>of {k}.<p>Second &lt;b&gt; <i>par</i>t</p><div class="ad">Buy {k}</div><ul><li>one<li>two</ul>
<p>Follow us everywhere.</p></article><section id="comments"><p>Nice {k}!</p></section>
<form><label>Mail</label><input></form><footer>&copy; {k}</footer></body></html>"""


def expected(k, followed=True):
    last = ["Follow us everywhere."] if followed else []
    return "\n\n".join([f"Title {k} &amp; more", f"First part of {k}.", "Second <b> part", "one", "two", *last])


def test_article_without_other_parts():
    assert main_text(PAGE.format(k=1), None) == expected(1)
    assert main_text("", None) == "" and main_text("just text", None) == "just text"
    assert main_text("<p>open <div>a < b</div", None) == "open\n\na < b"
    assert main_text("<div>" * 5000 + "deep", None) == "deep"
    assert main_text("<main><h1>A</h1></main><p>Other</p>", None) == "A"


def test_text_of_all_articles_of_a_host_is_template(spark):
    rows = [(k, f"http://Many.example/{k}", PAGE.format(k=k), "x") for k in range(9)]
    rows += [(100 + k, f"http://few.example/{k}", PAGE.format(k=k), "x") for k in range(4)]
    copies = [(200 + k, f"http://copies.example/{k}", PAGE.format(k=7), "x") for k in range(20)]
    got = {r.page_id: r for r in extract(spark.createDataFrame(rows + copies, SCHEMA)).collect()}
    # Constant blocks of the article go only where many different articles have them.
    assert got[5].text == "Title 5 &amp; more\n\nFirst part of 5."
    assert got[102].text == expected(2) and got[205].text == expected(7)
    assert got[102].n_chars == len(expected(2)) and got[5].url == "http://Many.example/5"


def test_pages_without_landmarks_are_cut_by_their_wrapper(spark):
    page = '<div class="top">Welcome to us</div>{extra}<div class="x1"><p>Story {k}</p></div><div><a href="/">Link {k}</a></div>'
    rows = [(k, f"https://plain.example/{k}", page.format(k=k, extra="<h3>News</h3>" if k % 2 else ""), None) for k in range(8)]
    got = {r.page_id: r.text for r in extract(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert got == {k: f"Story {k}" for k in range(8)}


def test_odd_rows(spark):
    rows = [(None, None, None, None), (1, "no host", PAGE.format(k=1), "x"), (1, "no host", PAGE.format(k=1), "x"), (2, "http://a/", "", None)]
    got = sorted(map(tuple, extract(spark.createDataFrame(rows, SCHEMA)).collect()), key=str)
    page = (1, "no host", expected(1), len(expected(1)))
    assert got == sorted([(None, None, "", 0), page, page, (2, "http://a/", "", 0)], key=str)
    assert extract(spark.createDataFrame([], SCHEMA)).count() == 0


def most_pairs(tree, other, a=0, b=0):
    """Size of the greatest match, by trying every choice."""
    (labels, children, _), (other_labels, other_children, _) = nodes(tree), nodes(other)
    if labels[a] != other_labels[b]:
        return 0

    def best(left, right):
        if not left or not right:
            return 0
        first = most_pairs(tree, other, left[0], right[0])
        return max(best(left[1:], right), best(left, right[1:]), first + best(left[1:], right[1:]) if first else 0)

    return 1 + best(children[a], other_children[b])


def test_alignment_finds_the_greatest_match_in_order():
    pages = ["<div><p>a</p><h1>b</h1><ul><li>c</ul></div><nav>d</nav>", "<nav>a</nav><div><h1>a</h1><p>b</p><ul></ul></div>", "<div><ul><li>x</li><p>y</ul><p>z</div>"]
    trees = [parse(p)[0] for p in pages]
    for tree in trees:
        for other in trees:
            pairs = aligned(tree, other)
            labels, other_labels = nodes(tree)[0], nodes(other)[0]
            assert len(pairs) == len(set(pairs.values())) == most_pairs(tree, other)
            assert all(labels[a] == other_labels[b] for a, b in pairs.items())
            assert sorted(pairs.values()) == [pairs[a] for a in sorted(pairs)]
