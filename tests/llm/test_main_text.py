"""Main text of pages; the pages are made up for these tests."""

from haulage.llm.main_text import main_text, with_main_text


def test_article_without_its_surroundings():
    page = """<html><head><title>T</title><style>p{}</style><script>"</p>"</script></head><body>
      <header>Site</header><nav><a href="/x">Menu</a></nav><div class="ad">Buy!</div>
      <article><h1>Title</h1><p>First&nbsp;&amp; <b>bold</b>
         text.<p>Er.<div class="share-bar"><a>Share</a></div><ul><li>One<li>Two</ul>
         <section id="comments"><p>Nice one, really.</p></section></article>
      <aside>Side</aside><form>Name</form><footer>&copy; us</footer></body></html>"""
    assert main_text(page) == "Title\nFirst & bold text.\nEr.\nOne\nTwo"


def test_page_without_article_element_is_judged_by_its_paths():
    menu = "".join(f"<div><ul><li><a href='/{i}'>m{i}</a></li></ul></div>" for i in range(30))
    text = "".join(f"<p>Paragraph {i}, which is long, has marks; and goes on for a while.</p>"
                   for i in range(6))
    assert main_text(f"<body>{menu}<div><section>{text}</section></div></body>").split("\n") == [
        f"Paragraph {i}, which is long, has marks; and goes on for a while." for i in range(6)]


def test_odd_pages():
    assert main_text(None) == main_text("") == main_text("<nav>x</nav>") == ""
    assert main_text("plain < text") == "plain < text"
    assert main_text("<article><p>" + "x " * 300_000) == ("x " * 300_000).strip()
    assert main_text("<p>" * 20_000 + "end") == "end"


def test_column_keeps_other_columns_and_rows(spark):
    pages = spark.createDataFrame([(1, "<article>a</article>", "kept"), (1, None, "kept"), (None, "", None)],
                                  "page_id long, html string, extra string")
    rows = with_main_text(pages).collect()
    assert sorted((r.page_id or 0, r.text, r.extra) for r in rows if r.extra) == [(1, "", "kept"), (1, "a", "kept")]
    assert len(rows) == 3
    assert with_main_text(pages.limit(0)).count() == 0


def test_classes_that_name_what_stands_beside():
    for mark in ("content has-sidebar", "no-sidebar", "page with_header"):
        assert main_text(f'<div class="{mark}"><article><p>One long sentence, kept.</p></article></div>') == "One long sentence, kept."
    assert main_text('<div class="left-sidebar"><p>Links, links.</p></div><p>The text, as it is.</p>') == "The text, as it is."


def test_ratios_decide_on_pages_without_an_article_element():
    long = "A long sentence with many words, several clauses, and a full stop at its end. " * 4
    items = "".join(f"<li>short item number {i}</li>" for i in range(8))
    links = "".join(f"<td>link {i}</td>" for i in range(30))
    page = f"<table><tr>{links}</tr></table><div><p>{long}</p><h2>Heading</h2><ul>{items}</ul><p>{long}</p></div>"
    kept = [long.strip(), "Heading", *(f"short item number {i}" for i in range(8)), long.strip()]
    assert main_text(page) == "\n".join(kept)
    assert main_text(page, threshold=0.0) != main_text(page)
