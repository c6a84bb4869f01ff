"""Main text of pages made up for the test: the same article in pages of different build."""

import random

import pytest

from marketlens.llm.page_text import extract_text, main_text


def _article(rng):
    """Blocks with their markup, short and long ones, and the text they should give."""
    def words(n):
        return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 9))) for _ in range(n))
    blocks = [("h1", words(5))]
    for _ in range(rng.randint(2, 9)):
        blocks += [("p", f"{words(rng.randint(8, 60))}, {words(9)}.")]
        if rng.random() < 0.3:
            blocks.append(("h2", words(2)))
            blocks.append(("p", f"{words(20)}; {words(12)}."))
        if rng.random() < 0.3:
            blocks += [("li", words(2)), ("li", words(3)), ("p", f"{words(25)}.")]
    markup = ""
    for tag, text in blocks:
        first, *rest = text.split(" ")
        inner = f"<em>{first}</em>&#32;\n " + " ".join(rest) if rest else text
        markup += f"<{tag}>{inner}" if tag in ("p", "li") and rng.random() < 0.5 else f"<{tag.upper()} title='a > b'>{inner}</{tag}>"
    return markup, "\n\n".join(text for _, text in blocks)


JUNK = "<p>Readers say a lot here, and they say it in long sentences, with commas. Again and again, as it happens.</p>"
PAGES = {
    "article": "<nav><a href=/>Home</a></nav><div class='top-ad'>Buy now, pay later, be happy.</div><article>{}</article><footer>(c) us.</footer>",
    "main": "<header><h1>Our paper</h1></header><main>{}</main><aside>" + JUNK * 5 + "</aside>",
    "plain boxes": "<div><ul><li><a href=/a>One<li><a href=/b>Two</ul></div><div class=x7>{}</div><div>&copy; 2024 us</div>",
    "no boxes": "<a href=/>Home</a> <a href=/b>About us</a><hr>{}<div><a href=/c>Next page</a></div>",
    "comments": "<article>{}<section id='reader-comments'>" + JUNK * 8 + "</section></article><article class='comment odd'>" + JUNK * 9 + "</article>",
    "notices": "<div class='cookie-notice'>" + JUNK * 3 + "</div><div role=banner>" + JUNK + "</div><article>{}</article><div hidden>" + JUNK * 4 + "</div>",
    "form around": "<form action=/x><div class='page has-sidebar'><article><header>{}</header></article></div></form><form>" + JUNK + "</form>",
    "scripts": "<article><script>if (a < b) document.write('</p><p>no')</script>{}<style>p > a {{}}</style><!-- <p>no --></article>",
}


@pytest.mark.parametrize("build", PAGES)
def test_same_article_in_any_page(build):
    rng = random.Random(build)
    for _ in range(40):
        markup, text = _article(rng)
        page = f"<!DOCTYPE html><html><head><title>Not &lt;this&gt;</title></head><body>{PAGES[build].format(markup)}</body></html>"
        assert main_text(page) == text


def test_characters_and_odd_pages():
    assert main_text("<article><p>a&nbsp;&amp;&lt;b&gt; &eacute;&#x732b; x<br>y<p>5 < 6 &c.</article>") == "a &<b> é猫 x y\n\n5 < 6 &c."
    assert main_text("<p>One short line") == "One short line"
    assert [main_text(p) for p in (None, "", " \n", "<nav>Menu</nav>", "<a href=x>Menu</a>", "<!-- open <p>x", "<script>open")] == [""] * 7
    long = "word, " * 200_000
    assert main_text(f"<article><h1>T</h1><p>{long}</article>") == f"T\n\n{long.strip()}"
    assert main_text("<p title=\"" * 2000 + "end") is not None  # quotes that never close


def test_table_of_pages(spark):
    rows = [(1, "u", "<article><p>Text.</article>", "x"), (1, "u", "<article><p>Text.</article>", "x"), (None, None, None, "x")]
    table = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    assert sorted(map(tuple, extract_text(table).collect()), key=str) == [(1, "u", "Text."), (1, "u", "Text."), (None, None, "")]
    assert extract_text(table.limit(0)).count() == 0
