"""Article extraction from pages that the test builds around known texts."""
import random

import pytest
from pyspark.sql import functions as F

from dutytrace.llm.pages import article, main_text

FRAMES = {
    "article": "<nav><a href='/'>Home</a></nav><div class=ad>Buy {n}</div><article>{body}</article><footer>All rights</footer>",
    "div": "<div id='menu'><ul><li>Home<li>News</ul></div><div class='content'>{body}</div><div class='sidebar'><p>Hot {n}</p></div><section class='comments'><p>First {n}!</p></section>",
}


def test_articles_come_back_whole(spark):
    rng = random.Random(7)
    word = lambda: "".join(rng.choices("abcdefghijkl", k=rng.randint(2, 9)))
    rows, want = [], {}
    for k in range(60):
        blocks = [" ".join(word() for _ in range(rng.randint(3, 40))) for _ in range(rng.randint(1, 8))]
        marked = [f"<p>{b.replace(' ', '  ', 1)} &amp; <b>bo</b>ld</p>" for b in blocks]
        frame = "article" if k % 2 else "div"
        html = f"<html><head><title>T</title><style>p{{}}</style></head><body>{FRAMES[frame].format(n=k, body='<h1>Title ' + str(k) + '</h1>' + ''.join(marked))}<script>var a='</p>';</script></body></html>"
        rows.append((k, f"https://{frame}.example.org/{k}?q=1", html))
        want[k] = " ".join([f"Title {k}", *[f"{b} & bold" for b in blocks]])
    df = spark.createDataFrame(rows, "page_id long, url string, html string").withColumn("text", F.lit("clash"))
    assert {r["page_id"]: r["text"] for r in main_text(df).collect()} == want


def test_odd_pages(spark):
    rows = [(1, None, None), (2, "http://a.org", ""), (3, "http://a.org", None), (4, "x", "plain words"), (4, "x", "plain words"), (5, None, "<p>open <b>end"), (6, "http://a.org", "<" * 50_000)]
    df = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = sorted((r["page_id"], r["text"]) for r in main_text(df).collect())
    assert found[:6] == [(1, ""), (2, ""), (3, ""), (4, "plain words"), (4, "plain words"), (5, "open end")]
    assert main_text(df.limit(0)).count() == 0


TEXT = "Rain fell over the hills all night and the river rose by a metre."
MENU = "<div class='site-menu'>Home News</div>"


@pytest.mark.parametrize("page", [
    "<body class='single no-sidebar'>{menu}<p>{text}</p></body>",
    "<body class='search sidebar'>{menu}<p>{text}</p></body>",
    "<body>{menu}<div class='content has-sidebar'><p>{text}</p></div></body>",
    "<body>{menu}<article class='post category-social'><p>{text}</p></article></body>",
    "<body>{menu}<article class='social'><p>{text}</p></article></body>",
    "<body><form action='/'>{menu}<div class='widget'><p>{text}</p></div></form></body>",
    "<body><div class='popup'>{menu}<main><p>{text}</p></main></div></body>",
    "<body>{menu}<p>{text}</p><form><p>Your name</p></form></body>",
])
def test_names_of_wrappers_do_not_drop_the_article(page):
    assert article(page.format(menu=MENU, text=TEXT), "", set()) == TEXT


@pytest.mark.parametrize("page", [
    "<body><form><h1>Rain</h1><p>{text}</p><ol class='comment-list'>{talk}</ol></form></body>",
    "<body><main><article><h1>Rain</h1><p>{text}</p></article><div class='comments'>{talk}</div></main></body>",
])
def test_comments_longer_than_the_article_go(page):
    talk = "<li><article class='comment-body'>I saw it from the bridge.</article>" * 20
    assert article(page.format(text=TEXT, talk=talk), "", set()) == "Rain " + TEXT


def test_a_line_that_closes_every_article_stays(spark):
    for n in (9, 10, 30):
        html = "<html><body><article><h1>Title {0}</h1><p>Story {0} is told here.</p><p>Reporting by the city desk.</p></article></body></html>"
        df = spark.createDataFrame([(k, "http://a.example/x", html.format(k)) for k in range(n)], "page_id long, url string, html string")
        found = {r["page_id"]: r["text"] for r in main_text(df).collect()}
        assert found == {k: f"Title {k} Story {k} is told here. Reporting by the city desk." for k in range(n)}
