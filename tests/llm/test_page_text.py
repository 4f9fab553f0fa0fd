import pytest

from territoria.llm.page_text import best_container, clean, main_text, read_containers

SCHEMA = "page_id long, url string, html string, path string, host string"
PAGE = """<!DOCTYPE html><html><head><title>Site</title><style>p > a {{}}</style><script>if (a < b) document.write("<p>no</p>")</script></head><body>
<header class="site-header"><a href="/">Home</a></header><nav><ul><li><a href="/a">Menu entry</a></li></ul></nav>
<div class="cookie-notice">We use cookies</div>
<div class="page"><div class="content post-{n}"><h1>Title {n}</h1>{body}<div class="advert">Buy now</div></div>
<div class="sidebar">{aside}</div></div>
<div id="comments"><p>A reader's opinion that is quite long, longer than the article itself on some pages of this site.</p></div>
<form><label>Mail</label></form><footer>Contact</footer></body></html>"""


def page(n, body, aside="Latest"):
    return PAGE.format(n=n, body=body, aside=aside)


def test_article_without_what_surrounds_it(spark):
    long = "<p>Rivers &amp; hills,\n   <b>old</b> ro<i>ad</i>s&nbsp;and caf&eacute;s in the valley.</p><p>Second&#8217;s &lt;part&gt;</p>"
    rows = [(i, f"https://Host.example/{i}", page(i, long), "x", "y") for i in range(5)]
    rows.append((5, "https://host.example/short", page(5, "<p>Tiny</p>", "<p>" + "Much more text in the side column. " * 20 + "</p>"), "x", "y"))
    rows += [(6, "https://host.example/none", None, "x", "y"), (7, None, "", "x", "y"), (8, "no address", "plain words only", "x", "y")]
    found = {r["page_id"]: r["text"] for r in main_text(spark.createDataFrame(rows, SCHEMA)).collect()}
    text = "Rivers & hills, old roads and cafés in the valley. Second’s <part>"
    assert found == {**{i: f"Title {i} {text}" for i in range(5)}, 5: "Title 5 Tiny", 6: "", 7: "", 8: "plain words only"}


def test_joined_winners_repeated_rows_and_no_rows(spark):
    rows = [(1, "https://a.example/", "<article><p>Text of the page</p></article>", None, None)] * 2
    pages = spark.createDataFrame(rows, SCHEMA)
    assert [r["text"] for r in main_text(pages, broadcast_hosts=0).collect()] == ["Text of the page"] * 2
    assert main_text(pages.limit(0)).count() == 0


TEXT = "<p>" + "Rivers and hills of the valley. " * 9 + "</p>"


@pytest.mark.parametrize(
    "page",
    [
        f'<div id="page" class="site has-sidebar"><div class="post"><h1>Title</h1>{TEXT}</div><div class="sidebar">Latest</div></div>',
        f'<header class="site-header"><h1>Site</h1></header><div class="left-sidebar"><div class="post"><h1>Title</h1>{TEXT}</div></div>',
        f'<form id="all"><nav>Menu</nav><main><h1>Title</h1>{TEXT}</main></form>',
        f'<article><header class="entry-header"><h1>Title</h1></header><section id="search">{TEXT}</section></article>',
        f'<div class="post"><header class="entry-header"><h1>Title</h1></header><section id="social-history">{TEXT}</section></div>',
        f'<div class="post"><h1>Title</h1>{TEXT}</div><div id="comments"><article>{"<p>A reader speaks at length.</p>" * 40}</article></div>',
    ],
)
def test_names_do_not_hide_the_article(page):
    text = clean(best_container(read_containers(f"<html><body>{page}</body></html>")).text)
    assert text == clean(["Title ", TEXT[3:-4]])


def test_title_and_lead_stay_with_the_body(spark):
    menu = '<div class="top"><ul><li><a href="/a">A menu entry</a></li> <li><a href="/b">Another entry</a></li></ul></div>'
    whole = f'{menu}<div class="content"><h1><a href="/0">Title</a></h1><p>Lead by <a href="/x">A. Writer</a></p>\n<div class="body">{TEXT}</div></div>'
    inner = f'{menu}<div class="content">\n<div class="body">{TEXT}</div></div>'
    beside = f'{menu}<div class="content"><div class="body"><p>Short</p></div>{TEXT}</div>'
    rows = [(i, "https://host.example/", html, None, None) for i, html in enumerate([whole, beside, inner, inner, inner])]
    text = clean([TEXT[3:-4]])
    found = {r["page_id"]: r["text"] for r in main_text(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == {0: f"Title Lead by A. Writer {text}", 1: f"Short {text}", 2: text, 3: text, 4: text}


@pytest.mark.parametrize(
    "heading",
    [
        '<h1>Title <svg class="i"/></h1>',
        '<h1>Title <svg viewBox="0 0 1 1"><title>Icon</title><path d="M0"/></svg></h1>',
        '<h1>Title</h1><button class="b">',
        '<h1>Title</h1><object data="x"/>',
        '<h1>Title</h1><select><option>One</option></select><math/><button>Go</button>',
        '<svg/><button><h1>Title</h1><button>Go</button>',
    ],
)
def test_graphics_and_controls_end_before_the_article(heading):
    page = f"<html><body><div>{heading}<p>The whole article follows here, long enough to read.</p><svg><text>Label</text></svg><p>Its end.</p></div></body></html>"
    assert clean(best_container(read_containers(page)).text) == "Title The whole article follows here, long enough to read. Its end."
