import pytest

from coldtrail.llm.page_text import main_text


def texts(spark, pages):
    rows = [(i, url, html, "own column") for i, (url, html) in enumerate(pages)]
    table = spark.createDataFrame(rows, "page_id long, url string, html string, host string")
    got = main_text(table).collect()
    assert all(r.n_chars == len(r.text) for r in got) and len(got) == len(pages)
    return {r.page_id: r.text for r in got}


# Pages made up for the tests.
@pytest.mark.parametrize("html, text", [
    (None, ""),
    ("", ""),
    ("plain  text\n only", "plain text only"),
    ("<p>One &amp; two &lt;3 &eacute;&#8364;&nbsp;x<br>same block<p>Next <b>bold</b>er", "One & two <3 é€ x same block\nNext bolder"),
    ("<head><title>T</title><style>p{}</style><script>var a='</p><p>no';</script></head><body><p>Yes</body>", "Yes"),
    ("<nav><ul><li>Home</li></ul></nav><header>Site</header><article><header><h1>Title</h1></header><p>Text</p>"
     "<form>Your mail</form><aside>See also</aside></article><footer>&copy;</footer>", "Title\nText"),
    ("<main><h2>A</h2><p>B</p><section class='reader-comments'><article><p>First!</p></article></section></main>", "A\nB"),
    ("<div class='cookieNotice'>We use cookies</div><div id='ad-7'>Buy</div><div role='search'>Go</div><p>Kept</p>", "Kept"),
    ("<article class='has-sidebar-ads'><p>Kept</p></article>", ""),
    ("<body class='with-sidebar'><p>Kept</p></body>", "Kept"),
    ("<p>a <span class='ad'>b <span>c</span> d</span> e<p>f <button>g</button>h", "a e\nf h"),
    ("<p>x <select><option>1</select> y <object><p>z</p></object><p>after", "x y\nafter"),
    ("<table><tr><td>1<td>2<tr><td>3</table><svg/><p>4", "1 2\n3\n4"),
    ("<![if IE]>a<![endif]><!-- <p>no</p> -->b<![CDATA[c]]>", "ab"),
    ("<div>" * 3000 + "deep" + "</div>" * 3000, "deep"),
    ("a < b and <3 </ p> c", "a < b and <3\nc"),
])
def test_text_of_one_page(spark, html, text):
    assert texts(spark, [("http://a.example/1", html)]) == {0: text}


def test_recurring_parts_of_a_host_go(spark):
    menu = "<div><div><a href='/'>Start</a></div><div>Our hotline: 555</div></div>"
    site = [("https://News.example:80/x", f"<body>{menu}<div>Story {i} is <i>new</i></div><div>Bye</div></body>") for i in range(9)]
    other = [("https://other.example/", f"<body>{menu}<div>Alone</div></body>"), (None, f"{menu}<p>No host")]
    got = texts(spark, site + other)
    assert [got[i] for i in range(9)] == [f"Story {i} is new" for i in range(9)]
    assert got[9] == "Start\nOur hotline: 555\nAlone" and got[10] == "Start\nOur hotline: 555\nNo host"


def test_parts_beside_an_article_are_known_by_their_shape(spark):
    """Their words differ from page to page, and copied articles stay."""
    page = "<body><div><ul>{}</ul></div><div class='x1'>Offer {}</div><article><h1>T</h1><p>{}</p><p>Same end.</p></article></body>"
    links = ["<li><a>a</a>" * (i % 3 + 1) for i in range(12)]
    site = [("http://a.example", page.format(links[i], i, "Copied story." if i % 2 else f"Story {i}.")) for i in range(12)]
    got = texts(spark, site)
    assert [got[i] for i in range(12)] == [f"T\n{'Copied story.' if i % 2 else f'Story {i}.'}\nSame end." for i in range(12)]


def test_copies_do_not_make_a_text_template(spark):
    copies = [("http://a.example", "<div>A story that was sent around.</div><div>Its end.</div>")] * 20
    own = [("http://a.example", f"<div>Story {i} of its own, with more words than most.</div>") for i in range(4)]
    got = texts(spark, copies + own)
    assert got[3] == "A story that was sent around.\nIts end."


def test_empty_table(spark):
    assert texts(spark, []) == {}
