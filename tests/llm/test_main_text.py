import time

import pytest

from crawlscope.llm.main_text import block_cost, fit_blocks, main_text, main_texts, text_blocks

#: Invented pages in different layouts, each with the text of its article.
ARTICLE = ["A title", "The first paragraph is a long sentence with a link in it & more.", "Short.", "The last one ends here, as it should."]
BODY = f"<h1>A title</h1><p>The first paragraph is a <b>long\n sentence</b> with a <a href='/x'>link in it</a> &amp; more.<p>Short.</p><div>{ARTICLE[3]}</div>"
MENU = "<ul><li><a href='/a'>Home</a><li><a href='/b'>World news</a><li><a href='/c'>Sport</a></ul>"
PAGES = {
    "landmarks": f"<html><head><title>T</title><style>p{{}}</style></head><body><nav>{MENU}</nav><div class=ad>Buy this now, it is good.</div>"
                 f"<article>{BODY}</article><footer>All rights reserved.</footer></body></html>",
    "inside": f"<body><header>{MENU}</header><main><article><header><h1>A title</h1></header>{BODY.split('</h1>')[1]}"
              "<div class='ad-box'>An advert that reads like a sentence.</div></article>"
              "<section id=comments><article>I think this is wrong, said a reader.</article></section></main></body>",
    "classes": f"<div id=top-nav>{MENU}</div><div class='cookieNotice'>We use cookies to make this site work well.</div>"
               f"<div class='post'>{BODY}</div><div class=sidebar><p>Something else that you may read.</p></div><form>Your name <input></form>",
    "broken": f"<nav>{MENU}<!-- </nav><article> --></nav><article>{BODY}<script>var t='</p><p>no';</script></b></i></article",
    "plain": f"<div><div>{MENU}</div><div>{BODY}</div><div>{MENU}</div></div>",
}


@pytest.fixture(scope="module")
def odds():
    return fit_blocks([PAGES["landmarks"], PAGES["classes"]])


@pytest.mark.parametrize("layout", PAGES)
def test_only_the_article_is_left(layout, odds):
    expected = ARTICLE if layout != "plain" else ARTICLE[1:]
    got = main_text(PAGES[layout], odds).split("\n")
    assert [b for b in got if b != "A title" or layout != "plain"] == expected


def test_quotes_and_titles_are_no_text(odds):
    inside = lambda html: main_text(f"<nav>{MENU}</nav><article><p>One whole sentence is here. {html}</article>", odds)
    assert inside('<img alt="5" tall">End.') == "One whole sentence is here. End."
    assert inside("<a title=Bob's>End.</a>") == "One whole sentence is here. End."
    assert inside('<a title="a hidden gem">End.</a>') == "One whole sentence is here. End."
    assert inside('<b hidden>no</b><i style="color: red; display:none">no</i>End.') == "One whole sentence is here. End."
    assert main_text('<article title="The hidden truth"><p>One whole sentence is here.</article>', odds) == "One whole sentence is here."


@pytest.mark.parametrize("name", ['class="post-share-price"', 'id="related-work"'])
def test_names_that_only_touch_on_boilerplate(odds, name):
    page = f"<article><p>The first sentence is here.</p><p {name}>The second sentence is here.</p><div class=share-box>Share this.</div></article>"
    assert main_text(page, odds) == "The first sentence is here.\nThe second sentence is here."


def test_form_around_the_whole_page_is_no_form(odds):
    page = f"<form id=page><ul>{MENU}</ul><div>{BODY}</div><form class=search>Find <input></form></form>"
    assert main_text(page, odds).split("\n")[-3:] == ARTICLE[1:]


def test_the_cut_corrects_a_misleading_name(odds):
    sentence = "This sentence is long enough to be part of an article."
    page = f"<ul>{MENU}</ul><div><p>{sentence}</p><p class=related-work>Earlier work</p><p>{sentence}</p></div>"
    block = next(b for b in text_blocks(page) if b.text == "Earlier work")
    assert block_cost(block, odds) < 0  # by itself it would go
    assert main_text(page, odds).split("\n")[-3:] == [sentence, "Earlier work", sentence]


@pytest.mark.parametrize("page", ["<div>" * 40_000 + "</x>" * 40_000, "<b>" * 40_000 + "<p>x" * 40_000, "<li><i>x" * 40_000, "<body><head>" * 20_000])
def test_time_is_linear(page):
    start = time.process_time()
    text_blocks(page)
    assert time.process_time() - start < 4


def test_blocks_of_odd_markup():
    texts = lambda html: [b.text for b in text_blocks(html)]
    assert texts("a<br>b<p>c\n\t d</p>e &lt;p&gt; &eacute;") == ["a b", "c d", "e <p> é"]
    assert texts("1 < 2 <b>and</b> 3 > 2") == ["1 < 2 and 3 > 2"]
    assert texts("<p title='a > b'>x</p></div></div><![CDATA[y]]>z") == ["x", "z"]
    assert texts("<script>never ends <p>x") == [] and texts("") == []
    assert len(text_blocks("<div>" * 3000 + "deep" + "<p>x" * 3000)) == 3001


def test_columns_nulls_repeats_and_empty_table(spark):
    rows = [(1, "u", PAGES["landmarks"], 5), (2, "u", None, 5), (3, "u", "", 5), (1, "u", PAGES["landmarks"], 5)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text int")
    got = sorted((r.page_id, r.url, r.text) for r in main_texts(pages).collect())
    assert got == [(1, "u", "\n".join(ARTICLE)), (1, "u", "\n".join(ARTICLE)), (2, "u", ""), (3, "u", "")]
    assert main_texts(pages.limit(0)).count() == 0
