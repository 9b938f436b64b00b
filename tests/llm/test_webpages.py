"""Main text of web pages; all pages are made up for these tests."""

from storelens.llm import webpages


def texts(spark, bodies):
    rows = [(i, f"https://site.example/{i}", f"<html><body>{body}</body></html>") for i, body in enumerate(bodies)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    return {r.page_id: r.text.split("\n\n") for r in webpages.extract_text(pages).collect()}


def test_a_story_outside_the_article_elements_stays(spark):
    got = texts(spark, [f"<div class='top'>Daily Site</div><div class='story'><p>Story {i}.</p><p>Its end {i}.</p></div>"
                        f"<article><p>Teaser {i}</p></article>" for i in range(5)])
    assert all(got[i] == [f"Story {i}.", f"Its end {i}.", f"Teaser {i}"] for i in range(5))


def test_constant_notices_inside_an_article_go(spark):
    got = texts(spark, [f"<article><div class='box'>Read our terms.</div><p>Story {i}.</p></article>" for i in range(5)])
    assert all(got[i] == [f"Story {i}."] for i in range(5))


def test_a_story_at_several_addresses_stays(spark):
    copies = ["<article><p>Same start.</p><table><tr><td>Same figures</td></tr></table></article>"] * 3
    got = texts(spark, copies + [f"<article><p>Story {i}.</p></article>" for i in range(5)])
    assert all(got[i] == ["Same start.", "Same figures"] for i in range(3))


def test_parts_named_after_their_subject_stay(spark):
    got = texts(spark, ["<div id='comments'>Nice!</div><div class='site-search'>Find</div><h2 id='share'>Share</h2>"
                        "<article><h2 id='related-work'>Related work</h2><section id='search-methods'>Methods</section>"
                        "<div class='notice-periods'>Periods</div><div class='wide ad'>Buy</div></article>"])
    assert got[0] == ["Share", "Related work", "Methods", "Periods"]


def test_constant_furniture_goes_whatever_it_is_called(spark):
    page = ("<div class='{0}'><div>Daily Site</div><div><ul><li>Home</li><li>Sport</li></ul></div></div>"
            "<div class='{0}' id='post-{1}'><h1>Title {1}</h1><p>Story {1}.</p><h2>Conclusion</h2><p>End {1}.</p></div>"
            "<div class='{0}'><h2>About us</h2><p>Printed daily.</p></div>")
    for name in ("x", "{1}-x"):
        got = texts(spark, [page.replace("{0}", name).replace("{1}", str(i)) for i in range(5)])
        assert all(got[i] == [f"Title {i}", f"Story {i}.", "Conclusion", f"End {i}."] for i in range(5))


def test_shared_subheadings_of_articles_stay_and_rules_end_blocks(spark):
    got = texts(spark, [f"<article><h2>Summary</h2><p>Story {i}.</p><h2>Conclusion</h2><ul><li>End {i}.</li></ul>"
                        f"Before {i}<hr>after {i}</article>" for i in range(5)])
    assert all(got[i] == ["Summary", f"Story {i}.", "Conclusion", f"End {i}.", f"Before {i}", f"after {i}"]
               for i in range(5))


def test_templates_do_not_grow_with_the_pages_of_a_host():
    pages = [f"<div id='post-{i}' class='post post-{i}'><p>Story {i}</p></div>" for i in range(200)]
    template = webpages.as_template(webpages.parse(pages[0])[0])
    size = len(str(template))
    for page in pages[1:]:
        webpages.merge(template, webpages.as_template(webpages.parse(page)[0]))
    assert len(str(template)) <= size + 10


def test_no_pages_and_pages_without_html(spark):
    pages = spark.createDataFrame([(1, None, None), (2, "https://site.example", "")],
                                  "page_id bigint, url string, html string")
    assert [r.text for r in webpages.extract_text(pages).collect()] == ["", ""]
    assert webpages.extract_text(pages.limit(0)).count() == 0
