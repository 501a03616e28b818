"""Main text of pages that are made up for the test."""

import random
import time

from cairn.llm.page_text import Block, best_run, extract_main_text, learn_weights, main_text, read_blocks

STORY = ["A headline & more", "The first paragraph tells what happened in the town last night.", "Short.",
         "one two", "The last paragraph closes the story with a few more words, 3 < 4.", "End."]
CONTENT = ("<h1>A headline &amp; more</h1><p>The first <b>para</b>graph tells\n what happened in the&nbsp;town last night.<p>Short.</p>"
           "<div class='share-bar'>Share this with all your friends now</div><ul><li>one<br>two</ul><form>Your name <input></form>"
           "<p>The last paragraph closes the story with a few more words, 3 &lt; 4.</p><p>End.</p>")
HEADLINE = "<h1>A headline &amp; more</h1>"
MENU = "<nav><ul><li><a href='/'>Home</a></li><li><a href='/x'>World news</a></li></ul></nav>"
AROUND = ("<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>var a='</p><p>no</p>'</script></head>"
          "<body class='has-sidebar'><header>The Daily Page</header>{menu}<!-- <p>gone</p> --><div class='ad'>Buy ten and pay for nine today</div>"
          "{story}<div id='comments'><p>I do not agree with any of this at all, said a reader.</p></div>"
          "<aside>Most read today</aside><footer>&copy; 2020 <p>All rights</footer></body></html>")


def _page(story):
    return AROUND.format(menu=MENU, story=story)


def test_marked_and_unmarked_articles():
    marked = [_page(f"<article>{CONTENT}</article>"), _page(f"<main><header>{HEADLINE}</header>{CONTENT.removeprefix(HEADLINE)}</main>")]
    weights = learn_weights(iter(marked))
    for html in [*marked, _page(CONTENT), _page(f"<div class=story-text>{CONTENT}</div>")]:
        assert main_text(html, weights).split("\n") == STORY
    assert main_text(_page("<div>" + "</div><div>".join(["Plain blocks of ten or more words make up this page."] * 4) + "</div>"),
                     weights).count("\n") == 3


def test_broken_and_empty_pages():
    none = learn_weights(iter([]))
    assert main_text("", none) == "" and main_text("<script>x", none) == "" and main_text("<nav>a b</nav>", none) == ""
    assert main_text("just  text &eacute; < 5", none) == "just text é < 5"
    assert main_text("<article><p>cut in the mid", none) == "cut in the mid"
    assert main_text('<p title="a > b">x</p><p class="a>y', none).startswith("x")
    assert len(main_text("<article>" + "<div>word" * 20000, none).split()) == 20000


def test_end_tags_left_out():
    none = learn_weights(iter([]))
    story = "<p>The story stands below a long list.</p>"
    for around in ("<nav><ul>{}</ul></nav>", "<select>{}</select>", "<nav><table>{}</table></nav>", "<nav><dl>{}</dl></nav>", "<nav>{}</nav>"):
        for item in ("<li>one", "<option>one", "<tr><td>one<td>two", "<dt>one<dd>two", "<span>one"):
            assert main_text(around.format(item * 300) + story, none) == "The story stands below a long list."
    assert [b.key for b in read_blocks("<ul><li>a<ul class=x><li>b<li>c</ul>d<li>e</ul>f")] == ["li", "li", "li", "li", "li", ""]


def test_drawings_and_formulas():
    none = learn_weights(iter([]))
    for icon in ('<svg class="i"/>', "<svg><title/><text>no</text></svg>", "<svg class='a>b' />"):
        assert main_text(f"<p>one {icon} two</p><p>three</p>", none) == "one two\nthree"
    assert main_text("<p>one <svg><path><p>two</p>", none) == "one\ntwo"
    assert main_text("<p>if <math><mi>x</mi><mspace/><mo>=</mo><mn>2</mn></math> then <math/>so</p>", none) == "if x=2 then so"


def test_story_outside_the_mark():
    body = CONTENT.removeprefix(HEADLINE)
    teaser = "<article class='card'><p>Read more here</p></article>"
    for weights in (learn_weights(iter([_page(f"<article>{CONTENT}</article>")] * 9)), learn_weights(iter([]))):
        found = main_text(_page(f"{teaser}<div>{CONTENT}</div>"), weights).split("\n")
        assert found[-len(STORY):] == STORY
        for between in ("", "<div class='byline'>By A. Writer</div>"):
            found = main_text(_page(f"<main>{HEADLINE}{between}<article>{body}</article></main>"), weights).split("\n")
            assert [b for b in found if b != "By A. Writer"] == STORY
        assert main_text(_page(f"<article>{CONTENT}<ul><li>a<li>b<li>c</ul></article>"), weights).split("\n") == [*STORY, *"abc"]
    # A page whose mark holds only a teaser teaches nothing.
    assert learn_weights(iter([_page(f"{teaser}<div>{CONTENT}</div>")])) == ({}, {})


def test_names_alone_drop_no_article():
    weights = learn_weights(iter([_page(f"<article>{CONTENT}</article>")]))
    readers = "".join(f"<li class='comment'><article class='comment-body'><p>{i} I do not agree with this at all.</p></article>" for i in range(40))
    for story in ("<article class='post category-social'>{}</article>", "<article class='post tag-search'>{}</article>",
                  "<div class='layout right-sidebar'><article>{}</article></div>", "<form id='page'><div class='story'>{}</div></form>",
                  "<div class='layout right-sidebar'><div>{}</div></div>", "<article class='sponsored'>{}</article>",
                  "<article>{}</article><div id='comments'><ol>" + readers.replace("{", "") + "</ol></div>"):
        assert main_text(_page(story.format(CONTENT)), weights).split("\n") == STORY


def test_sections_of_an_article_stay_whatever_their_names():
    weights = learn_weights(iter([_page(f"<article>{CONTENT}</article>")]))
    for extra, text in (("<section id='related-work'><h2>Related work</h2><p>Others did this before.</p></section>",
                         ["Related work", "Others did this before."]),
                        ("<div id='search-algorithms'><p>Binary search is quick.</p></div>", ["Binary search is quick."]),
                        ("<p>Press the <button>Start</button> key.</p>", ["Press the Start key."]),
                        ("<div class='related-articles'><p>Read this too</p></div><button>Like</button>", [])):
        assert main_text(_page(f"<article>{CONTENT}{extra}</article>"), weights).split("\n") == [*STORY, *text]
    body = CONTENT.removeprefix(HEADLINE)
    assert main_text(_page(f"<div><header>{HEADLINE}</header>{body}</div>"), weights).split("\n") == STORY
    site = f"<div><header><h1>The Daily Page</h1>{MENU}</header><div>{CONTENT}</div></div>"
    assert main_text(_page(site), weights).split("\n") == STORY


def test_unclosed_tags_take_linear_time():
    none = learn_weights(iter([]))
    start = time.process_time()
    for part in ('<a href="x" ', "<svg ", "<svg <p ", "<!x", '<a x=">" ', "<header>", "<a '\"", "<script"):
        main_text(part * (1_500_000 // len(part)), none)
    main_text("<b>" * 100_000 + "</p>x" * 100_000, none)
    assert time.process_time() - start < 60  # hours, were it quadratic


def test_best_run_against_all_runs():
    rng = random.Random(3)
    for _ in range(200):
        weights = {k: rng.random() for k in "abc"}, {k: rng.random() for k in "xyz"}
        blocks = [Block("w " * rng.randrange(4) + "w", rng.choice("abcd"), rng.choices("xyzu", k=rng.randrange(5)), "", False, (0, 0))
                  for _ in range(rng.randrange(1, 12))]
        gain = [(b.text.count(" ") + 1) * weights[0].get(b.key, 0.5) for b in blocks]
        cost = [2 * sum(1 - weights[1].get(t, 0.5) for t in b.tags) for b in blocks]
        best = max(sum(gain[i:j]) - sum(cost[i + 1:j]) for i in range(len(blocks)) for j in range(i + 1, len(blocks) + 1))
        assert abs(best_run(blocks, weights)[0] - best) < 1e-9


def test_table(spark):
    pages = [(1, "u", _page(f"<article>{CONTENT}</article>"), "own"), (2, None, None, "own"), (2, "u", "", "own")]
    df = spark.createDataFrame(pages, "page_id long, url string, html string, text string")
    assert sorted((r.page_id, r.url or "", r.text) for r in extract_main_text(df).collect()) == [
        (1, "u", "\n".join(STORY)), (2, "", ""), (2, "u", "")]
    assert extract_main_text(df.limit(0)).count() == 0
