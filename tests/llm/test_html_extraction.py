"""Tests for wrapper inference and main-text extraction. All pages and hosts defined here are synthetic."""

import html
import re
from functools import reduce
from itertools import product
from random import Random

import pytest

from matchloom.llm import html_extraction, queries
from matchloom.llm.article import extract_article_text
from matchloom.llm.html_extraction import extract_main_text, infer_wrappers, parse_pages
from matchloom.llm.markup import read_page
from matchloom.llm.tables import read_text_table
from matchloom.llm.wrappers import align, align_all, from_json, to_json
from tests.llm.corpus import words

LINKS = '<ul><li><a href="/a">{noise}</a><li><a href="/b">Home</a></ul>'
LAYOUTS = [
    f"<header><h1>Site</h1>{LINKS}</header><main>"
    "<article><header><h1>{title}</h1><p>By {noise}</p></header>{body}"
    "<div>Thanks for reading.</div><div class='share-bar'>{noise}</div></article><section id=comments>"
    "<article><p>{long}</p></article></section></main><aside>{long}</aside><footer>{noise}</footer>",
    f"<div class=a>{LINKS}</div><div class=b><div class=c><h1>{{title}}</h1><div class=d>{{body}}</div></div>"
    "<div class=e><p>"
    + "About us. " * 150
    + "</p></div></div><div class=f>{noise}</div>",
    "<form><div class='page with-sidebar'><div id=post-17><h1>{title}</h1>{body}<div class=adSlot>{noise}</div></div>"
    "<div class=x>"
    + "<div class=y><div class=u>{noise}</div><p>{long}</p></div>" * 3
    + "</div></div></form>",
    f"<table><tr><td class=l>{LINKS}<td class=m><h2>{{title}}</h2>{{body}}<td class=r>{{noise}}</table>"
    "<div class=cookie-notice>{long}</div><form><p>{long}</p></form>",
    "<div class=a><h1>Site</h1></div><div class=b><div class=t><h1>{title}</h1></div><div class=d>{body}</div>"
    "<div class=x><h3>{noise}</h3>"
    + "<div class=y><div class=u>{noise}</div><p>{long}</p></div>" * 2
    + "</div></div>",
    "<div class=c><h1>{title}</h1>{body}</div><div class=x>"
    + "<div class=y><p>{long}</p></div>" * 3
    + "</div>",
]


def run_extraction(spark, rows, with_wrappers=True):
    pages_df = spark.createDataFrame(rows, "url string, html string").selectExpr(
        "*", "1 AS text", "2 AS host", "3 AS key"
    )
    pages_df = parse_pages(pages_df)
    wrappers_df = infer_wrappers(pages_df).filter(str(with_wrappers))
    return [
        (row.url, row.text)
        for row in extract_main_text(pages_df, wrappers_df).collect()
    ]


def test_query_extracts_every_sample_article(spark, sample_dir):
    def extract_reference_text(markup):
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        )
        return "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )

    expected = {
        row.page_id: extract_reference_text(row.html)
        for row in read_text_table(spark, sample_dir, "pages").collect()
    }
    actual = queries.main_texts(spark, sample_dir).collect()
    assert {row.page_id: row.text for row in actual} == expected
    assert all(row.n_chars == len(row.text) for row in actual)


def test_mismatches_become_slots_optional_elements_and_repeated_groups():
    pages = [
        "<h1>Shop</h1><dl><dt>a<dd>1</dl>",
        "<h1>Shop</h1><p>Sale</p><dl><dt>b<dd>2<dt>c<dd>3</dl>",
        "<h1>Shop</h1><dl><dt>d<dd>4</dl><ul><li>x<li>y</ul>",
    ]
    wrapper = reduce(align, (read_page(page)[0] for page in pages))
    assert str(from_json(to_json(wrapper))) == (
        "<page><h1>#fixed</>(<p>#fixed</>)?<dl>(<dt>#slot</><dd>#slot</>)+</>(<ul>(<li>#slot</>)+</>)?</>"
    )


def test_extracts_articles_from_varied_layouts(spark):
    rng, rows, expected = Random(4), [], []

    def make_sentence(n_words):
        return " ".join(words(rng, n_words))

    for page_id, layout_index in product(range(15), range(len(LAYOUTS))):
        title, *paragraphs = make_sentence(5), *(
            make_sentence(40) for _ in range(rng.randint(2, 5))
        )
        body = "".join(f"<p>{paragraph}</p>" for paragraph in paragraphs)
        url = f"https://site{layout_index}.example/{page_id}"
        rows.append(
            (
                url,
                LAYOUTS[layout_index].format(
                    title=title,
                    body=body,
                    noise=make_sentence(4),
                    long=make_sentence(90),
                ),
            )
        )
        expected.append((url, "\n".join([title, *paragraphs])))
    assert sorted(run_extraction(spark, rows)) == sorted(expected)


def make_article_html(page_id, extra_html=""):
    body = f"<p>The first paragraph of story {page_id}.</p><p>The second paragraph of story {page_id}.</p>"
    return f"<article><h1>Title {page_id}</h1>{extra_html}{body}<div>Thanks for reading.</div></article>"


def make_article_text(page_id, *extra_lines):
    paragraphs = (
        f"The {ordinal} paragraph of story {page_id}."
        for ordinal in ("first", "second")
    )
    return "\n".join([f"Title {page_id}", *extra_lines, *paragraphs])


def make_sidebar_html(widget_ids):
    class_names = (
        "".join(chr(ord("k") + int(digit)) for digit in str(widget_id))
        for widget_id in widget_ids
    )
    return (
        "<aside>"
        + "".join(f"<div class={name}>{name}</div>" for name in class_names)
        + "</aside>"
    )


def test_removes_template_text_from_large_and_varied_pages_regardless_of_partitioning(
    spark, monkeypatch
):
    monkeypatch.setattr(html_extraction, "LOT_SIZE", 3)
    rows = [
        (
            n,
            "http://large.example",
            make_sidebar_html(range(300)) + make_article_html(n),
        )
        for n in range(6)
    ]
    rows += [
        (
            n,
            "http://varied.example",
            make_sidebar_html(range(200 * n, 200 * n + 200)) + make_article_html(n),
        )
        for n in range(6, 18)
    ]
    wrappers_per_run = []
    for n_partitions in (1, 7):
        pages_df = parse_pages(
            spark.createDataFrame(
                rows, "number int, url string, html string"
            ).repartition(n_partitions)
        )
        wrappers_df = infer_wrappers(pages_df)
        actual = {
            row.number: row.text
            for row in extract_main_text(pages_df, wrappers_df).collect()
        }
        assert actual == {page_id: make_article_text(page_id) for page_id in range(18)}
        wrappers_per_run.append(sorted(wrappers_df.collect()))
        assert [from_json(row.wrapper).pages for row in wrappers_per_run[-1]] == [6, 12]
    assert wrappers_per_run[0] == wrappers_per_run[1]


def test_detects_template_text_after_similar_optional_element(spark):
    notes = {page_id: [f"Note {page_id}"] * (page_id % 2) for page_id in range(8)}
    rows = [
        (
            f"http://a.example/{n}",
            make_article_html(n, "".join(f"<div>{note}</div>" for note in notes[n])),
        )
        for n in notes
    ]
    assert sorted(run_extraction(spark, rows)) == [
        (f"http://a.example/{n}", make_article_text(n, *notes[n])) for n in notes
    ]


@pytest.mark.parametrize(
    "markup, text",
    [
        (
            "<p> a <b>b</b>c\n&amp;lt; &#233;&nbsp;<a href=x title='>'>d</a> 1 < 2<br>e",
            "a bc &lt; é d 1 < 2\ne",
        ),
        (
            "<P>a<script>x='</p>'</script><!-- <p>no</p> --><span class=ad>no <span>no</span> no</span>b</div>c<p",
            "abc",
        ),
        ("<p>a</p><p hidden>no</p><svg/><p>b<style>never closed", "a\nb"),
        ("<nav>menu</nav><article></article><footer>legal</footer>", ""),
        ("<div>" * 5_000 + "deep", "deep"),
        (
            "<div class=a><h1>A long title</h1></div><div class=b><p>Short</p></div>",
            "A long title\nShort",
        ),
        (
            f"<p>&#{'9' * 5_000}; &#{'0' * 5_000}65; &#x{'f' * 5_000};",
            "\ufffd A \ufffd",
        ),
        (
            "<article class=a><p>one</p></article><article class=b><p>two</p></article>",
            "one",
        ),
        ("<div class=ad>Buy now</div><article><h1></h1></article>", ""),
    ],
    ids=[
        "inline",
        "skipped",
        "hidden",
        "empty",
        "deep",
        "short",
        "long reference",
        "tie",
        "only an advert",
    ],
)
def test_handles_malformed_and_inline_markup(markup, text):
    assert extract_article_text(*read_page(markup)) == text


@pytest.mark.parametrize("depth", [60, 5_000])
def test_detects_boilerplate_and_articles_at_any_nesting_depth(spark, depth):
    open_tags = "<div>" * depth
    close_tags = "</div>" * depth
    boilerplate = "<ul class=comments><li>Nice<li>Agreed</ul><footer>Legal</footer>"
    pages = [
        f"{open_tags}<nav>Menu</nav><p>One</p><p>Two</p>{boilerplate}",
        f"{open_tags}<div>Elsewhere on this site</div><article><p>One</p><p>Two</p></article>",
        f"{open_tags}<p>One</p><p>Two</p><div class=sidebar>{open_tags}A long way down in the sidebar",
        f"{open_tags}<p>One</p>{boilerplate}{close_tags}{open_tags}<p>Two</p>{close_tags}",
    ]
    rows = [
        (f"http://site{site_id}.example", markup)
        for site_id, markup in enumerate(pages)
    ]
    assert sorted(run_extraction(spark, rows)) == [(url, "One\nTwo") for url, _ in rows]


def test_handles_nulls_duplicates_long_pages_and_empty_input(spark):
    rng = Random(2)
    lines = [f"line {line_number}" for line_number in range(20_000)]
    long_html = "".join(
        f"<{rng.choice(['p', 'h2', 'h3', 'h4'])}>{line}" for line in lines
    )
    rows = [
        ("http://a.example", None),
        ("http://a.example/", ""),
        (None, "<p>x"),
        ("::", "<p>y"),
    ]
    rows += [("http://b.example", "<article><h1>t</h1><p>same</p></article>")] * 5 + [
        ("http://b.example/long", long_html)
    ]
    expected = ["", "", "x", "y", *["t\nsame"] * 5, "\n".join(lines)]
    assert sorted(run_extraction(spark, rows), key=str) == sorted(
        zip((url for url, _ in rows), expected), key=str
    )
    assert run_extraction(spark, []) == []


def test_detects_repeated_group_of_any_width():
    record = "".join(f"<div class={name}>{name}</div>" for name in "abcdefg")
    assert str(read_page(f"<h1>t</h1>{record * 3}")[0]).count(")+") == 1
    assert len(read_page(f"<h1>t</h1>{record * 3}")[0].children) == 2


def test_rare_elements_collapse_to_wildcard_to_limit_wrapper_size():
    wrapper = align_all(
        [
            read_page(make_sidebar_html([page_id]) + make_article_html(page_id))[0]
            for page_id in range(256)
        ]
    )
    assert (
        str(wrapper)
        == "<page><aside>(.)*</><article><h1>#slot</>(<p>#slot</>)+<div>#fixed</></></>"
    )
    assert sum(len(node.texts) for node in wrapper.walk()) == 1


def make_site_pages(layout, n_pages=10):
    """Yield ((url, html), (url, expected text)) for one host; `{}` is an article sentence, `{noise}` is boilerplate."""
    rng = Random(layout)
    host = f"http://site{abs(hash(layout))}.example"
    for page_id in range(n_pages):
        sentences = [" ".join(words(rng, 20)) for _ in range(layout.count("{}"))]
        markup = layout.format(
            *sentences,
            noise=" ".join(words(rng, 6)),
            name=rng.choice(["cookies", "ads", "tea"]),
        )
        yield (f"{host}/{page_id}", markup), (f"{host}/{page_id}", "\n".join(sentences))


def test_preserves_article_text_in_boilerplate_like_markup(spark):
    prose = "<p>{}</p><p>{}</p>"
    step = "<li><h4>{}</h4><p>{}</p></li>"
    layouts = [
        f"<article class='post tag-{{name}}'><h2>{{}}</h2>{prose}<div>Thanks for reading.</div></article>",
        f"<h1>Site</h1><div class=has-sidebar><div><h2>{{}}</h2>{prose}</div><div class=sidebar>{{noise}}</div></div>",
        f"<h1>Site</h1><div class=has-sidebar><article><h2>{{}}</h2>{prose}</article></div><div>{{noise}}</div>",
        f"<article><h1>{{}}</h1>{prose}<h2 id=related-work>{{}}</h2><section id=discussion>{prose}</section></article>",
        f"<article><h1>{{}}</h1>{prose}<section id=comments><h3>Comments</h3><p>{{noise}}</p></section></article>",
        f"<div><h1>{{}}</h1>{prose}<ol>{step * 3}</ol></div>",
        f"<article><h1>{{}}</h1>{prose}<h2><a href=x>{{}}</a></h2><p>{{}}</p><ul><li><a href=y>{{}}</a></ul></article>",
        f"<article><h1>{{}}</h1>{prose}<p>Subscribe to our newsletter today.</p>{prose}</article>",
        f"<ul><li><a href=x>{{noise}}</a></ul><h1>{{}}</h1>{prose}<div><a href=y>{{noise}}</a></div>",
    ]
    rows, expected = zip(
        *(page for layout in layouts for page in make_site_pages(layout))
    )
    assert dict(run_extraction(spark, list(rows))) == dict(expected)


def test_non_semantic_class_names_require_wrapper(spark):
    about_html = "".join(
        f"<p>{f'Part {part} of the story of this site. ' * 20}</p>" for part in range(3)
    )
    rows, expected = zip(
        *make_site_pages(
            f"<div class=a>{about_html}</div><div class=b><p>{{}}</p><p>{{}}</p><p>Follow us.</p></div>"
        )
    )
    assert sorted(run_extraction(spark, list(rows))) == sorted(expected)
    assert set(run_extraction(spark, list(rows), with_wrappers=False)).isdisjoint(
        expected
    )
