"""Tests for main-text extraction. All pages are synthetic."""

from __future__ import annotations

import html
import random
import re
import string

import pytest

from tests.llm.support import (
    CLASHING_NAMES,
    sort_rows,
    read_corpus_rows,
    table,
    with_clashing_columns,
)
from tillhouse.llm import queries
from tillhouse.llm.dom import parse_page
from tillhouse.llm.site_style import PruningConfig, extract_main_text

PAGE_SCHEMA = "url string, html string, expected string"


def random_sentence(rng, n_words=8):
    return " ".join(
        "".join(rng.choices(string.ascii_lowercase, k=5)) for _ in range(n_words)
    )


def assert_extracted(pages, config=PruningConfig()):
    result, without_broadcast = (
        extract_main_text(pages, config, limit).collect() for limit in (100_000, -1)
    )
    assert sort_rows(result) == sort_rows(without_broadcast)
    assert len(result) == pages.count()
    assert [(row.text, row.n_chars) for row in result] == [
        (row.expected, len(row.expected)) for row in result
    ]
    return result


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        ("a<b>b</b> <i>c</i><br>d<hr>e", ["ab c d", "e"]),
        (
            "<P>one<p><b>two<br><p>three</b> more</P>tail",
            ["one", "two", "three more", "tail"],
        ),
        (
            "<p> a \n\t b&nbsp;&amp;&#233;&#x41; &lt;p&gt; &amp;lt; 1 < 2</p>",
            ["a b &éA <p> &lt; 1 < 2"],
        ),
        (
            '<title>t</title><script>x="</p>"</script><style>p{}</style><!-- <p>no --><p title="a>b">yes',
            ["yes"],
        ),
        (
            "<ul><li>a<li>b<ul><li>c</ul></ul><table><tr><td>d<td>e<tr><td>f</table>",
            list("abcdef"),
        ),
        (
            "</div></body><svg/>kept<svg><text>not</text></svg><p>cut off <a href='",
            ["kept", "cut off"],
        ),
        ("<p>text<script>never closed", ["text"]),
        (
            "<svg><svg></svg><svg/><text>drawn</text></svg>after<![CDATA[ a > b ]]>",
            ["after"],
        ),
        (
            "<div>a <template><div>b</div>c</template><video><source><p>No player</video>d</div>e",
            ["a d", "e"],
        ),
        (
            '<p>one <span class="big ad">Buy <span>it</span><br> now</span> two <img class=ad>three',
            ["one two three"],
        ),
        (
            "<p>one<a id=promo>never closed<p>two<b class=ad>nor this</p>three",
            ["one", "two", "three"],
        ),
        (
            '<body class="ads"><p>an <i class="ad-hoc">ad hoc</i> rule',
            ["an ad hoc rule"],
        ),
        ("a</p>b", ["a", "b"]),
        ("&#" + "9" * 5000 + ";", ["\ufffd"]),
    ],
)
def test_parses_text_blocks(markup, blocks):
    assert [text for _, text in parse_page(markup, "site").blocks] == blocks


def test_entropy_identifies_article_without_semantic_markup(spark):
    rng, rows = random.Random(1), []
    for host, n_pages in [("a.example", 40), ("b.example", 4)]:
        menu = random_sentence(rng)
        legal = random_sentence(rng, 200)
        notice = random_sentence(rng)
        for page_no in range(n_pages):
            blocks = [random_sentence(rng) for _ in range(rng.randrange(2, 6))]
            article = f"<h1>{blocks[0]}</h1><div>{notice}</div>" + "".join(
                f"<p>{text}" for text in blocks[1:]
            )
            sidebar = (
                f"<h3>{menu}</h3><p>{legal}</p><div>{random_sentence(rng, 2)}</div>"
            )
            markup = f"<div><ul><li>{menu}<li>Home</ul></div><div><div>{article}</div><div>{sidebar}</div></div>"
            markup += (
                f"<div>{legal} Page {page_no}, seen {rng.randrange(9999)} times</div>"
            )
            url = rng.choice(
                [
                    f"https://{host}/{page_no}",
                    f"HTTP://me@{host.upper()}:80?page={page_no}",
                ]
            )
            rows.append((url, markup, "\n\n".join(blocks)))
        rows.append((f"https://other-{host}/", f"<div>{legal}</div>", legal))
    assert_extracted(
        table(spark, PAGE_SCHEMA, rows + rows[:1] * 100),
        PruningConfig(furniture_prior=1),
    )


def test_removes_tagged_boilerplate_even_when_unique_per_page(spark):
    rng, rows = random.Random(2), []
    for page_no in range(12):
        title = random_sentence(rng, 3)
        body = random_sentence(rng, 3)
        tags = [
            "header",
            "nav",
            "aside",
            "footer",
            "form",
            'div class="Cookie-Notice"',
            "div id=ad_3",
            "p role=banner",
        ]
        boilerplate = "".join(
            f"<{tag}>{random_sentence(rng)}</{tag.split()[0]}>" for tag in tags
        )
        comments = f'<section id="comments"><article><p>{random_sentence(rng, 100)}</p></article></section>'
        article = f"<article><header><h1>{title}</h1></header><p>{body}</p>{comments}</article>"
        markup = (
            f'<form><div class="page has-sidebar">{boilerplate}{article}</div></form>'
        )
        rows.append(
            (
                f"https://site{min(page_no, 2)}.example/{page_no}",
                markup,
                f"{title}\n\n{body}",
            )
        )
    assert_extracted(table(spark, PAGE_SCHEMA, rows))


def test_keeps_article_repeated_on_every_page_of_site(spark):
    rng = random.Random(3)
    pages = [
        f"<nav>{random_sentence(rng)}</nav><h1>Same</h1><p>story" for _ in range(9)
    ]
    rows = [
        (f"http://a.example/{page_no}", markup, "Same\n\nstory")
        for page_no, markup in enumerate(pages)
    ]
    assert_extracted(table(spark, PAGE_SCHEMA, rows))


def test_tagged_article_keeps_repeated_heading_and_drops_boilerplate(spark):
    stories = [random_sentence(random.Random(seed)) for seed in range(9)]
    template = (
        '<article><h1>Daily news</h1><p>{}<p class="tip">Tell your friends</article>'
    )
    rows = [
        (f"http://a.example/{story}", template.format(story), f"Daily news\n\n{story}")
        for story in stories
    ]
    assert_extracted(table(spark, PAGE_SCHEMA, rows))


def test_edge_case_rows(spark):
    long_text = "\n\n".join(
        f"{random_sentence(random.Random(n))} 🙂" for n in range(40_000)
    )
    rows = [
        ("http://a.example/", markup, "")
        for markup in (None, "", " ", "<nav>only a menu</nav>")
    ]
    rows += [
        (url, "<p>plain</p>", "plain")
        for url in (None, None, "", "not a url", "http://[::1]/", "http://a b/%")
    ]
    rows += [("http://b.example/", "<div>" * 5000 + "deep", "deep")]
    rows += [("http://c.example/", "<p>" + long_text.replace("\n\n", "<p>"), long_text)]
    result = assert_extracted(
        with_clashing_columns(table(spark, PAGE_SCHEMA, rows), "text", "scores")
    )
    assert {row[name] for row in result for name in CLASHING_NAMES} == {"mine"}


def test_empty_input(spark):
    assert_extracted(table(spark, PAGE_SCHEMA, []))


@pytest.mark.parametrize("folder", ["corpus", "large_corpus"])
def test_corpus_query_matches_reference(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    expected = []
    for page_id, url, markup in read_corpus_rows(
        data_dir, "pages", "page_id", "url", "html"
    ):
        article = re.search("<article>(.*)</article>", markup, re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(block).split())
            for block in re.split("<[^>]*>", article)
        )
        text = "\n\n".join(filter(None, blocks))
        expected.append((page_id, url, text, len(text)))
    assert sort_rows(queries.page_texts(spark, data_dir).collect()) == sort_rows(
        expected
    )
