"""Tests for HTML parsing and main text extraction. All pages are synthetic."""

import html
import math
import re
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from redeemark.llm.html_pages import parse_page
from redeemark.llm.jobs import page_texts
from redeemark.llm.style_tree import extract_main_text, node_importance, parse_pages
from tests.comparison import assert_same_rows
from tests.llm.corpora import (
    assert_conflicting_columns_preserved,
    generate_text,
    read_rows,
    table,
    with_conflicting_columns,
)

LINKS = "".join(
    f'<a href="/{word}">{word}</a> ' for word in generate_text(-1, 30).split()
)
BOILERPLATE_TEXT = generate_text(-2, 150)

# Page templates. The expected main text comes from the title, heading, one, priced, two and end placeholders.
TEMPLATES = {
    "semantic": """<header><h1>Site</h1></header><nav>{links}</nav><main><article><header><h1>{title}</h1>
        <p>By {other}</header><p>{one}<div class="inlineAd">{other}</div><section><p>{two}</section>
        <footer>{other}</footer></article><section id=comments><article><p>{long}</article></section></main>
        <aside>{long}</aside><form>Name <input></form>""",
    "named": """<div class="page has-sidebar"><div class="cookie-notice">{fixed}</div><div class="post"><h1>{title}</h1>
        <div class="text"><p>{one}</p><ul><li>{two}</ul></div></div><div class="sidebar"><p>{other}</div></div>""",
    "unnamed": """<div>{links}</div><div><p>{fixed}</div>
        <div><h1>{title}</h1><p>{one}<div>{fixed} {number}</div><p>{two}</div>
        <div><h3>Said</h3><div><b>{other}</b><p>{long}</div><div><b>{other}</b><p>{other}</div></div>
        <div>{fixed}</div>""",
    "untitled": """<div class="x1"><p>{fixed}<p>{fixed}</div><div class="x2"><p>{title}<p>{one}<p>{two}</div>
        <div class="x3">{other}</div>""",
    "table": """<table><tr><td colspan=2>{fixed}
        <tr><td>{links}<td><h2>{title}</h2>{one}<br><br>{two}<td>{other}</table>""",
    "main": """<main><div class="q1 has-comments tag-social"><div class="post-header"><h1>{title}</h1>{other}</div>
        <p>{one}<blockquote>{two}</blockquote></div><div class="q2"><div><p>{long}</div></div></main>""",
    "twins": """<div class="k"><div class="top"><h1>{title}</h1></div><div class="story"><div class="t">{one}</div>
        <div class="t">{two}</div></div><div class="z">{other}</div></div>""",
    "wrapped": """<h1>Site</h1><div class="content-sidebar-wrap"><main><article><h2>{title}</h2><p>{one}<p>{two}
        </article></main><div class="sidebar">{other}</div></div><div>{fixed}</div>""",
    "form": """<form action="/"><div>{links}</div><div><h2>{title}</h2><p>{one}<p>{two}</div>
        <div>{fixed}</div></form>""",
    "divs": "<div>{links}</div><h1>{title}</h1><div>{one}</div><div>{two}</div><div>{end}</div><div>{fixed}</div>",
    "lead": """<div class="top">{links}</div><h1>{title}</h1><div class="lead">{end}</div>
        <div class="body"><p>{one}<p>{two}</div><div class="base">{fixed}</div>""",
    "paper": """<article><h1>{title}</h1><section id="intro"><p>{end}</section><section id="discussion"><p>{one}
        </section><section id="related-work"><p>{two}</section><section id="comments"><p>{long}</section></article>""",
    "anchors": """<article><h1>{title}</h1><p>{one}<h2 id="side-effects">{heading}</h2><p>{two}</article>""",
    "inline": """<article><h1>{title}</h1><span class="ad">{other}</span><p>{priced}<p>{two}</article>""",
    "notice": "<article><h1>{title}</h1><p>{one}<p>All rights reserved since {number}.<p>{two}<p>{fixed}</article>",
    "german": """<main><h1>{title}</h1><p>{one}<p>{two}<div id="kommentare"><p>{long}</div></main>""",
    "finnish": """<main><div class="juttu"><h2>{title}</h2><p>{one}<p>{two}</div>
        <div id="viestit"><h3>Viestit</h3><div class="v">{reply}</div><div class="v">{other}</div></div></main>""",
}


def generate_site_pages(template_name, num_pages):
    for page_no in range(num_pages):
        word_counts = dict(title=5, one=50, two=30, other=8, long=120, end=6, reply=40)
        parts = {
            key: generate_text(10 * page_no + i, num_words)
            for i, (key, num_words) in enumerate(word_counts.items())
        }
        parts |= {
            "heading": "Side effects",
            "priced": f"{parts['one']} <span class='share-price'>7 €</span> today",
        }
        source = TEMPLATES[template_name].format(
            links=LINKS, fixed=BOILERPLATE_TEXT, number=page_no, **parts
        )
        main_text_keys = re.findall(
            "{(title|heading|one|priced|two|end)}", TEMPLATES[template_name]
        )
        yield f"http://{template_name}.test/{page_no}", source, re.sub(
            "<.*?>", "", "\n".join(map(parts.get, main_text_keys))
        )


def find_extraction_mismatches(spark, rows):
    actual = extract_main_text(
        table(spark, "url string, html string, expected string", rows)
    ).collect()
    assert len(actual) == len(rows)
    return {row.url: row.text for row in actual if row.text != row.expected}


@pytest.mark.parametrize(
    ("source", "blocks"),
    [
        ("<P>a  <b>b</B>c\n d<br>e</p>f", ["a bc d", "e", "f"]),
        (
            "&lt;p&gt; &amp;amp; &#233;&#xE9;&eacute; 1 < 2 & 3",
            ["<p> &amp; ééé 1 < 2 & 3"],
        ),
        (
            '<title>t</title><script>x="</p>"</script><style>p{}</style><!-- <p>no -->yes<script>never closed',
            ["yes"],
        ),
        ('<p title="a>b" id=\'c>d\'>text<img alt=">"></p><p', ["text"]),
        (
            'a<span hidden class=x>b<span>c</span>d</span>e<div style="display: none">f</div><div hidden>g</div>',
            ["ae"],
        ),
        ("<svg/><select><option>x</select>a</div></span><button>b</button>c", ["ac"]),
    ],
)
def test_parses_text_blocks(source, blocks):
    assert [text for _, text in parse_page(source).blocks] == blocks


@settings(deadline=None)
@given(
    st.lists(
        st.sampled_from(
            '<p> </p> <div> </div> </body> <td> <li> <h1> <header> <a </a> < > <!-- = " & x'.split()
        )
    )
)
def test_malformed_html_parses_to_valid_tree(fragments):
    page = parse_page(" ".join(fragments))
    assert all(node.parent < node_id for node_id, node in enumerate(page.branches))
    assert all(
        0 <= node_id < len(page.branches) and text for node_id, text in page.blocks
    )


def test_extracts_article_text_from_stored_pages(spark, medium_dir):
    expected = []
    for page_id, url, source in read_rows(medium_dir, "pages"):
        blocks = re.split(
            "</?p>|</?h1>|<br>|<b>", re.search("(?s)<article>(.*)</article>", source)[1]
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        expected.append((page_id, url, text, len(text)))
    assert_same_rows(page_texts(spark, medium_dir), expected)


def test_removes_boilerplate_regardless_of_markup(spark):
    assert (
        find_extraction_mismatches(
            spark, [row for name in TEMPLATES for row in generate_site_pages(name, 8)]
        )
        == {}
    )


def test_style_tree_removes_boilerplate_without_semantic_tags(spark, medium_dir):
    pages = {
        page_id: (url, source)
        for page_id, url, source in read_rows(medium_dir, "pages")
    }
    pages_per_host, rows = (
        Counter(url.split("/")[2].lower() for url, _ in pages.values()),
        [],
    )
    for page_id, url, text, _ in page_texts(spark, medium_dir).collect():
        generic_html = re.sub(
            r"<(/?)(nav|article|footer|div)\b[^>]*>", r"<\1div>", pages[page_id][1]
        ).replace("h1>", "p>")
        generic_html = (
            re.sub(r"</?a\b[^>]*>", "", generic_html)
            + f"<div><p>{BOILERPLATE_TEXT}</div>"
        )
        rows += [(url, generic_html, text)] * (
            pages_per_host[url.split("/")[2].lower()] >= 4
        )
    unique_host_rows = [
        (f"http://{i}.test/", source, text) for i, (_, source, text) in enumerate(rows)
    ]
    mismatches = find_extraction_mismatches(spark, rows + unique_host_rows)
    shared_host_mismatches, unique_host_mismatches = (
        [mismatches[url] for url, _, _ in group if url in mismatches]
        for group in (rows, unique_host_rows)
    )
    assert len(rows) > 100 and shared_host_mismatches == []
    assert sum(BOILERPLATE_TEXT in text for text in unique_host_mismatches) > 0.7 * len(
        rows
    )


def test_node_importance_matches_reference_style_tree(spark):
    rows = [row for name in TEMPLATES for row in generate_site_pages(name, 3)]
    nodes_by_path = defaultdict(list)
    for url, source, _ in rows:
        page, paths = parse_page(source), []
        sibling_keys = [(node.parent, node.label) for node in page.branches]
        for node_id, node in enumerate(page.branches):
            siblings = [
                i for i, key in enumerate(sibling_keys) if key == sibling_keys[node_id]
            ]
            paths.append(
                (
                    paths[node.parent] if paths else url[:-1],
                    node.label,
                    siblings.index(node_id),
                    len(siblings),
                )
            )
            blocks = {
                re.sub("[0-9]", "", text): len(text)
                for block_node_id, text in page.blocks
                if block_node_id == node_id
            }
            nodes_by_path[paths[-1]].append(
                (tuple(node.style), blocks, node.link_chars)
            )

    expected = []
    for styles, blocks, link_chars in (zip(*nodes) for nodes in nodes_by_path.values()):
        num_pages, chars = len(styles), sum(sum(page.values()) for page in blocks)
        presentation = (
            -sum(
                math.log(styles.count(style) / num_pages, num_pages + 1)
                for style in styles
            )
            / num_pages
        )
        entropy = {
            text: math.log(sum(text in page for page in blocks), num_pages + 1)
            for page in blocks
            for text in page
        }
        informative_chars = sum(
            size * (1 - entropy[text]) for page in blocks for text, size in page.items()
        )
        content = chars and informative_chars / chars * (1 - sum(link_chars) / chars)
        expected.append(
            (
                num_pages,
                len(set(styles)),
                presentation,
                float(content),
                chars / num_pages,
            )
        )
    tree = node_importance(parse_pages(table(spark, "url string, html string", rows)))
    assert_same_rows(
        tree.select("pages", "styles", "presentation", "content", "chars"), expected
    )


def test_preserves_numeric_table_with_repeated_header(spark):
    render_page = "<article><p>{}<table><tr><th>Year<th>Sum<tr><td>{}<td>{}</table></article>".format
    page_values = [(generate_text(i, 30), 2000 + i, 12345 * i) for i in range(1, 9)]
    rows = [
        ("http://a.test/", render_page(*row), "{}\nYear\nSum\n{}\n{}".format(*row))
        for row in page_values
    ]
    assert find_extraction_mismatches(spark, rows) == {}


def test_detecting_unmarked_boilerplate_requires_multiple_pages_per_host(spark):
    mismatches = find_extraction_mismatches(
        spark,
        [
            row
            for name in ("semantic", "named", "unnamed", "untitled")
            for row in generate_site_pages(name, 1)
        ],
    )
    assert sorted(mismatches) == ["http://unnamed.test/0", "http://untitled.test/0"]
    assert all(BOILERPLATE_TEXT in text for text in mismatches.values())


def test_entropies_match_hand_computed_values(spark):
    sources = [
        "<div>same</div><div><p>aa</div>",
        "<div>same</div><div><p>bb</div>",
        "<div>same</div><div><pre>cc</pre></div>",
    ]
    tree = node_importance(
        parse_pages(
            table(
                spark,
                "url string, html string",
                [("http://a/", page) for page in sources],
            )
        )
    )
    expected = [
        (3, 1, 0.0, 0.0, 0.0),
        (3, 1, 0.0, 0.207518750, 4.0),
        (3, 2, 0.459147917, 1.0, 2.0),
    ]
    assert_same_rows(
        tree.select("pages", "styles", "presentation", "content", "chars"), expected
    )


def test_extracts_text_from_edge_case_pages(spark):
    long_text, (duplicate_page,) = generate_text(1, 100_000), generate_site_pages(
        "semantic", 1
    )
    rows = [
        (None, None, ""),
        ("", "", ""),
        ("http://a.test/", "<nav>menu</nav><footer>foot</footer>", ""),
        ("http://b.test/", "only\n text", "only text"),
        ("http://c.test/", "<div>" * 5000 + long_text, long_text),
        ("http://d.test/", "<div>tied</div><div>also</div>", "tied\nalso"),
        *[duplicate_page] * 50,
    ]
    assert find_extraction_mismatches(spark, rows) == {}


def test_preserves_extra_columns(spark):
    pages = with_conflicting_columns(
        table(spark, "pages", [(1, "http://a/", "<p>b")]), "text", "layout", "kept"
    )
    result = extract_main_text(pages)
    assert_conflicting_columns_preserved(result, "layout", "kept")
    assert result.first().text == "b"
