"""Test wrapper induction and article extraction on synthetic sites, including malformed HTML."""

from __future__ import annotations

import random
import re
from functools import reduce
from html import unescape

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import (
    assert_columns_preserved,
    random_text,
    with_conflicting_columns,
)
from tests.support import create_df, collect_sorted_rows
from zoneflow.llm.article import extract_article_text
from zoneflow.llm.extraction import extract_main_text, learn_wrappers
from zoneflow.llm.markup import Element, parse_page
from zoneflow.llm.queries import page_texts, read_corpus_table
from zoneflow.llm.wrappers import (
    from_json,
    generalize,
    get_path_hashes,
    to_json,
    prune_paths,
    build_wrapper,
)

# The first site uses semantic HTML; the others have opaque class names or none.
TEMPLATES = {
    "semantic": "<header><h1>Site</h1><nav>{menu}</nav></header>{notice}<main><article><h1>{title}</h1>{body}"
    "<div class='share-box'>{advert}</div></article><section id=comments>{comments}</section></main>"
    "<aside><article><p>{advert}</p></article></aside><form><label>Search</label></form><footer>Imprint</footer>",
    "classes": "<div class=qa>{menu}</div>{notice}<div class=qb><div class=qc><h1>{title}</h1>{body}"
    "<div class=qg>Thanks for reading</div></div><div class=qd>{comments}</div></div><div class=qe>{advert}</div>",
    "bare": "<div>{menu}</div>{notice}<div><h1>{title}</h1><div>{body}</div></div>"
    "<div>{comments}</div><div>{terms}</div>",
    "table": "<form><table><tr><td>{menu}<td><h1>{title}</h1>{body}<td>{advert}<tr><td>{terms}</table></form>",
    "lead": "<div><h1>Site</h1></div><div><h2>{title}</h2><p>{lead}</p><div>{rest}</div></div><div>{advert}</div>",
    "split": "<div class=qa><h1>{title}</h1></div><div class=qb><p>{lead}</div><div class=qc>{advert}</div>"
    "<div class=qb>{rest}</div><div class=qd><h2>Replies</h2>{replies}</div>",
    "flat": "<div>{menu}</div><h1>{title}</h1>{body}<div>{terms}</div>",
}


def make_page(site, seed):
    """Generate a page from the site's template and return its HTML and expected article text."""
    rng = random.Random(seed)
    lengths = [4, *rng.choices(range(15, 60), k=rng.randint(1, 5))]
    title, *paragraphs = (random_text(rng.random(), num_words) for num_words in lengths)
    comments = (
        f"<div><h4>Reader</h4><p>{random_text(rng.random(), 30)}</p></div>"
        for _ in range(rng.randint(0, 12))
    )
    html = TEMPLATES[site].format(
        menu="".join(
            f"<a href='/{word}'>{word}</a> " for word in random_text(seed, 9).split()
        ),
        notice=rng.choice(["", "<div>We use cookies</div>"]),
        title=title,
        body="".join(f"<p>{paragraph}</p>" for paragraph in paragraphs),
        lead=paragraphs[0],
        rest="".join(f"<p>{paragraph}" for paragraph in paragraphs[1:]),
        replies="".join(
            f"<p>{random_text(rng.random(), 30)}" for _ in range(rng.randint(0, 12))
        ),
        advert=random_text(rng.random(), 8),
        comments="".join(comments),
        terms=random_text(0, 400),
    )
    return (
        f"<html><head><title>{title}</title></head><body>{html}</body></html>",
        " ".join([title, *paragraphs]),
    )


def learn_wrapper(pages):
    return from_json(
        to_json(reduce(generalize, (build_wrapper(parse_page(page)) for page in pages)))
    )


@pytest.mark.parametrize(
    ("pages", "expression"),
    [
        (["<p>one", "<p>other"], "<p>#text</>"),
        (["<h1>a</h1><p>b", "<p>c"], "<h1>#text</>?<p>#text</>"),
        (["<ul><li>a</ul>", "<ul><li>b<li>c<li>d</ul>"], "<ul>(<li>#text</>)+</>"),
        (["<dt>a<dd>b<dt>c<dd>d"], "(<dt>#text</><dd>#text</>)+"),
        (["<p>a<h2>b</h2><p>c", "<p>d"], "(<p>#text</>?<h2>#text</>?)+"),
        (
            ["<div id=post-1><h3>a</h3></div>", "<div id=post-2></div>"],
            "<div.post><h3>#text</>?</>",
        ),
        (
            [
                "<div><h3>a</h3><p>b</div>",
                "<div><h3>c</h3><p>d</div><div><h3>e</h3><p>f<pre>g</div>",
            ],
            "(<div><h3>#text</><p>#text</><pre>#text</>?</>)+",
        ),
    ],
    ids=[
        "slot",
        "optional",
        "repeated",
        "repeated pair",
        "mixed prose",
        "numbered id",
        "repeated by mismatch",
    ],
)
def test_mismatches_generalize_wrapper_expression(pages, expression):
    assert (
        str(learn_wrapper(pages))
        == str(learn_wrapper(pages[::-1]))
        == f"<#page>{expression}</>"
    )


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            "<p>in<b>line</b> a<br>b\n\t c&nbsp;&amp;&#233;&lt;p&gt;<p>next",
            "inline a b c &é<p> next",
        ),
        (
            "<script>a='<p>no</p>'</script><style>p{}</style><!-- <p>no --><p title='a>b'>1 < 2",
            "1 < 2",
        ),
        ("<ARTICLE><P><b>open<P>tags</i></ARTICLE><footer>no", "open tags"),
        (
            "<article><header><h1>Title</h1>By someone</header><p>a<span class=ad>no</span>b<p hidden>no",
            "Title a b",
        ),
        (
            "<article><p>a</p><ul><li>b<li><a href=x>c</a></ul><table><tr><td>d<td>e</table>f</article>",
            "a b c d e f",
        ),
        ("<nav>menu</nav><div class=ad>advert</div><article></article>", ""),
        ("no markup at all", "no markup at all"),
        ("<p>cut off <a href='x", "cut off"),
        ("<div>" * 5000 + "deep", "deep"),
    ],
    ids=[
        "inline",
        "raw",
        "unclosed",
        "furniture",
        "blocks",
        "no article",
        "plain",
        "cut",
        "deep",
    ],
)
def test_extracts_article_from_single_page(html, text):
    assert extract_article_text(build_wrapper(parse_page(html))) == text


@pytest.mark.parametrize("site", TEMPLATES)
def test_identifies_article_from_variation_across_pages(site):
    pages = [make_page(site, seed) for seed in range(40)]
    wrapper = learn_wrapper(html for html, _ in pages[:30])
    for html, text in pages:
        assert (
            extract_article_text(generalize(wrapper, build_wrapper(parse_page(html))))
            == text
        )


@pytest.mark.parametrize("inner", [0, 200])
@pytest.mark.parametrize(
    "outer", ["<div>" * 70, "<div>" * 3000, "<div class=with-sidebar>" * 3000], ids=len
)
def test_excludes_boilerplate_at_any_nesting_depth(outer, inner):
    nested_divs = "<div>" * inner + "no" + "</div>" * inner
    tags = ("nav", "aside", "footer", "section class=ad", "section hidden")
    boilerplate = "".join(f"<{tag}>{nested_divs}</{tag.split()[0]}>" for tag in tags)
    html = f"{outer}<form><article><h1>Title</h1><p>first</p>{boilerplate}<p>last</p>{'<nav>no' * 2000}"
    assert (
        extract_article_text(
            generalize(learn_wrapper([html]), build_wrapper(parse_page(html)))
        )
        == "Title first last"
    )


@pytest.mark.parametrize("boxes", [44, 60, 1000])
def test_classless_siblings_are_not_merged_in_long_sequence(boxes):
    def build_page(page_id):
        rows = "".join(
            f"<div class={class_name(n)}>{random_text(n, 3)}</div>"
            for n in range(boxes + 1)
            if n != page_id
        )
        text = random_text(5000 + page_id, 60)
        extra = f"<div class={class_name(5000 + page_id)}>new</div>"
        return (
            f"<div>{random_text(1, 20)}</div>{rows}<div><p>{text}</p></div>{extra}<div>{random_text(2, 90)}</div>",
            text,
        )

    pages = list(map(build_page, range(12)))
    wrapper = learn_wrapper(html for html, _ in pages[:10])
    num_errors = sum(
        extract_article_text(generalize(wrapper, build_wrapper(parse_page(html))))
        != text
        for html, text in pages
    )
    assert num_errors == 0


def test_extracts_article_when_all_host_pages_are_identical():
    html, text = make_page("semantic", 1)
    assert (
        extract_article_text(
            generalize(learn_wrapper([html] * 20), build_wrapper(parse_page(html)))
        )
        == text
    )


def collect_text_nodes(node):
    return (
        [text for child in node.children for text in collect_text_nodes(child)]
        if isinstance(node, Element)
        else [node]
    )


HTML_FRAGMENTS = "<p> </p> <div> <div> </div> <li> <td> <h1> <nav> <article> <a> </a> < <!-- x y".split()
TAG_SOUP_STRATEGY = st.lists(st.sampled_from(HTML_FRAGMENTS), max_size=80)


@settings(max_examples=200, deadline=None, derandomize=True, database=None)
@given(
    st.lists(TAG_SOUP_STRATEGY.map("".join), min_size=2, max_size=5), st.integers(1, 30)
)
def test_matching_arbitrary_page_assigns_each_text_node_to_one_slot(pages, step):
    full_wrapper = learn_wrapper(pages[1:])
    page = parse_page(pages[0])
    pruned_paths = set(sorted(get_path_hashes(full_wrapper))[step - 1 :: step])
    wrapper = prune_paths(full_wrapper, pruned_paths)
    matched = generalize(wrapper, build_wrapper(page))
    assert get_path_hashes(full_wrapper) == {
        path
        for html in pages[1:]
        for path in get_path_hashes(build_wrapper(parse_page(html)))
    }
    assert get_path_hashes(wrapper) <= get_path_hashes(full_wrapper) - pruned_paths
    assert sorted(
        text for node in matched.walk() for text in node.texts or ()
    ) == collect_text_nodes(page)
    assert isinstance(extract_article_text(matched), str)


@pytest.mark.usefixtures("as_if_huge")
def test_handles_multiple_hosts_and_edge_cases_regardless_of_partitioning(spark):
    rows = [
        (f"https://me@{site.upper()}.example:80/{n}", *make_page(site, n))
        for site in TEMPLATES
        for n in range(50)
    ]
    paragraphs = [random_text(seed, 10) for seed in range(10_000)]
    rows += [rows[0], (None, None, ""), ("no url", "", "")]
    rows.append(
        ("//long.example", "<p>" + "<p>".join(paragraphs), " ".join(paragraphs))
    )
    extra_columns = ("host", "wrapper", "shape", "count", "_key", "_salt")
    pages = with_conflicting_columns(
        create_df(spark, "url string, html string, expected string", rows),
        *extra_columns,
        "text",
    )
    wrappers = learn_wrappers(pages)
    assert collect_sorted_rows(wrappers) == collect_sorted_rows(
        learn_wrappers(pages.repartition(3))
    )
    hosts = ["", "long.example", *(f"{site}.example" for site in TEMPLATES)]
    assert [host for host, _ in collect_sorted_rows(wrappers)] == sorted(hosts)
    result = extract_main_text(pages, wrappers.filter("host != 'long.example'"))
    assert_columns_preserved(result, *extra_columns)
    assert [
        is_match for (is_match,) in result.selectExpr("text = expected").collect()
    ] == [True] * len(rows)


def class_name(number):
    return "q" + "".join(chr(ord("a") + int(digit)) for digit in str(number))


def learn_wrapper_and_count_errors(spark, pages):
    df = create_df(
        spark,
        "url string, html string, expected string",
        [("//site.example", *page) for page in pages],
    )
    wrappers = learn_wrappers(df)
    return (
        from_json(wrappers.first().wrapper),
        extract_main_text(df, wrappers).filter("text != expected").count(),
    )


def test_large_template_retains_all_node_counts(spark):
    boilerplate = "".join(
        f"<div class={class_name(n)}>{random_text(n, 5 if n else 400)}</div>"
        for n in range(300)
    )
    texts = [random_text(1000 + n, 60) for n in range(20)]
    pages = [
        (f"<html><body>{boilerplate}<div><p>{text}</p></div></body></html>", text)
        for text in texts
    ]
    wrapper, num_errors = learn_wrapper_and_count_errors(spark, pages)
    assert num_errors == 0
    assert [node.count for node in wrapper.walk()] == [20] * 606


def test_extracts_articles_from_many_rare_page_types(spark):
    pages = []
    for page_type in range(150):
        for text in (
            random_text(1000 + 10 * page_type + n, 60) for n in range(4 + page_type % 3)
        ):
            pages.append(
                (
                    f"<div class={class_name(page_type)}><div>{random_text(page_type, 120)}</div><div><p>{text}</div>",
                    text,
                )
            )
    assert learn_wrapper_and_count_errors(spark, pages)[1] == 0


def test_page_specific_nodes_are_extracted_but_not_stored_in_wrapper(spark):
    texts = [(random_text(n, 60), random_text(1000 + n, 9)) for n in range(50)]
    pages = [
        (f"<div><p>{a}<p class={class_name(n)}>{b}</div>", f"{a} {b}")
        for n, (a, b) in enumerate(texts)
    ]
    wrapper, num_errors = learn_wrapper_and_count_errors(spark, pages)
    assert (str(wrapper), num_errors) == ("<#page><div><p>#text</></></>", 0)


def test_empty_input_returns_no_rows(spark):
    pages = create_df(spark, "url string, html string", [])
    assert extract_main_text(pages, learn_wrappers(pages)).collect() == []


def test_extracted_text_matches_article_element_on_sample_pages(spark, medium_tables):
    expected = []
    for page_id, url, html in collect_sorted_rows(
        read_corpus_table(spark, medium_tables, "pages")
    ):
        text = " ".join(
            unescape(
                re.sub(
                    "<[^>]*>", " ", re.search("(?s)<article>(.*)</article>", html)[1]
                )
            ).split()
        )
        expected.append((page_id, url, text, len(text)))
    assert collect_sorted_rows(page_texts(spark, medium_tables)) == expected
