"""Tests for HTML text extraction by wrapper induction, using small synthetic sites."""

import pytest

from flightlens.llm.html_extraction import extract_main_text
from flightlens.llm.html_tree import parse_blocks
from flightlens.llm.tasks import BATCH_BYTES, BATCH_BYTES_CONFIG_KEY
from flightlens.llm.wrappers import Slot, align, extract_site_articles
from tests.llm.texts import generate_prose, with_conflicting_columns

PAGE_SCHEMA = "page_id bigint, url string, html string"

LAYOUTS = {
    "semantic": """<!DOCTYPE html><head><title>{noise}</title><script>a = "</p><p>x"</script><body>
        <header><h1>Site</h1></header><nav><ul><li><a href=/a>{noise}</a><li><a href=/b>b</a></ul></nav>
        <main><article><header><h1>{title}</h1><span>by {noise}</span></header><div class="ad">{noise}</div>{body}
        <section id="comments"><article><p>{long_noise}</p></article></section></article></main>
        <aside><article><h2>{noise}</h2></article></aside><form><p>{noise}</form><footer>{noise}</footer>""",
    "meaningless_names": """<div class=k1><a href=/>{noise}</a> | <a href=/x>more</a></div>
        <div class=k2><div class=k3><h1>{title}</h1><div class=k4>{body}<div class=k5>Please support our work.</div>
        </div></div><div class=k6><p>{noise}</p></div></div><div class=k7><p>{constant}</p></div>""",
    "no_names": "<div>{constant}</div><div><h1>{title}</h1>{body}</div><div>Printed in the cloud.</div>",
    "table": """<table><tr><td><a href=/>{noise}</a><td><h1>{title}</h1>{body}<tr><td colspan=2>{constant}</table>""",
    "all_in_a_form": "<form><div class='page has-sidebar'><h1>{title}</h1>{body}</div><div id=sideNav>{noise}</div>",
    "unclosed_menu": "<nav><a href=/>{noise}</a><article><h1>{title}</h1>{body}</article>",
    "misleading_names": """<div class='layout sidebar-right'><div class='post comments-open'><h1>{title}</h1>{body}
        <div class=comments><p>{long_noise}</div></div><div class=sidebar><p>{noise}</div></div>""",
    "misleading_article_name": "<article class=share-enabled><h1>{title}</h1>{body}</article><footer>{noise}</footer>",
    "headlined_sidebar": "<div><h1>{title}</h1>{body}</div><div class=sidebar><h1>{noise}</h1><p>{long_noise}</div>",
    "headline_apart": "<main><h1>{title}</h1><article>{body}</article><aside>{noise}</aside></main>",
    "section_name_apart": "<main><h1>News</h1><article><h2>{title}</h2>{body}</article></main>",
    "unmarked_comments": "<div><h1>{title}</h1>{body}<h3>2 Comments</h3><div><p>{long_noise}</div><ol><li>{noise}</ol>",
    "comments_in_the_article": """<article><h1>{title}</h1>{body}
        <section><h2>Reader comments</h2><article><p>{long_noise}</article></section></article>""",
}


def article(seed):
    return [
        generate_prose(seed, 5),
        *[generate_prose(100 * seed + n, 30) for n in range(1, 2 + seed % 4)],
    ]


def page(layout, seed, blocks=None):
    title, *paragraphs = blocks or article(seed)
    body = "".join(f"<p>{paragraph}" for paragraph in paragraphs)
    boilerplate = {
        "noise": generate_prose(-seed - 9_000, 6),
        "long_noise": generate_prose(seed + 5_000, 400),
        "constant": generate_prose(7_777, 300),
    }
    return LAYOUTS[layout].format(title=title, body=body, **boilerplate)


def make_slug(number):
    return "part-" + "".join(chr(ord("a") + int(digit)) for digit in str(number)) + "x"


def extract_main_texts(*pages):
    return extract_site_articles([parse_blocks(html) for html in pages])


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    seeds = range(1, 9)
    assert extract_main_texts(*[page(layout, seed) for seed in seeds]) == [
        "\n".join(article(seed)) for seed in seeds
    ]


def test_boilerplate_notice_detection_requires_distinct_pages():
    pages = [page("meaningless_names", seed) for seed in (1, 2, 3)]
    assert "support our work" not in extract_main_texts(*pages)[0]
    assert extract_main_texts(*[pages[0]] * 5) == extract_main_texts(pages[0]) * 5
    assert "support our work" in extract_main_texts(pages[0])[0]


def test_preserves_content_lines_shared_across_articles():
    articles = [
        ["Same title", "Same first line.", generate_prose(seed, 9)] for seed in range(6)
    ]
    pages = [page("semantic", seed, blocks) for seed, blocks in enumerate(articles)]
    assert extract_main_texts(*pages) == ["\n".join(blocks) for blocks in articles]


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            "<p> a &amp;\n\tb&nbsp;&#233;&#x1F642; &lt;i&gt; &amp;amp; 1 < 2</p>",
            "a & b é🙂 <i> &amp; 1 < 2",
        ),
        (
            "<P title='a > b'>un<B>bro</B>ken<BR>next<p><b>open<p>last",
            "unbroken\nnext\nopen\nlast",
        ),
        ("<p>a<svg><title>icon</title></svg> b<button>Share</button>", "a b"),
        ("<p>a<!-- <p>c --><span hidden><span>d</span>e</span> b", "a b"),
        (
            "<article><p>See<p><a href=x>this link</a><ul><li>one<li>two</ul></article>",
            "See\nthis link\none\ntwo",
        ),
        ("<article><pre>x <span class=comment># why</span></pre></article>", "x # why"),
        (
            "<article><h2>Comments</h2><p>They start with #.<div>x</div>",
            "Comments\nThey start with #.\nx",
        ),
        ("just text", "just text"),
        ("<p>cut<script>never closed <p>no", "cut"),
        ("<nav>menu</nav><footer>end</footer>", ""),
        ("<div>" * 5_000 + "deep" + "</span>" * 5_000, "deep"),
        ("<p>&#" + "9" * 5_000 + ";", "�"),
        (
            "<article>" + "".join(f"<p class={'a' * n}>x" for n in range(1, 500)),
            "\n".join("x" * 499),
        ),
    ],
    ids=lambda value: ascii(value[:16]),
)
def test_html_parsing_matches_browser_behavior(html, text):
    assert extract_main_texts(html, html) == [text, text]


def test_align_matches_subtrees_by_structure_and_inserts_unmatched_nodes():
    article_div = ("div", (("h1", ()), ("p", ())))
    list_div = ("div", (("ul", ()),))
    table_node = ("table", ())
    wrapper = Slot("page")
    _, first = align(("page", (list_div, article_div)), wrapper)
    _, second = align(("page", (article_div, table_node)), wrapper)
    assert second[0][0] is first[1][0]
    assert [slot.label for slot in wrapper.children] == ["div", "div", "table"]


def test_removes_boilerplate_after_headings_with_unique_ids():
    pages, expected = [], []
    for seed in range(1, 49):
        title, paragraph, *_ = article(seed)
        headings = {
            make_slug(n): generate_prose(20_000 + n, 4)
            for n in range(10 * seed, 10 * seed + 10)
        }
        body = paragraph + "".join(
            f"<h2 id={slug}>{heading}</h2>" for slug, heading in headings.items()
        )
        pages.append(page("meaningless_names", seed, [title, body]))
        expected.append("\n".join([title, paragraph, *headings.values()]))
    assert extract_main_texts(*pages) == expected


def test_align_compares_all_children_and_maps_them_to_existing_slots():
    children = tuple((f"p {make_slug(n)}", ()) for n in range(3_000))
    wrapper = Slot("page")
    _, first = align(("page", (("div", children[:200]), ("div", children))), wrapper)
    _, second = align(("page", (("div", children[150:]),)), wrapper)
    assert second == [(first[1][0], first[1][1][150:])]


def test_extracts_text_for_every_row_when_large_host_is_split(spark):
    rows = [
        (n, f"https://WWW.big.example:8080/{n}", page("meaningless_names", n))
        for n in range(1, 120)
    ]
    rows += [
        (n, f"http://small.example/{n}?a b", page("no_names", n))
        for n in range(200, 204)
    ]
    expected = [(page_id, url, "\n".join(article(page_id))) for page_id, url, _ in rows]
    long_text = generate_prose(1, 100_000)
    rows += [
        rows[0],
        (300, None, f"<p>{long_text}"),
        (None, "no address", None),
        (301, None, ""),
    ]
    expected += [
        expected[0],
        (300, None, long_text),
        (None, "no address", ""),
        (301, None, ""),
    ]
    pages_df = with_conflicting_columns(
        spark.createDataFrame(rows, PAGE_SCHEMA).coalesce(3), "host", "text", "tree"
    )
    result_df = extract_main_text(pages_df, cohort_pages=20)
    assert sorted(map(tuple, result_df.collect()), key=repr) == sorted(
        ((*row, len(row[2])) for row in expected), key=repr
    )
    assert extract_main_text(pages_df.limit(0)).collect() == []


@pytest.mark.parametrize(
    ("cohort_pages", "batch_bytes"), [(2, BATCH_BYTES), (48, BATCH_BYTES), (1_000, 1)]
)
def test_detects_template_per_host_regardless_of_cohort_and_batch_size(
    spark, cohort_pages, batch_bytes
):
    notice = "Please support our work."
    rows = []
    expected = {}
    # Per host: (pages out of 100 with the notice, whether other pages fill its slot, whether it should be removed).
    hosts = [(25, False, True), (24, False, False), (80, True, True), (79, True, False)]
    for n_notices, others_fill_slot, is_template in hosts:
        for seed in range(100):
            title, paragraph, *_ = article(seed)
            slot_lines = (
                [notice]
                if seed < n_notices
                else [generate_prose(30_000 + seed, 4)] * others_fill_slot
            )
            html = f"<div><h1>{title}</h1><h2 id={make_slug(seed)}>{seed}</h2><p>{paragraph}"
            html += "".join(f"<div class=k5>{line}</div>" for line in slot_lines)
            for _ in range(10 if seed == 0 else 1):
                expected[len(rows)] = "\n".join(
                    [title, str(seed), paragraph, *([] if is_template else slot_lines)]
                )
                rows.append((len(rows), f"http://site{n_notices}.example/{seed}", html))
    original_batch_bytes = spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) or BATCH_BYTES
    spark.conf.set(BATCH_BYTES_CONFIG_KEY, batch_bytes)
    try:
        result = extract_main_text(
            spark.createDataFrame(rows, PAGE_SCHEMA), cohort_pages
        ).collect()
    finally:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, original_batch_bytes)
    assert sorted((row.page_id, row.text) for row in result) == sorted(expected.items())


def test_mixed_layout_host_matches_single_wrapper_extraction(spark):
    pages = [
        page(layout, seed)
        for seed, layout in enumerate([*LAYOUTS] * 4 + ["no_names"] * 20)
    ]
    pages_df = spark.createDataFrame(
        [(n, "http://mixed.example", html) for n, html in enumerate(pages)], PAGE_SCHEMA
    )
    assert [
        row.text
        for row in sorted(extract_main_text(pages_df, cohort_pages=5).collect())
    ] == extract_main_texts(*pages)
