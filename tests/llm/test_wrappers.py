"""Main text is extracted by comparing pages from the same host. All pages are synthetic."""

from __future__ import annotations

from collections import Counter
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql.functions import spark_partition_id

from flowledger.llm.markup import Page
from flowledger.llm.outlines import outline
from flowledger.llm.wrappers import Wrapper, extract_main_text, match_trees
from tests.llm.texts import make_df, generate_prose
from tests.tables import sort_rows, collect_rows

SMALL_PRINT = generate_prose(999, 200)

# Each layout takes a headline, paragraphs and two other texts that differ from page to page.
LAYOUTS = {
    "semantic": "<header><h1>Site</h1></header><nav><a href=/>{other}</a></nav><main><article><header><h1>{headline}"
    "</h1></header>{paragraphs}<aside>{other}</aside><div class='ad-slot'>{remark}</div><section id=comments>"
    "<article><p>{remark}</article></section></article></main><footer>{other}</footer>",
    "unmarked": "<div><a href=/a>{other}</a></div><div>{remark}</div><div><div><h1>{headline}</h1><div>Listen to this"
    "</div>{paragraphs}<p>Tell your friends.</p></div><div><h3>More</h3><p>{other}</div></div><div>{small_print}</div>",
    "headline apart": "<div class=c1>{other}</div><div class=top><h1>{headline}</h1></div><div class=text>{paragraphs}"
    "</div><div class=below><div class=said><p>{remark}</div><div class=said><p>{other}</div></div>",
    "headline in the header": "<header><h1>{headline}</h1>{other}</header><div>{paragraphs}</div><div>{remark}</div>",
    "table in a form": "<form><table><tr><td><a href=/>{other}</a><td><h1>{headline}</h1>{paragraphs}<ul><li>"
    "<a href=/b>{remark}</a></ul><tr><td>{small_print}</table></form>",
}


def make_article(article_id: int) -> list[str]:
    return [
        f"Headline {article_id}",
        *generate_prose(article_id, 96 + 24 * (article_id % 4)).split("\n"),
    ]


def render_page(layout: str, article_id: int) -> str:
    headline, *paragraphs = make_article(article_id)
    return LAYOUTS[layout].format(
        headline=headline,
        paragraphs="".join(f"<p>{paragraph}</p>" for paragraph in paragraphs),
        other=generate_prose(10_000 + article_id, 8),
        remark=generate_prose(20_000 + article_id, 10),
        small_print=SMALL_PRINT,
    )


def extract_main_texts(*pages: str) -> list[str]:
    outlines = list(map(outline, pages))
    return list(map(Wrapper(outlines).main_text, outlines))


def make_pages_df(spark, rows):
    return make_df(spark, rows, page_id=pa.int64(), url=pa.string(), html=pa.string())


@pytest.mark.parametrize(
    "html, blocks",
    [
        (
            "<p>a <b>b</b>c\n\t d&nbsp;&amp;&#x41;&eacute; &lt;p&gt;</p>",
            ["a bc d &Aé <p>"],
        ),
        (
            "<title>t</title><script>'</p>'</script><style>p{}</style><!-- c -->one<br>two",
            ["one", "two"],
        ),
        (
            "<p><b>open<p>next<ul><li>a<li>b</ul></i></div>tail",
            ["open", "next", "a", "b", "tail"],
        ),
        (
            "<p>a<span hidden>x</span>b<div style='display: none'><p>y</div>c<button>z</button>",
            ["ab", "c"],
        ),
        (
            "<div>before<p>inner</p>after</div>1 < 2 <![oops]>",
            ["before", "inner", "after", "1 < 2"],
        ),
        ("<p hidden>x<p>shown<ul><li hidden>y<li>too</ul>", ["shown", "too"]),
        ("<b><p>in</b>side</p>", ["inside"]),
    ],
)
def test_parses_html_into_visible_text_blocks(html, blocks):
    assert [block.text for block in Page(html).blocks] == blocks


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_varying_text_in_main_branch(layout):
    assert extract_main_texts(
        *(render_page(layout, article_id) for article_id in range(6))
    ) == ["\n".join(make_article(n)) for n in range(6)]


def test_detecting_unmarked_boilerplate_requires_multiple_pages():
    assert "Tell your friends." in extract_main_texts(render_page("unmarked", 1))[0]
    assert extract_main_texts(render_page("semantic", 1)) == [
        "\n".join(make_article(1))
    ]


def test_duplicate_articles_are_not_treated_as_boilerplate():
    duplicate_pages = [
        render_page("semantic", 1).replace("Headline 1", f"Headline {1 + i // 8}")
        for i in range(10)
    ]
    assert extract_main_texts(*duplicate_pages, render_page("semantic", 7))[
        0
    ] == "\n".join(make_article(1))


def test_tree_matching_preserves_sibling_order_and_prefers_larger_subtree():
    wrapper = Wrapper([outline("<h2>a</h2><div><h3>b</h3><p>c</p></div><pre>d</pre>")])
    score, matching = match_trees(
        wrapper.root, outline("<div><h3>e</h3><p>c</p></div><h2>f</h2><pre>g</pre>")
    )
    assert (score, sorted(node.tag for node in matching)) == (
        6,
        ["body", "div", "h3", "p", "pre"],
    )


def test_handles_null_duplicate_deeply_nested_and_long_pages(spark):
    long_text = generate_prose(1, 100_000)
    cases = [
        (1, "http://a.example/1", None, ""),
        (2, "http://a.example/2", "", ""),
        (3, None, "bare 🙂 text", "bare 🙂 text"),
        (None, "no url", "<nav>only a menu</nav>", ""),
        (4, "http://b.example/", "<div>" * 5_000 + "deep", "deep"),
        (5, "http://c.example/", long_text.replace("\n", "<p>"), long_text),
        *[
            (
                6,
                "http://d.example/",
                render_page("semantic", 6),
                "\n".join(make_article(6)),
            )
        ]
        * 3,
        *(
            (
                n,
                f"https://user@E.example/{n}",
                render_page("unmarked", n),
                "\n".join(make_article(n)),
            )
            for n in range(10, 21)
        ),
    ]
    result_df = extract_main_text(
        make_pages_df(spark, [case[:3] for case in cases]), cohort_pages=4
    )
    assert collect_rows(result_df) == sort_rows(
        (page_id, url, text, len(text)) for page_id, url, _, text in cases
    )
    assert extract_main_text(make_pages_df(spark, [])).isEmpty()


def test_skewed_host_is_spread_across_partitions(spark, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rows = [
        (n, f"http://hot.example/{n}", f"<div>Welcome</div><div>story {n}</div>")
        for n in range(4_000)
    ]
    actual = (
        extract_main_text(make_pages_df(spark, rows))
        .select("page_id", "text", spark_partition_id())
        .collect()
    )
    assert all(text == f"story {page_id}" for page_id, text, _ in actual)
    assert (
        max(Counter(partition_id for _, _, partition_id in actual).values())
        < len(rows) / 3
    )


def test_distinguishes_boilerplate_from_duplicates_using_all_host_pages(spark):
    def append_unique_nav(html: str, page_id: int) -> str:
        return f"{html}<nav class={''.join(chr(97 + int(digit)) for digit in str(page_id))}>Menu</nav>"

    def make_host_cases(host: str, layouts: list[str]) -> list[tuple]:
        return [
            (host, render_page(layout, n), "\n".join(make_article(n)))
            for n, layout in enumerate(layouts)
        ]

    rare_layout_cases = make_host_cases("rare", ["unmarked"] * 4 + ["semantic"] * 300)
    render_article = "<article><h1>{}</h1><p>{}</p><div>{}</div></article>".format
    cases = [
        *rare_layout_cases,
        *make_host_cases(
            "headlines", ["headline in the header"] * 2 + ["table in a form"] * 300
        ),
        *(
            ("shapes", append_unique_nav(html, n), text)
            for n, (_, html, text) in enumerate(rare_layout_cases)
        ),
        *(
            (
                "copies",
                render_article("Title", "Story " * 50, n),
                f"Title\n{'Story ' * 49}Story\n{n}",
            )
            for n in range(200)
        ),
        *(
            (
                "turns",
                render_article(n, f"{n}" * 200, f"Tip {n % 2}"),
                f"{n}\n{f'{n}' * 200}",
            )
            for n in range(6)
        ),
        (
            "turns",
            render_article(0, "0" * 200, "Tip 0").replace("<p>", f"<p>{'x' * 900}<p>"),
            f"0\n{'x' * 900}\n{'0' * 200}",
        ),
        (
            "turns",
            "<article><div>See the <a href=/>list</a></div></article>",
            "See the list",
        ),
    ]
    rows = [
        (n, f"http://{host}.example/{n}", html)
        for n, (host, html, _) in enumerate(cases)
    ]
    actual = dict(
        extract_main_text(make_pages_df(spark, rows))
        .select("page_id", "text")
        .collect()
    )
    assert actual == {n: text for n, (_, _, text) in enumerate(cases)}


def test_rare_layout_extraction_is_consistent_across_cohorts(spark):
    rng, rows = Random(3), []
    for n, layout in enumerate(rng.choices(list(LAYOUTS), [40, 1, 10, 3, 10], k=600)):
        menus = "".join(
            f"<nav class={name}>Menu</nav>" for name in "abcdefgh" if rng.random() < 0.4
        )
        rows.append((n, f"http://mixed.example/{n}", render_page(layout, n) + menus))
    result_df = extract_main_text(make_pages_df(spark, rows), cohort_pages=4)
    assert dict(result_df.select("page_id", "text").collect()) == {
        n: "\n".join(make_article(n)) for n in range(600)
    }
