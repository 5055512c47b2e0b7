"""Tests for main-text extraction using per-host consensus paths. All pages are synthetic."""

import random
from collections import Counter

import pytest

from gagespark.llm.extraction import extract_main_text, find_consensus_paths
from gagespark.llm.page_layout import PageLayout
from tests.llm.corpus import collect_by_id, random_text, create_df_with_conflicts

SCHEMA = "page_id long, url string, html string"
ARTICLE_TEXT = "The story itself, told at some length."


def extract_single_page(html):
    page = PageLayout(html)
    container = page.best_container()
    return "" if container is None else page.read(container).text


@pytest.mark.parametrize(
    "html, expected",
    [
        (
            "<p>a &amp; b&#33; &lt;p&gt; &amp;lt;<p> c\n\t d&nbsp;e ",
            "a & b! <p> &lt;\n\nc d e",
        ),
        (
            "<article><h1>T</h1><p><b>one<br><p>t<i>w</i>o</p></article>",
            "T\n\none\n\ntwo",
        ),
        ("<div>a<br>b<br> <br>c</div>", "a b\n\nc"),
        (
            "<title>x</title><script>s='</p><p>no'</script><style>p{}</style><!-- <p>no --><P title='a>b'>1 < 2",
            "1 < 2",
        ),
        (
            "<main><ul><li>a<li>b</ul><table><tr><td>c<td>d</table>e</main>",
            "a\n\nb\n\nc\n\nd\n\ne",
        ),
        (
            "<article><p>text<p><a href=/x>only a link</a></article>",
            "text\n\nonly a link",
        ),
        ("<article><pre><span class=comment># kept</span></pre></article>", "# kept"),
        (
            f"<div class=x><h1>Head</h1><div class=entry><p>{ARTICLE_TEXT}</div></div>",
            f"Head\n\n{ARTICLE_TEXT}",
        ),
        (
            f"<div><section><p>{ARTICLE_TEXT}</section><section><p>End.</section></div>",
            f"{ARTICLE_TEXT}\n\nEnd.",
        ),
        (
            f"<form><div class='wrap has-sidebar'><h1>Head</h1><p>{ARTICLE_TEXT}</div></form>",
            f"Head\n\n{ARTICLE_TEXT}",
        ),
        (
            f"<b><div class=post><p>{ARTICLE_TEXT}</b><p>End.</div>",
            f"{ARTICLE_TEXT}\n\nEnd.",
        ),
        ("<nav>Home</nav><footer>All rights</footer>", ""),
        ("</div>plain <a href='never closed", "plain"),
        pytest.param(
            f"a&#{'9' * 5000};b", "a\N{REPLACEMENT CHARACTER}b", id="endless number"
        ),
    ],
)
def test_converts_html_to_text_blocks(html, expected):
    assert extract_single_page(html) == expected


@pytest.mark.parametrize(
    "furniture",
    [
        "<header>{}</header>",
        "<aside><p>{}</aside>",
        "<form><label>{}</label></form>",
        "<div class='ad-slot2'>{}</div>",
        "<p id=cookieNotice>{}</p>",
        "<section id=comments><article><p>{}</article></section>",
        "<div role=dialog>{}</div>",
        "<div style='display: none'>{}</div>",
        "<ul><li><a href=1>{0}</a><li><a href=2>{0}</a><li><a href=3>{0}</a></ul>",
    ],
)
def test_removes_boilerplate_inside_and_around_article(furniture):
    boilerplate = furniture.format("Much longer than the story. " * 9)
    assert (
        extract_single_page(
            f"<body>{boilerplate}<div><p>{ARTICLE_TEXT}</p>{boilerplate}<p>End.</p></div>{boilerplate}"
        )
        == f"{ARTICLE_TEXT}\n\nEnd."
    )


@pytest.mark.parametrize(
    "html, blocks",
    [
        (
            f"<div>Hi</div><div class=layout-sidebar-left><article><h2>Head</h2><p>{ARTICLE_TEXT}</article>",
            ["Head", ARTICLE_TEXT],
        ),
        (
            f"<div class=sidebar><div class=ad-wrapper><p>{ARTICLE_TEXT}</div></div>",
            [ARTICLE_TEXT],
        ),
        (
            f"<div class=sticky-header><article><div class=social-history><p>{ARTICLE_TEXT}",
            [ARTICLE_TEXT],
        ),
        (
            f"<div class=sticky-header><p><section><div class=social-history><p>{ARTICLE_TEXT}",
            [ARTICLE_TEXT],
        ),
        (f"<header>never closed <main><p>{ARTICLE_TEXT}</main>", [ARTICLE_TEXT]),
        (
            f"<article class=comments-open><h1>Head</h1>{ARTICLE_TEXT}</article><div id=comments>{ARTICLE_TEXT * 9}",
            ["Head", ARTICLE_TEXT],
        ),
        (
            f"<div>A teaser.</div><article class='post sponsored'><p>{ARTICLE_TEXT}</article>",
            [ARTICLE_TEXT],
        ),
        (
            f"<article><div class=article-header><h1>Head</h1></div><p>{ARTICLE_TEXT}</article>",
            ["Head", ARTICLE_TEXT],
        ),
        (
            f"<article><header><h1>Head</h1></header><p>{ARTICLE_TEXT}</article>",
            ["Head", ARTICLE_TEXT],
        ),
        (
            f"<article><p>{ARTICLE_TEXT}<section id=related-work><p>Others tried.</section></article>",
            [ARTICLE_TEXT, "Others tried."],
        ),
        (
            f"<article><p>{ARTICLE_TEXT}<section id=cookie-dough><h2>Cookie dough</h2>Mix.",
            [ARTICLE_TEXT, "Cookie dough", "Mix."],
        ),
        (
            "<article><p>It fell to <span class=share-price>9 euros</span> today.",
            ["It fell to 9 euros today."],
        ),
        (
            "<article><p>The <i class=menu>plat du jour</i></p><span class=ad>Buy</span>",
            ["The plat du jour"],
        ),
        (
            f"<article><p>{ARTICLE_TEXT}<ul>{'<li><a href=/x>Source</a>' * 3}</ul></article>",
            [ARTICLE_TEXT, *["Source"] * 3],
        ),
        (
            f"<article><ul>{'<li><a href=/x>Home</a>' * 3}</ul><p>{ARTICLE_TEXT}</article>",
            [ARTICLE_TEXT],
        ),
        (
            f"<main><div class=lead>Lead.</div><div class=story>{ARTICLE_TEXT}</div><div>Nice!</div></main>",
            ["Lead.", ARTICLE_TEXT],
        ),
        (
            f"<article><p>{ARTICLE_TEXT}<div class=related-posts>More</div><div class=comment-thread>Nice!</div>",
            [ARTICLE_TEXT],
        ),
        ("<td><div class=k1>first</div><td><div class=k2>final</div>", ["final"]),
    ],
)
def test_keeps_article_text_despite_boilerplate_like_names_and_links(html, blocks):
    assert extract_single_page(html).split("\n\n") == blocks


def test_host_consensus_corrects_single_page_extraction_errors(spark, like_a_cluster):
    rng, rows, expected = random.Random(0), [], {}
    for page_id in range(44):
        host, main_class, other_class = (
            ("a.org", "k1", "k2") if page_id % 2 else ("B.org", "k2", "k1")
        )
        main_class = "k3" if page_id >= 32 else main_class
        expected[page_id] = random_text(rng, 3 if page_id < 4 else 80)
        body = f"<div class='{main_class} item-{page_id}'><p>{expected[page_id]}</div><div class={other_class}>{random_text(rng, 25)}</div>"
        rows.append((page_id, f"https://{host}/{page_id}", body))
    assert extract_single_page(rows[0][2]) != expected[0]
    pages_df = create_df_with_conflicts(spark, rows, SCHEMA)
    paths_df = find_consensus_paths(pages_df)
    assert sorted(map(tuple, paths_df.select("host", "path", "votes").collect())) == [
        *[("a.org", "body div.item-*.k1", 14), ("a.org", "body div.item-*.k3", 6)],
        *[("b.org", "body div.item-*.k2", 14), ("b.org", "body div.item-*.k3", 6)],
    ]
    assert collect_by_id(extract_main_text(pages_df, paths_df), "text") == expected


def test_consensus_matches_brute_force_across_hosts_and_templates(spark):
    rng, rows, candidates = random.Random(3), [], {}
    for page_id in range(900):
        host, (main_class, other_class) = (
            f"h{rng.choice([0] * 20 + list(range(40)))}.org",
            rng.sample("abcdefgh", 2),
        )
        candidates[page_id] = host, {
            f"body div.{main_class}": random_text(rng, 60),
            f"body div.{other_class}": random_text(rng, 5),
        }
        divs = (
            f"<div class={path[-1]}>{text}</div>"
            for path, text in candidates[page_id][1].items()
        )
        rows.append((page_id, f"http://{host}/", "".join(divs)))
    votes = Counter((host, next(iter(texts))) for host, texts in candidates.values())
    page_counts = Counter(
        (host, path) for host, texts in candidates.values() for path in texts
    )

    def get_expected(host, texts):
        winners = [
            (-votes[host, path], path)
            for path in texts
            if votes[host, path] >= max(2, page_counts[host, path] / 2)
        ]
        return texts[min(winners)[1] if winners else next(iter(texts))], bool(winners)

    actual = collect_by_id(
        extract_main_text(create_df_with_conflicts(spark, rows, SCHEMA)),
        "text",
        "by_consensus",
    )
    assert actual == {
        page_id: get_expected(*page_candidates)
        for page_id, page_candidates in candidates.items()
    }


def test_consensus_handles_eight_templates_skips_empty_containers_and_drops_recurring_blocks(
    spark,
):
    rng = random.Random(4)
    boilerplate = f"<ul>{'<li><a href=/x>Follow us</a>' * 3}</ul><p class=legal-notice>No liability."
    texts = [random_text(rng, 40) for _ in range(32)]
    bodies = [
        f"<div class={'abcdefgh'[page_id % 8]}><p>{text}{boilerplate}</div>"
        for page_id, text in enumerate(texts)
    ]
    bodies += [f"<div class=a> </div><div class=z>{ARTICLE_TEXT}</div>"]
    bodies += [
        f"<div class=b><p>{ARTICLE_TEXT}<p class=legal-notice>Its own note.</div>"
    ] * 3
    pages_df = create_df_with_conflicts(
        spark,
        [(page_id, "http://a.org/", body) for page_id, body in enumerate(bodies)],
        SCHEMA,
    )
    expected = (
        [(text, True) for text in texts]
        + [(ARTICLE_TEXT, False)]
        + [(f"{ARTICLE_TEXT}\n\nIts own note.", True)] * 3
    )
    assert collect_by_id(extract_main_text(pages_df), "text", "by_consensus") == dict(
        enumerate(expected)
    )


def test_distinguishes_unnamed_containers_by_first_child(spark):
    rng = random.Random(2)
    articles = [random_text(rng, 2 if page_id == 0 else 60) for page_id in range(6)]
    template = "<table><tr><td><b>About</b> {} <td><h1>Head</h1><p>{}</table>"
    rows = [
        (page_id, "http://a.org/", template.format(random_text(rng, 30), article))
        for page_id, article in enumerate(articles)
    ]
    actual = collect_by_id(
        extract_main_text(create_df_with_conflicts(spark, rows, SCHEMA)),
        "text",
        "container",
    )
    assert actual == {
        page_id: (f"Head\n\n{article}", "body table tr td>h1")
        for page_id, article in enumerate(articles)
    }


def test_handles_edge_case_pages(spark):
    long_text = random_text(random.Random(1), 300_000)
    rows = [(1, "http://a.org/", "<article>twice</article>")] * 2 + [
        (2, "http://a.org/other", "<main>another template</main>"),
        (3, "http://a.org/null", None),
        (4, None, "<p>no address"),
        (5, "", "<div>" * 20_000 + long_text),
        (None, "http://a.org/empty", ""),
    ]
    actual = (
        extract_main_text(create_df_with_conflicts(spark, rows, SCHEMA))
        .orderBy("page_id")
        .collect()
    )
    assert [(row.text, row.by_consensus) for row in actual] == [
        *[("", False), ("twice", True), ("twice", True), ("another template", False)],
        *[("", False), ("no address", False), (long_text, False)],
    ]


def test_empty_input_returns_no_rows(spark):
    assert (
        extract_main_text(create_df_with_conflicts(spark, [], SCHEMA)).collect() == []
    )
