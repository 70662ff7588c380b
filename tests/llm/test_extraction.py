"""Tests for main text extraction on synthetic pages, with and without semantic markup."""

import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from strandloom.llm import extraction
from strandloom.llm.boilerplate import BoilerplateConfig
from strandloom.llm.extraction import extract_main_text
from strandloom.llm.html_blocks import FURNITURE, parse_blocks
from strandloom.llm.suffix_arrays import RunIndex, suffix_array
from tests.comparing import assert_same_rows
from tests.llm.corpora import make_dataframe, random_text

PAGES_SCHEMA = "page_id bigint, url string, html string"


@given(
    st.lists(st.lists(st.integers(0, 2), max_size=14), min_size=1, max_size=5),
    st.integers(1, 6),
)
@settings(deadline=None)
def test_run_index_matches_brute_force(pages, min_run):
    runs = [
        [tuple(page[pos : pos + min_run]) for pos in range(len(page) - min_run + 1)]
        for page in pages
    ]
    expected = [
        max(
            (
                sum(run in other_runs for other_runs in runs)
                for run in page_runs[max(pos - min_run + 1, 0) : pos + 1]
            ),
            default=1,
        )
        for page, page_runs in zip(pages, runs)
        for pos in range(len(page))
    ]
    tokens = [token for page in pages for token in page]
    run_index = RunIndex(
        np.array(tokens, np.uint64), np.array(list(map(len, pages))), min_run
    )
    assert (
        run_index.covering(run_index.count(np.ones(len(pages), bool))).tolist()
        == expected
    )
    assert len(set(run_index.hashes(run_index.whole))) == len(
        {run for page_runs in runs for run in page_runs}
    )
    order, _ = suffix_array(np.array(tokens), 100)
    assert order.tolist() == sorted(range(len(tokens)), key=lambda pos: tokens[pos:])


@pytest.mark.parametrize(
    ("html", "texts"),
    [
        (
            "<P>a <b>b</B>c<br>d\n\t e<p>&lt;f&gt; &amp;amp; &#233;&#x1F600;",
            ["a bc d e", "<f> &amp; é😀"],
        ),
        (
            '<title>t</title><script>a="</p>"</script><style>p{}</style><!-- <p>x --><p title="a>b">y',
            ["y"],
        ),
        (
            "<nav><ul><li>a<li>b</ul></nav><p>c</p><aside><p>d</aside><footer>e</footer><form>f</form>",
            ["c"],
        ),
        (
            '<p class="ad">a<p>b <span class="ad-slot">c</span>d<div id="comments"><article>e</article></div>',
            ["b d"],
        ),
        (
            "<header><h1>a</h1></header><article><header><h1>b</h1><p>c</p></header>d</article>",
            ["b", "d"],
        ),
        (
            '<body class="sidebar"><form><div class="has-sidebar"><main>a</main><nav>b</nav></div></form>',
            ["a"],
        ),
        (
            '<p hidden>a</p><p style="display: none">b</p><p>1 < 2 </q> <svg/>c <a href="x',
            ["1 < 2 c"],
        ),
        pytest.param("<div>" * 20_000 + "a &#" + "9" * 5000 + ";", ["a �"], id="deep"),
    ],
)
def test_parses_blocks_from_arbitrary_markup(html, texts):
    assert [
        block.text for block in parse_blocks([html])[0] if block.zone != FURNITURE
    ] == texts


def assert_extracted_texts(spark, pages):
    extracted = extract_main_text(
        make_dataframe(spark, [page[:3] for page in pages], PAGES_SCHEMA)
    )
    assert_same_rows(
        extracted, [(page_id, url, text, len(text)) for page_id, url, _, text in pages]
    )


def test_learns_host_template_without_semantic_markup(spark, monkeypatch):
    monkeypatch.setattr(extraction, "SHARE_PAGES", 25)
    rng = random.Random(1)
    slogan, notice, quote, site_info = (random_text(rng, 12) for _ in range(4))
    pages = []
    for i in range(70):
        title, paragraphs = random_text(rng, 4), [
            random_text(rng, 30),
            *[quote] * (i % 4 == 0),
            "Yes.",
            random_text(rng, 30),
        ]
        body = "".join(
            f"<p>{text}</p>" for text in [paragraphs[0], notice, *paragraphs[1:]]
        )
        html = f"<div><div>{slogan}</div><div>Hi</div><div>{site_info}</div></div><div><h2>{title}</h2>{body}</div>"
        pages.append(
            (
                i,
                f"https://user@Big.example:80/{i}",
                html,
                "\n\n".join([title, *paragraphs]),
            )
        )
    other_host_page = (
        99,
        "//other.example/",
        f"<div>{slogan}</div><p>{quote} {notice}</p>",
        f"{slogan}\n\n{quote} {notice}",
    )
    assert_extracted_texts(spark, [*pages, other_host_page])


def pages_with_rare_repeats(rng, host, n_pages):
    """Yield pages with no article element. Each shares a block with one other page and has a duplicate under another id."""
    shared_blocks = [random_text(rng, 12) for _ in range(n_pages // 2)]
    for i in range(n_pages):
        title, text = random_text(rng, 10), random_text(rng, 40)
        html = f"<h2>{title}</h2><p>{text}</p><div>{shared_blocks[i // 2]}</div>"
        yield from (
            (page_id, host, html, f"{title}\n\n{text}")
            for page_id in (1000 + i, 2000 + i)
        )


def pages_at_template_threshold(rng, host, n_pages, n_template):
    """Yield articles where ``n_template`` share a notice and ``n_template - 1`` a quote. The first has many duplicates."""
    notice = random_text(rng, 12)
    quote = random_text(rng, 12)
    for i in range(n_pages):
        content = [
            random_text(rng, 20),
            *[quote] * (i < n_template - 1),
            random_text(rng, 20),
        ]
        html = "<article><p>" + "<p>".join([*content, *[notice] * (i < n_template)])
        yield from (
            (page_id, host, html, "\n\n".join(content))
            for page_id in ([i] if i else range(-30, 1))
        )


@pytest.mark.parametrize("share_pages", [20, 10_000])
def test_counts_repeats_per_host_regardless_of_sharding(
    spark, monkeypatch, share_pages
):
    monkeypatch.setattr(extraction, "SHARE_PAGES", share_pages)
    rng = random.Random(4)
    pages = [
        *pages_with_rare_repeats(rng, "plain.example", 60),
        *pages_with_rare_repeats(rng, "mixed.example", 6),
        *pages_at_template_threshold(rng, "mixed.example", 94, 90),
        *pages_at_template_threshold(rng, "copied.example", 10, 9),
        *((i, "blank.example", None, "") for i in range(50)),
    ]
    assert_extracted_texts(spark, pages)


def pages_with_layout(rng, layout, n_pages, n_template, notice, quote):
    """Yield articles where ``n_template`` contain ``notice`` and ``n_template - 1`` ``quote``. The first has many duplicates."""
    for i in range(n_pages):
        content = [
            random_text(rng, 20),
            *[quote] * (i < n_template - 1),
            random_text(rng, 20),
        ]
        article = (
            "<article><p>"
            + "<p>".join([*content, *[notice] * (i < n_template)])
            + "</article>"
        )
        html = f'<body class="post-{i}">{layout.format(article)}<aside>{"<p>Hi" * (i % 3)}</aside></body>'
        yield from (
            (page_id, "a.example", html, "\n\n".join(content))
            for page_id in ([i] if i else range(-12, 1))
        )


@pytest.mark.parametrize("share_pages", [5, 25, 10_000])
def test_learns_separate_template_per_host_layout(spark, monkeypatch, share_pages):
    monkeypatch.setattr(extraction, "SHARE_PAGES", share_pages)
    rng = random.Random(5)
    news_notice = random_text(rng, 12)
    blog_notice = random_text(rng, 12)
    pages = [
        *pages_with_layout(
            rng,
            '<div class="news">{}</div>',
            100,
            90,
            notice=news_notice,
            quote=blog_notice,
        ),
        *pages_with_layout(
            rng,
            '<div class="blog">{}</div>',
            20,
            18,
            notice=blog_notice,
            quote=news_notice,
        ),
        *(
            (
                i,
                "a.example",
                f"<hr><article><p>{i}<p>{news_notice}</article>",
                f"{i}\n\n{news_notice}",
            )
            for i in range(7)
        ),
    ]
    assert_extracted_texts(spark, pages)


def test_removes_repeated_boilerplate_by_frequency_and_unique_boilerplate_by_markup(
    spark,
):
    rng = random.Random(3)
    footer = random_text(rng, 12)
    texts = [(random_text(rng, 30), random_text(rng, 10)) for _ in range(3)]
    layout = "<article><p>{}</p></article><div id=comments>{}</div><footer>{}</footer>"
    pages = make_dataframe(
        spark,
        [
            (i, "a.example", layout.format(*page_texts, footer))
            for i, page_texts in enumerate(texts)
        ],
        PAGES_SCHEMA,
    )
    with_markup, without_markup = (
        extract_main_text(pages, BoilerplateConfig(trust_markup=trust))
        for trust in (True, False)
    )
    assert_same_rows(with_markup.select("text"), [(text,) for text, _ in texts])
    assert_same_rows(
        without_markup.select("text"),
        [("\n\n".join(page_texts),) for page_texts in texts],
    )


def test_preserves_main_text_despite_misleading_class_names_and_teasers(spark):
    rng = random.Random(6)
    ad_text = random_text(rng, 12)
    layouts = [
        '<article class="post comments-open"><p>{0}<p>{1}</article>',
        '<div class="content-sidebar-wrap"><article><p>{0}<p>{1}</article><div class="sidebar">{2}</div></div>',
        '<div class="sidebar"><article><p>{0}<p>{1}</article></div><footer>{2}</footer>',
        '<article><p>{0}<section id="related-work"><p>{1}</section><ol class="comment-list"><li>{2}</ol></article>',
        "<main><p>{0}<p>{1}<article><p>{2}</article></main>",
        '<div class="content-sidebar-wrap"><p>{0}<p>{1}</div>',
    ]
    pages = []
    for i in range(30 * len(layouts)):
        texts = random_text(rng, 40), random_text(rng, 40), random_text(rng, 10)
        html = layouts[i % len(layouts)].format(*texts)
        if i in (60, 66):
            html = html.replace(
                "</article>", f'<div class="acme-promo">{ad_text}</div></article>'
            )
        pages.append(
            (i, f"{min(i, 2 * len(layouts))}.example", html, "\n\n".join(texts[:2]))
        )
    assert_extracted_texts(spark, pages)


def test_frequency_based_removal_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(extraction, "SHARE_PAGES", 7)
    rng = random.Random(7)
    phrases = [random_text(rng, rng.randint(6, 14)) for _ in range(30)]

    def make_block_text():
        return " ".join(
            [rng.choice(phrases), random_text(rng, rng.choice([0, 0, 1, 4]))]
        ).strip()

    pages = [
        [
            ("p", random_text(rng, 90)),
            *(("div", make_block_text()) for _ in range(rng.randint(0, 3))),
        ]
        for _ in range(30)
    ]
    token_streams = [
        [
            (block_index, token)
            for block_index, (tag, text) in enumerate(page)
            for token in (f"<{tag}", *text.split(), f"</{tag}")
        ][:-1]
        for page in pages
    ]
    runs = [
        [
            tuple(token for _, token in stream[pos : pos + 8])
            for pos in range(len(stream) - 7)
        ]
        for stream in token_streams
    ]
    page_counts = Counter(run for page_runs in runs for run in set(page_runs))
    cases = []
    for page_id, (page, stream, page_runs) in enumerate(
        zip(pages, token_streams, runs)
    ):
        shared_positions = {
            pos + offset
            for pos, run in enumerate(page_runs)
            if page_counts[run] > 1
            for offset in range(8)
        }
        shared_word_counts = Counter(
            stream[pos][0]
            for pos in shared_positions
            if not stream[pos][1].startswith("<")
        )
        content = [
            text
            for block_index, (_, text) in enumerate(page)
            if shared_word_counts[block_index] < 0.8 * len(text.split())
        ]
        cases.append(
            (
                page_id,
                "a.example",
                "".join(f"<{tag}>{text}</{tag}>" for tag, text in page),
                "\n\n".join(content),
            )
        )
    assert (
        5
        < sum(text.count("\n\n") for *_, text in cases)
        < sum(len(page) - 1 for page in pages) - 5
    )
    assert_extracted_texts(spark, cases)


def test_preserves_text_of_duplicate_and_edge_case_pages(spark):
    rng = random.Random(2)
    text = random_text(rng, 40)
    paragraphs = [random_text(rng, 50) for _ in range(2000)]
    duplicates = [
        (1, "http://a.example/x", f"<p>{text}</p><p>end</p>", f"{text}\n\nend")
    ] * 12
    near_duplicates = [
        (
            i,
            "b.example",
            f"<nav>m</nav><article><p>{text}<p>{i}</article>z",
            f"{text}\n\n{i}",
        )
        for i in (2, 3)
    ]
    edge_cases = [
        (4, None, None, ""),
        (None, "", "", ""),
        (5, "::", "plain", "plain"),
        (6, "e.example", "<p> </p>", ""),
    ]
    assert_extracted_texts(
        spark,
        [
            *duplicates,
            *near_duplicates,
            *edge_cases,
            (7, "c.example", "<p>".join(paragraphs), "\n\n".join(paragraphs)),
        ],
    )


def test_empty_input_returns_no_rows(spark):
    assert_extracted_texts(spark, [])
