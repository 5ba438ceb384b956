"""Tests for main text extraction. All pages are synthetic."""

import math
import random

import pytest

from tallymill.llm.main_text import extract_main_text
from tests.builders import collect_column, make_df
from tests.llm.builders import generate_text, with_clashing_columns

PARAGRAPHS = [generate_text(seed, 45) for seed in range(4)]
BODY = "".join(f"<p>{paragraph}</p>" for paragraph in PARAGRAPHS)
LINKS = "".join(
    f'<li><a href="/{i}">{generate_text(-i, 4)}</a></li>' for i in range(1, 9)
)
NOTICE = generate_text("notice", 20)
COMMENT = generate_text("comment", 35)
COMMENTS = (
    f'<div class="c1"><div class="c2">Someone wrote:</div><p>{COMMENT}</p></div>' * 8
)

PAGES = {
    "announced furniture around a very short article": (
        f"""<header><h1>Site</h1></header><nav><ul>{LINKS}</ul></nav><div id="cookieBanner">{NOTICE}</div>
        <article><header><h1>Title</h1><p class="byline">By someone</p></header><p>Short.<div class="ad">{NOTICE}</div>
        <form><p>{NOTICE}</p></form><section class="comments"><article>{COMMENTS}</article></section></article>
        <aside>{BODY}</aside><footer>{NOTICE}</footer>""",
        ["Title", "Short."],
    ),
    "meaningless class names": (
        f"""<div class="a"><ul>{LINKS}</ul></div><div class="b"><p>{NOTICE}</p></div><div class="c"><h1>Title</h1>{BODY}
        <ul><li>one<li>two</ul><div class="x">Buy now!</div><ul class="y">{LINKS}</ul></div>
        <div class="d"><h3>Replies</h3>{COMMENTS}</div><div class="e">{NOTICE}</div>""",
        ["Title", *PARAGRAPHS, "one", "two"],
    ),
    "no classes and no headline": (
        f"<div><ul>{LINKS}</ul></div><div><div>{BODY}</div></div><div>{NOTICE}</div>",
        PARAGRAPHS,
    ),
    "a box for each paragraph": (
        f'<div class="t"><h1>Title</h1></div><div class="u">{BODY.replace("p>", "div>")}</div><div>Bye.</div>',
        ["Title", *PARAGRAPHS],
    ),
    "an article in two boxes with an advert between": (
        f'<div class="a"><h1>Title</h1>{BODY}</div><div class="promo">{NOTICE}</div><div class="b">{BODY * 2}</div>',
        ["Title", *PARAGRAPHS * 3],
    ),
    "an article that is open for comments": (
        f'<h1>Title</h1><article class="post comments-open">{BODY}</article>',
        ["Title", *PARAGRAPHS],
    ),
    "a wrapper without adverts": (
        f'<div class="content ad-free"><article><h2>Title</h2>{BODY}</article></div><div>{NOTICE}</div>',
        ["Title", *PARAGRAPHS],
    ),
    "social news": (
        f'<main><h1>Title</h1><div class="article-body social-news">{BODY}</div></main>',
        ["Title", *PARAGRAPHS],
    ),
    "the discussion of a paper, and a line to share it": (
        f"""<article><h1>Title</h1>{BODY}<section id="discussion"><h2>Discussion</h2><p>{COMMENT}</p></section>
        <p class="share">Tell a friend.</p></article>""",
        ["Title", *PARAGRAPHS, "Discussion", COMMENT],
    ),
    "a name inside a sentence": (
        '<p>The <span class="share-price">42 dollar</span> price',
        ["The 42 dollar price"],
    ),
    "an article whose only name is wrong": (
        f'<ul>{LINKS}</ul><div class="sidebar">{BODY}</div>',
        PARAGRAPHS,
    ),
    "numbered boxes": (
        f'<div id="p1">{PARAGRAPHS[0]}</div><div id="p2">So.</div>',
        [PARAGRAPHS[0], "So."],
    ),
    "a table as layout": (
        f"<table><tr><td><ul>{LINKS}</ul><td class=m>{BODY}<tr><td>{generate_text('foot', 8)}</table>",
        PARAGRAPHS,
    ),
    "a form and a misleading name around everything": (
        f'<form><div class="content-sidebar-wrap"><main>{BODY}</main><div class="sidebar">{NOTICE}</div></div></form>',
        PARAGRAPHS,
    ),
    "wrapped code between paragraphs": (
        f'<div>{BODY}<div class="hl"><pre>x = 1 <span class="comment"># one</span></pre></div>{BODY}</div>',
        [*PARAGRAPHS, "x = 1 # one", *PARAGRAPHS],
    ),
    "references, white space and inline markup": (
        '<P title="a>b">caf&eacute; &amp;lt; &#x1F600;\n\t un<b>bro</b>ken<br>1 < 2 <a href=/x/>linked</a> end.</P>',
        ["café &lt; 😀 unbroken 1 < 2 linked end."],
    ),
    "what a browser does not show": (
        """<title>No</title><style>p{}</style><p>Yes<!-- <p>no --><script>"</p>no"</script><span hidden>no</span>
        <i style="display: none">no</i><button>no</button><svg><text>no</text></svg>.<script>never closed""",
        ["Yes ."],
    ),
    "only furniture": (
        f"<nav>{LINKS}</nav><article></article><footer>{NOTICE}</footer>",
        [],
    ),
    "no markup": ("Just text.", ["Just text."]),
    "stray and unfinished tags": ('</div></p><p>Text.</b><a href="', ["Text."]),
    "endless references": (f"&#{'0' * 5000}65; &#{'9' * 5000};", ["A \ufffd"]),
    "deep nesting": ("<div>" * 20_000 + "Deep." + "</span>" * 20_000, ["Deep."]),
    "very many blocks": (f"<article>{BODY * 5000}</article>", PARAGRAPHS * 5000),
    "empty": ("", []),
    "null": (None, []),
}


@pytest.fixture(scope="module")
def extracted():
    rows = [(case, html, "old") for case, (html, _) in PAGES.items()]
    pages_df = make_df(rows * 2, "about string, html string, text string")
    return (
        extract_main_text(with_clashing_columns(pages_df))
        .select("about", "text")
        .collect()
    )


@pytest.mark.parametrize("case", PAGES)
def test_extracts_main_text(extracted, case):
    assert [row.text.splitlines() for row in extracted if row.about == case] == [
        PAGES[case][1]
    ] * 2


def test_threshold_controls_removal_of_tagged_boilerplate():
    page_df = make_df(
        [
            (
                f'<div class="ad">{NOTICE}</div><article>{BODY}</article><footer>Bye.</footer>',
            )
        ],
        "html string",
    )
    assert extract_main_text(page_df).first().text.splitlines() == PARAGRAPHS
    assert extract_main_text(page_df, threshold=0).first().text.splitlines() == [
        NOTICE,
        *PARAGRAPHS,
        "Bye.",
    ]


def test_containers_are_selected_by_text_and_punctuation_density():
    def density_score(texts):
        return math.sqrt(
            sum(map(len, texts)) * (sum(text.count(".") for text in texts) + 1)
        ) / len(texts)

    rng, pages, expected = random.Random(0), [], []
    for _ in range(40):
        blocks = [
            (rng.choice("pqrs"), generate_text(rng.random(), rng.randrange(1, 9) ** 2))
            for _ in range(9)
        ]
        scores = {
            css_class: density_score(
                [text for block_class, text in blocks if block_class == css_class]
            )
            for css_class, _ in blocks
        }
        pages.append(
            (
                "".join(
                    f'<div class="{css_class}">{text}</div>'
                    for css_class, text in blocks
                ),
            )
        )
        expected.append(
            "\n".join(
                text
                for css_class, text in blocks
                if scores[css_class] >= max(scores.values()) / 2
            )
        )
    assert (
        collect_column(extract_main_text(make_df(pages, "html string")), "text")
        == expected
    )
