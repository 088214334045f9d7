"""Tests for main text extraction. All pages, including the malformed markup, are synthetic."""

import random
import re
from html import escape, unescape

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tests.llm.support import generate_text, collect_sorted, with_conflicting_columns
from wardtally.llm.html_blocks import split_page
from wardtally.llm.main_text import extract_main_text, label_blocks
from wardtally.llm.queries import page_texts

PAGES_SCHEMA = "page_id long, url string, html string"
HTML_TEMPLATES = [
    """<header><h1>{short}</h1></header><nav>{links}</nav><main><article>{story}<footer>{short}</footer></article>
    <section id=comments><article><p>{long}</p></article></section></main><aside><p>{long}</aside>
    <form><p>{long}</p><button>Send</button></form><footer>{short}</footer>""",
    """<div class="page with-sidebar"><div class=topMenu>{links}</div><div id="cookie-notice">{long}</div>
    <div class=post>{story}</div><div class=sidebar><p>{short}</div><div class=user_comment><p>{short}</div></div>""",
    """<div class=a1>{links}</div><div class=a2>{short}</div><div class=a3><div class=a4>{story}</div>
    <div class=a5><h3>{short}</h3><div class=a6><a href=/u>name</a><p>{long}</div><div class=a6><p>{long}</div></div>
    </div><div class=a7>&copy; {short}</div>""",
    """<table><tr><td colspan=2>{short}<tr><td>{links}<td>{story}<tr><td>{short} <a href=/>home</a></table>""",
    """<form><div>{links}</div><div>{short}</div>{story}<div>{links}</div><div>{short}</div></form>""",
]


def generate_sentence(seed, n_words):
    stop_words = random.Random(seed).choices(["the", "of", "and"], k=n_words)
    return " ".join(
        stop_words[i] if i % 3 else word
        for i, word in enumerate(generate_text(seed, n_words).split())
    )


def extract_page_texts(spark, pages):
    rows = [(page_id, None, page) for page_id, page in enumerate(pages)]
    return [
        row.text
        for row in sorted(
            extract_main_text(spark.createDataFrame(rows, PAGES_SCHEMA)).collect()
        )
    ]


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        ("<p>a<b>b</b>c<br>d\n\t e&nbsp;f<P>g", ["abc d e f", "g"]),
        (
            "&amp;lt; &#233;&#xE9;&eacute; &unknown; &#00000000065; 1 < 2 <3",
            ["&lt; ééé &unknown; A 1 < 2 <3"],
        ),
        (
            "<script>a='</p>'</script >x<STYLE>p{}</style>y<!-- <p>no -->z<!-->!",
            ["xyz!"],
        ),
        ("""<p title="a > b" alt='"'>x<img src=a/b.png>y</div></p>""", ["xy"]),
        (
            "<p>a<span hidden>b<span>c</span>d</span>e<svg><text>f</svg><i style='display: none'>g",
            ["ae"],
        ),
        ("<ul><li>a<li>b</ul>c<p>cut off <a href='", ["a", "b", "c", "cut off"]),
        (
            "<p>a<b style='DISPLAY :NONE'>b</b><i style='color: red; visibility: hidden'>c</i>d",
            ["ad"],
        ),
        (
            "<pre>x = 1 <span class='token comment'># one</span></pre><span class=comment>no</span>",
            ["x = 1 # one"],
        ),
        ("<title>t</title>x<script>never closed", ["x"]),
        ("&#" + "9" * 5000 + ";", ["�"]),
    ],
)
def test_splits_edge_case_markup_into_blocks(html, expected):
    assert [block.text for block in split_page(html)[0]] == expected


@given(
    st.lists(
        st.sampled_from(
            "<p> </p> <div> </div> <li> <td> <tr> <a> </a> <b> <br> <nav> </nav> x y".split()
        )
    )
)
def test_arbitrary_nesting_preserves_text_and_order(tokens):
    actual = "".join(block.text for block in split_page("".join(tokens))[0])
    assert actual.replace(" ", "") == "".join(
        token for token in tokens if len(token) == 1
    )


def test_extracts_article_from_every_template(spark):
    pages, expected = [], []
    for seed in range(60):
        rng = random.Random(seed)
        lengths = [100, *rng.choices([2, 6, 25, 70], k=rng.randint(1, 6))]
        rng.shuffle(lengths)
        title, *paragraphs = (
            generate_sentence(rng.getrandbits(32), n_words) + " <&>"
            for n_words in [5, *lengths]
        )
        article = f"<h1>{escape(title)}</h1>" + "".join(
            f"<p>{escape(text)}</p>" for text in paragraphs
        )
        article = article.replace("</p>", '</p><div class="ad">Buy now</div>', 1)
        links = "".join(
            f'<a href="/{word}">{word}</a> ' for word in generate_text(seed, 6).split()
        )
        template_args = {
            "story": article,
            "links": links,
            "short": generate_sentence(seed, 6),
            "long": generate_sentence(seed, 60),
        }
        pages.append(HTML_TEMPLATES[seed % len(HTML_TEMPLATES)].format(**template_args))
        expected.append(" ".join([title, *paragraphs]))
    assert extract_page_texts(spark, pages) == expected


def test_descriptive_classes_and_ids_do_not_mark_article_as_boilerplate(spark):
    first = generate_sentence(1, 60)
    second = generate_sentence(2, 40)
    notice = generate_sentence(3, 150)
    article = f"<p>{first}<h2 id=related-work>Before</h2><h3><span id=Social_life>Friends</span></h3><p>{second}"
    class_names = [
        "post category-social",
        "post tag-cookies",
        "hasSidebar",
        "no-comments",
        "entry share-enabled",
        "ad-free",
    ]
    pages = [
        f"<div class='cookie-notice has-button'>{notice}</div><{tag} class='{class_name}'>{article}</{tag}>"
        for class_name in class_names
        for tag in ("article", "div")
    ]
    assert extract_page_texts(spark, pages) == [
        f"{first} Before Friends {second}"
    ] * len(pages)


def test_unmarked_comment_sections_are_detected_by_heading_regardless_of_length(spark):
    first = generate_sentence(1, 60)
    second = generate_sentence(2, 40)
    comments = "".join(
        f"<div><h2>name</h2><p>{generate_sentence(seed, 300)}</div>"
        for seed in range(3, 6)
    )
    templates = [
        "<div><p>{first}<p>{second}</div><div><h3>{heading}</h3>{comments}</div>",
        "<article><p>{first}<p>{second}<h3>{heading}</h3>{comments}</article>",
        "<article><p>{first}<section><h3>{heading}</h3>{comments}</section><p>{second}</article>",
    ]
    headings = [
        "Comments",
        "3 Kommentare",
        "Commentaires (3)",
        "COMENTARIOS:",
        "3 responses to “Title”",
    ]
    pages = [
        template.format(first=first, second=second, heading=heading, comments=comments)
        for template in templates
        for heading in headings
    ]
    assert extract_page_texts(spark, pages) == [f"{first} {second}"] * len(pages)


def test_keeps_article_headings_that_only_mention_comments(spark):
    first = generate_sentence(1, 60)
    second = generate_sentence(2, 40)
    pages = [
        f"<article><h2>Comments</h2><p>{first}<h2>Comments on the draft</h2><p>{second}</article>",
        f"<article><p>{first}<h3>Comments</h3><p>{generate_sentence(3, 50)}<h2>Update</h2><p>{second}</article>",
    ]
    assert extract_page_texts(spark, pages) == [
        f"Comments {first} Comments on the draft {second}",
        f"{first} Update {second}",
    ]


def test_short_blocks_inherit_from_nearest_classified_neighbour(spark):
    prose = generate_sentence(1, 80)
    link = "<a href=/>somewhere else</a>"
    blocks = [
        link,
        "one",
        link,
        "two",
        "three",
        prose,
        "four",
        generate_text(2, 30),
        prose,
        generate_sentence(3, 25),
        link,
        "five",
    ]
    page = spark.createDataFrame(
        [(1, "u", "".join(f"<p>{block}" for block in blocks))], PAGES_SCHEMA
    )
    actual = label_blocks(page).first().blocks
    assert " ".join(block.label for block in actual) == (
        "bad short bad short short good short not_prose good near_good bad short"
    )
    assert [i for i, block in enumerate(actual) if block.is_main] == [4, 5, 6, 7, 8, 9]


def test_sample_page_texts_match_article_elements(spark, sample):
    def extract_article_text(html):
        return " ".join(
            unescape(
                re.sub("<[^>]*>", " ", re.search("(?s)<article>.*</article>", html)[0])
            ).split()
        )

    pages = pq.read_table(f"{sample}/pages.parquet").to_pylist()
    expected = (
        (
            page["page_id"],
            page["url"],
            text := extract_article_text(page["html"]),
            len(text),
        )
        for page in pages
    )
    assert collect_sorted(page_texts(spark, sample)) == collect_sorted(expected)


def test_edge_case_rows_and_empty_input(spark):
    long_text = generate_sentence(0, 200_000)
    japanese_text = "日本語の文 \U0001f600" * 40
    cases = [
        (None, ""),
        ("", ""),
        ("<nav><a href=/>Home</a></nav><footer>Nothing else</footer>", ""),
        ("only  plain text", "only plain text"),
        (
            f"<div><a href=/>Home</a></div><div><p>{japanese_text}<p>。</div>",
            f"{japanese_text} 。",
        ),
        ("<div>" * 30_000 + long_text, long_text),
        ("<article><p>tie one</article><article><p>tie two</article>", "tie one"),
        (
            "<article><header><h1>Title</h1><p>By someone</header><p>Text<footer>Tags</footer></article>",
            "Title Text",
        ),
    ]
    pages = with_conflicting_columns(
        spark.createDataFrame(
            [(None, None, html) for html, _ in cases] * 2, PAGES_SCHEMA
        )
    )
    assert collect_sorted(extract_main_text(pages)) == collect_sorted(
        (None, None, text, len(text)) for _, text in cases * 2
    )
    assert extract_main_text(spark.createDataFrame([], PAGES_SCHEMA)).count() == 0
