"""Tests for main text extraction from HTML. All pages are synthetic."""

import html
import random
import re
from itertools import compress

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from roadrhythm.llm import jobs
from roadrhythm.llm.markup import parse_page
from roadrhythm.llm.templates import Template, extract_main_text, main_text
from roadrhythm.scratch import materialize
from tests.builders import read_rows
from tests.compare import assert_same_rows, tuples
from tests.llm.corpus import prose, with_conflicting_columns

EMPTY_TEMPLATE = Template({}, {})
HTML_FRAGMENTS = '<p> </p> <div </div> > < " = x <h1> <article> <svg> <!--'.split()


def make_pages_df(spark, rows):
    return materialize(
        spark.createDataFrame(rows, "page_id long, url string, html string")
    )


def make_non_semantic_page(page_id: int) -> tuple[str, str]:
    """Return HTML without semantic markup and its expected article text."""
    paragraphs = [
        prose(page_id * 10 + i, 60 if page_id else 2) for i in range(1 + page_id % 3)
    ]
    paragraphs += ["A sentence that many articles quote."] * (page_id % 2)
    blocks = [f"Title {page_id}", *paragraphs]
    comments = "".join(
        f"<div class=qh><div class=qi>reader {page_id}{i}</div>"
        f"<div class=qj>{prose(-page_id - i, 25)} {page_id}</div></div>"
        for i in range(page_id % 4 * 3)
    )
    source = (
        "<html><body><div class=qb><a href=/>Home</a> <a href=/new>New</a> Your daily paper</div>"
        f"<div class=qc><div class=qd><h1>{blocks[0]}</h1><div class=qe>Tell your friends</div>"
        f"<p>{'<p>'.join(paragraphs)}<p>Thank you for reading.</div>"
        f"<div class=qf>Buy {prose(1000 + page_id, 12)}</div><div class=qg>{comments}</div></div>"
        f"<div class=qa>{'We keep small files on your device. ' * 40}</div></body></html>"
    )
    return source, "\n".join(blocks)


@pytest.mark.parametrize(
    ("source", "text"),
    [
        ("plain  text\n1 < 2", "plain text 1 < 2"),
        (
            "<p>a<b>b</b> &amp;lt; &#x1F600;&nbsp;c<br>d<p>e",
            "ab &lt; \U0001f600 c d\ne",
        ),
        (
            '<script>x="</p><p>no"</script><!-- <p>no</p> --><P title="a>b">yes</P>',
            "yes",
        ),
        (
            "<title>no</title><style>p{}</style><ul><li>a<li>b</ul>c<hr>d <a hr",
            "a\nb\nc\nd",
        ),
        ("<nav>no</nav><p>yes</p><form>no<button>no</button></form><footer>no", "yes"),
        ("<p>a <span hidden>no</span><svg/><svg><text>no</text></svg>b</p>", "a b"),
        (
            "<header><h1>site</h1></header><article><header><h1>a</h1>by</header>b</article>",
            "a\nb",
        ),
        (
            "<article><p>a</p><div class=ad-slot>no</div><p><a href=x>b</a></article>",
            "a\nb",
        ),
        (
            "<main><p>a</p><section id=comments><article>no no no</article></section></main>",
            "a",
        ),
        (
            "<form><div class='page sidebar-left'><h1>a</h1><p>b</p></div></form>",
            "a\nb",
        ),
        (
            "<h1>a</h1><div><p>the body</p></div><div class=cookieBanner>no</div>",
            "a\nthe body",
        ),
        (
            "<article><table><tr><td>a<td>b<tr><td>c</table></article><div>teaser</div>",
            "a\nb\nc",
        ),
        pytest.param(
            f"a&#{'9' * 5000};b", "a\N{REPLACEMENT CHARACTER}b", id="endless number"
        ),
        ("<aside>only furniture</aside>", ""),
    ],
)
def test_extracts_main_text_without_template(source, text):
    assert main_text(parse_page(source), EMPTY_TEMPLATE) == text


@pytest.mark.parametrize(
    "source",
    [
        "<div class='post comments-open'><h1>a</h1><p>b</div><div id=comments><p>{talk}",
        "<article><h1>a</h1><p>b<section><h2>Replies</h2><article><p>{talk}</article></section>",
        "<article><h1>a</h1><p>b</article><section><article><p>{talk}</article></section>",
        "<article><h1>a</h1><article><p>b</article></article>",
        "<article><h2 id=social-history>a</h2><p>b</p><h2 id=comments>{talk}</h2></article>",
        "<article><h1>a</h1><p>b<div style='DISPLAY: NONE'>no</div><div role=search>{talk}",
        "<article><h1>a</h1><p>b<div style='visibility:hidden'>{talk}",
        "<div class=content-sidebar-wrap><article><h2>a</h2><p>b</article><aside>{talk}",
        "<form><nav>{talk}</nav><div class=story><h2>a</h2><p>b</div></form>",
    ],
)
def test_extracts_short_article_despite_misleading_attributes_and_long_comments(source):
    assert (
        main_text(parse_page(source.format(talk=prose(1, 80))), EMPTY_TEMPLATE)
        == "a\nb"
    )


@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(st.lists(st.sampled_from(HTML_FRAGMENTS)))
def test_malformed_html_yields_whitespace_normalized_blocks(fragments):
    text = main_text(parse_page(" ".join(fragments)), EMPTY_TEMPLATE)
    assert all(block == " ".join(block.split()) for block in text.split("\n"))


def test_pathological_html_is_processed_in_linear_time():
    for (
        fragment
    ) in "<div>|<a b='|<!--|<script |<|<span hidden>|<article>x</article>".split("|"):
        main_text(parse_page(fragment * 50_000), EMPTY_TEMPLATE)


def test_template_match_rejects_out_of_order_or_improperly_nested_classes():
    def match_template(source: str, *classes: str) -> str:
        nodes = parse_page("".join(f"<div class={name}></div>" for name in source))
        tokens = {name: node.token for name, node in zip(source, nodes[1:])}
        class_by_token = {
            tokens[name]: i for i, names in enumerate(classes) for name in names
        }
        return "".join(compress(source, Template(class_by_token, {}).match(nodes)[1:]))

    assert match_template("axyxyb", "ab", "xy") == "axyxyb"
    assert (
        match_template("axyyxb", "ab", "xy")
        == match_template("axby", "ab", "xy")
        == "ab"
    )


def test_host_template_extracts_article_from_non_semantic_markup(spark, no_broadcast):
    pages = [make_non_semantic_page(page_id) for page_id in range(24)]
    rows = [
        (i, f"https://news.example/{i}", source) for i, (source, _) in enumerate(pages)
    ]
    texts = tuples(extract_main_text(make_pages_df(spark, rows)), "page_id", "text")
    assert texts == [(i, article) for i, (_, article) in enumerate(pages)]
    assert all(
        main_text(parse_page(source), EMPTY_TEMPLATE) != article
        for source, article in pages
    )


def test_extracts_main_text_from_table_div_and_section_layouts(spark):
    layouts = [
        "<div>{notice}</div><div><div>{h1}{p}</div><div><p>{side}{menu}</div></div><div>{talk}",
        "<table><tr><td>{menu}<p>{side}<td>{h1}{p}<tr><td>{notice}</table>",
        "<div class=a>{h1}<div class=b>{p}</div><div class=c>{talk}</div></div><p>{notice}",
        "<div id=top>{menu}</div><div id=text>{h1}{div}</div><div id=right>{side}</div>",
        "{menu}{h1}{p}<div class=comments>{talk}</div><p>{notice}",
        "<main>{h1}{section}</main><div>{side}</div>",
        "<article>{h1}{p}<div>{notice}</div></article><div><article>{side}</article></div>",
    ]
    rng, rows = random.Random(1), []

    def make_text(max_words: int) -> str:
        return prose(rng.getrandbits(30), rng.randint(2, max_words))

    for page_id in range(30 * len(layouts)):
        title, *blocks = make_text(8), *(
            make_text(90) for _ in range(rng.choice([1, 2, 3, 8]))
        )
        source = layouts[page_id // 30].format(
            **{
                tag: "".join(f"<{tag}>{b}</{tag}>" for b in blocks)
                for tag in ("p", "div")
            },
            section="".join(f"<section><p>{block}</section>" for block in blocks),
            h1=f"<h1>{title}</h1>",
            menu=f"<ul><li><a href=/>{make_text(5)}</a><li><a href=/>{make_text(5)}</a></ul>",
            notice="We keep small files on your device.",
            side=make_text(50),
            talk="".join(
                f"<div>{make_text(2)}<p>{make_text(60)}</div>"
                for _ in range(page_id % 7)
            ),
        )
        rows.append(
            (page_id, f"//{page_id // 30}.example", source, "\n".join([title, *blocks]))
        )
    texts = extract_main_text(make_pages_df(spark, [row[:3] for row in rows]))
    assert_same_rows(texts, [(*row[:2], row[3]) for row in rows])


def test_handles_edge_case_pages_and_hosts_with_duplicate_content(spark):
    long_text = prose(1, 200_000)
    mirror_html = "<div>visitor {}</div><article><h1>Same</h1><p>story</p></article>"
    rows = [
        (i, f"http://mirror.example/{i}", mirror_html.format(i), "Same\nstory")
        for i in range(6)
    ]
    rows += [
        (7, None, None, ""),
        (None, "", "", ""),
        (8, "::", f"<p>{long_text}", long_text),
    ]
    rows += [(9, "//twice.example", "<p>twice</p>", "twice")] * 4
    pages = with_conflicting_columns(make_pages_df(spark, [row[:3] for row in rows]))
    assert_same_rows(extract_main_text(pages), [(*row[:2], row[3]) for row in rows])


def test_page_texts_match_article_elements_on_sample(spark, sample):
    expected = []
    for page in read_rows(sample, "pages"):
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            re.sub("<[^>]*>", "", part) for part in re.split("</?(?:p|h1)>", article)
        )
        text = "\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert_same_rows(jobs.page_texts(spark, sample), expected)
