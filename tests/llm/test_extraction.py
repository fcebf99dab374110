import html
import re
from collections import Counter
from functools import reduce

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tabwright.llm import queries, wrappers
from tabwright.llm.extraction import (
    extract_main_text,
    infer_wrappers,
    extract_page_text,
)
from tabwright.llm.html_tokens import TextBlock, tokenize
from tests.llm.corpora import create_test_dataframe, generate_text, read_table_rows

PAGE_SCHEMA = "page_id long, url string, html string"
HTML_FRAGMENTS = "<p> </p> <div> </div> <li> <h2> </h2> <br> x y".split()
SEMANTIC_HTML_FRAGMENTS = [
    "<span hidden>",
    *"<h1> </h1> <article> </article> <header> <table> <td>".split(),
]


def fit_wrapper(*pages):
    merged = reduce(
        wrappers.generalise,
        [wrappers.build_page_wrapper(tokenize(page)) for page in pages],
    )
    return wrappers.load_wrapper(wrappers.dump_wrapper(merged))


def make_non_semantic_page(seed):
    """Return a synthetic page with no semantic markup, and its expected article text."""
    blocks = [
        generate_text(f"{seed} {n}", 2 + seed % 4 * 20) for n in range(2 + seed % 5)
    ]
    body = "".join(f"<p>{block}" for block in blocks[1:])
    links = "".join(
        f"<li><a href='/{n}'>{generate_text(seed + n, 6)}</a>"
        for n in range(2 + seed % 3)
    )
    ad = f"<div class=k>{generate_text(seed % 3, 70)}</div>" * (seed % 2)
    replies = (generate_text(f"reply {seed} {n}", 60) for n in range(seed % 6))
    comments = "".join(
        f"<div class=r><h4>Reader {seed}</h4><p>{reply}</div>" for reply in replies
    )
    page = f"""<div><ul>{links}</ul></div>{ad}<div class="z"><div><h2>{blocks[0]}</h2>{body}
        <div class=q>Tell a friend</div></div>{comments}</div><div>{generate_text("small print", 90)}</div>"""
    return page, "\n".join(blocks)


def make_boilerplate_heavy_page(seed, template, num_divs):
    """Return a synthetic page with many static divs and an unmarked footer, and its short article."""
    class_names = (
        str(n).translate(str.maketrans("0123456789", "bcfghjklmn"))
        for n in range(num_divs)
    )
    boilerplate = "".join(
        f"<div class={template}{name}>See {name}</div>" for name in class_names
    )
    article = generate_text(f"story {seed}", 12)
    footer = f"<div class={template}-z>{generate_text(template, 150)}</div>"
    return f"{boilerplate}<div class={template}-y><p>{article}</div>{footer}", article


def test_mismatches_become_optional_and_repeated_terms():
    first = "<h1>A</h1><dl><dt>a<dd>1</dl><p>x"
    second = "<h1>B</h1><div class=x1>new</div><dl><dt>b<dd>2<dt>c<dd>3</dl><p>y<p>z"
    expected = (
        "<h1>#text</h1> <div.x>#text</div>? <dl>(<dt>#text</dt> <dd>#text</dd>)+</dl> "
    )
    assert str(fit_wrapper(first, second)) == expected + "<p>#text</p>+"
    assert str(fit_wrapper(second, first)) == expected + "<p>#text</p>+"


def test_wrapper_size_is_bounded_for_heterogeneous_pages():
    names = [
        generate_text(n, 1).translate(str.maketrans("0123456789", "bcfghjklmn"))
        for n in range(900)
    ]
    pages = [
        f"<article><p>{name}</p><div class={name}>also</div></article>"
        for name in names
    ]
    wrapper = wrappers.without_one_offs(fit_wrapper(*pages))
    assert len(list(wrapper.walk())) <= 500
    assert extract_page_text(pages[0], wrapper) == f"{names[0]}\nalso"


@pytest.mark.parametrize(
    "page, text",
    [
        ("just  text", "just text"),
        (
            "<p>a &amp;amp; <b>b</b>c&#33;\n<!-- <p>no -->d<br>e < f",
            "a &amp; bc! d\ne < f",
        ),
        (
            "<script>'</p>'</script><STYLE>p{}</style><p title='a>b'>yes<script>cut off",
            "yes",
        ),
        (
            "<article><p>yes<div class='top-ad'>no</div><p hidden>no<form>no</form></article>",
            "yes",
        ),
        (
            "<main><p>yes</p><div id=comments><article><p>no no no</article></div></main>",
            "yes",
        ),
        (
            "<form><div class='has-sidebar'><h1>T</h1><p>yes</div></form><footer>no",
            "T\nyes",
        ),
        (
            "<article><p>a<ul><li>b<li>c</ul><table><tr><td>d<td>e</article>",
            "a\nb\nc\nd\ne",
        ),
        (
            "<header>no</header><article><header><h1>T</h1>no</header><p>all well",
            "T\nall well",
        ),
        ("<nav>only a menu</nav>", ""),
        ("<div>" * 5000 + "deep", "deep"),
    ],
    ids=lambda value: value[:20],
)
def test_extracts_text_without_wrapper(page, text):
    assert extract_page_text(page) == text


@pytest.mark.parametrize("depth", [60, 3000])
@pytest.mark.parametrize("box", ["<div>", "<div class=wrap>", "<table><tr><td>"])
def test_removes_boilerplate_from_deeply_nested_page(box, depth):
    page = box * depth + "<nav>menu</nav><div class=ad>offer</div>"
    page += "<article><h1>T</h1><p>yes</article><footer>small print</footer>"
    assert (
        extract_page_text(page)
        == extract_page_text(page, fit_wrapper(page, page))
        == "T\nyes"
    )


def test_infers_deeply_nested_template_without_semantic_markup():
    samples = [make_non_semantic_page(seed) for seed in range(60)]
    pages = ["<div>" * 1200 + page for page, _ in samples]
    wrapper = fit_wrapper(*pages)
    assert [extract_page_text(page, wrapper) for page in pages] == [
        text for _, text in samples
    ]


# Synthetic (page, expected article) templates. Placeholder values vary from page to page.
TEMPLATES = {
    "table": (
        "<article><p>{a}<table><tr><th>Year<th>Open<tr><td>{year}<td>yes</table></article>",
        "{a}|Year|Open|{year}|yes",
    ),
    "lists": (
        "<article><p>{a}<ul><li>salt<li>eggs</ul><ol><li><a href=/>{c}</a></ol></article>",
        "{a}|salt|eggs",
    ),
    "layout table": (
        "<table><tr><td><a href=/>{c}</a><td><h1>{title}</h1><p>{a}<p>{b}<td>Small print</table>",
        "{title}|{a}|{b}",
    ),
    "modifier classes": (
        "<div class='has-sidebar sidebar-layout'><div class='post category-social'><h2>{title}</h2>"
        "<p>{a}</div><div class=sidebar>{b}</div></div>",
        "{title}|{a}",
    ),
    "heading ids": (
        "<article><p>{a}<h2 id=related-work>{c}</h2><p>{b}</article>",
        "{a}|{c}|{b}",
    ),
    "inline furniture": (
        "<article><p><span style='display:none'>no <span>no</span><!-- --> no</span>{a}</p>"
        "<ins class=ad>{c}<p>{b}</article>",
        "{a}|{b}",
    ),
    "comments in the same box": (
        "<div><h1>{title}</h1><div class=b><p>{a}<p>{b}</div><div class=c>{replies}</div></div>",
        "{title}|{a}|{b}",
    ),
    "sections": (
        "<div class=b><div class=s><h2>{title}</h2><p>{a}</div><div class=s><h2>{c}</h2><p>{b}"
        "</div></div><div class=c>{title} {c}</div>",
        "{title}|{a}|{c}|{b}",
    ),
    "boxes as paragraphs": (
        "<div id=story><div class=t>{title}</div><div class=p>{a}</div><div class=p>{b}</div></div>"
        "<div id=f>Small print</div>",
        "{title}|{a}|{b}",
    ),
    "headline in its own box": (
        "<div><h1>Site</h1></div><div class=t><h1>{title}</h1></div><div class=b><p>{a}<p>{b}",
        "{title}|{a}|{b}",
    ),
}


@pytest.mark.parametrize("name", TEMPLATES)
def test_extracts_full_article_from_each_template(name):
    def make_fields(n):
        word_counts = {"title": 5, "a": 30, "b": 30, "c": 3}
        replies = [
            f"<div class=i><b>Reader</b><p>{generate_text(f'{n} {k}', 20)}</div>"
            for k in range(n % 4)
        ]
        texts = {
            field: generate_text(f"{n} {field}", num_words)
            for field, num_words in word_counts.items()
        }
        return {**texts, "year": 2000 + n % 3, "replies": "".join(replies)}

    pages, articles = (
        [template.format(**make_fields(n)) for n in range(80)]
        for template in TEMPLATES[name]
    )
    wrapper = fit_wrapper(*pages)
    assert [
        extract_page_text(page, wrapper).replace("\n", "|") for page in pages
    ] == articles


@settings(max_examples=300, deadline=None)
@given(
    st.lists(
        st.lists(
            st.sampled_from(HTML_FRAGMENTS + SEMANTIC_HTML_FRAGMENTS), max_size=40
        ),
        min_size=1,
        max_size=4,
    )
)
def test_extracted_text_is_subsequence_of_input_blocks(fragment_lists):
    pages = ["".join(fragments) for fragments in fragment_lists]
    blocks = iter(
        token.text for token in tokenize(pages[0]) if isinstance(token, TextBlock)
    )
    assert all(
        line in blocks
        for line in extract_page_text(pages[0], fit_wrapper(*pages)).splitlines()
    )


@settings(max_examples=300, deadline=None)
@given(st.lists(st.lists(st.sampled_from(HTML_FRAGMENTS))))
def test_wrapper_induction_preserves_block_count_and_order(fragment_lists):
    pages = ["<article>" + "".join(fragments) for fragments in fragment_lists] or [""]
    slots = [term for term in fit_wrapper(*pages).walk() if term.tag == wrappers.SLOT]
    assert sum(slot.count for slot in slots) == len(re.findall("[xy]+", "".join(pages)))
    assert extract_page_text(pages[0]).split() == re.findall("[xy]+", pages[0])


def test_infers_wrapper_from_pages_of_same_host(spark):
    samples = [make_non_semantic_page(seed) for seed in range(60)]
    assert extract_page_text(samples[0][0]) != samples[0][1]
    rows = [
        (n, f"https://Host.example:80/{n}", page) for n, (page, _) in enumerate(samples)
    ]
    expected = [(*row[:2], text) for row, (_, text) in zip(rows, samples)]

    paragraphs = [generate_text(n, 20) for n in range(5000)]
    edge_cases = [
        (None, None, "<p>alone", "alone"),
        (70, "no url", None, ""),
        (71, "//b.example", "", ""),
    ]
    edge_cases += [
        (72, "//c.example", "<p>" + "<p>".join(paragraphs), "\n".join(paragraphs))
    ]
    edge_cases += [
        (73, "//d.example", "<nav>menu</nav><div><h1>Same</h1><p>again", "Same\nagain")
    ] * 40
    pages_df = create_test_dataframe(
        spark,
        rows + [row[:3] for row in edge_cases],
        PAGE_SCHEMA,
        ["host", "wrapper", "text", "key"],
    )
    wrappers_df = infer_wrappers(pages_df)
    assert sorted(row.host[0] for row in wrappers_df.collect()) == ["b", "c", "d", "h"]
    actual = Counter(map(tuple, extract_main_text(pages_df, wrappers_df).collect()))
    assert actual == Counter(expected + [(*row[:2], row[3]) for row in edge_cases])


@pytest.mark.parametrize("partitions", [1, 7])
def test_removes_boilerplate_from_large_and_rare_templates(spark, partitions):
    page_specs = [("one", "x", 300)] * 30 + [("small", "x", 3)] * 30
    page_specs += (
        [("many", "x", 200)] * 90
        + [("many", "q", 200)] * 40
        + [("many", "v", 400)] * 30
    )
    samples = [
        make_boilerplate_heavy_page(n, *spec[1:]) for n, spec in enumerate(page_specs)
    ] + [("<p>alone", "alone")]
    urls = [f"//{host}.example/{n}" for n, (host, *_) in enumerate(page_specs)] + [None]
    rows = [(n, urls[n], page) for n, (page, _) in enumerate(samples)]
    pages_df = create_test_dataframe(
        spark, rows, PAGE_SCHEMA, ["run", "is_large"], partitions
    )
    actual = extract_main_text(pages_df, infer_wrappers(pages_df)).collect()
    assert sorted(row.page_id for row in actual) == list(range(len(samples)))
    assert sum(row.text != samples[row.page_id][1] for row in actual) == 0


def test_merge_keeps_slots_seen_once_in_each_of_two_tasks():
    partial_wrappers = [
        fit_wrapper(make_boilerplate_heavy_page(n, "x", 300)[0]) for n in range(2)
    ]
    merged = wrappers.without_one_offs(wrappers.generalise(*partial_wrappers))
    assert [term.count for term in merged.walk() if term.tag == wrappers.SLOT] == [
        2
    ] * 302


def test_empty_input_returns_no_rows(spark):
    pages_df = create_test_dataframe(spark, [], PAGE_SCHEMA)
    assert extract_main_text(pages_df, infer_wrappers(pages_df)).count() == 0


def test_extracts_articles_from_sample_pages(spark, data_dir):
    expected = set()
    for page_id, url, page in read_table_rows(
        data_dir, "pages", "page_id", "url", "html"
    ):
        blocks = re.split("<[^>]*>", re.search("(?s)<article>(.*)</article>", page)[1])
        text = "\n".join(
            filter(None, (" ".join(html.unescape(block).split()) for block in blocks))
        )
        expected.add((page_id, url, text, len(text)))
    assert set(map(tuple, queries.page_texts(spark, data_dir).collect())) == expected
