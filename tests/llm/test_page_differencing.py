import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from fieldtrace.llm.html_lines import ARTICLE, FURNITURE, UNMARKED, extract_text_lines
from fieldtrace.llm.page_differencing import (
    longest_common_subsequence,
    extract_main_text,
)
from tests.llm.corpus import sort_rows, make_documents, with_clashing_columns

COLUMNS = "page_id long, url string, html string"


def make_templated_page(section: str, *paragraphs: str) -> str:
    """Build a synthetic page whose markup does not distinguish content from boilerplate."""
    body = "".join(f"<div>{paragraph}</div>" for paragraph in paragraphs)
    return f"<body><div>Welcome</div><div>More in {section}</div>{body}<div>Imprint</div></body>"


@pytest.mark.parametrize(
    "page, lines",
    [
        (
            "<p>a\n  <b>b</b>c&nbsp;&amp;lt; &#233;<br>d<P>1 < 2",
            ["a bc &lt; é", "d", "1 < 2"],
        ),
        (
            '<title>t</title><script>x="</p>"</script><!-- <p>c --><i title="a>b">text',
            ["text"],
        ),
        (
            '<body class="nav"><div class="has-sidebar">text</div><style>never closed',
            ["text"],
        ),
        ('<p>one <span class="ad">buy</span>two</b></p>', ["one two"]),
        ('<div class="post tag-social">text</div>', ["text"]),
        ("<form><main>text</main></form>", ["text"]),
    ],
)
def test_unmarked_lines(page, lines):
    assert extract_text_lines(page) == [(line, UNMARKED) for line in lines]


def test_line_roles_are_derived_from_markup():
    page = (
        '<header>site</header><div><a href="/">home</a> <a>about</a></div><p class=cookie-notice>ok'
        "<article><header><h1>title</h1></header><p><a>link</a><aside>more</aside></article>"
        '<section id="comments"><article>reply</article></section>last'
    )
    boilerplate = [
        (text, FURNITURE) for text in ("site", "home about", "ok", "more", "reply")
    ]
    article = [("title", ARTICLE), ("link", ARTICLE)]
    assert extract_text_lines(page) == [
        *boilerplate[:3],
        *article,
        *boilerplate[3:],
        ("last", UNMARKED),
    ]


@settings(deadline=None)
@given(*[st.lists(st.integers(0, 4), max_size=14)] * 2)
def test_alignment_is_a_longest_common_subsequence(own, other):
    lcs_lengths = [[0] * (len(other) + 1) for _ in range(len(own) + 1)]
    for i, a in enumerate(own):
        for j, b in enumerate(other):
            extended = lcs_lengths[i][j] + (a == b)
            lcs_lengths[i + 1][j + 1] = max(
                extended, lcs_lengths[i][j + 1], lcs_lengths[i + 1][j]
            )
    positions = longest_common_subsequence(own, other)
    remaining = iter(other)
    assert positions == sorted(set(positions)) and len(positions) == lcs_lengths[-1][-1]
    assert all(own[pos] in remaining for pos in positions)


def test_removes_section_specific_templates_on_large_host(spark):
    sections = {i: ("news", "shop", "wiki")[i % 3] for i in range(210)}
    rows = [
        (
            i,
            f"https://big.example/{section}/{i}",
            make_templated_page(section, f"Story {i}", f"End {i}"),
        )
        for i, section in sections.items()
    ]
    actual = extract_main_text(make_documents(spark, rows, COLUMNS)).collect()
    assert {row.page_id: row.text for row in actual} == {
        i: f"Story {i}\nEnd {i}" for i in sections
    }
    assert all(sections[row.partner_id] == sections[row.page_id] for row in actual)
    assert {row.n_shared for row in actual} == {3}


def test_edge_case_pages(spark):
    long_page_lines = [f"line {i}" for i in range(30_000)]
    quote_template = (
        "<p>Hello<div class=ad>offer {0}</div><article><p>quoted<p>own {0}</article>"
    )
    cases = [
        # Duplicates of a page are skipped as diff partners in favour of the next neighbour.
        (1, "http://a.example/x", make_templated_page("a", "first"), "first"),
        (1, "http://a.example/x", make_templated_page("a", "first"), "first"),
        (2, "http://A.example/x?again", make_templated_page("a", "first"), "first"),
        (
            None,
            "http://a.example/y",
            make_templated_page("a", *long_page_lines),
            "\n".join(long_page_lines),
        ),
        (3, "http://b.example/1", quote_template.format(1), "quoted\nown 1"),
        (4, "http://b.example/2", quote_template.format(2), "quoted\nown 2"),
        (5, "http://alone.example/", "<nav>menu</nav>Welcome", "Welcome"),
        (6, None, "<p>Welcome<p>six", "Welcome\nsix"),
        (7, "no address", "<p>Welcome<p>seven", "Welcome\nseven"),
        (8, "http://c.example/1", None, ""),
        (9, "http://c.example/2", "", ""),
    ]
    pages = with_clashing_columns(
        make_documents(spark, [case[:3] for case in cases], COLUMNS)
    )
    actual = extract_main_text(pages).select("page_id", "url", "text")
    assert sort_rows(actual.collect()) == sort_rows(
        (page_id, url, text) for page_id, url, _, text in cases
    )


def test_empty_table(spark):
    assert extract_main_text(make_documents(spark, [], COLUMNS)).collect() == []


def test_removes_template_from_heavily_duplicated_page(spark):
    story = make_templated_page("a", "Story")
    rows = [(i, f"http://a.example/x?utm={i % 200}", story) for i in range(300)]
    rows += [
        (300, "http://a.example/y", make_templated_page("a", "Other")),
        (301, "http://b.example", story),
    ]
    actual = extract_main_text(make_documents(spark, rows, COLUMNS))
    assert sort_rows(
        actual.select("page_id", "text", "partner_id").collect()
    ) == sort_rows(
        [(i, "Story", 300) for i in range(300)]
        + [(300, "Other", 0), (301, "Welcome\nMore in a\nStory\nImprint", None)]
    )


def test_partner_search_skips_near_duplicates_and_stays_within_host(spark):
    story = " ".join(["word"] * 300)
    near_duplicates = [
        make_templated_page("a", story, f"Visit {i}") for i in range(300)
    ]
    rows = [
        (i, f"http://a.example/news/x{i}", page)
        for i, page in enumerate(near_duplicates)
    ]
    rows += [
        (1000 + i, f"http://b.example/{i}", page)
        for i, page in enumerate(near_duplicates)
    ]
    rows += [
        (500, "http://a.example/about", make_templated_page("b", "About")),
        (501, "http://a.example/news/y", make_templated_page("a", "Other")),
    ]
    extracted = extract_main_text(make_documents(spark, rows, COLUMNS)).collect()
    actual = {row.page_id: (row.text, row.partner_id) for row in extracted}
    assert len(extracted) == len(rows)
    for i in range(300):
        assert actual[i] == (f"{story}\nVisit {i}", 501)
        assert actual[1000 + i] == (
            f"Welcome\nMore in a\n{story}\nVisit {i}\nImprint",
            None,
        )


def test_partner_search_skips_near_duplicates_each_missing_a_different_line(spark):
    lines = [f"Line {i:03}" for i in range(200)]
    content_by_id = {i: lines[:i] + lines[i + 1 :] for i in range(200)} | {
        200: ["Other"]
    }
    rows = [
        (i, f"http://a.example/{i:03}", make_templated_page("a", *content))
        for i, content in content_by_id.items()
    ]
    actual = extract_main_text(make_documents(spark, rows, COLUMNS)).select(
        "page_id", "text"
    )
    assert sort_rows(actual.collect()) == sort_rows(
        (i, "\n".join(content)) for i, content in content_by_id.items()
    )
