"""Test article extraction across layouts and correction by host-level voting on synthetic pages."""

import html
import itertools
import random
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from nightreel.llm import queries
from nightreel.llm.html_extraction import extract_main_text
from nightreel.llm.kernels.page_layout import read_layout
from tests.llm.corpus import generate_text
from tests.support import assert_same_rows, collect_rows

MENU = (
    "<ul>" + "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(5)) + "</ul>"
)
BODY = "<h1>Title</h1><p>First paragraph of the story.</p><p>Second one.</p>"
TEXT = "Title\n\nFirst paragraph of the story.\n\nSecond one."
BOILERPLATE = "Words that are no part of the story, and quite a few of them, too."
LONG_STORY = " ".join(["The story goes on."] * 20)


def extract_single_page(page: str) -> str:
    layout = read_layout(page)
    return layout.text(layout.choice)


def collect_extracted_text(spark, rows):
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    extracted = extract_main_text(
        pages.selectExpr("*", "1 AS text", "1 AS host", "1 AS path")
    ).collect()
    assert all(row.n_chars == len(row.text) for row in extracted)
    return [(row.page_id, row.text) for row in extracted]


@pytest.mark.parametrize(
    "page",
    [
        BODY,
        f"<title>x</title><header><h1>Site</h1>{BOILERPLATE}</header>{MENU}{BODY}<footer>{BOILERPLATE}",
        f"<main><article>{BODY}</article><section id=comments><article>{BOILERPLATE * 9}</article>",
        f"<div id=cookieNotice>{BOILERPLATE}</div><div>{BODY}</div><div role=complementary>{BOILERPLATE * 9}",
        f"<article>{BODY}<div class='ad-slot'>{BOILERPLATE}</div><form>{BOILERPLATE}<input></form>{MENU}",
        f"<article>{BODY}<script>x='</p><p>y'</script><style>p{{}}</style><!-- <p>c --></article>",
        f"<article>{BODY}<p hidden>{BOILERPLATE}<p style='display: none'>{BOILERPLATE}<aside>{BOILERPLATE}</article>",
        f"<form><div class=sidebar-layout><div class=a>{BODY}</div><div class=b>{BOILERPLATE}</div>",
        f"<article>{BODY}<div class=z><h3>2 Comments:</h3><p>{BOILERPLATE}<p>{BOILERPLATE}</div></article>",
        f"<table><tr><td>{MENU}<td>{BODY}<td>{BOILERPLATE}</table>",
        "<div class=x><h1>Title</h1><div class=y><p>First paragraph of the story.<p>Second one.",
        "<div><h1>Title</h1><div>First paragraph of the story.</div><div>Second one.</div></div>",
        "<article><header><h1>Title</h1><p>By someone</p></header>"
        "<section><p>First <b>para</b>graph\n of<br>the&nbsp;story.</section><section>Second one.",
        "<div><h1>Title</h1>First paragraph of <a href=x>the story</a>&#46;<br> <br>Second one.",
    ],
)
def test_extracts_article_from_single_page(page):
    assert extract_single_page(page) == TEXT


FRAGMENTS = [
    *"<p> </p> <div> </div> <div/> <a> </a> <b> </b> <nav> </nav> <li> <td> <h1> <main>".split(),
    *["<header>", "<span class=ad>", "<br>", "<![x[", "<!--", "&#x", "<", "x"],
]


@given(st.lists(st.sampled_from(FRAGMENTS)))
def test_malformed_html_produces_valid_spans(fragments):
    blocks, containers, ambiguous_regions = read_layout("".join(fragments))
    spans = [span for container in containers for span in container.spans] + [
        region[1:3] for region in ambiguous_regions
    ]
    assert all(0 <= start < end <= len(blocks) for start, end in spans)


STORY = f"<h2>Title</h2><p>{LONG_STORY}</p>"
FILMS = "<ul>" + "".join(f"<li><a href=/{n}>Film {n}</a>" for n in range(3)) + "</ul>"
MISLEADING_PAGES = [
    (
        f"<div class=content-sidebar-wrap><article>{STORY}</article><div class=sidebar>{BOILERPLATE}",
        ["Title", LONG_STORY],
    ),
    (
        f"<article class='post comments-open'>{STORY}</article>{BOILERPLATE}",
        ["Title", LONG_STORY],
    ),
    (f"<form>{MENU}<div class=x>{STORY}</div></form>", ["Title", LONG_STORY]),
    (
        f"<article>{STORY}<section id=social-impact>One</section><section id=binary-search>Two",
        ["Title", LONG_STORY, "One", "Two"],
    ),
    (
        "<p>See <a class=related-link>the report</a> and <span class=share-price>$42</span> now."
        "<p><span class=ad>Buy this</span>",
        ["See the report and $42 now."],
    ),
    (
        f"<article>{STORY}{FILMS}</article>",
        ["Title", LONG_STORY, "Film 0", "Film 1", "Film 2"],
    ),
    (
        f"<div class=t1>{LONG_STORY}</div><div class=q>Quote</div><div class=t2>End</div>"
        f"<div class=z>{BOILERPLATE}</div>",
        [LONG_STORY, "Quote", "End"],
    ),
    (
        f"<article><p>Short.</p></article><div class=comments><h3>Ann</h3><p>{BOILERPLATE * 900}",
        ["Short."],
    ),
    ("<div class=ad>Buy this</div><article></article>", []),
    (f"<p title='&#{'7' * 5000}'>a&#{'9' * 5000};b&#{'0' * 5000}65;", ["a\ufffdbA"]),
]


def test_preserves_article_text_despite_misleading_names_and_links(spark):
    # Each page appears once with no host and 20 times on a dedicated host.
    hosts = [None, *["{}.example"] * 20]
    rows = [
        (n, host and host.format(n), case[0])
        for n, case in enumerate(MISLEADING_PAGES)
        for host in hosts
    ]
    assert_same_rows(
        collect_extracted_text(spark, rows),
        [(n, "\n\n".join(MISLEADING_PAGES[n][1])) for n, *_ in rows],
    )


def test_distinguishes_paths_by_distant_ancestor(spark):
    def make_nested_divs(class_name: str, text: str) -> str:
        return f"<div class={class_name}>{'<div>' * 30}<p>{text}{'</div>' * 31}"

    stories = [*[LONG_STORY] * 19, "Short."]
    pages = (
        make_nested_divs("left", story) + make_nested_divs("right", BOILERPLATE)
        for story in stories
    )
    rows = [(n, "a.example", page) for n, page in enumerate(pages)]
    assert_same_rows(collect_extracted_text(spark, rows), list(enumerate(stories)))


def test_compares_content_paths_on_pages_containing_both(spark):
    stories = [*[LONG_STORY] * 8, "Short."]
    rare_pages = [
        f"<div class=rare><p>{story}</div><div class=usual>{BOILERPLATE}</div>"
        for story in stories
    ]
    pages = [*rare_pages, *[f"<div class=usual>{LONG_STORY}</div>"] * 900]
    actual = dict(
        collect_extracted_text(
            spark, [(n, "a.example", page) for n, page in enumerate(pages)]
        )
    )
    assert [actual[n] for n in range(10)] == [*stories, LONG_STORY]


def reference_extract_by_vote(layouts):
    """Yield the extracted text for each page of a single host after host-level voting."""
    voting_pages = [[*layout.containers] for layout in layouts if layout.choice == 0]

    def get_pages_with_paths(*paths):
        return [
            page
            for page in voting_pages
            if set(paths) <= {container.path for container in page}
        ]

    def classify_path(path):
        pages = get_pages_with_paths(path)
        selected = [page[0] for page in pages if page[0].path == path]
        min_votes = 1 if any(container.is_marked for container in selected) else 2
        if len(selected) >= min_votes and 2 * len(selected) > len(pages):
            return "wins"
        spans = [
            (page[0].spans, container.spans)
            for page in pages
            for container in page
            if container.path == path
        ]
        num_disjoint = sum(a[-1][1] <= b[0][0] or b[-1][1] <= a[0][0] for a, b in spans)
        return "furniture" if num_disjoint >= max(min_votes, 0.8 * len(pages)) else None

    def get_vote_margin(path, other_path):
        choices = [page[0].path for page in get_pages_with_paths(path, other_path)]
        return choices.count(path) - choices.count(other_path)

    region_votes = Counter(
        (region.path, region.is_furniture) for page in layouts for region in page.doubts
    )
    for layout in layouts:
        paths, selected_index = [
            container.path for container in layout.containers
        ], layout.choice
        if content_paths := [path for path in paths if classify_path(path) == "wins"]:
            selected_index = paths.index(
                max(
                    content_paths,
                    key=lambda path: get_vote_margin(path, content_paths[0]),
                )
            )
        elif selected_index == 0 and classify_path(paths[0]) == "furniture":
            selected_index = -1
        overrides = [
            n
            for n, (path, _, _, is_boilerplate) in enumerate(layout.doubts)
            if region_votes[path, is_boilerplate]
            < region_votes[path, not is_boilerplate]
        ]
        yield layout.text(selected_index, overrides)


def test_host_voting_matches_reference_on_generated_pages(spark):
    rng = random.Random(3)
    class_names = ["w", "x", "y", "z", "story", "promo-of-sorts", "comments"]
    rows, expected = [], []
    for host in range(40):
        max_words = {name: rng.choice([3, 10, 60]) for name in class_names}
        templates = [rng.sample(class_names, rng.randint(1, 4)) for _ in range(3)]
        pages = [
            "".join(
                f"<div class={name}><p>{generate_text(rng.random(), rng.randint(0, max_words[name]))}"
                f"<div class=social-life>{'<h3>Aside</h3>' * rng.randrange(2)}Note</div></div>"
                for name in rng.choice(templates)
            )
            for _ in range(rng.choice([1, 3, 25]))
        ]
        expected += enumerate(
            reference_extract_by_vote(list(map(read_layout, pages))), len(rows)
        )
        rows += [
            (n, f"{host}.example", page) for n, page in enumerate(pages, len(rows))
        ]
    assert (
        sum(
            text != extract_single_page(row[2])
            for row, (_, text) in zip(rows, expected)
        )
        > 50
    )
    assert_same_rows(collect_extracted_text(spark, rows), expected)


def test_deeply_nested_and_long_pages_are_not_truncated():
    assert extract_single_page("<div>" * 20_000 + BODY) == TEXT
    assert extract_single_page("<article>" + "<p><b>word" * 50_000) == "\n\n".join(
        ["word"] * 50_000
    )


def test_host_vote_overrides_page_with_short_or_missing_article(spark):
    stories = [generate_text(n, 200).replace("\n", " ") for n in range(12)] + [
        "Short.",
        "",
    ]
    rows = [
        (
            n,
            f"//One.example:80/{n}",
            f"<div class='k{n} m'><p>{story}</div><div class=q>{BOILERPLATE}",
        )
        for n, story in enumerate(stories)
    ]
    second_template_rows = [
        (20, "https://one.example", f"<section>{BODY}</section>"),
        (
            21,
            "one.example",
            f"<div class='k9 m'>Not the story</div><article>{BODY}</article>",
        ),
    ]
    other_host_rows = [
        (30, "http://two.example/", rows[12][2]),
        (31, None, rows[12][2]),
    ]
    assert extract_single_page(rows[12][2]) == BOILERPLATE
    assert_same_rows(
        collect_extracted_text(spark, rows + second_template_rows + other_host_rows),
        [
            *enumerate(stories),
            (20, TEXT),
            (21, TEXT),
            (30, BOILERPLATE),
            (31, BOILERPLATE),
        ],
    )


def make_page_with_sidebar(template: str, story: str) -> str:
    return f"<div class=x-{template}><p>{story}</div><div class=y-{template}>{BOILERPLATE}</div>"


@pytest.mark.parametrize("broadcast_limit", ["10m", "-1"])
def test_rare_template_on_large_host_is_voted_on_separately(
    spark, configure, broadcast_limit
):
    configure({"spark.sql.autoBroadcastJoinThreshold": broadcast_limit})
    common = [(make_page_with_sidebar("usual", LONG_STORY), LONG_STORY)] * 900
    marked = [
        (f"<div class=x-usual>Not the story</div><article>{BODY}</article>", TEXT)
    ] * 3
    unmarked = [
        (make_page_with_sidebar("rare", story), story)
        for story in [*[LONG_STORY] * 8, "Short.", ""]
    ]
    pages, texts = zip(*common, *marked, *unmarked)
    assert (
        extract_single_page(pages[-2]) == extract_single_page(pages[-1]) == BOILERPLATE
    )
    rows = [(n, f"//one.example/{n}", page) for n, page in enumerate(pages)]
    assert_same_rows(collect_extracted_text(spark, rows), list(enumerate(texts)))


def test_supports_many_templates_per_host(spark):
    # Use alphabetic names because paths that differ only in digits are treated as the same path.
    templates = ["".join(letters) for letters in itertools.product("uvwxyz", repeat=3)]
    cases = list(
        enumerate(itertools.product(templates, [LONG_STORY, LONG_STORY, "Short."]))
    )
    rows = [(n, "one.example", make_page_with_sidebar(*case)) for n, case in cases]
    assert_same_rows(
        collect_extracted_text(spark, rows), [(n, story) for n, (_, story) in cases]
    )


@pytest.mark.parametrize("page_id", [7, None])
def test_pages_with_duplicate_ids_are_corrected_independently(partitioned, page_id):
    stories = [*[LONG_STORY] * 12, "Short.", "Short.", ""]
    rows = [
        (page_id, "one.example", make_page_with_sidebar("usual", story))
        for story in stories
    ]
    assert_same_rows(
        collect_extracted_text(partitioned, rows),
        [(page_id, story) for story in stories],
    )


def test_handles_edge_case_rows_and_empty_input(spark):
    rows = [
        (1, None, None),
        (2, "", ""),
        (None, "::", "😀 &lt;b&gt;"),
        *[(3, "a.example", BODY)] * 2,
    ]
    assert_same_rows(
        collect_extracted_text(spark, rows),
        [(1, ""), (2, ""), (None, "😀 <b>"), *[(3, TEXT)] * 2],
    )
    assert collect_extracted_text(spark, []) == []


def test_query_extracts_article_from_each_page(spark, samples):
    expected = []
    for page in pq.read_table(samples / "sf0.01" / "pages.parquet").to_pylist():
        article = re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(fragment).split())
            for fragment in re.split("<[^>]*>", article)
        )
        expected.append(
            (page["page_id"], page["url"], "\n\n".join(filter(None, blocks)))
        )
    actual = queries.extract_page_texts(spark, str(samples / "sf0.01")).select(
        "page_id", "url", "text"
    )
    assert_same_rows(collect_rows(actual), expected)
