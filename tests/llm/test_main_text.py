import html
import re
import zlib

import numpy as np
import pytest

from cohortspark.llm import block_labeller, main_text
from cohortspark.llm.block_features import PATH_BUCKETS, Features
from cohortspark.llm.html_blocks import extract_leaf_blocks
from cohortspark.llm.page_layouts import generate_labelled_pages
from cohortspark.sources.tables import read_raw_table
from cohortspark.sources.workspace import create_small_df
from tests.llm import sites
from tests.llm.corpus import PAGES_SCHEMA, prose, with_clashing_columns
from tests.support import assert_same_rows, read_table_rows

ARTICLE = ["A quiet morning", *(prose(size, size) + "." for size in (40, 70, 15, 55))]
TEMPLATE_PARTS = {
    "title": ARTICLE[0],
    "body": "".join(f"<p>{paragraph}</p>" for paragraph in ARTICLE[1:]),
    "links": "".join(f'<li><a href="/{n}">{prose(1, n)}</a>' for n in range(5)),
    "note": prose(20, 8) + ".",
    "remark": prose(35, 9) + ".",
}

# Hand-written templates for fictional sites, not taken from the training layouts.
SITE_TEMPLATES = [
    """<header><nav><ul>{links}</ul></nav></header><main><article><h1>{title}</h1>{body}
    <section id="comments"><h3>2 thoughts</h3><article><b>ann</b><p>{remark}</p></article></section>
    </article></main><aside><p>{note}</p></aside><footer><p>{note}</p></footer>""",
    """<div id="cookieBar"><p>{note}</p><button>OK</button></div><ul class="top-menu">{links}</ul>
    <div class="post"><h2>{title}</h2><div class="ad-unit">{note}</div>{body}</div>
    <div class="comments"><div class="comment"><p>{remark}</p></div></div>
    <div id="foot">{note}</div>""",
    """<div class="x1"><ul>{links}</ul></div><div class="x2"><div class="x3"><h1>{title}</h1>{body}
    </div><div class="x4"><div><div>ann</div><p>{remark}</p></div><div><div>bob</div><p>{note}</p>
    </div></div></div><div class="x5">&copy; {note}</div>""",
    """<form><table><tr><td><ul>{links}</ul><td><h1>{title}</h1>{body}
    <tr><td>{note}</table></form>""",
    """<nav><ul>{links}</ul></nav><article><header><h1>{title}</h1></header><aside>{note}</aside>
    {body}<form><p>{remark}</p><input></form><footer><p>{note}</p></footer></article>""",
    """<div>{note}</div><div><ul>{links}</ul></div><div><div><h3>Weather</h3><p>{remark}</p></div>
    <div><h1>{title}</h1><div>{body}</div></div></div><div><p>{note}</p></div>""",
    """<div id="page"><div id="main"><h1>{title}</h1>{body}<div id="reader-comments"><p>{remark}</p>
    <p>{remark} {note}</p><p>{note}</p><p>{remark} {remark}</p></div></div></div>""",
]


@pytest.fixture(scope="module")
def labeller(spark, sample_dir):
    return main_text.train_on_layouts(read_raw_table(spark, sample_dir, "pages"))


def run_extraction(spark, labeller, pages):
    pages_df = with_clashing_columns(
        create_small_df(spark, [(n, None, page) for n, page in pages], PAGES_SCHEMA)
    )
    rows = main_text.extract_main_text(pages_df, labeller).collect()
    return [(row.page_id, row.text) for row in rows]


@pytest.mark.parametrize(
    ("page", "blocks"),
    [
        ("<p>a &amp;amp; &#x4e16;&nbsp;\n b<p>c<b>d</i>e", ["a &amp; 世 b", "cde"]),
        (
            "<title>t</title><p>a<script>x='</p>'</script>b<!-- <p>c --><style>d</style>",
            ["ab"],
        ),
        ("a<br>b<br> <br/>c<hr>d", ["a b", "c", "d"]),
        (
            '<div hidden><p>a</div><p style="display: none">b<p title="1>2">3 < 4',
            ["3 < 4"],
        ),
        ("a<span hidden>b</span>c<img hidden>d", ["acd"]),
        ("</div><![bad]>a<ul><li>b<li>c</ul>d", ["a", "b", "c", "d"]),
    ],
)
def test_extracts_blocks_from_malformed_html(page, blocks):
    assert [block.text for block in extract_leaf_blocks(page)] == blocks


@pytest.mark.parametrize(
    ("labels", "names"),
    [
        ("layout has-sidebar comments-open tag-social", ("layout",)),
        ("pagefooter commentlist adbox", ("footer", "comment", "ad")),
        (
            "main box is-sponsored cookieBar",
            ("main", "box", "is", "sponsored", "cookie", "bar"),
        ),
    ],
)
def test_keeps_only_class_tokens_that_describe_the_element(labels, names):
    (block,) = extract_leaf_blocks(f'<div class="{labels}">text')
    assert block.element.names == names


def test_drops_rare_class_names_from_path_features():
    def build_features(*class_names):
        return Features.of(
            [
                [],
                *(
                    extract_leaf_blocks(f'<div class="{n}"><p>a<p>b')
                    for n in class_names
                ),
            ]
        )

    actual = build_features("post rare", "post", "").without_rare_steps(2).paths
    expected = build_features("post", "post", "").paths
    assert list(actual.ids) == list(expected.ids) and list(actual.offsets) == list(
        expected.offsets
    )


def test_path_feature_propagates_to_descendant_blocks_at_any_depth():
    thread = "<div><p>reply</p>" * 40 + "</div>" * 40
    page = f'<p>before</p><section id="comments">{thread}</section><p>after'
    paths = Features.of([extract_leaf_blocks(page)]).paths
    one_hot_weights = np.zeros((1, PATH_BUCKETS))
    one_hot_weights[0, zlib.crc32(b"comments") % PATH_BUCKETS] = 1
    assert list(block_labeller._sum_paths(one_hot_weights, paths)[:, 0]) == [
        0,
        *[1] * 40,
        0,
    ]


def test_prose_features_roll_up_to_ancestors_at_any_depth():
    def compute_measures(depth):
        page = f"<article><p>{ARTICLE[1]}</p>{'<div>' * depth}<p>{ARTICLE[3]}"
        return Features.of([extract_leaf_blocks(page)]).measures

    assert compute_measures(40).tolist() == compute_measures(5).tolist()


def test_path_storage_is_linear_in_page_size():
    blocks = extract_leaf_blocks("".join(f"<x{level}>text" for level in range(3000)))
    assert len(Features.of([blocks]).paths.ids) < 3 * len(blocks)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    features = Features.of(
        [extract_leaf_blocks(page) for page, _ in generate_labelled_pages([], 3)]
    )
    labels = rng.integers(2, size=len(features.measures))
    initial = block_labeller.init_weights(rng)
    weights = {
        name: value + rng.normal(0, 0.1, value.shape) for name, value in initial.items()
    }

    def compute_loss(overrides):
        probs = block_labeller.ForwardPass(weights | overrides, features).chances
        return -np.log(np.where(labels, probs, 1 - probs)).mean()

    for name, gradient in (
        block_labeller.ForwardPass(weights, features).gradients(labels).items()
    ):
        step = rng.normal(0, 1e-6, gradient.shape)
        loss_delta = compute_loss({name: weights[name] + step}) - compute_loss(
            {name: weights[name] - step}
        )
        assert loss_delta / 2 == pytest.approx((gradient * step).sum(), rel=1e-4)


def test_extracts_only_article_text_from_hand_written_templates(spark, labeller):
    pages = [
        (n, template.format(**TEMPLATE_PARTS))
        for n, template in enumerate(SITE_TEMPLATES)
    ]
    assert dict(run_extraction(spark, labeller, pages)) == {
        n: "\n\n".join(ARTICLE) for n, _ in pages
    }


def test_excludes_deeply_nested_comment_thread(spark, labeller):
    # The replies are synthetic.
    thread = (
        "".join(f"<div><p>{prose(30, seed)}.</p>" for seed in range(40)) + "</div>" * 40
    )
    page = "<article><h1>{title}</h1>{body}</article>".format(**TEMPLATE_PARTS)
    page += f'<section id="comments">{thread}</section>'
    assert run_extraction(spark, labeller, [(1, page)]) == [(1, "\n\n".join(ARTICLE))]


@pytest.mark.parametrize(
    ("layouts", "share"),
    [(sites.TUNING_TEMPLATES, 0.9), (sites.HELD_OUT_TEMPLATES, 0.85)],
    ids=["studied", "held out"],
)
def test_exact_match_rate_on_unseen_text_and_markup(spark, labeller, layouts, share):
    pages, articles = zip(*map(sites.page_and_article, layouts))
    exact_matches = [
        text == articles[n]
        for n, text in run_extraction(spark, labeller, enumerate(pages))
    ]
    assert np.mean(exact_matches) >= share


def test_exact_match_rate_on_held_out_pages(spark, labeller, large_sample_dir):
    def extract_article(page):
        blocks = re.split(
            "</?p>|</?h1>", re.search("(?s)<article>(.*)</article>", page)[1]
        )
        texts = [
            " ".join(html.unescape(re.sub("<br?>", " ", block)).split())
            for block in blocks
        ]
        return "\n\n".join(filter(None, texts))

    pages = {
        row["page_id"]: row["html"]
        for row in read_table_rows(large_sample_dir, "pages")[-1000:]
    }
    exact_matches = [
        text == extract_article(pages[n])
        for n, text in run_extraction(spark, labeller, pages.items())
    ]
    assert np.mean(exact_matches) >= 0.99


def test_handles_edge_case_pages(spark, labeller):
    paragraphs = [prose(30, seed) + "." for seed in range(3000)]
    page = SITE_TEMPLATES[0].format(**TEMPLATE_PARTS)
    article = "\n\n".join(ARTICLE)
    cases = [
        (1, None, ""),
        (2, "", ""),
        (3, "<script>only()</script>", ""),
        (4, f"<article><p>{'<p>'.join(paragraphs)}", "\n\n".join(paragraphs)),
        (5, "<div>" * 5000 + page, article),
        (6, page, article),
        (6, page, article),
        (None, page, article),
    ]
    actual = run_extraction(spark, labeller, [case[:2] for case in cases])
    assert_same_rows(actual, [(page_id, text) for page_id, _, text in cases])
    assert run_extraction(spark, labeller, []) == []


def test_train_on_labels_learns_long_range_dependency(spark):
    def make_labelled_page(page_id):
        """Build a page whose last block determines whether its first block is main text."""
        first_block = prose(20, page_id)
        is_content = page_id % 2
        blocks = [first_block, *["filler"] * 4, "yes" if is_content else "no"]
        return (
            page_id,
            "".join(f"<p>{block}" for block in blocks),
            first_block if is_content else "",
        )

    schema = "page_id long, html string, main_text string"
    train_df = create_small_df(spark, map(make_labelled_page, range(1500)), schema)
    held_out = list(map(make_labelled_page, range(5000, 5020)))
    actual = run_extraction(
        spark, main_text.train_on_labels(train_df), [case[:2] for case in held_out]
    )
    assert_same_rows(actual, [(page_id, text) for page_id, _, text in held_out])
