import random
from collections import Counter, defaultdict
from fractions import Fraction

import pytest

from cohortspark.llm import queries
from cohortspark.llm.mixing import (
    Recipe,
    allocate_leaf_budgets,
    mix_documents,
    select_mixture,
)
from cohortspark.session import temporary_settings
from cohortspark.sources.workspace import create_small_df
from tests.llm.corpus import (
    NO_BROADCAST_CONF,
    make_documents,
    make_edge_case_texts,
    words_of,
)
from tests.support import assert_same_rows, read_table_rows


def collect_budgets(spark, leaves, recipe, total_tokens):
    rows = [(*path, tokens) for path, tokens in leaves.items()]
    leaves_df = create_small_df(
        spark, rows, "domain string, lang string, source string, tokens long"
    )
    return {
        row[:3]: row.budget
        for row in allocate_leaf_budgets(leaves_df, recipe, total_tokens).collect()
    }


def brute_force_budgets(capacities, weights, budget, depth=1):
    """Recursively allocate the budget by weight, redistributing any excess over child capacity."""
    if depth > 3:
        return dict.fromkeys(capacities, budget)
    children, allocations = defaultdict(dict), {}
    for path, capacity in capacities.items():
        children["/".join(path[:depth])][path] = capacity
    while pending := {
        n: sum(c.values()) for n, c in children.items() if n not in allocations
    }:
        rate = Fraction(
            budget - sum(allocations.values()), sum(weights[name] for name in pending)
        )
        capped = {
            name: capacity
            for name, capacity in pending.items()
            if capacity < rate * weights[name]
        }
        allocations |= capped or {name: rate * weights[name] for name in pending}
    subtree_budgets = [
        brute_force_budgets(children[name], weights, allocations[name], depth + 1)
        for name in children
    ]
    return {
        path: tokens for subtree in subtree_budgets for path, tokens in subtree.items()
    }


def assert_streams_have_no_gaps(rows):
    next_offsets = Counter()
    for row in sorted(rows, key=lambda row: row.token_offset):
        leaf = row.domain, row.lang, row.source
        assert (
            row.token_offset == next_offsets[leaf] and 0 < row.n_taken <= row.n_tokens
        )
        next_offsets[leaf] += row.n_taken


def test_shortfall_is_redistributed_to_siblings_before_ancestors(spark):
    leaves = {
        ("web", "en", "tiny"): 10,
        ("web", "en", "large"): 1000,
        ("web", "de", "small"): 100,
        ("books", "en", "novels"): 1000,
        ("books", None, None): 1000,
        ("spam", "en", "mail"): 1000,
    }
    budgets = collect_budgets(
        spark, leaves, Recipe(weights={"spam": 0}, max_epochs=1), 801
    )
    assert list(map(budgets.get, leaves)) == [10, 290, 100, 200, 201, 0]


@pytest.mark.parametrize("total", [5000, 10**6])
def test_budgets_match_brute_force(spark, total):
    rng = random.Random(total)
    leaves = {
        (d, l, s): 2 ** rng.randrange(11) for d in "abc" for l in "def" for s in "ghi"
    }
    weights = {
        "/".join(path[:n]): rng.randint(1, 9) for path in leaves for n in (1, 2, 3)
    }
    budgets = collect_budgets(
        spark, leaves, Recipe(weights=weights, max_epochs=2), total
    )
    expected = brute_force_budgets(
        {path: 2 * tokens for path, tokens in leaves.items()}, weights, total
    )
    assert sum(budgets.values()) == sum(expected.values())
    assert all(abs(budgets[path] - expected[path]) < 3 for path in leaves)
    assert all(budgets[path] <= 2 * tokens for path, tokens in leaves.items())


def test_selection_takes_full_epochs_first_and_is_deterministic_per_seed(spark):
    texts = [(n, "word " * (1 + n % 5)) for n in range(100)]

    def collect_mixture(seed, partitions):
        recipe = Recipe(total_tokens=700, max_epochs=3, seed=seed)
        rows = select_mixture(
            make_documents(spark, texts, partitions), recipe
        ).collect()
        return sorted(rows, key=lambda row: row.token_offset)

    rows = collect_mixture(1, 2)
    ids_by_epoch = [
        [row.doc_id for row in rows if row.epoch == epoch] for epoch in range(3)
    ]
    assert (
        sorted(ids_by_epoch[0]) == sorted(ids_by_epoch[1]) == list(range(100))
        and ids_by_epoch[0] != ids_by_epoch[1]
    )
    assert sum(row.n_taken for row in rows) == 700
    assert_streams_have_no_gaps(rows)
    assert collect_mixture(1, 5) == rows != collect_mixture(2, 2)


def test_uses_all_nonempty_edge_case_rows_when_budget_exceeds_corpus(spark):
    texts = [
        *make_edge_case_texts(),
        (7, "no language", None),
        (7, "no source", "de", None),
    ]
    with temporary_settings(spark, NO_BROADCAST_CONF):
        rows = mix_documents(
            make_documents(spark, texts), Recipe(total_tokens=10**12)
        ).collect()
    expected = [
        (n, text, epoch) for n, text, *_ in texts if words_of(text) for epoch in (0, 1)
    ]
    assert_same_rows([(row.doc_id, row.text, row.epoch) for row in rows], expected)
    assert {(row.domain, row.key) for row in rows} == {("other", "extra")}
    assert_streams_have_no_gaps(rows)


def test_empty_input_returns_no_rows_and_invalid_recipes_raise(spark):
    assert select_mixture(make_documents(spark, []), Recipe()).collect() == []
    for fields in (
        {"weights": {"web": -1}},
        {"max_epochs": 0},
        {"domains": {"a": "x", "b": "x"}},
    ):
        with pytest.raises(ValueError):
            Recipe(**fields)


def test_source_mixture_matches_domain_weights_on_sample(spark, sample_dir):
    total_tokens = sum(
        len(words_of(row["text"])) for row in read_table_rows(sample_dir, "documents")
    )
    rows = queries.source_mixture(spark, sample_dir).collect()
    tokens_by_domain = Counter()
    for row in rows:
        tokens_by_domain[row.domain] += row.n_taken
    weights = {"web": 0.45, "news": 0.2, "books": 0.2, "science": 0.15}
    assert tokens_by_domain == pytest.approx(
        {domain: weight * total_tokens for domain, weight in weights.items()}, abs=1
    )
    assert_streams_have_no_gaps(rows)
