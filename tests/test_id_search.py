"""Tests comparing each ID search strategy with a brute-force scan of every cell."""

import re
from collections import Counter, deque
from random import Random

import pytest

from cohortspark.operators import accounts, id_search
from cohortspark.operators.id_search import SearchTargets
from cohortspark.session import temporary_settings
from cohortspark.sources.logs import Logs
from cohortspark.sources.workspace import create_small_df
from tests.odd_tables import EDGE_CASE_STRINGS, TICKET_IDS
from tests.support import assert_same_rows, csv_record

IDS = [*TICKET_IDS, '""', '"hi"', "hi", "x" * 300, "\\", "\U0001f600", "泰"]
LIMITS_BY_STRATEGY = {
    "literals": {"MAX_LITERAL_IDS": 100},
    "automaton": {"MAX_LITERAL_IDS": 0},
    "join": {"MAX_LISTED_IDS": 3},
}


@pytest.fixture(scope="module")
def records() -> list[list[str]]:
    rng = Random(5)
    texts = [text[-400:] for text in EDGE_CASE_STRINGS] + [
        "170010",
        "gift",
        "7001 7001",
    ]
    return [["event", *rng.choices(texts, k=rng.randrange(6))] for _ in range(150)]


@pytest.fixture
def logs(spark, records) -> Logs:
    files = [(0, "a", "a_typ,7001,7001"), (1, "b", "event_name,7001,7001")]
    rows = [(i, i % 2, csv_record(cells)) for i, cells in enumerate(records)]
    return Logs(
        create_small_df(
            spark, files, "file_id long, file_path string, header_line string"
        ),
        create_small_df(
            spark, rows, "record_id long, file_id long, record_text string"
        ),
    )


@pytest.mark.parametrize("method", LIMITS_BY_STRATEGY)
def test_each_strategy_matches_brute_force_search(
    spark, monkeypatch, logs, records, method
):
    for name, limit in LIMITS_BY_STRATEGY[method].items():
        monkeypatch.setattr(id_search, name, limit)
    targets = SearchTargets.of(
        spark, create_small_df(spark, zip(IDS), "target_id string")
    )
    assert (targets.values is None) == (method == "join")

    expected, counts = [], Counter()
    for target in set(filter(None, IDS)):
        for record_id, cells in enumerate(records):
            if hits := [i for i, cell in enumerate(cells) if target in cell]:
                path = "ab"[record_id % 2]
                expected.append(
                    (target, record_id, path, len(hits), hits[0], csv_record(cells))
                )
                counts.update(
                    (target, "7001" if i < 3 else f"Column_{i}") for i in hits
                )

    assert_same_rows(id_search.get_matching_records(logs, targets), expected)
    assert_same_rows(
        id_search.count_hits(id_search.find_matches(logs, targets)),
        [(target, "event", column, hits) for (target, column), hits in counts.items()],
    )


def test_substring_join_does_not_shuffle_record_text_with_substrings(
    spark, monkeypatch, logs
):
    monkeypatch.setattr(id_search, "MAX_LISTED_IDS", 3)
    targets = SearchTargets.of(
        spark, create_small_df(spark, zip(IDS), "target_id string")
    )
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        execution = id_search.get_matching_records(logs, targets)._jdf.queryExecution()
        plan = spark._jvm.PythonSQLUtils.explainString(execution, "formatted")
    shuffle_inputs = re.findall(r"\) Exchange\nInput \[\d+\]: (.*piece.*)", plan)
    assert shuffle_inputs and not re.search(
        "record_text|content", "".join(shuffle_inputs)
    )


def test_empty_and_null_ids_return_no_matches(spark, logs):
    assert id_search.search(logs, SearchTargets.of(spark, ["", None])).collect() == []


def test_string_target_is_treated_as_single_id(spark):
    assert SearchTargets.of(spark, "7001").values == ["7001"]


def test_find_linked_accounts_matches_breadth_first_search(spark):
    chain = [(n, n + 1) for n in range(1, 9)]
    hub = [(n, 5) for n in range(100, 160)]
    edges = [
        *chain,
        *chain,
        *hub,
        (100, 101),
        (50, 50),
        (None, 60),
        (70, None),
        (80, 81),
    ]
    target_ids = ["1", "9", "9", "50", "60", "070", " 80", "999", None]

    visited = {seed: (0, seed) for seed in (1, 9, 50, 60)}
    queue = deque(visited)
    while queue:
        account = queue.popleft()
        hops, seed = visited[account]
        for neighbor in {node for edge in edges if account in edge for node in edge} - {
            None,
            *visited,
        }:
            visited[neighbor] = (hops + 1, seed)
            queue.append(neighbor)

    actual_df = accounts.find_linked_accounts(
        create_small_df(spark, edges, "user_id bigint, peer_id bigint"),
        create_small_df(spark, zip(target_ids), "target_id string"),
    )
    assert_same_rows(
        actual_df,
        [(account, *hops_and_seed) for account, hops_and_seed in visited.items()],
    )
