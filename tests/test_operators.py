"""Tests for generic DataFrame operators against brute-force Python implementations."""

import random
import statistics
from collections import Counter, defaultdict
from datetime import date, timedelta

import pytest

from tests.support.compare import collect_row_counts
from tillhouse.operators.components import connected_components
from tillhouse.operators.intervals import as_of_join
from tillhouse.operators.latest import earliest_per_key, latest_per_key
from tillhouse.operators.lookup import (
    fits_broadcast,
    flag_matched_keys,
    lookup,
    anti_join,
)
from tillhouse.operators.ranking import (
    summarize_counts,
    top_per_group,
    with_global_rank,
)
from tillhouse.operators.relational import (
    project,
    create_report_df,
    count_table_rows,
    text_literal,
)


@pytest.fixture(params=["broadcast", "salted"])
def either_join(request):
    if request.param == "salted":
        request.getfixturevalue("no_broadcast")


@pytest.mark.parametrize("how", ["inner", "left"])
def test_lookup_matches_standard_join(spark, either_join, how):
    key_expr = (
        "CASE id % 6 WHEN 0 THEN NULL WHEN 1 THEN 7 WHEN 2 THEN 7 ELSE id END AS key"
    )
    fact_df = spark.range(0, 3000, numPartitions=4).selectExpr(
        key_expr, "id % 2 AS payload"
    )
    dim_df = spark.range(1000).selectExpr("id AS key", "-id AS attribute")
    assert collect_row_counts(
        lookup(fact_df, dim_df, "key", how)
    ) == collect_row_counts(fact_df.join(dim_df, "key", how))


def test_identifies_matched_and_unmatched_keys(spark, either_join):
    fact_df = spark.createDataFrame([(1,), (1,), (7,), (7,), (None,)], "id LONG")
    flagged_df = flag_matched_keys(fact_df, spark.range(3), "id", "known")
    assert collect_row_counts(flagged_df) == {
        (1, True): 2,
        (7, False): 2,
        (None, False): 1,
    }
    assert collect_row_counts(anti_join(fact_df, spark.range(3), ["id"])) == {
        (7,): 2,
        (None,): 1,
    }


def test_only_small_dimensions_are_broadcast(spark):
    small_df = spark.range(100_000)
    assert fits_broadcast(small_df)
    assert fits_broadcast(
        small_df.join(small_df.selectExpr("id", "-id AS more"), "id", "left")
    )
    assert not fits_broadcast(small_df, repeats=100)
    assert not fits_broadcast(spark.range(100_000_000))
    assert not fits_broadcast(small_df.join(spark.range(100_000_000), "id"))


def test_lookup_rejects_join_types_that_duplicate_dimension_rows(spark):
    with pytest.raises(ValueError, match="inner"):
        lookup(spark.range(1), spark.range(1), "id", "full")


def test_latest_and_earliest_select_whole_rows_and_break_ties_by_value(spark):
    rows = [(1, "old", 1, 9), (1, None, 2, 5), *[(1, "new", 2, None)] * 2, (None,) * 4]
    df = spark.createDataFrame(rows, "key INT, label STRING, at INT, amount INT")
    latest_df = latest_per_key(df, ["key"], ["at"], count_as="copies")
    assert set(collect_row_counts(latest_df)) == {
        (1, "new", 2, None, 4),
        (None, None, None, None, 1),
    }
    assert set(collect_row_counts(earliest_per_key(df, ["key"], ["at"]))) == {
        rows[0],
        rows[-1],
    }


def test_global_rank_handles_ties_and_skew(spark, either_join):
    rng = random.Random(1)
    values = [
        v for _ in range(200) for v in (0, rng.randint(-40, 40), rng.getrandbits(60))
    ]
    df = spark.createDataFrame(enumerate(values), "id INT, value BIGINT")
    ranked_df = with_global_rank(df, "value", "rank").select("id", "rank")
    assert dict(ranked_df.collect()) == {
        index: 1 + sum(other > value for other in values)
        for index, value in enumerate(values)
    }


def test_top_per_group_returns_top_n_rows(spark):
    df = spark.range(25).selectExpr("id % 2 AS side", "id")
    top_df = top_per_group(df, ["side"], "id DESC", 2, "place")
    assert set(collect_row_counts(top_df)) == {
        (0, 24, 1),
        (0, 22, 2),
        (1, 23, 1),
        (1, 21, 2),
    }


def test_summarize_counts_computes_exact_statistics(spark):
    rng = random.Random(2)
    rows = [
        (rng.randrange(30), rng.choice([None, *range(-4, 5)]), rng.randint(1, 3))
        for _ in range(120)
    ] + [(99, None, 2)]
    groups = defaultdict(list)
    for group, value, frequency in rows:
        groups[group] += [value] * frequency

    def summarize(values):
        non_null = [value for value in values if value is not None]
        stats = (
            (statistics.fmean(non_null), statistics.median(non_null), max(non_null))
            if non_null
            else ()
        )
        return (len(values), len(non_null), *(stats or (None, None, None)))

    df = spark.createDataFrame(rows, "team INT, days INT, times BIGINT")
    actual_df = summarize_counts(df, ["team"], "days", "times")
    assert collect_row_counts(actual_df) == Counter(
        (group, *summarize(values)) for group, values in groups.items()
    )


def test_as_of_join_matches_only_the_effective_version(spark, either_join):
    rng = random.Random(3)
    days = [date(1969, 6, 1) + timedelta(days=n) for n in range(700)]
    versions = []
    for key, num_versions in ((1, 650), (2, 3), (3, 1)):
        start_dates = sorted(rng.sample([date(1600, 1, 1), *days], num_versions))
        versions += [
            (key, *interval)
            for interval in zip(start_dates, [*start_dates[1:], date(9999, 12, 31)])
        ]
    facts = [(rng.choice([None, 1, 2, 3, 4]), rng.choice(days)) for _ in range(900)]
    joined_df = as_of_join(
        spark.createDataFrame(facts, "key INT, day DATE"),
        spark.createDataFrame(versions, "key INT, valid_from DATE, valid_to DATE"),
        "key",
        "day",
        (days[0], days[-1]),
    )
    assert collect_row_counts(joined_df) == Counter(
        (key, day, start, end)
        for key, day in facts
        for dim_key, start, end in versions
        if dim_key == key and start <= day < end
    )


def test_connected_components_handles_path_star_and_cycle_graphs(spark, either_join):
    path_nodes = random.Random(4).sample(range(-150, 150), 300)
    star_nodes = range(1000, 1400)
    cycle_nodes = [2000, 2001, 2002]
    edges = [
        *zip(path_nodes, path_nodes[1:]),
        *((star_nodes[200], neighbor) for neighbor in star_nodes),
        *zip(cycle_nodes * 2, [*cycle_nodes[1:], cycle_nodes[0]] * 2),
        (3000, 3000),
        (3001, None),
    ]
    nodes_by_component = defaultdict(list)
    components_df = connected_components(spark.createDataFrame(edges, "a LONG, b LONG"))
    for node, component_id in components_df.collect():
        nodes_by_component[component_id].append(node)
    assert sorted(map(sorted, nodes_by_component.values())) == [
        sorted(path_nodes),
        list(star_nodes),
        cycle_nodes,
    ]


def test_sql_literals_and_identifiers_are_escaped(spark):
    text = 'it\'s a \\ "back`tick"\n'
    row = project(spark.range(1), **{"a`b c": text_literal(text)}).first()
    assert row.asDict() == {"a`b c": text}


def test_reports_and_row_counts_handle_empty_input(spark):
    assert count_table_rows([]) == []
    assert count_table_rows([spark.range(0), spark.range(3)]) == [0, 3]
    assert create_report_df(spark, [], "name STRING").collect() == []
