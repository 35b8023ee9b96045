"""Tests for mixing sources according to curriculum schedules."""

from collections import Counter

import pytest
from pyspark.sql.functions import lit, spark_partition_id

from tests.llm.corpus import collect_by_id, make_documents_df
from tests.support.compare import collect_row_counts, get_query_plan
from tillhouse.llm.curriculum import (
    mix_curriculum,
    plan_curriculum,
    assign_schedules_round_robin,
    with_training_order,
)
from tillhouse.llm.frames import stored
from tillhouse.llm.jobs import SCHEDULES


def make_corpus_df(spark, *source_specs: tuple):
    """Build a documents DataFrame from (source, row count, words per row) tuples."""
    rows = [
        (name, "w " * n_words)
        for name, n_rows, n_words in source_specs
        for _ in range(n_rows)
    ]
    return make_documents_df(
        spark, [text for _, text in rows], source=[name for name, _ in rows]
    )


def test_caps_small_sources_and_allocates_remainder_by_weight(spark):
    docs = make_corpus_df(
        spark, ("B", 400, 10), ("a", 5, 2), ("b", 3, 0), ("é", 9, 30), (None, 172, 10)
    )
    plan = plan_curriculum(docs, assign_schedules_round_robin(docs, SCHEDULES))
    rows = list(collect_by_id(plan).values())
    # Of 6,000 words, a and é are capped at 30 and 810. B and the null source split the rest 1:2.
    targets = {"B": 1720, "a": 30, "b": 0, "é": 810, None: 3440}
    assert {row.source: row.target for row in rows} == pytest.approx(targets)
    assert {
        name: sum(r.taken for r in rows if r.source == name) for name in targets
    } == targets
    assert all(
        row.taken == row.size * len(row.positions) <= 3 * row.size for row in rows
    )
    assert len(rows) == docs.count() and "Python" not in get_query_plan(plan)


def test_order_follows_schedules_regardless_of_partitioning(spark):
    docs = make_corpus_df(
        spark, ("early", 300, 4), ("late", 300, 4), ("unlisted", 10, 0)
    )
    schedules = spark.sql(
        "VALUES ('early', array(4D, 0D, NULL)), ('late', array(0D, 2D)) AS (source, weights)"
    )
    plan = collect_by_id(plan_curriculum(docs, schedules)).values()
    late_positions = sorted(
        pos for row in plan if row.source == "late" for pos in row.positions
    )
    assert late_positions == pytest.approx(
        [((i + 0.5) / 300) ** 0.5 for i in range(300)]
    )
    assert (
        max(pos for row in plan if row.source == "early" for pos in row.positions) < 0.5
    )

    mixed_df = mix_curriculum(docs.repartition(5), schedules)
    expected_order = sorted((pos, row.doc_id) for row in plan for pos in row.positions)
    assert [row.doc_id for row in mixed_df.collect()] == [
        doc_id for _, doc_id in expected_order
    ]
    assert mixed_df.columns == docs.columns and "rangepartitioning" in get_query_plan(
        mixed_df
    )
    assert with_training_order(mixed_df).sort("training_order").drop(
        "training_order"
    ).collect() == (mixed_df.collect())


def test_materialized_rows_are_numbered_in_file_order(spark):
    df = spark.range(900, numPartitions=9).selectExpr(
        "id", "repeat('x', int(id)) AS _metadata"
    )
    for input_df in (stored(df, "test"), df.limit(0)):
        numbered_df = with_training_order(input_df)
        assert numbered_df.filter("id = training_order").count() == input_df.count()


def test_plan_includes_null_duplicate_and_very_long_rows(spark):
    texts = [None, "", "a b", "a b", "c\td", "w " * 300_000]
    docs = make_documents_df(spark, texts, [1, 2, 3, 3, None, 4], source=[None] * 6)
    plan = plan_curriculum(docs, assign_schedules_round_robin(docs, [[1]]))
    expected = {(1, 0): 1, (2, 0): 1, (3, 2): 2, (None, 2): 1, (4, 300_000): 1}
    assert collect_row_counts(plan.select("doc_id", "taken")) == expected
    assert (
        mix_curriculum(
            docs.limit(0), assign_schedules_round_robin(docs.limit(0), [[1]])
        ).collect()
        == []
    )


def test_skewed_source_is_spread_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    docs = session.range(40_000).selectExpr("id AS doc_id", "'hot' AS source")
    plan = plan_curriculum(docs, assign_schedules_round_robin(docs, [[1]]), size=lit(1))
    partition_sizes = Counter(
        row[0] for row in plan.select(spark_partition_id(), "taken").collect()
    )
    assert max(partition_sizes.values()) < 40_000 / 4
