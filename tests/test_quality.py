"""Tests for data quality checks, reports and audits."""

from textwrap import dedent

import pytest

from tests.support.compare import assert_matches_sql, collect_row_counts
from tillhouse.quality import audits, check_file, expected_sql, jobs
from tillhouse.quality.checks import (
    AcceptedValues,
    NotNull,
    QualityFailure,
    Relationship,
    Rule,
    Unique,
    require_passed,
    run_checks,
)
from tillhouse.sources.landing import LandingFolder
from tillhouse.storage.warehouse import Layer

ALL_CHECK_TYPES = [
    NotNull("filled", "child", "flag"),
    AcceptedValues("accepted", "child", "flag", ("Y", "it's")),
    Unique("unique", "child", ("id",)),
    Relationship("known", "child", "id", "parent", "key"),
    Rule("small", "child", violation="id > 8 OR id < 0"),
]

JOBS = [
    jobs.check_not_null,
    jobs.quality_report,
    jobs.check_accepted_values,
    jobs.check_relationships,
    jobs.check_unique,
    audits.audit_rejected_sales,
    audits.check_return_rules,
    audits.reconcile_mart_revenue,
    audits.audit_arrival_lag,
]


@pytest.mark.parametrize("job", JOBS)
def test_job_matches_expected_sql(spark, source, job):
    assert_matches_sql(
        job(spark, source), getattr(expected_sql, job.__name__.upper()), source
    )


def run_all_checks(spark, child_rows):
    child_df = spark.createDataFrame(child_rows, "id INT, flag STRING")
    parent_df = spark.createDataFrame([(1,), (1,), (2,), (None,)], "key INT")
    return run_checks({"child": child_df, "parent": parent_df}, ALL_CHECK_TYPES)


def test_all_check_types_pass_on_valid_rows_and_null_keys(spark):
    require_passed(
        run_all_checks(spark, [(1, "Y"), (2, "it's"), (None, "Y"), (None, "Y")])
    )


def test_all_check_types_report_failures_on_invalid_rows(spark):
    results = run_all_checks(
        spark, [(1, "Y"), (1, "y"), (1, ""), (7, None), (9, "Y "), (9, "Y")]
    )
    assert set(
        collect_row_counts(
            results.select("check_name", "rows_checked", "failures", "passed")
        )
    ) == {
        ("filled", 6, 1, False),
        ("accepted", 6, 3, False),
        ("unique", 6, 3, False),
        ("known", 6, 3, False),
        ("small", 6, 2, False),
    }
    with pytest.raises(
        QualityFailure, match="accepted: 3 of 6.*filled.*known.*small.*unique"
    ):
        require_passed(results)


def test_not_null_job_raises_on_null_values(spark, small):
    checks = [NotNull("buyer", "fct_returns_unified", "customer_id")]
    with pytest.raises(QualityFailure, match="buyer"):
        jobs.check_not_null(spark, small, checks)


def test_check_file_docstring_example_runs(spark, awkward, tmp_path):
    checks_path = tmp_path / "checks.yaml"
    checks_path.write_text(dedent(check_file.__doc__.split("\n\n")[2]))
    report = jobs.quality_report(spark, awkward, check_file.read_checks(checks_path))
    assert set(
        collect_row_counts(report.select("check_name", "passed", "run_passed"))
    ) == {
        ("fct_returns_unified.return_channel not_null", True, False),
        ("fct_returns_unified.return_channel accepted_values", False, False),
        ("fct_returns_unified.item_id relationships", False, False),
        ("refund_not_negative", False, False),
    }


def test_check_file_parses_values_as_strings_and_resolves_refs(tmp_path):
    checks_path = tmp_path / "checks.yaml"
    checks_path.write_text("""models: [{name: t, columns: [{name: c, tests: [unique,
               {accepted_values: {values: [NO, 007]}},
               {relationships: {to: ref('parent'), field: key}}]}]}]""")
    assert check_file.read_checks(checks_path) == [
        Unique("t.c unique", "t", ("c",)),
        AcceptedValues("t.c accepted_values", "t", "c", ("NO", "007")),
        Relationship("t.c relationships", "t", "c", "parent", "key"),
    ]


@pytest.mark.parametrize(
    "text",
    ["", "models: []", "models: [{name: t, columns: [{name: c, tests: [positive]}]}]"],
)
def test_check_file_without_valid_checks_is_rejected(tmp_path, text):
    (tmp_path / "checks.yaml").write_text(text)
    with pytest.raises(ValueError):
        check_file.read_checks(tmp_path / "checks.yaml")


def test_rejected_rows_are_quarantined_unchanged(spark, awkward, warehouse):
    audits.audit_rejected_sales(spark, awkward, warehouse)
    quarantine_df = warehouse.table(Layer.SILVER, "quarantined_sales").read()
    columns = LandingFolder(spark, awkward).read("store_sales").columns
    rejected_sql = """FROM store_sales WHERE (ss_net_paid NOTNULL AND ss_quantity > 0
                  AND ss_sold_date_sk IN (SELECT d_date_sk FROM date_dim)) IS NOT TRUE"""
    assert_matches_sql(
        quarantine_df.select(columns).dropna(how="all"), rejected_sql, awkward
    )
