"""Tests for format-preserving pseudonymization. All numbers, addresses and secrets are fake."""

import re
from datetime import date, datetime, timedelta
from ipaddress import ip_address

import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    make_documents_df,
    generate_text,
)
from tests.support.compare import get_query_plan
from tillhouse.llm.pseudonyms import feistel, PII_KINDS

SECRET = "made up for the tests"
VALID_PII_VALUES = {
    "4111111111111111": "card",
    "4111-1111-1111-1111": "card",
    "4111 1111 1111 1111": "card",
    "3782 822463 10005": "card",
    "GB82 WEST 1234 5698 7654 32": "iban",
    "BE68 5390 0754 7034": "iban",
    "NO93 8601 1117 947": "iban",
    "MU17BOMM0101101030300200000MUR": "iban",
    "123-45-6789": "ssn",
    "192.0.2.41": "ip",
    "+1 (202) 555-0143": "phone",
    "202.555.0143": "phone",
    "+44 20 7946 0958": "phone",
    "2020-02-29": "date",
    "29.02.2020": "date",
    "02/29/2020": "date",
    "29/02/2020": "date",
    "2020/02/29": "date",
    "29-02-2020": "date",
    "02-29-2020": "date",
    "mai.tran07@example.test": "email",
    "MAI.Tran07@EXAMPLE.test": "email",
    "anna.josé@bücher.test": "email",
}
INVALID_PII_VALUES = """
    4111111111111112 GB83WEST12345698765432 000-12-3456 666-12-3456 256.1.1.1 1.2.3.4.5 2021-02-29
    1850-01-01 13/13/2020 x4111111111111111 12345 4.0 a@b""".split()


def shape(text: str) -> str:
    return re.sub("[0-9]", "0", re.sub("[a-z]", "a", re.sub("[A-Z]", "A", text)))


def extract_digits(text: str) -> str:
    return re.sub(r"\D", "", text)


@pytest.fixture(scope="module")
def pseudonyms(spark) -> dict:
    rows = collect_by_id(
        PII_KINDS(make_documents_df(spark, VALID_PII_VALUES), SECRET)
    ).values()
    assert [row.replaced for row in rows] == [
        [kind] for kind in VALID_PII_VALUES.values()
    ]
    return dict(zip(VALID_PII_VALUES, (row.text for row in rows)))


def test_pseudonym_is_different_valid_value_in_same_format(pseudonyms):
    assert all(
        new != old and shape(new) == shape(old) for old, new in pseudonyms.items()
    )
    for card in (
        extract_digits(pseudonyms[value])
        for value, kind in VALID_PII_VALUES.items()
        if kind == "card"
    ):
        luhn_digits = "".join(
            str(int(digit) * (1 + i % 2)) for i, digit in enumerate(card[::-1])
        )
        assert sum(map(int, luhn_digits)) % 10 == 0
    iban = pseudonyms["GB82 WEST 1234 5698 7654 32"].replace(" ", "")
    assert int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97 == 1
    assert ip_address(pseudonyms["192.0.2.41"])


def test_pseudonyms_are_consistent_across_formats(pseudonyms):
    assert (
        extract_digits(pseudonyms["4111-1111-1111-1111"])
        == pseudonyms["4111111111111111"]
    )
    assert extract_digits(pseudonyms["+1 (202) 555-0143"]) == "1" + extract_digits(
        pseudonyms["202.555.0143"]
    )
    assert (
        pseudonyms["MAI.Tran07@EXAMPLE.test"].lower()
        == pseudonyms["mai.tran07@example.test"]
    )
    expected_date = date.fromisoformat(pseudonyms["2020-02-29"])
    assert (
        datetime.strptime(pseudonyms["29.02.2020"], "%d.%m.%Y").date() == expected_date
    )
    assert (
        datetime.strptime(pseudonyms["02/29/2020"], "%m/%d/%Y").date() == expected_date
    )
    assert (
        datetime.strptime(pseudonyms["2020/02/29"], "%Y/%m/%d").date() == expected_date
    )
    assert (
        datetime.strptime(pseudonyms["29-02-2020"], "%d-%m-%Y").date() == expected_date
    )


def test_detects_pii_next_to_tokens_resembling_card_or_iban_groups(spark, pseudonyms):
    card = "4111 1111 1111 1111"
    iban = "BE68 5390 0754 7034"
    lines = [
        ["2023", card],
        [card, "2023"],
        [card, card],
        [card, "2020/02/29"],
        ["AB12", card],
        [iban, "PAID"],
        [iban, "12"],
        [iban, card],
    ]
    pseudonymized_df = PII_KINDS(make_documents_df(spark, map(" ".join, lines)), SECRET)
    expected = [" ".join(pseudonyms.get(part, part) for part in line) for line in lines]
    assert [row.text for row in pseudonymized_df.collect()] == expected


def test_day_first_and_month_first_date_pseudonyms_do_not_collide(spark):
    days = [date(1900, 1, 1) + timedelta(offset) for offset in range(0, 73_049, 11)]
    day_first = [f"{day:%d/%m/%Y}" for day in days if day.day > 12]
    month_first = [f"{day:%m/%d/%Y}" for day in days]
    pseudonymized_df = PII_KINDS(
        make_documents_df(spark, map(" ".join, (day_first, month_first))), SECRET
    )
    new_day_first, new_month_first = (
        row.text.split() for row in pseudonymized_df.collect()
    )
    assert len({*new_day_first, *new_month_first}) == len(day_first) + len(month_first)
    assert all(datetime.strptime(text, "%d/%m/%Y").day > 12 for text in new_day_first)
    assert sum(old == new for old, new in zip(day_first, new_day_first)) < 5


def test_replaces_only_valid_pii_regardless_of_position(spark, pseudonyms):
    def embed_in_text(values) -> str:
        return f"😀 {generate_text(1, 50_000)} ({'!! '.join([*INVALID_PII_VALUES, *values])}).\n"

    non_pii_texts = [*EDGE_CASE_TEXTS, "7" * 100_000, "a." * 50_000 + "@"]
    docs = make_documents_df(
        spark,
        [
            *non_pii_texts,
            embed_in_text(VALID_PII_VALUES),
            embed_in_text(VALID_PII_VALUES),
        ],
        [None] * 10,
    )
    pseudonymized_df = PII_KINDS(docs, SECRET, report_col=None)
    assert [row.text for row in pseudonymized_df.collect()] == [
        *non_pii_texts,
        *[embed_in_text(pseudonyms.values())] * 2,
    ]
    assert pseudonymized_df.columns == docs.columns and "Python" not in get_query_plan(
        pseudonymized_df
    )
    assert PII_KINDS(make_documents_df(spark, []), SECRET).collect() == []


def test_different_secret_gives_different_pseudonyms_for_selected_kinds(
    spark, pseudonyms
):
    docs = make_documents_df(spark, ["4111111111111111 2020-02-29"])
    card, day = PII_KINDS(docs, "also made up", ["card"]).first().text.split()
    assert (
        card not in ("4111111111111111", pseudonyms["4111111111111111"])
        and day == "2020-02-29"
    )


def test_feistel_network_permutes_entire_domain(spark):
    input_expr = "array(int(id % 7), int(id DIV 7 % 10), int(id DIV 70))"
    pairs_df = spark.range(7 * 10 * 26).selectExpr(
        input_expr, feistel(input_expr, "array(7, 10, 26)", SECRET)
    )
    inputs, outputs = zip(*pairs_df.collect())
    assert sorted(inputs) == sorted(outputs)
    assert sum(old == new for old, new in zip(inputs, outputs)) < 10
