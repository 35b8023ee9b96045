"""Format-preserving pseudonymization of PII using built-in Spark functions.

Each value that passes validation for its format is parsed into an array of mixed-radix digits,
permuted with a keyed Feistel network, and written back in the same format with recomputed check
digits. A pseudonym is therefore a valid value of the same length, equal values get the same
pseudonym in every document, and distinct values never collide. This is not anonymization: anyone
with the secret can reverse it. Names and street addresses are not detected.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from hashlib import sha256
from math import prod
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillhouse.llm.frames import require, with_struct_fields
from tillhouse.operators.relational import quoted, text_literal

FEISTEL_ROUNDS = 10

# Encode the 73,049 days from 1900 through 2099 as two mixed-radix digits.
FIRST_DAY = "DATE '1900-01-01'"
DAY_RADICES = (17, 4297)

# Cycle walking to a day after the 12th exceeds this limit for about one in 10**26 dates.
MAX_CYCLE_WALK_STEPS = 64

# Country codes grouped by IBAN length, per ISO 13616.
IBAN_COUNTRIES_BY_LENGTH = {
    15: "NO",
    16: "BE",
    18: "DK FI FK FO GL NL SD",
    19: "MK SI",
    20: "AT BA EE KZ LT LU MN XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ OM SO TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "LY PT ST",
    26: "IS TR",
    27: "BI DJ FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU YE",
    31: "MT SC",
    32: "LC",
    33: "RU",
}

OCTET_PATTERN = r"(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)"
DOMAIN_LABEL_PATTERN = r"[\p{L}\d-]++"

# Four groups of four digits, plus an optional fifth unless it starts another number or an email.
CARD_GROUPS_PATTERN = r"\d{4}(?:[ -]\d{4}){3}(?:[ -]\d{4}(?![ /-]\d|[\w.%+-]{0,60}@))?"

# A match cannot be adjacent to a letter or digit, except for a trailing time such as "T12:".
LEFT_BOUNDARY = r"(?<![A-Za-z0-9])"
RIGHT_BOUNDARY = r"(?=T\d\d:|[^A-Za-z0-9]|\z)"

# Takes SQL expressions for a digit array and its radices; returns SQL for the permuted digits.
Permute = Callable[[str, str], str]


class PiiFormat(NamedTuple):
    """A PII kind, its regex, and a SQL builder for the pseudonym of ``value`` (null if invalid)."""

    kind: str
    pattern: str
    pseudonym: Callable[[Permute], str]


def _let(name: str, value: str, body: str) -> str:
    """Build SQL that evaluates ``value`` once and binds it to ``name`` within ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"


def feistel(digits: str, radices: str, key: str) -> str:
    """Build SQL for a keyed Feistel permutation of mixed-radix digit arrays.

    The two halves are the even and odd positions. Rounds alternate between them, shifting one
    half by a keyed hash of the other, so every round is invertible.
    """
    is_active_half = "place % 2 = step % 2"
    other_half = f"array_join(transform(state, (digit, place) -> if({is_active_half}, 0, digit)), ',')"
    digest = f"sha2(concat_ws('|', {text_literal(key)}, step, {other_half}), 256)"
    shift = "pmod(xxhash64(place, digest), radices[place])"
    shifted = f"if({is_active_half}, int((digit + {shift}) % radices[place]), digit)"
    round_sql = _let("digest", digest, f"transform(state, (digit, place) -> {shifted})")
    permuted = f"aggregate(sequence(1, {FEISTEL_ROUNDS}), {digits}, (state, step) -> {round_sql})"
    return _let("radices", radices, permuted)


def _permute_alphanumeric(text: str, permute: Permute) -> str:
    """Build SQL that permutes lowercase alphanumeric text, preserving each character's class."""
    digits = "transform(codes, code -> code - if(code < 97, 48, 97))"
    radices = "transform(codes, code -> if(code < 97, 10, 26))"
    to_char = "(code, digit) -> char(digit + if(code < 97, 48, 97))"
    permuted = f"array_join(zip_with(codes, {permute(digits, radices)}, {to_char}), '')"
    return _let(
        "codes", f"transform(split({text}, ''), symbol -> ascii(symbol))", permuted
    )


def _replace_preserving_format(original: str, is_valid: str, replacement: str) -> str:
    """Build SQL that replaces the letters and digits of ``original`` with ``replacement``.

    ``is_valid`` and ``replacement`` can reference those characters, lowercased, as the SQL
    variable ``bare``. Separators and letter case are preserved.
    """
    tokens = (
        f"regexp_extract_all({original}, '[^A-Za-z0-9]*[A-Za-z0-9][^A-Za-z0-9]*', 0)"
    )
    cased_char = "if(mark RLIKE '[A-Z]', upper(symbol), symbol)"
    replace_char = (
        f"(mark, symbol) -> regexp_replace(mark, '[A-Za-z0-9]', {cased_char})"
    )
    formatted = (
        f"array_join(zip_with({tokens}, split({replacement}, ''), {replace_char}), '')"
    )
    normalized = f"lower(regexp_replace({original}, '[^A-Za-z0-9]', ''))"
    return _let("bare", normalized, f"if({is_valid}, {formatted}, NULL)")


def _luhn_sum(number: str) -> str:
    term = "(symbol, at) -> if(at % 2 = 0, int(symbol), int(symbol) * 2 % 10 + int(symbol) DIV 5)"
    terms = f"transform(split(reverse({number}), ''), {term})"
    return f"aggregate({terms}, 0L, (total, term) -> total + term)"


def _pseudonymize_card(permute: Permute) -> str:
    """Build SQL for a card pseudonym, preserving the first digit, which identifies the network.

    If the match has five groups, replace the first run of four that passes the Luhn check.
    """
    payload = f"concat(left(bare, 1), {_permute_alphanumeric('substring(bare, 2, length(bare) - 2)', permute)})"
    with_check_digit = f"concat(body, pmod(-{_luhn_sum('concat(body, 0)')}, 10))"
    pseudonym = _replace_preserving_format(
        "number",
        f"{_luhn_sum('bare')} % 10 = 0",
        _let("body", payload, with_check_digit),
    )
    candidate = f"overlay(value, {_let('number', 'substring(value, start, 19)', pseudonym)}, start)"
    candidates = f"transform(if(length(value) > 19, array(1, 6), array(1)), start -> {candidate})"
    return f"get(filter({candidates}, reading -> reading IS NOT NULL), 0)"


def _modulo_97(text: str) -> str:
    step = "(rest, symbol) -> (rest * if(symbol < 'a', 10, 100) + int(conv(symbol, 36, 10))) % 97"
    return f"aggregate(split({text}, ''), 0, {step})"


def _iban_pattern() -> str:
    """Build an IBAN regex with per-country lengths, so trailing words or numbers do not match."""
    patterns = (
        rf"(?:{countries.replace(' ', '|')})\d\d(?: ?[A-Z0-9]){{{length - 4}}}"
        for length, countries in IBAN_COUNTRIES_BY_LENGTH.items()
    )
    return rf"(?=[A-Z]{{2}}\d)(?:{'|'.join(patterns)})"


def _pseudonymize_iban(permute: Permute) -> str:
    """Build SQL for an IBAN pseudonym, preserving the country code."""
    is_valid = f"{_modulo_97('concat(substring(bare, 5), left(bare, 4))')} = 1"
    check_digits = (
        f"lpad(98 - {_modulo_97('concat(body, left(bare, 2), 0, 0)')}, 2, '0')"
    )
    bban = _permute_alphanumeric("substring(bare, 5)", permute)
    return _replace_preserving_format(
        "value",
        is_valid,
        _let("body", bban, f"concat(left(bare, 2), {check_digits}, body)"),
    )


def _pseudonymize_ssn(permute: Permute) -> str:
    """Build SQL for a valid SSN pseudonym: area 1-899 excluding 666, nonzero group and serial."""
    area = "int(left(bare, 3))"
    group = "int(substring(bare, 4, 2))"
    serial = "int(right(bare, 4))"
    is_valid = (
        f"{area} BETWEEN 1 AND 899 AND {area} != 666 AND {group} > 0 AND {serial} > 0"
    )
    digits = f"array({area} - if({area} > 666, 2, 1), {group} - 1, {serial} - 1)"
    parts = "moved[0] + if(moved[0] >= 665, 2, 1), moved[1] + 1, moved[2] + 1"
    permuted = permute(digits, "array(898, 99, 9999)")
    return _replace_preserving_format(
        "value", is_valid, _let("moved", permuted, f"printf('%03d%02d%04d', {parts})")
    )


def _pseudonymize_phone(permute: Permute) -> str:
    """Build SQL for a phone pseudonym, preserving the first digit of any country code.

    This gives a number the same pseudonym with or without +1.
    """
    prefix_length = "if(startswith(value, '+') OR length(bare) > 10, 1, 0)"
    permuted = _permute_alphanumeric(f"substring(bare, {prefix_length} + 1)", permute)
    return _replace_preserving_format(
        "value", "true", f"concat(left(bare, {prefix_length}), {permuted})"
    )


def _pseudonymize_email(permute: Permute) -> str:
    """Build SQL for an email pseudonym, preserving the domain and any non-ASCII letters."""
    local_part = _replace_preserving_format(
        "substring_index(value, '@', 1)", "true", _permute_alphanumeric("bare", permute)
    )
    return f"concat({local_part}, '@', substring_index(value, '@', -1))"


def _pseudonymize_ip_address(permute: Permute) -> str:
    """Build SQL for an IPv4 pseudonym, preserving the number of digits in each octet."""
    octet_min = "element_at(array(0, 10, 100), length(part))"
    digits = f"transform(parts, part -> int(part) - {octet_min})"
    radices = "transform(parts, part -> element_at(array(10, 90, 156), length(part)))"
    permuted = f"zip_with(parts, {permute(digits, radices)}, (part, digit) -> digit + {octet_min})"
    return _let("parts", "split(value, '[.]')", f"array_join({permuted}, '.')")


def _permute_date(permute: Permute, after_twelfth: bool) -> str:
    """Build SQL that maps the day offset ``day`` to its replacement date.

    With ``after_twelfth``, use cycle walking: reapply the permutation until the day of the month
    is after the 12th. This restricts the permutation to those dates (Black and Rogaway, "Ciphers
    with arbitrary finite domains", 2002).
    """
    high, low = DAY_RADICES
    digits = permute(f"array(int(at DIV {low}), at % {low})", f"array({high}, {low})")
    next_offset = _let("moved", digits, f"moved[0] * {low} + moved[1]")
    is_done = f"walked > 1 AND dayofmonth(date_add({FIRST_DAY}, at)) > 12"
    steps = f"sequence(1, {MAX_CYCLE_WALK_STEPS if after_twelfth else 1})"
    cycle_walk = (
        f"aggregate({steps}, day, (at, walked) -> if({is_done}, at, {next_offset}))"
    )
    return f"date_add({FIRST_DAY}, {cycle_walk})"


def _build_date_format(layout: str, after_twelfth: bool = False) -> PiiFormat:
    """Build the format for dates in ``layout``, where Y, M and D stand for year, month and day.

    When day and month order is ambiguous, the less common order can only be detected for days
    after the 12th (``after_twelfth``). Its pseudonyms also fall after the 12th, so they can differ
    from the pseudonyms of the same date in other layouts.
    """
    order = [part for part in layout if part in "YMD"]
    separator = layout[1]
    part_patterns = {
        "Y": r"\d{4}",
        "M": r"\d\d",
        "D": r"(?:1[3-9]|[23]\d)" if after_twelfth else r"\d\d",
    }
    pattern = f"[{separator}]".join(part_patterns[part] for part in order)

    def reorder_parts(
        text: str, from_order: Sequence[str], to_order: Sequence[str], sep: str
    ) -> str:
        groups = sep.join(f"${from_order.index(part) + 1}" for part in to_order)
        return f"regexp_replace({text}, '([0-9]+).([0-9]+).([0-9]+)', '{groups}')"

    def pseudonymize_date(permute: Permute) -> str:
        day_offset = f"datediff(try_cast({reorder_parts('value', order, 'YMD', '-')} AS DATE), {FIRST_DAY})"
        permuted = f"string({_permute_date(permute, after_twelfth)})"
        formatted = reorder_parts(permuted, "YMD", order, separator)
        return _let(
            "day",
            day_offset,
            f"if(day BETWEEN 0 AND {prod(DAY_RADICES) - 1}, {formatted}, NULL)",
        )

    return PiiFormat("date", pattern, pseudonymize_date)


# Order matters: if several patterns match at the same position, the first takes precedence.
FORMATS = (
    PiiFormat(
        "email",
        rf"[A-Za-z0-9][\p{{L}}\w.%+-]{{0,63}}+@{DOMAIN_LABEL_PATTERN}(?:\.{DOMAIN_LABEL_PATTERN}){{1,8}}",
        _pseudonymize_email,
    ),
    PiiFormat("iban", _iban_pattern(), _pseudonymize_iban),
    PiiFormat(
        "card",
        CARD_GROUPS_PATTERN + r"|\d{13,19}|\d{4}[ -]\d{6}[ -]\d{4,5}",
        _pseudonymize_card,
    ),
    PiiFormat("ssn", r"\d{3}-\d\d-\d{4}", _pseudonymize_ssn),
    PiiFormat(
        "ip",
        rf"(?<!\d\.){OCTET_PATTERN}(?:\.{OCTET_PATTERN}){{3}}(?!\.\d)",
        _pseudonymize_ip_address,
    ),
    PiiFormat(
        "phone",
        r"(?:\+?1[ .-]?)?(?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4}",
        _pseudonymize_phone,
    ),
    PiiFormat("phone", r"\+[1-9](?:[ ().-]{0,2}\d){7,14}", _pseudonymize_phone),
    _build_date_format("Y-M-D"),
    _build_date_format("Y/M/D"),
    _build_date_format("D.M.Y"),
    _build_date_format("M-D-Y", after_twelfth=True),
    _build_date_format("D-M-Y"),
    _build_date_format("D/M/Y", after_twelfth=True),
    _build_date_format("M/D/Y"),
)
KINDS = tuple(dict.fromkeys(pii_format.kind for pii_format in FORMATS))


def PII_KINDS(
    docs_df: DataFrame,
    secret: str,
    kinds: Sequence[str] = KINDS,
    text_col: str = "text",
    report_col: str | None = "replaced",
) -> DataFrame:
    """Pseudonymize all valid PII values of the given ``kinds`` in each text, without a shuffle.

    Unless it is None, ``report_col`` lists the kind of each replaced value and overwrites any
    input column with that name. Invalid values and all other characters are left unchanged, so
    text length is preserved. Null text stays null with no replacements, and duplicate rows give
    the same result. Texts are never truncated, and empty input gives an empty result.

    Keys derived from ``secret`` appear in the query plan, so treat plans and event logs as secrets.
    """
    require(bool(secret), "the secret cannot be empty")
    require(bool(kinds) and set(kinds) <= set(KINDS), f"kinds must be among {KINDS}")
    formats = [pii_format for pii_format in FORMATS if pii_format.kind in kinds]
    any_format = "|".join(pii_format.pattern for pii_format in formats)
    pattern = text_literal(f"{LEFT_BOUNDARY}(?:{any_format}){RIGHT_BOUNDARY}")
    text = f"string({quoted(text_col)})"

    # Prefilter on digits and "@": every match contains one, and this check is much cheaper.
    values = (
        f"if({text} RLIKE '[0-9@]', regexp_extract_all({text}, {pattern}, 0), array())"
    )
    when_clauses = " ".join(
        _build_when_clause(pii_format, secret) for pii_format in formats
    )
    matches = f"transform({values}, value -> CASE {when_clauses} END)"
    interleave = "(gap, hit) -> concat(gap, coalesce(hit.pseudonym, hit.value, ''))"
    rebuilt_text = (
        f"array_join(zip_with(split(doc.text, {pattern}), doc.found, {interleave}), '')"
    )
    fields = {text_col: f"if(size(doc.found) = 0, doc.text, {rebuilt_text})"}
    if report_col:
        fields[report_col] = "filter(doc.found, hit -> hit.pseudonym IS NOT NULL).kind"
    struct_args = ", ".join(
        f"{text_literal(name)}, {sql}" for name, sql in fields.items()
    )
    doc_struct = f"named_struct('text', {text}, 'found', {matches})"
    return with_struct_fields(
        docs_df, expr(_let("doc", doc_struct, f"named_struct({struct_args})"))
    )


def _build_when_clause(pii_format: PiiFormat, secret: str) -> str:
    key = sha256(f"{pii_format.kind}|{secret}".encode()).hexdigest()
    pseudonym = pii_format.pseudonym(
        lambda digits, radices: feistel(digits, radices, key)
    )
    match_struct = f"named_struct('kind', '{pii_format.kind}', 'value', value, 'pseudonym', {pseudonym})"
    return f"WHEN value RLIKE {text_literal(f'^(?:{pii_format.pattern})$')} THEN {match_struct}"
