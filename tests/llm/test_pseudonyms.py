"""Test that pseudonyms are valid, format-preserving, consistent and need no Python worker.

All numbers, addresses and secrets in this module are synthetic test data.
"""

import hashlib
import re
from datetime import date, datetime, timedelta
from ipaddress import IPv4Address
from itertools import product

import pytest
from pyspark.sql.functions import lit, zip_with

from tests.comparing import evaluate, collect_sorted_rows
from tests.llm.corpora import make_corpus_df, read_sample_texts
from tillroll.llm import jobs
from tillroll.llm.feistel import ROUNDS, digit, permute
from tillroll.llm.pseudonyms import pseudonymise

PII_VALUES = {
    "card": ["4111111111111111", "4111 1111 1111 1111", "3782-822463-10005"],
    "iban": [
        "DE89370400440532013000",
        "DE89 3704 0044 0532 0130 00",
        "GB82WEST12345698765432",
    ],
    "ssn": ["123-45-6789", "667-01-0001"],
    "phone": [
        "+1 (212) 555-0147",
        "212-555-0147",
        "+44 20 7946 0958",
        "+4915112345678",
    ],
    "ip_address": ["192.0.2.14", "0.10.100.255"],
    "date": ["2001-03-24", "March 24, 2001", "24.03.2001", "24/03/2001", "3/24/2001"],
    "email": [
        "ann.78@mail.example.com",
        "ANN.78@MAIL.EXAMPLE.COM",
        "zoé+x@example.org",
    ],
}
NON_PII_VALUES = [
    "4111111111111112",
    "2001-02-30",
    "1850-01-01",
    "2001-13-01",
    "300.1.1.1",
    "1.2.3.4.5",
    "666-12-3456",
    "DE88370400440532013000",
    "a4111111111111111b",
    "0.4111111111111111",
    "CC BY-NC 4.0.",
    "12 345 678",
    "meet @ home",
    "+1 2",
    "99/99/9999",
    "1500-02-29",
]


def pseudonymise_texts(spark, texts: list[str], secret: str = "first") -> list[str]:
    result_df = pseudonymise(make_corpus_df(spark, enumerate(texts)), secret)
    return [text for _, text in collect_sorted_rows(result_df, "doc_id", "text")]


def extract_digits(text: str) -> str:
    return re.sub(r"\D", "", text)


def passes_luhn(number: str) -> bool:
    return (
        sum(sum(divmod(int(d) << n % 2, 10)) for n, d in enumerate(number[::-1])) % 10
        == 0
    )


@pytest.fixture(scope="module")
def pseudonyms(spark) -> dict[str, list[str]]:
    texts = [f"See {', then ('.join(values)}." for values in PII_VALUES.values()]
    rows = (
        pseudonymise(make_corpus_df(spark, enumerate(texts)), "first")
        .orderBy("doc_id")
        .collect()
    )
    for (kind, values), row in zip(PII_VALUES.items(), rows):
        assert [entity.kind for entity in row.found] == [kind] * len(values)
        assert (
            row.text
            == f"See {', then ('.join(entity.pseudonym for entity in row.found)}."
        )
    return {
        kind: [entity.pseudonym for entity in row.found]
        for kind, row in zip(PII_VALUES, rows)
    }


@pytest.mark.parametrize("radices", [[7], [10, 10], [3, 5, 4]])
def test_feistel_network_is_a_permutation_invertible_with_key(spark, radices):
    def decrypt(values: list[int]) -> list[int]:
        digits = list(zip(values, radices))
        left, right = digits[: len(digits) // 2], digits[len(digits) // 2 :]
        for round_no in range(ROUNDS, 0, -1):
            left, right = right, left
            for position, (value, radix) in enumerate(left):
                message = f"key,tweak,{round_no},{position}" + "".join(
                    f",{v}" for v, _ in right
                )
                shift = int(hashlib.sha384(message.encode()).hexdigest()[:15], 16)
                left[position] = (value - shift) % radix, radix
        return [value for value, _ in left + right]

    def encrypt(values):
        return permute(zip_with(values, lit(radices), digit), "key", lit("tweak"))

    numbers = list(map(list, product(*map(range, radices))))
    permuted = evaluate(spark, encrypt, numbers, "array<int>")
    assert sorted(permuted) == numbers != permuted
    assert list(map(decrypt, permuted)) == numbers


def test_replaces_values_and_preserves_format(pseudonyms):
    def get_format(text: str) -> list:
        return [(c.isdigit(), c.isupper()) if c.isalnum() else c for c in text]

    for kind, values in PII_VALUES.items():
        for old, new in zip(values, pseudonyms[kind]):
            assert new != old and (kind == "date" or get_format(new) == get_format(old))


def test_pseudonyms_pass_type_specific_validation(pseudonyms):
    assert all(passes_luhn(extract_digits(card)) for card in pseudonyms["card"])
    for iban in pseudonyms["iban"]:
        assert (
            int("".join(str(int(c, 36)) for c in iban[4:] + iban[:4] if c != " ")) % 97
            == 1
        )
    assert all(map(IPv4Address, pseudonyms["ip_address"]))
    assert pseudonyms["phone"][2].startswith("+44 ")
    assert pseudonyms["email"][0].endswith("@mail.example.com")


def test_pseudonyms_are_consistent_across_formats(pseudonyms):
    for kind in ("card", "iban", "phone"):
        assert extract_digits(pseudonyms[kind][0]).endswith(
            extract_digits(pseudonyms[kind][1])
        )
    assert pseudonyms["email"][0].upper() == pseudonyms["email"][1]
    date_formats = "%Y-%m-%d", "%B %d, %Y", "%d.%m.%Y", "%d/%m/%Y", "%m/%d/%Y"
    assert len(set(map(datetime.strptime, pseudonyms["date"], date_formats))) == 1


def test_pseudonyms_match_across_runs_and_differ_across_secrets(spark, pseudonyms):
    assert pseudonymise_texts(spark, PII_VALUES["card"]) == pseudonyms["card"]
    assert not set(pseudonymise_texts(spark, PII_VALUES["card"], "second")) & set(
        pseudonyms["card"]
    )


def test_detects_adjacent_pii_values(spark, pseudonyms):
    values = sum(PII_VALUES.values(), [])
    expected = sum(pseudonyms.values(), [])
    texts = list(map(" ".join, product(values, values)))
    assert pseudonymise_texts(spark, texts) == list(
        map(" ".join, product(expected, expected))
    )


def test_distinct_values_map_to_distinct_valid_pseudonyms(spark):
    dates = [str(date(1900, 1, 1) + timedelta(n)) for n in range(0, 73_049, 46)]
    ssns = [f"{area:03}-01-0001" for area in range(1, 900) if area != 666]
    actual = pseudonymise_texts(spark, dates + ssns)
    assert len(set(actual)) == len(actual)
    assert all(
        1900 <= date.fromisoformat(text).year <= 2099 for text in actual[: len(dates)]
    )
    assert not [
        ssn for ssn in actual[len(dates) :] if re.search("^(000|666|9)|-00-|-0000", ssn)
    ]


def test_values_failing_validation_are_unchanged(spark):
    assert pseudonymise_texts(spark, NON_PII_VALUES) == NON_PII_VALUES


def test_job_avoids_python_udfs_and_replaces_only_pii(spark, sample_dir):
    result_df = jobs.pseudonymise_documents(spark, sample_dir)
    texts = read_sample_texts(sample_dir)
    assert not re.search(
        "Python|Arrow|Pandas", result_df._jdf.queryExecution().executedPlan().toString()
    )
    pii_pattern = re.compile(
        r"[\w.]+@|\b\d{16}\b|\b\d+\.\d+\.\d+\.\d+|\(\d{3}\) \d{3}-\d{4}"
    )
    for doc_id, text, n_replaced in collect_sorted_rows(
        result_df, "doc_id", "text", "n_replaced"
    ):
        originals = pii_pattern.findall(texts[doc_id])
        is_valid = [not value.isdigit() or passes_luhn(value) for value in originals]
        assert [
            old != new for old, new in zip(originals, pii_pattern.findall(text))
        ] == is_valid
        assert n_replaced == sum(is_valid)
        assert pii_pattern.split(text) == pii_pattern.split(texts[doc_id])


def test_handles_edge_case_rows(spark, awkward_docs, no_docs, pseudonyms):
    result_df = pseudonymise(awkward_docs, "first")
    assert collect_sorted_rows(result_df, "doc_id", "text") == collect_sorted_rows(
        awkward_docs, "doc_id", "text"
    )
    assert pseudonymise(no_docs, "first").isEmpty()
    long_prefixes = ["1" * 200_000, "a." * 100_000, "1 " * 100_000, "a@" * 100_000]
    actual = pseudonymise_texts(
        spark, [f"{prefix}; {PII_VALUES['ssn'][0]}" for prefix in long_prefixes]
    )
    assert actual == [f"{prefix}; {pseudonyms['ssn'][0]}" for prefix in long_prefixes]
