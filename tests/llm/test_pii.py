"""All addresses, numbers and dates in here are made up for the tests."""

import ipaddress
import re
from datetime import datetime

import pytest
from pyspark.sql.functions import col, lit

from sluicebox.llm.feistel import Feistel
from sluicebox.llm.pii import pseudonymize, depseudonymize
from sluicebox.llm.queries import pseudonymized_documents
from tests.compare import physical_plan, to_records, rows
from tests.llm.corpus import (
    assert_clashing_columns_untouched,
    documents,
    read_stored_documents,
    with_clashing_columns,
)

KEY = "made up for the test"
VALUES = {
    "Ann.Lee_7+news@mail.example.com": "email",
    "203.0.113.7": "ipv4",
    "123-45-6789": "ssn",
    "1984-02-29": "date",
    "02/29/1984": "date",
    "29.02.1984": "date",
    "+1 (212) 555-0142": "phone",
    "212.555.0142": "phone",
    "+12125550142": "phone",
    "+44 20 7946 0958": "phone",
    "4111111111111111": "card",
    "4111-1111-1111-1111": "card",
    "3782 822463 10005": "card",
    "4111111111111112": "card",
    "GB82 WEST 1234 5698 7654 32": "iban",
    "DE89370400440532013000": "iban",
    "7@example.org": "email",
}


@pytest.fixture(scope="module")
def pseudonyms(spark) -> dict[str, str]:
    pseudonymized = (
        pseudonymize(documents(spark, VALUES), KEY).orderBy("doc_id").collect()
    )
    assert [row.pii[0].kind for row in pseudonymized] == list(VALUES.values())
    return dict(zip(VALUES, (row.text for row in pseudonymized)))


def digits(value):
    return re.sub(r"\D", "", value)


def shape(value):
    return re.sub("[A-Z]", "A", re.sub("[a-z]", "a", re.sub(r"\d", "0", value)))


def luhn_remainder(value):
    reversed_digits = enumerate(map(int, digits(value)[::-1]))
    return (
        sum(
            sum(divmod(digit << position % 2, 10))
            for position, digit in reversed_digits
        )
        % 10
    )


@pytest.mark.parametrize(("upper", "lower"), [(17, 43), (1, 50), (32, 32)])
def test_feistel_network_permutes_domain_and_is_invertible(spark, upper, lower):
    def permute(cipher, tweak, column="id"):
        return cipher.number(col(column), upper, lower, lit(tweak))

    actual = (
        spark.range(upper * lower)
        .withColumn("there", permute(Feistel(KEY), "a"))
        .withColumn("back", permute(Feistel(KEY, inverse=True), "a", "there"))
        .withColumn("tweaked", permute(Feistel(KEY), "b"))
        .withColumn("rekeyed", permute(Feistel("another"), "a"))
        .toArrow()
        .to_pydict()
    )
    assert sorted(actual["there"]) == actual["back"] == actual["id"]
    assert all(
        encrypted != value for encrypted, value in zip(actual["there"], actual["id"])
    )
    for other_column in ("tweaked", "rekeyed"):
        assert sum(a == b for a, b in zip(actual["there"], actual[other_column])) < 8


def test_pseudonyms_differ_from_originals_but_preserve_format_and_checksums(pseudonyms):
    for value, pseudonym in pseudonyms.items():
        assert pseudonym != value
        assert VALUES[value] == "ipv4" or shape(pseudonym) == shape(value)
        assert VALUES[value] != "card" or luhn_remainder(pseudonym) == luhn_remainder(
            value
        )
        if VALUES[value] == "iban":
            rotated = (pseudonym[4:] + pseudonym[:4]).replace(" ", "")
            assert (
                int("".join(str(int(character, 36)) for character in rotated)) % 97 == 1
            )
    assert ipaddress.IPv4Address(pseudonyms["203.0.113.7"])
    assert pseudonyms["+44 20 7946 0958"].startswith("+44 ")
    assert pseudonyms["Ann.Lee_7+news@mail.example.com"].endswith("@mail.example.com")


def test_pseudonyms_are_consistent_across_formats(pseudonyms):
    date_formats = {
        "1984-02-29": "%Y-%m-%d",
        "02/29/1984": "%m/%d/%Y",
        "29.02.1984": "%d.%m.%Y",
    }
    assert (
        len(
            {
                datetime.strptime(pseudonyms[day], fmt)
                for day, fmt in date_formats.items()
            }
        )
        == 1
    )
    phones = ("+1 (212) 555-0142", "212.555.0142", "+12125550142")
    assert len({digits(pseudonyms[phone])[-10:] for phone in phones}) == 1
    assert digits(pseudonyms["4111-1111-1111-1111"]) == pseudonyms["4111111111111111"]


def test_long_text_pseudonymization_is_consistent_and_reversible(spark, pseudonyms):
    def build_text(values):
        return "".join(f"é😀 ({value}), see {value}.\n" for value in list(values) * 100)

    docs = with_clashing_columns(documents(spark, [build_text(VALUES)] * 2))
    pseudonymized = pseudonymize(docs, KEY)
    assert_clashing_columns_untouched(pseudonymized)
    for text, spans in pseudonymized.select("text", "pii").collect():
        assert text == build_text(pseudonyms.values())
        assert [text[span.start : span.end] for span in spans[::2]] == [
            *pseudonyms.values()
        ] * 100
    assert (
        rows(depseudonymize(pseudonymized, KEY), "text") == [(build_text(VALUES),)] * 2
    )


def test_pii_lookalikes_are_unchanged(spark):
    texts = [
        None,
        "",
        "2023-02-30",
        "1.2.3.456",
        "1.2.3.4.5",
        "000-12-3456",
        "3.14159265358979323",
    ]
    texts += [
        "id4111111111111111",
        "1" * 5000,
        "a" * 5000 + "@",
        "version 4.0 of 2024",
        "@home",
    ]
    texts += ["DE88370400440532013000"]
    pseudonymized = (
        pseudonymize(documents(spark, texts), KEY).orderBy("doc_id").collect()
    )
    assert [(row.text, row.pii) for row in pseudonymized] == [
        (text, []) for text in texts
    ]


def test_pseudonymizes_only_selected_kinds_and_rejects_unknown_kinds(spark, pseudonyms):
    docs = documents(spark, ["1984-02-29 203.0.113.7"])
    expected = f"1984-02-29 {pseudonyms['203.0.113.7']}"
    assert pseudonymize(docs, KEY, kinds=["ipv4"]).first().text == expected
    with pytest.raises(ValueError, match="kinds"):
        pseudonymize(docs, KEY, kinds=["ipv4", "shoe size"])


def test_replaces_all_pii_and_preserves_other_text(spark, corpus):
    pii_pattern = re.compile(
        r"\S+@\S+\.com|\d+\.\d+\.\d+\.\d+|\+1 \(\d+\) [\d-]+|\b\d{16}\b", re.I
    )
    docs = read_stored_documents(corpus)
    result = pseudonymized_documents(spark, str(corpus))
    assert "Python" not in physical_plan(result) and "Exchange" not in physical_plan(
        result
    )
    actual = to_records(result)
    assert sorted(row["doc_id"] for row in actual) == list(docs)
    for row in actual:
        before = docs[row["doc_id"]]["text"] or ""
        after = row["text"] or ""
        assert pii_pattern.split(after) == pii_pattern.split(before)
        assert not set(pii_pattern.findall(before)) & set(pii_pattern.findall(after))
        assert row["n_pii"] == len(pii_pattern.findall(before))
