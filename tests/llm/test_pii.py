"""All names, addresses, numbers and credentials in this file are synthetic test data."""

import re

import pyarrow as pa
import pytest

from cohortlens.llm import entities, names
from cohortlens.llm.pii import replace_entities
from cohortlens.llm.surrogates import generate_surrogate, format_surrogate
from tests.llm.support import (
    EDGE_CASE_ROWS,
    collect,
    make_doc,
    make_documents_df,
    sort_rows,
)

KEY = b"a key for tests"

EXAMPLES = [
    (
        "email",
        "to {}.",
        "Jo.Doe7@m.example.org",
        r"[A-Z][a-z]\.[A-Z][a-z]{2}\d@\w\.\w{7}\.org",
    ),
    ("email", "{}###", "иван@example.com", r"[а-я]{4}@[a-z]{7}\.com"),
    ("phone", "call +1 {}%%%", "(202) 555-0143", r"\(\d{3}\) \d{3}-\d{4}"),
    ("phone", "call +44 {}", "20 7946 0958", r"\d\d \d{4} \d{4}"),
    ("card", "{}!!", "4111 1111 1111 1111", r"4\d{3}( \d{4}){3}"),
    ("card", "no. {}.", "5000000000000001", r"5\d{15}"),
    ("iban", "to {} now", "DE89 3704 0044 0532 0130 00", r"DE\d\d( \d{4}){4} \d\d"),
    ("ssn", "({})", "000-12-3456", r"\d{3}-\d\d-\d{4}"),
    ("ipv4", "from {}.", "192.0.2.17", r"[12]\d\d\.\d\.\d\.\d\d"),
    (
        "ipv6",
        "from {}",
        "2001:DB8::8A2E:7334",
        r"(?i)[0-9a-f]{4}:[0-9a-f]{3}:(:[0-9a-f]{4}){2}",
    ),
    ("secret", 'TOKEN = "{}"', "0123ABCD4567", r"\d{4}[A-F]{4}\d{4}"),
    ("secret", "key AKIA{}", "EXAMPLE0EXAMPLE0", r"([A-Z]{7}\d){2}"),
]


def mentions(text: str) -> list[entities.Mention]:
    return [
        mention
        for _, _, detected in entities.find_mentions(pa.array([text]))
        for mention in detected
    ]


def surrogates(row: dict) -> list[str]:
    return [row["text"][span["start"] : span["end"]] for span in row["spans"]]


@pytest.mark.parametrize(("kind", "context", "written", "shape"), EXAMPLES)
def test_surrogate_preserves_entity_format(kind, context, written, shape):
    text = context.format(written)
    (mention,) = mentions(text)
    assert (mention.kind, text[mention.start : mention.end]) == (kind, written)
    surrogate, other_surrogate = (
        format_surrogate(kind, written, generate_surrogate(k, kind, mention.value, 0))
        for k in (KEY, b"k")
    )
    assert (
        re.fullmatch(shape, surrogate)
        and len({surrogate, other_surrogate, written}) == 3
    )
    (surrogate_mention,) = mentions(context.format(surrogate))
    assert surrogate_mention.kind == kind
    if kind == "card":
        assert entities.luhn_remainder(
            surrogate_mention.value
        ) == entities.luhn_remainder(mention.value)


@pytest.mark.parametrize(
    "text",
    [
        "Licensed under the Apache License, Version 2.0, or release 1.2.3.4.5.",
        "At 12:30:45 on 2024-01-15 it cost 3.1415926535897932 or 300.1.2.999.",
        "Anna Anna Anna kept a secret: something small, @home.",
        "a" * 200_000 + " 1@",
    ],
    ids=range(4),
)
def test_no_false_positives_in_text_without_pii(text):
    assert not mentions(text)


@pytest.mark.parametrize("script", names.SCRIPTS.values(), ids=names.SCRIPTS)
@pytest.mark.parametrize("gender", [names.FEMALE, names.MALE])
def test_name_surrogates_preserve_gender_and_script(script, gender):
    text = f"{script.given[gender].split()[0]} {script.surnames[gender].split()[0]}"
    given, surname = mentions(text)
    assert (given.kind, surname.kind) == (gender, names.SURNAME)
    for mention, known_names, endings in (
        (given, script.given, script.given_endings),
        (surname, script.surnames, script.surname_endings),
    ):
        initial, fallback = (
            generate_surrogate(KEY, mention.kind, mention.value, attempt)
            for attempt in (0, 5)
        )
        assert (
            format_surrogate(mention.kind, "Name", initial)
            in known_names[gender].split()
        )
        assert (
            fallback.endswith(tuple(endings[gender].split()))
            and fallback[0] in script.consonants
        )


def test_surrogate_is_consistent_across_entity_formats(spark):
    rows = [
        make_doc(
            1,
            "Mary Quill (202) 555-0143 mq@example.com. Ms. Quill, MARY and Mr. Zed Quill left.",
        ),
        make_doc(2, "Dr. Quill: +1 202-555-0143, MQ@EXAMPLE.COM or zq@example.com"),
    ]
    docs = make_documents_df(spark, [*rows, *EDGE_CASE_ROWS])
    pseudonymized = replace_entities(docs, KEY)
    assert pseudonymized.columns == docs.columns
    result = collect(pseudonymized, "doc_id", "text", "spans", "work")
    doc1_surrogates, doc2_surrogates = (
        surrogates(row) for n in (1, 2) for row in result if row["doc_id"] == n
    )
    (
        given,
        surname,
        phone,
        email,
        titled_surname,
        upper_given,
        male_given,
        male_surname,
    ) = doc1_surrogates
    assert (
        surname == titled_surname == male_surname == doc2_surrogates[0] != "Quill"
        and upper_given == given.upper()
    )
    assert (names.GIVEN_NAMES[given], names.GIVEN_NAMES[male_given]) == (
        names.FEMALE,
        names.MALE,
    )
    assert re.findall(r"\d", phone) == re.findall(r"\d", doc2_surrogates[1])
    assert doc2_surrogates[2] == email.upper() and doc2_surrogates[3][2:] == email[2:]
    unchanged = [(row["doc_id"], row["text"]) for row in result if not row["spans"]]
    assert sort_rows(unchanged) == sort_rows(
        (row["doc_id"], row["text"]) for row in EDGE_CASE_ROWS
    )
    assert {row["work"] for row in result} == {"extra"}


def test_surrogate_collisions_are_resolved_in_small_value_space(spark):
    original_ips = [
        f"1.{a}.{b}.{c}"
        for a in range(1, 10)
        for b in range(1, 10)
        for c in range(1, 6)
    ]
    assert len(
        {generate_surrogate(KEY, "ipv4", ip, 0) for ip in original_ips}
        - set(original_ips)
    ) < len(original_ips)
    rows = [
        make_doc(i, f"{ip} and {original_ips[i - 1]}")
        for i, ip in enumerate(original_ips)
    ]
    result = collect(
        replace_entities(make_documents_df(spark, rows), KEY).orderBy("doc_id")
    )
    current, previous = zip(*map(surrogates, result))
    assert current[:-1] == previous[1:]
    assert len(set(current) - set(original_ips)) == len(original_ips)
    assert all(re.fullmatch(r"\d\.\d\.\d\.\d", ip) for ip in current)


def test_rejects_empty_key(spark):
    with pytest.raises(ValueError, match="key"):
        replace_entities(make_documents_df(spark, []), b"")
