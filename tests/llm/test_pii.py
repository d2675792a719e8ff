"""Personal data against a plain Python search. All numbers and addresses here are made up for the test."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from starmart.llm import pii

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def luhn(digits: str) -> bool:
    return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0


def valid(kind: str, match: str) -> bool:
    digits = re.sub("[^0-9]", "", match)
    return {
        "email": lambda: True,
        "ip": lambda: all(int(p) <= 255 for p in match.split(".")),
        "card": lambda: 13 <= len(digits) <= 19 and luhn(digits),
        "phone": lambda: 9 <= len(digits) <= 15,
    }[kind]()


TEXTS = [
    None, "", "nothing here", "é mail joe.doe@mail.example.com, or a@b.c_d@e.f and x@y", "@@a@b.c@d.e",
    "hosts 10.0.0.255 and 10.0.0.256, 1.2.3.4.5.6.7.8, 0001.2.3.4", "card 4111 1111 1111 1111 and 4111-1111-1111-1112",
    "4040549990366437 4562298812442145", "+1 (504) 555-2652 and +12345678, +1 234 567 890 123 456 7", "+49 (0)30 123456 ",
    "9" * 40_000, "1 " * 40_000, "a" * 40_000 + "@b.cd", "ñ" * 500 + " +1 (504) 555-2652",
]


def test_base_kinds_equal_a_plain_search(spark):
    rows = pii.find(spark.createDataFrame(list(enumerate(TEXTS)), "doc_id int, text string"))
    got = {r["doc_id"]: r for r in rows.select("row.doc_id", *PLAIN).collect()}
    for i, text in enumerate(TEXTS):
        for kind, pattern in PLAIN.items():
            expected = [m.span() for m in re.finditer(pattern, text or "") if valid(kind, m[0])]
            assert [(s["start"], s["end"]) for s in got[i][kind]] == expected, (kind, (text or "")[:60])


def test_checksums_and_context_decide_further_kinds(spark):
    texts = ["iban GB82 WEST 1234 5698 7654 32.", "GB82 WEST 1234 5698 7654 33", "ssn 123-45-6789", "part 123-45-6789"]
    rows = pii.find(spark.createDataFrame([(t,) for t in texts], "text string")).select("text", F.size("iban"), F.size("ssn")).collect()
    assert [(r[1], r[2]) for r in sorted(rows, key=lambda r: texts.index(r["text"]))] == [(1, 0), (0, 0), (0, 1), (0, 0)]


def test_account_numbers_end_at_the_length_of_their_country(spark):
    numbers = ["ES91 2100 0418 4502 0005 1332", "AT61 1904 3002 3457 3201", "BE68 5390 0754 7034", "PL61109010140000071219812874",
               "GB82 WEST 1234 5698 7654 32", "DE89 3704 0044 0532 0130 00"]
    expected = {f"IBAN {n}{after}": f"IBAN [IBAN]{after}" for n in numbers for after in (" BIC CAIXESBB", " 12 EUR", " ABCD 1234", ".", "")}
    found = pii.find(spark.createDataFrame([(t,) for t in expected], "text string"))
    assert {r[0]: r[1] for r in found.select("text", pii.mask(found)).collect()} == expected


def test_mask_replaces_spans_and_keeps_other_columns(spark):
    docs = spark.createDataFrame([("write to a@b.cd now", 3), (None, 4)], "text string, email int")
    found = pii.find(docs)
    assert {(r[0], r[1]) for r in found.select(pii.mask(found), "row.email").collect()} == {("write to [EMAIL] now", 3), ("", 4)}
    assert pii.find(docs.limit(0)).count() == 0


def test_many_matches_are_found_in_place(spark):
    """More spans than are folded at once, with overlaps and characters outside the basic plane."""
    piece = "\U0001f600 write to ann.lee@mail.example, call +49 30 1234567 or 10.0.0.1; "
    text = piece * 3000
    found = pii.find(spark.createDataFrame([(text,)], "text string"))
    row = found.select("email", "ip", "phone", pii.mask(found).alias("masked")).first()
    step = len(piece)
    for kind, value in (("email", "ann.lee@mail.example"), ("ip", "10.0.0.1"), ("phone", "+49 30 1234567")):
        at = piece.index(value)
        assert [(s["start"], s["end"]) for s in row[kind]] == [(i * step + at, i * step + at + len(value)) for i in range(3000)]
    assert row["masked"] == "\U0001f600 write to [EMAIL], call [PHONE] or [IP]; " * 3000
