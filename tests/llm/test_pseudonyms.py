from __future__ import annotations

import datetime as dt
import re

from hypothesis import given
from hypothesis import strategies as st

from loanbook.llm.pseudonyms import (
    check_digit,
    feistel,
    permute,
    private_data_masked,
    pseudonymise,
    pseudonymise_documents,
)

KEY = b"0" * 32
# Made-up personal data for the tests.
CARD, IBAN = "4041894974608795", "GB82 WEST 1234 5698 7654 32"


def test_feistel_is_a_permutation():
    for sizes in ((7, 11), (1, 13), (10, 10)):
        pairs = {feistel(a, b, sizes, KEY, "t") for a in range(sizes[0]) for b in range(sizes[1])}
        assert len(pairs) == sizes[0] * sizes[1]
        assert all(0 <= a < sizes[0] and 0 <= b < sizes[1] for a, b in pairs)
    assert len({tuple(permute([a, b, c], [3, 5, 4], KEY, "t")) for a in range(3) for b in range(5) for c in range(4)}) == 60


@given(st.dates(dt.date(1800, 1, 1), dt.date(2199, 12, 31)), st.sampled_from("-/."))
def test_dates_stay_dates_and_stay_linked(day, mark):
    iso, _ = pseudonymise(day.isoformat(), KEY)
    other, counts = pseudonymise(day.strftime(f"%d{mark}%m{mark}%Y"), KEY)
    assert counts == {"date": 1}
    new = dt.date.fromisoformat(iso)
    if day.day > 12 and new.day > 12:
        assert dt.datetime.strptime(other, f"%d{mark}%m{mark}%Y").date() == new


def shape(text: str) -> str:
    return re.sub("[a-z]", "a", re.sub("[A-Z]", "A", re.sub(r"\d+", "0", text))).split(" 0.0")[0]


def test_each_kind_keeps_its_format():
    text = f"Bob.42@Ab8.cd.com, {CARD}. Or 4041-8949-7460-8795! +1 (449) 555-7462, 42.144.35.254; {IBAN} 078-05-1120"
    new, counts = pseudonymise(text, KEY)
    assert counts == {"email": 1, "card": 2, "phone": 1, "ip": 1, "iban": 1, "ssn": 1}
    assert shape(new) == shape(text)
    for value in ("Bob.42@", CARD, "555-7462", "42.144.35.254", "1234 5698", "078-05"):
        assert value not in new
    cards = re.findall(r"\d{16}|(?:\d{4}-){3}\d{4}", new)
    assert len({c.replace("-", "") for c in cards}) == 1 and check_digit(cards[0][:-1]) == cards[0][-1]


def test_cards_and_ibans_beside_other_groups():
    grouped, bank = "4041 8949 7460 8795", "AT61 1904 3002 3457 3201"
    for value, kind in ((CARD, "card"), (grouped, "card"), (grouped.replace(" ", "-"), "card"), (IBAN, "iban"), (bank, "iban")):
        new = pseudonymise(value, KEY)[0]
        for form in ("{} 12/27", "{} 123", "{} 7", "12 {}", "123-{}", "10 27 {} 123", "{} BIC", "{} BANK CODE", "AB12 {}", "{} 1"):
            text = form.format(value)
            if kind == "card" or "-{" not in form:
                assert pseudonymise(text, KEY) == (form.format(new), {kind: 1}), text
        assert pseudonymise(f"{value} {value}", KEY) == (f"{new} {new}", {kind: 2})
    day = pseudonymise("2024-01-12", KEY)[0]
    assert pseudonymise(f"{CARD} 2024-01-12", KEY) == (f"{pseudonymise(CARD, KEY)[0]} {day}", {"card": 1, "date": 1})


def test_invalid_numbers_and_other_text_stay():
    text = "4041894974608796 and 999.1.1.1, 2024-13-45, version 1.2.3.4.5, x@y, ٣٤-١٢ 12345"
    assert pseudonymise(text, KEY) == (text, {})


def test_odd_rows(documents):
    rows = [(1, None), (1, None), (2, ""), (3, "x " * 60_000 + CARD), (None, CARD), (5, "a" * 100_000 + "@")]
    got = pseudonymise_documents(documents(rows).withColumnRenamed("lang", "Replaced"), "k").collect()
    assert [r.text for r in got[:3]] == ["", "", ""] and got[3].text[-16:] == got[4].text != CARD
    assert got[4].Replaced == {"card": 1} and got[0].Replaced == {}
    assert pseudonymise_documents(documents([]), "k").collect() == []


def test_whole_table(spark, sf001):
    before = {r.doc_id: r.text for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}
    mail = re.compile(r"[\w.+-]+@[\w-]+\.[\w.]+\w")
    for r in private_data_masked(spark, sf001).collect():
        assert not set(mail.findall(before[r.doc_id])) & set(mail.findall(r.text))
        assert "ip" in r.replaced or len(r.text) == len(before[r.doc_id])
        assert r.replaced or r.text == before[r.doc_id]
