"""Golden cases of the contact-data cleaning expressions."""

from __future__ import annotations

import pytest

from martworks.functions import cleaning
from martworks.functions.timeparse import parse_transaction_ts


def _apply(spark, fn, values):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(fn("v")).collect()]


@pytest.mark.parametrize("raw,clean", [
    ("Dr. Ada Stone PhD", "Ada Stone"),
    ("Mr. Lee Park Jr.", "Lee Park Jr."),
    ("Missy Cole", "Missy Cole"),
    ("Miss Missy Cole", "Missy Cole"),
    ("Ada MD Stone", "Ada Stone"),
    ("Missa  Cole", "Missa  Cole"),
    ("  Dr.   Ada  ", "Ada"),
    ("dr. Ada", "dr. Ada"),
    ("Dr. Mr.", ""),
    ("Ada Stone III", "Ada Stone III"),
    (None, None),
])
def test_strip_titles(spark, raw, clean):
    assert _apply(spark, cleaning.strip_titles, [raw]) == [clean]


def test_strip_titles_is_idempotent(spark):
    names = ["Dr. Ada Stone PhD", "Ms.  Lee\tPark", "Missa Cole", "DDS DVM MD"]
    once = _apply(spark, cleaning.strip_titles, names)
    assert _apply(spark, cleaning.strip_titles, once) == once


@pytest.mark.parametrize("raw,phone", [
    ("2125550147", "+1-212-555-0147"),
    ("(212)555-0147", "+1-212-555-0147"),
    ("212.555.0147", "+1-212-555-0147"),
    ("+1-212-555-0147", "+1-212-555-0147"),
    ("001-212-555-0147x42", "+1-212-555-0147x42"),
    ("1025550147", "+1-102-555-0147"),
    ("(212) 555-0147", "(212) 555-0147"),
    ("555-0147", "555-0147"),
    ("tel 2125550147", "tel+1-212-555-0147"),
    (None, None),
])
def test_normalize_phone(spark, raw, phone):
    assert _apply(spark, cleaning.normalize_phone, [raw]) == [phone]


def test_phone_digits_are_ascii_only(spark):
    arabic = "٢١٢٥٥٥٠١٤٧"
    assert _apply(spark, cleaning.normalize_phone, [arabic]) == [arabic]


@pytest.mark.parametrize("raw,first,rest", [
    ("a\nb", "a", "b"), ("a", "a", None), ("a\nb\nc", "a", "b\nc"), ("a\n", "a", ""), (None, None, None),
    ("ünï\nçödé", "ünï", "çödé"),
])
def test_split_address(spark, raw, first, rest):
    df = spark.createDataFrame([(raw,)], "v string")
    row = df.select(cleaning.address_first_line("v"), cleaning.address_rest("v")).first()
    assert (row[0], row[1]) == (first, rest)


@pytest.mark.parametrize("raw,key", [(" A@B.example ", "a@b.example"), ("", None), ("   ", None), (None, None)])
def test_email_key(spark, raw, key):
    assert _apply(spark, cleaning.email_key, [raw]) == [key]


@pytest.mark.parametrize("raw,key", [("+1 (212) 555-0147x99", "2125550147"), ("555-0147", None),
                                     ("001-212-555-0147", "2125550147"), (None, None)])
def test_phone_key(spark, raw, key):
    assert _apply(spark, cleaning.phone_key, [raw]) == [key]


def test_transaction_timestamps_keep_microseconds(spark):
    values = ["2025-01-07 12:00:00.418236", "2025-01-07 12:00:00", "2025-01-07 12:00:00.5", None]
    got = _apply(spark, parse_transaction_ts, values)
    assert [g.microsecond if g else None for g in got] == [418236, 0, 500000, None]


@pytest.mark.parametrize("bad", ["2025-01-07T12:00:00", "2025-02-30 00:00:00", "yesterday", "2025-01-07 12:00:00.1234567"])
def test_bad_transaction_timestamp_fails(spark, bad):
    df = spark.createDataFrame([(bad,)], "v string")
    with pytest.raises(Exception):
        df.select(parse_transaction_ts("v")).collect()
    assert df.select(parse_transaction_ts("v", strict=False)).first()[0] is None
