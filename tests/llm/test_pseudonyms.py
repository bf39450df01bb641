"""Formats of personal data. All of it is made up for these tests."""

import datetime as dt
import ipaddress
import re

from premia.llm import pseudonyms


def hide(spark, *texts):
    rows = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, text string")
    return [r.text for r in pseudonyms.hide_personal_data(rows, "k").orderBy("i").collect()]


def shape(text):
    return re.sub("[0-9]", "9", text)


def is_valid_account(text):
    text = text.replace(" ", "")
    return int("".join(str(int(c, 36)) for c in text[4:] + text[:4])) % 97 == 1


def test_telephone_numbers(spark):
    numbers = ["+49 30 1234567", "+442079460958", "+12025550123", "+1 (202) 555-0123", "+44 20 7946 0958", "(030) 1234-5678",
               "555-123-4567", "tel 5551234567", "Phone number: 030 1234567", "call 555 123 4567"]
    for old, new in zip(numbers, hide(spark, *[f"{n}, thanks" for n in numbers])):
        assert new != f"{old}, thanks" and shape(new) == shape(f"{old}, thanks")
        assert new[:2] == old[:2] or old[0] != "+"


def test_data_after_a_telephone_number(spark):
    after = ["190.137.223.204", "4111 1111 1111 1111", "2024-02-29", "123-45-6789"]
    got = hide(spark, *[f"{phone} {other}" for phone in ("+49 30 123456", "+1 (826) 555-4081", "tel 5551234") for other in after])
    assert not [g for g in got if any(a in g for a in after) or re.search("123456$|555-4081|5551234", g)]


def test_dates_keep_their_form(spark):
    old = ["1987-12-03", "12/03/1987", "3.12.1987", "03.12.1987", "25/12/1987", "12/25/1987"]
    new = hide(spark, *old)
    read = lambda text, form: dt.datetime.strptime(text, form).date()
    days = [read(t, f) for t, f in zip(new, ["%Y-%m-%d", "%m/%d/%Y", "%d.%m.%Y", "%d.%m.%Y", "%d/%m/%Y", "%m/%d/%Y"])]
    assert len(set(days[:4])) == 1 and days[0] != dt.date(1987, 12, 3)
    assert days[4] == days[5] != dt.date(1987, 12, 25)


def test_bank_accounts_stay_valid(spark):
    accounts = ["DE89 3704 0044 0532 0130 00", "GB29NWBK60161331926819", "NO93 8601 1117 947", "MT84 MALT 0110 0001 2345 MTLC AST0 01S",
                "ES91 2100 0418 4502 0005 1332"]
    got = hide(spark, *[f"to {a} 4111 1111 1111 1111 EUR" for a in accounts])
    for old, new in zip(accounts, got):
        found = new[3:3 + len(old)]
        assert found != old and shape(found)[:2] == old[:2] and is_valid_account(found) and "4111 1111 1111 1111" not in new
    assert hide(spark, "DE88 3704 0044 0532 0130 00") == ["DE88 3704 0044 0532 0130 00"]


def test_long_addresses_and_names_with_accents(spark):
    long_address, again, email, umlaut = hide(spark, "2001:db8::1", "2001:DB8::1", "ä.b@ex.org", "jürgen@müller.de")
    assert long_address == again and ipaddress.ip_address(long_address).is_private
    assert re.fullmatch(r"\[email [0-9a-f]{16}\]", email) and re.fullmatch(r"\[email [0-9a-f]{16}\]", umlaut)


def test_other_numbers_stay(spark):
    texts = ["12 345 678 EUR", "12.345.678 EUR", "version 10.2.3.4", "v10.2.3.4", "std::vector a::b at 12:30:45",
             "31/31/1987", "hotel 1234567", "5551234567", "1 + 2 = 3"]
    assert hide(spark, *texts) == texts


def test_other_columns_stay(spark):
    docs = spark.createDataFrame([("at 10.2.3.4", 1, 2)], "text string, _found int, _new int")
    row = pseudonyms.hide_personal_data(docs, "k").first()
    assert (row._found, row._new, row.n_replaced) == (1, 2, 1)
