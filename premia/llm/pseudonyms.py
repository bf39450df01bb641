"""Format-preserving pseudonyms for personal data in texts.

Numbers and dates are swapped for others of the same format by a keyed permutation, a Feistel
network over their two halves. Equal values have equal pseudonyms wherever they occur, so that
documents stay linked, while only holders of the key can tell which value was meant. Card and
bank account numbers are checked before and valid afterwards, addresses and dates stay valid, and
separators stay in place. All work is done by column expressions.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

TURNS = 6
FIRST_DAY = dt.date(1900, 1, 1)
DAY_PARTS = (292, 250)  # their product is the number of days permuted, up to November 2099

EMAIL = r"(?<![\p{L}0-9._%+\-])[\p{L}0-9._%+\-]{1,64}+@[\p{L}0-9][\p{L}0-9.\-]{0,252}\.\p{L}{2,24}"
# A value in quotes ends at its closing quote, any other at white space, however long it is.
SECRET = (r"(?i:password|passwd|pwd|token|secret|api[_\-]?key)[ \t]{0,3}[=:][ \t]{0,3}"
          r"(?:\"(?:[^\"\\]|\\[\s\S]){8,}+\"|'(?:[^'\\]|\\[\s\S]){8,}+'|(?!\"[^\"]*+\"|'[^']*+')\S{8,}+)"
          r"|(?<![A-Za-z0-9])AKIA[0-9A-Z]{16}(?![A-Za-z0-9])")
BYTE = r"(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
ADDRESS = rf"(?=[0-9])(?<![0-9.]|\b(?i:version|release|v)[ .]?){BYTE}(?:\.{BYTE}){{3}}(?![0-9]|\.[0-9])"
#: IPv6 addresses that are public, local to a link or site, or multicast.
LONG_ADDRESS = (r"(?<![0-9A-Za-z:.])(?i:(?:[23][0-9a-f]{3}|fe[89ab][0-9a-f]|f[cdf][0-9a-f]{2})"
                r"(?:(?::[0-9a-f]{1,4}){7}|(?::[0-9a-f]{1,4}){0,5}::(?:[0-9a-f]{1,4}(?::[0-9a-f]{1,4}){0,5})?))(?![0-9A-Za-z:])")
DAY_OR_MONTH = r"(?:0?[1-9]|[12][0-9]|3[01])"
DATE = (r"(?=[0-9])(?:(?<![0-9\-])(?:19|20)[0-9]{2}-(?:0[1-9]|1[0-2])-(?:0[1-9]|[12][0-9]|3[01])(?![0-9\-])"
        rf"|(?<![0-9/.\-])(?:{DAY_OR_MONTH}/{DAY_OR_MONTH}/|{DAY_OR_MONTH}\.{DAY_OR_MONTH}\.)(?:19|20)[0-9]{{2}}(?![0-9]|[/.\-][0-9]))")
#: Forms of dates; of two that fit, the first counts.
DATE_FORMS = ("yyyy-MM-dd", "M/d/yyyy", "d/M/yyyy", "d.M.yyyy")
#: Length of international bank account numbers by country.
ACCOUNT_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FO GL NL", 19: "MK SI", 20: "AT BA EE KZ LT LU XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "PT ST",
    26: "IS TR", 27: "FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HU LB PL SV", 29: "BR EG PS QA UA", 30: "JO KW MU",
    31: "MT SC", 32: "LC",
}
ACCOUNT = (r"(?=[A-Z]{2}[0-9]{2})(?<![0-9A-Za-z])(?:"
           + "|".join(rf"(?:{codes.replace(' ', '|')})[0-9]{{2}}(?: ?[A-Z0-9]){{{size - 4}}}" for size, codes in ACCOUNT_LENGTHS.items())
           + r")(?![0-9A-Za-z])")
NUMBER = r"(?<![0-9A-Za-z\-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9A-Za-z\-])"
# Telephone numbers are known by their usual groups, a country code, or a word before them. Digits in groups
# of three alone are more often an amount. What follows a number may be other personal data.
NEXT_DIGIT = rf"(?:[0-9]|[ .\-/](?!{ADDRESS}|{DATE}|{NUMBER}|(?:[0-9]{{4}}[ \-]){{3}}|[0-9]{{13}})[0-9])"
USUAL_PHONE = (r"(?:\+[0-9]{1,3}[ .\-]?)?(?:\([0-9]{2,4}\)[ .\-]?[0-9]{3,4}[ .\-][0-9]{3,4}|[0-9]{3}[ .\-][0-9]{3}[ .\-][0-9]{4}"
               r"|[0-9]{2,4}-[0-9]{3,4}-[0-9]{3,4})(?![0-9A-Za-z\-])")
FOREIGN_PHONE = rf"\+(?:1[0-9]{{10}}|[2-9][0-9]{{0,2}}(?:[ .\-]?\([0-9]{{1,4}}\)[ .\-]?[0-9])?{NEXT_DIGIT}{{6,13}})(?![0-9A-Za-z])"
NAMED_PHONE = (r"(?<=\b(?i:tel|telephone|phone|mobile|cell|fax|call)(?i: number| no)?[.:]{0,2} {0,2})"
               rf"[0-9]{NEXT_DIGIT}{{6,11}}(?![0-9A-Za-z])")
PHONE = rf"(?=[0-9+(])(?<![0-9A-Za-z])(?:{FOREIGN_PHONE}|{USUAL_PHONE}|{NAMED_PHONE})"
# Digits in one piece or in the usual groups of cards. One more short group may be the card's own or a number beside it.
USUAL_CARD = (rf"(?:[0-9]{{13,19}}|[0-9]{{4}}[ \-][0-9]{{6}}[ \-][0-9]{{4,5}}|[0-9]{{4}}(?:[ \-][0-9]{{4}}){{3}}"
              rf"(?:[ \-](?!{DATE}|{NUMBER}|{PHONE})[0-9]{{3,4}}(?![ \-][0-9]{{4}}(?![0-9A-Za-z])))?)(?![0-9A-Za-z])")
CARD = rf"(?<![0-9A-Za-z\-])(?:{USUAL_CARD}|[0-9](?:(?! (?:{USUAL_CARD}|{DATE}|{NUMBER}))[ \-]?[0-9]){{12,18}}(?![0-9A-Za-z]))"
#: Where a card number may be in a match: all of it, or all but the last or the first group.
CARD_PLACES = (r"^()(.*)()$", r"^()(.*)([ \-][0-9]+)$", r"^([0-9]+[ \-])(.*)()$")
#: Kinds in the order in which they are tried at a place.
KINDS = {"email": EMAIL, "secret": SECRET, "address": ADDRESS, "long_address": LONG_ADDRESS, "date": DATE, "account": ACCOUNT,
         "card": CARD, "number": NUMBER, "phone": PHONE}


def bind(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _draw(value: Column, turn: int, key: str) -> Column:
    """A keyed number below 2**48 for a whole number."""
    digest = F.sha2(F.concat(F.lit(f"{key}|{turn}|"), value.cast("string")), 256)
    return F.conv(F.substring(digest, 1, 12), 16, 10).cast("long")


def permute(number: Column, high: Column, low: Column, key: str) -> Column:
    """Permute the whole numbers from 0 to ``high * low`` - 1.

    A number is written as two digits with these bases. Each turn adds a keyed number, drawn from
    one digit, to the other, which can be undone with the key.
    """
    state = F.struct(F.floor((number - number % low) / low).cast("long").alias("a"), (number % low).alias("b"))
    for turn in range(TURNS):
        if turn % 2:
            step = lambda s, t=turn: F.struct(s["a"].alias("a"), ((s["b"] + _draw(s["a"], t, key)) % low).alias("b"))
        else:
            step = lambda s, t=turn: F.struct(((s["a"] + _draw(s["b"], t, key)) % high).alias("a"), s["b"].alias("b"))
        state = bind(state, step)
    return bind(state, lambda s: s["a"] * low + s["b"])


def luhn_sum(digits: Column, first_weight: int) -> Column:
    """The sum that makes card numbers valid; ``first_weight`` is that of the last digit."""
    worth = lambda x, i: bind(x.cast("int") * F.when(i % 2 == 0, first_weight).otherwise(3 - first_weight), lambda v: v - F.when(v > 9, 9).otherwise(0))
    places = F.filter(F.split(F.reverse(digits), ""), lambda x: x != "")
    return F.aggregate(F.transform(places, worth), F.lit(0), lambda total, x: total + x)


def fill_digits(shape: Column, digits: Column) -> Column:
    """Put digits one by one in the places of the digits of ``shape``."""
    return F.array_join(F.transform(F.split(shape, "[0-9]", -1), lambda part, i: F.concat(part, F.substring(digits, i + 1, F.lit(1)))), "")


def _only_digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _card_place(found: Column) -> Column:
    """What comes before, in and after the card number in a match; NULL if none in it is valid."""
    def is_valid(place: Column) -> Column:
        return F.length(_only_digits(place[1])).between(13, 19) & (luhn_sum(_only_digits(place[1]), 1) % 10 == 0)

    places = F.array(*[F.array(*[F.regexp_extract(found, place, k) for k in (1, 2, 3)]) for place in CARD_PLACES])
    return F.get(F.filter(places, is_valid), F.lit(0))


def _phone_place(found: Column) -> Column:
    """The country code stays (two digits, if nothing parts it); numbers without one are permuted whole."""
    code = F.regexp_extract(found, r"^(\+[0-9]{1,3}(?=[^0-9])|\+[0-9]{2})?", 1)
    return F.array(code, F.substring(found, F.length(code) + 1, F.length(found)), F.lit(""))


def account_remainder(text: Column) -> Column:
    """Remainder by 97 of an account number whose letters stand for 10 to 35."""
    code = lambda x: F.ascii(x) - F.when(x >= "A", 55).otherwise(48)
    return F.aggregate(F.filter(F.split(text, ""), lambda x: x != ""), F.lit(0),
                       lambda total, x: (total * F.when(x >= "A", 100).otherwise(10) + code(x)) % 97)


def _account_place(found: Column) -> Column:
    """NULL if the account number isn't valid."""
    moved = F.regexp_replace(F.replace(found, F.lit(" "), F.lit("")), "^(.{4})(.*)$", "$2$1")
    return F.when(account_remainder(moved) == 1, F.array(F.lit(""), found, F.lit("")))


def _with_check_digits(kind: Column, shape: Column, digits: Column) -> Column:
    """Digits for ``shape`` that are valid again after a change."""
    card = F.concat(digits, ((10 - luhn_sum(digits, 2) % 10) % 10).cast("string"))
    account = F.regexp_replace(F.replace(fill_digits(shape, F.concat(F.lit("00"), digits)), F.lit(" "), F.lit("")), "^(.{4})(.*)$", "$2$1")
    checked = F.concat(F.lpad((98 - account_remainder(account)).cast("string"), 2, "0"), digits)
    return F.when(kind == "card", card).when(kind == "account", checked).otherwise(digits)


def _day(found: Column) -> Column:
    return F.coalesce(*[F.try_to_date(found, form) for form in DATE_FORMS])


def _written_day(day: Column, found: Column) -> Column:
    """A day in the form of the date that it replaces."""
    two_digits = F.rlike(found, F.lit("^[0-9]{2}[/.][0-9]{2}[/.]"))
    full = lambda form: form if form == DATE_FORMS[0] else form.replace("M", "MM").replace("d", "dd")
    return F.coalesce(*[F.when(F.try_to_date(found, form).isNotNull(), F.when(two_digits, F.date_format(day, full(form))).otherwise(F.date_format(day, form)))
                        for form in DATE_FORMS])


def pseudonyms(found: Column, key: str) -> Column:
    """What replaces each piece of personal data in an array. Secrets are removed, not linked.

    All kinds share one permutation: each piece is first brought to a whole number and its bounds.
    """
    def with_kind(x: Column) -> Column:
        kind = F.coalesce(*[F.when(F.rlike(x, F.lit(f"^(?:{KINDS[k]})$")), k) for k in KINDS if k != "phone"], F.lit("phone"))
        return F.struct(x.alias("found"), kind.alias("kind"))

    def with_place(m: Column) -> Column:
        x, kind = m["found"], m["kind"]
        place = F.when(kind == "card", _card_place(x)).when(kind == "phone", _phone_place(x)).when(kind == "account", _account_place(x))
        return F.struct(x.alias("found"), kind.alias("kind"), place.when(kind == "number", F.array(F.lit(""), x, F.lit(""))).alias("place"))

    def with_digits(m: Column) -> Column:
        """Digits that stay in front, and up to 17 that change. Check digits are left out."""
        digits, kind = _only_digits(m["place"][1]), m["kind"]
        kept = F.when(kind == "card", F.substring(digits, 1, 1)).when(
            kind == "account", F.regexp_extract(digits, "^..(.*?).{0,16}$", 1)).otherwise("")
        changed = F.when(kind == "card", F.regexp_extract(digits, "^.(.*).$", 1)).when(
            kind == "account", F.regexp_extract(digits, "^...*?(.{0,16})$", 1)).otherwise(digits)
        return F.struct(*[m[c].alias(c) for c in ("found", "kind", "place")], kept.alias("kept"), changed.alias("digits"))

    def with_number(m: Column) -> Column:
        x, kind, size = m["found"], m["kind"], F.length(m["digits"])
        ten_to = lambda n: F.pow(F.lit(10.0), n).cast("long")
        whole = lambda n: F.lit(n).cast("long")
        address = F.aggregate(F.split(x, r"\."), whole(0), lambda total, part: total * 256 + part.cast("long"))
        day = F.datediff(_day(x), F.lit(FIRST_DAY)).cast("long")
        number = F.when(kind == "address", address).when(kind == "date", F.when(day < DAY_PARTS[0] * DAY_PARTS[1], day)).when(size > 1, m["digits"].cast("long"))
        high = F.when(kind == "address", whole(1 << 16)).when(kind == "date", whole(DAY_PARTS[0])).otherwise(ten_to(F.floor(size / 2)))
        low = F.when(kind == "address", whole(1 << 16)).when(kind == "date", whole(DAY_PARTS[1])).otherwise(ten_to(size - F.floor(size / 2)))
        return F.struct(m.alias("m"), number.alias("number"), high.alias("high"), low.alias("low"))

    def with_other(n: Column) -> Column:
        return F.struct(n["m"].alias("m"), permute(n["number"], n["high"], n["low"], key).alias("other"))

    def with_new_digits(n: Column) -> Column:
        m = n["m"]
        digits = F.concat(m["kept"], F.lpad(n["other"].cast("string"), F.length(m["digits"]), F.lit("0")))
        return F.struct(m.alias("m"), n["other"].alias("other"), _with_check_digits(m["kind"], m["place"][1], digits).alias("digits"))

    def written(n: Column) -> Column:
        x, kind, place, other = n["m"]["found"], n["m"]["kind"], n["m"]["place"], n["other"]
        drawn = lambda size: F.substring(F.sha2(F.concat(F.lit(f"{key}|"), F.substring_index(kind, "_", -1), F.lit("|"), F.lower(x)), 256), 1, size)
        address = F.concat_ws(".", *[(F.floor(other / (1 << k)) % 256).cast("string") for k in (24, 16, 8, 0)])
        new = (F.when(kind == "email", F.concat(F.lit("[email "), drawn(16), F.lit("]"))).when(kind == "secret", F.lit("[secret]"))
               .when(kind == "long_address", F.regexp_replace(F.concat(F.lit("fd"), drawn(30)), "(.{4})(?=.)", "$1:"))
               .when(other.isNull(), x).when(kind == "address", address)
               .when(kind == "date", _written_day(F.date_add(F.lit(FIRST_DAY), other.cast("int")), x))
               .otherwise(F.concat(place[0], fill_digits(place[1], n["digits"]), place[2])))
        return F.coalesce(new, x)

    for step in (with_kind, with_place, with_digits, with_number, with_other, with_new_digits, written):
        found = F.transform(found, step)
    return found


def hide_personal_data(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """Replace personal data in ``text`` and add ``n_replaced``, the number of changed places.

    Covered are e-mail and IP addresses, dates such as 1987-12-03, 12/03/1987 (read month first where
    both are possible) and 3.12.1987, card, international bank account, social security and telephone
    numbers, and passwords, tokens and access keys. NULL stays NULL, with 0 places. All other columns
    stay; a column ``n_replaced`` is replaced.
    """
    pattern = F.lit("|".join(f"(?:{p})" for p in KINDS.values()))
    source = F.col(text)
    any_digit = F.rlike(source, F.lit("[0-9@]|(?i:password|passwd|pwd|token|secret|key)[ \t]{0,3}[=:]"))
    spare = "_" * (1 + max(len(name) for name in docs.columns))  # longer than any column's name
    found, new = f"{spare}found", f"{spare}new"
    marked = docs.withColumn(found, F.when(any_digit, F.regexp_extract_all(source, pattern, F.lit(0)))).withColumn(
        new, pseudonyms(F.col(found), key))
    between = F.split(source, pattern, -1)
    filled = F.array_join(F.zip_with(between, F.array_append(new, F.lit("")), lambda a, b: F.concat(a, b)), "")
    changed = F.size(F.filter(F.zip_with(found, new, lambda a, b: a != b), lambda differs: differs))
    return marked.withColumns({text: F.when(F.size(found) > 0, filled).otherwise(source),
                               "n_replaced": F.when(F.size(found) > 0, changed).otherwise(0)}).drop(found, new)


def document_pseudonyms(spark: SparkSession, data_dir: str, key: str = "documents") -> DataFrame:
    """All documents with their personal data replaced. Set a ``key`` of your own and keep it safe."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return hide_personal_data(docs, key)
