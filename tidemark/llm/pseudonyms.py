"""Format-preserving pseudonyms for personal numbers and dates, with SQL functions only.

A value is permuted within its own format by a keyed Feistel network, so an equal value
gets an equal pseudonym in every document and the text keeps its shape: a card number
keeps its length and its valid (or invalid) check digit, a date stays a date, an address
stays an address. Bank account numbers (IBAN) keep their country, letters and valid check digits. Mail names and secret keys, which are no numbers, get a keyed hash.

Spelling doesn't break the link: a phone number gets the same pseudonym with and without its country code or marks between its
digits, and a long network address with and without its zeros. A run of digits without marks is only taken for a card number if
its check digit is valid, so time stamps and book numbers stay.

Who has the key can undo the permutation. It is part of the query's plan, so keep plans
and event logs as safe as the key.
"""

from __future__ import annotations

import datetime as dt
import secrets
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.sources.tables import read_table

KEY_SETTING = "spark.tidemark.pseudonymKey"
ROUNDS = 8

_ALONE = r"(?<![0-9+])(?<![0-9][ ./-])"  # not within a longer run of digit groups
_DAY = "(?:0?[1-9]|[12][0-9]|3[01])"
_DATES = [form for mark in (r"\.", "/", "-") for form in (f"{_DAY}{mark}{_DAY}{mark}(?:19|20)[0-9]{{2}}", f"(?:19|20)[0-9]{{2}}{mark}[01][0-9]{mark}[0-3][0-9]")]
_PHONES = [
    r"\+[0-9]{1,3}[ .-]?(?:\(0\)[ .-]?)?[0-9]{1,3}(?:[ .-][0-9]{2}){4}",  # +33 1 23 45 67 89
    r"\+[0-9]{1,3}[ .-]?[0-9]{2,3}[ .-][0-9]{3}(?:[ .-][0-9]{2}){2}",  # +34 91 123 45 67
    r"\+[0-9]{1,3}[ .-]?[0-9]{3}(?:[ .-][0-9]{2}){3}",  # +34 612 34 56 78
    r"\+[0-9]{1,3}[ .-]?(?:\(0\)[ .-]?)?(?:\([0-9]{1,5}\)|[0-9]{1,5})[ ./-]?[0-9]{3,8}(?:[ .-][0-9]{3,4})?",  # +49 (0)30 1234567
    _ALONE + r"\([0-9]{3}\) ?[0-9]{3}[ .-][0-9]{4}",  # (017) 555-7713
    _ALONE + r"[0-9]{3}(?:-[0-9]{3}-|\.[0-9]{3}\.)[0-9]{4}",  # 017-555-7713
    _ALONE + r"0[1-9](?:[ .-]?[0-9]{2}){4}",  # 01 23 45 67 89
    _ALONE + r"(?:\(0[1-9][0-9]{0,3}\) ?|0[1-9][0-9]{0,3}[ /-])(?:[0-9]{5,8}|[0-9]{3,4}[ -][0-9]{3,4})",  # 030 1234567, 020 7946 0958
    _ALONE + r"(?:[89][0-9] [0-9]{3}|[6-9][0-9]{2} [0-9]{2}) [0-9]{2} [0-9]{2}",  # 91 123 45 67, 612 34 56 78
]

#: Country codes of phone numbers: those of one and two digits; all others have three.
_COUNTRY = r"\+(?:[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|[0-9]{3})"
_HEX = "[0-9A-Fa-f]{1,4}"

#: What is looked for, by kind. Earlier kinds win where two begin at the same place.
PATTERNS = {
    "mail": r"(?<![A-Za-z0-9._%+-])[A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+",
    "secret": r"(?<![A-Za-z0-9])(?=[0-9]*[A-Fa-f])(?:[0-9a-f]{32,64}|[0-9A-F]{32,64})(?![A-Za-z0-9])",
    # Addresses in use begin with 2, 3 or fc to ff, which tells them from other text with colons.
    "long_address": r"(?<![A-Za-z0-9:.])(?=[23][0-9A-Fa-f]{3}:|[Ff][C-Fc-f][0-9A-Fa-f]{2}:)"
                    f"(?:(?:{_HEX}:){{7}}{_HEX}|(?:{_HEX}:){{1,6}}(?::{_HEX}){{1,6}}|(?:{_HEX}:){{1,7}}:)(?![A-Za-z0-9:])",
    "iban": r"(?<![A-Za-z0-9])(?=(?:[ A-Z]*[0-9]){10})[A-Z]{2}[0-9]{2} ?[A-Z0-9]{4}(?: ?(?=[A-Z]*[0-9])[A-Z0-9]{4}){1,6}(?: ?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
    "date": r"(?<![0-9-])(?<![0-9][./])(?:" + "|".join(_DATES) + r")(?![0-9-])(?![./][0-9])",
    "address": r"(?<![0-9.])(?:[0-9]{1,3}\.){3}[0-9]{1,3}(?!\.?[0-9])",
    "phone": r"\+[0-9]{1,3}[ .-]?(?:\([0-9]{2,4}\)|[0-9]{2,4})[ .-]?[0-9]{3,4}[ .-]?[0-9]{3,4}(?![0-9])|(?:" + "|".join(_PHONES) + ")(?![0-9])",
    "social": r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
    "card": r"(?<![0-9])(?:[0-9]{4}[ -][0-9]{4}[ -][0-9]{4}[ -][0-9]{4}|[0-9]{4}[ -][0-9]{6}[ -][0-9]{4,5}|[0-9]{13,19})(?![0-9])",
}
ANY = "|".join(PATTERNS.values())

#: 73,050 days from 1900-01-01 to 2100-01-01, as a grid for the permutation.
FIRST_DAY, DAYS = dt.date(1900, 1, 1), (150, 487)


def let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def feistel(high: Column, low: Column, high_size: Column, low_size: Column, label: Column, use: Callable[[Column, Column], Column]) -> Column:
    """Permute a pair ``(high, low)`` of the grid ``high_size`` by ``low_size``, with a keyed hash in each round, and use the result."""
    def step(state: Column, turn: Column) -> Column:
        digest = F.sha2(F.concat_ws("|", label, turn, state["b_size"], state["b"]).cast("binary"), 256)
        shift = F.conv(F.substring(digest, 1, 15), 16, 10).cast("long")
        return F.struct(state["b"].alias("a"), F.pmod(state["a"] + F.pmod(shift, state["a_size"]), state["a_size"]).alias("b"),
                        state["b_size"].alias("a_size"), state["a_size"].alias("b_size"))

    start = F.struct(*[v.cast("long").alias(n) for v, n in ((high, "a"), (low, "b"), (high_size, "a_size"), (low_size, "b_size"))])
    return let(F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), start, step), lambda end: use(end["a"], end["b"]))


def permute_digits(digits: Column, label: Column) -> Column:
    """Permute the strings of as many decimal digits (2 to 36)."""
    def halves(d: Column) -> Column:
        left = F.floor(F.length(d) / 2).cast("int")
        right = F.length(d) - left
        return feistel(F.substr(d, F.lit(1), left), F.substr(d, left + 1, right), F.rpad(F.lit("1"), left + 1, F.lit("0")), F.rpad(F.lit("1"), right + 1, F.lit("0")),
                       label, lambda a, b: F.concat(F.lpad(a.cast("string"), left, F.lit("0")), F.lpad(b.cast("string"), right, F.lit("0"))))

    return let(digits, halves)


def check_sum(payload: Column) -> Column:
    """The Luhn check digit of a string of digits."""
    def weighed(i: Column) -> Column:
        digit = F.substr(payload, F.length(payload) - i + 1, F.lit(1)).cast("int") * (1 + i % 2)
        return digit - F.when(digit > 9, 9).otherwise(0)

    total = F.aggregate(F.sequence(F.lit(1), F.length(payload)), F.lit(0), lambda s, i: s + weighed(i))
    return F.pmod(-total, F.lit(10))


def _refill(value: Column, digits: Column) -> Column:
    """``value`` with its digits replaced, in order, by ``digits``."""
    def put(state: Column, character: Column) -> Column:
        is_digit = character.rlike("[0-9]")
        return F.struct(F.concat(state["out"], F.when(is_digit, F.substring(state["left"], 1, 1)).otherwise(character)).alias("out"),
                        F.when(is_digit, F.substr(state["left"], F.lit(2), F.length(state["left"]))).otherwise(state["left"]).alias("left"))

    return F.aggregate(F.split(value, ""), F.struct(F.lit("").alias("out"), digits.alias("left")), put)["out"]


def _card(value: Column, label: Column) -> Column:
    """Permute all digits but the last, which keeps its distance from the valid check digit."""
    def complete(digits: Column, payload: Column, moved: Column) -> Column:
        offset = F.substr(digits, F.length(digits), F.lit(1)).cast("int") - check_sum(payload)
        return F.concat(moved, F.pmod(check_sum(moved) + offset, F.lit(10)).cast("string"))

    moved = _refill(value, let(F.regexp_replace(value, "[^0-9]", ""), lambda digits: let(F.substr(digits, F.lit(1), F.length(digits) - 1), lambda payload: let(
        permute_digits(payload, label), lambda moved: complete(digits, payload, moved)))))
    # Of the cards with 13 digits all begin with 4; book and article numbers have as many.
    is_card = value.rlike("[ -]") | (F.call_function("luhn_check", value) & ((F.length(value) > 13) | value.startswith("4")))
    return F.when(is_card, moved).otherwise(value)


def _iban(value: Column, label: Column) -> Column:
    """Permute the digits after the check digits, which keep their distance from the valid ones."""
    def valid_check(account: Column, country: Column) -> Column:
        def add(rest: Column, character: Column) -> Column:
            code = F.ascii(character)
            return F.when(code < 58, (rest * 10 + code - 48) % 97).otherwise((rest * 100 + code - 55) % 97)

        return 98 - F.aggregate(F.split(F.concat(F.regexp_replace(account, " ", ""), country, F.lit("00")), ""), F.lit(0), add)

    country, account = F.substring(value, 1, 2), F.substr(value, F.lit(5), F.length(value))
    moved = _refill(account, permute_digits(F.regexp_replace(account, "[^0-9]", ""), label))
    offset = F.substring(value, 3, 2).cast("int") - valid_check(account, country)
    return let(moved, lambda m: F.concat(country, F.lpad((F.pmod(valid_check(m, country) + offset - 2, F.lit(97)) + 2).cast("string"), 2, "0"), m))


def _date(value: Column, label: Column) -> Column:
    """Permute a date and write it in the same order, with the same marks. Days come before months where both orders are possible."""
    def ordered(parts: Column, use: Callable[[Column, Column, Column], Column], back: bool) -> Column:
        year_first, month_first = F.length(given[0]) == 4, given[1].cast("int") > 12
        day_first = (parts[2], parts[1], parts[0])
        return F.when(year_first, use(parts[0], parts[1], parts[2])) \
            .when(month_first, use(parts[1], parts[2], parts[0]) if back else use(parts[2], parts[0], parts[1])).otherwise(use(*day_first))

    given, mark = F.split(value, "[./-]"), F.regexp_extract(value, "[./-]", 0)
    iso = ordered(given, lambda year, month, day: F.concat_ws("-", year, F.lpad(month, 2, "0"), F.lpad(day, 2, "0")), back=False)
    day = F.datediff(F.try_to_timestamp(iso, F.lit("yyyy-MM-dd")).cast("date"), F.lit(FIRST_DAY))
    moved = let(day, lambda d: feistel(F.floor(d / DAYS[1]), d % DAYS[1], F.lit(DAYS[0]), F.lit(DAYS[1]), label,
                                       lambda row, column: F.date_add(F.lit(FIRST_DAY), (row * DAYS[1] + column).cast("int")).cast("string")))
    written = let(F.split(moved, "-"), lambda parts: ordered(parts, lambda a, b, c: F.concat(a, mark, b, mark, c), back=True))
    short = F.length(value) < 10  # days and months without leading zeros
    return F.coalesce(F.when(short, F.regexp_replace(written, r"(?<![0-9])0", "")).otherwise(written), value)


def _address(value: Column, label: Column) -> Column:
    def quads(high: Column, low: Column) -> Column:
        return F.concat_ws(".", *[n.cast("long").cast("string") for half in (high, low) for n in (F.floor(half / 256), half % 256)])

    return let(F.transform(F.split(value, r"\."), lambda p: p.cast("int")), lambda p: F.when(F.forall(p, lambda n: n < 256), feistel(
        p[0] * 256 + p[1], p[2] * 256 + p[3], F.lit(65536), F.lit(65536), label, quads)).otherwise(value))


def _long_address(value: Column, label: Column) -> Column:
    """Permute all groups but the first, which tells the kind of address, and write them in full."""
    def groups(part: Column) -> Column:
        return F.transform(F.filter(F.split(part, ":"), lambda g: g != ""), lambda g: F.lpad(F.lower(g), 4, "0"))

    def number(digits: Column) -> Column:
        return F.conv(digits, 16, 10).cast("long")

    def write(high: Column, low: Column) -> Column:
        return F.regexp_replace(F.concat(*[F.lpad(F.lower(F.conv(n.cast("string"), 10, 16)), 14, "0") for n in (high, low)]), "(.{4})", ":$1")

    def permuted(digits: Column) -> Column:
        half = F.lit(1 << 56)
        return F.concat(F.substring(digits, 1, 4), feistel(number(F.substring(digits, 5, 14)), number(F.substring(digits, 19, 14)), half, half, label, write))

    head, tail = groups(F.substring_index(value, "::", 1)), groups(F.when(value.contains("::"), F.substring_index(value, "::", -1)).otherwise(""))
    given = F.size(head) + F.size(tail)
    digits = F.concat(F.array_join(head, ""), F.repeat(F.lit("0000"), 8 - given), F.array_join(tail, ""))
    return F.when(given <= F.when(value.contains("::"), 7).otherwise(8), let(digits, permuted)).otherwise(value)


def pseudonym(value: Column, key: str) -> Column:
    """The pseudonym of one found value. What only looks like a date, an address or a card number stays as it is."""
    def label(kind: str) -> Column:
        return F.lit(f"{key}|{kind}")

    hidden = F.sha2(F.concat_ws("|", label("text"), F.lower(value)).cast("binary"), 256)
    secret = F.substr(hidden, F.lit(1), F.length(value))
    country = F.regexp_extract(value, "^" + _COUNTRY + r"(?:[ .-]?\(0\))?|^\(?0", 0)
    rest = F.substr(value, F.length(country) + 1, F.length(value))
    kind = {name: value.rlike(f"^(?:{pattern})$") for name, pattern in PATTERNS.items()}
    return F.when(kind["mail"], F.concat(F.substring(hidden, 1, 16), F.lit("@mail.invalid"))) \
        .when(kind["secret"], F.when(value.rlike("[A-F]"), F.upper(secret)).otherwise(secret)) \
        .when(kind["long_address"], _long_address(value, label("long address"))) \
        .when(kind["iban"], _iban(value, label("iban"))) \
        .when(kind["date"], _date(value, label("date"))).when(kind["address"], _address(value, label("address"))) \
        .when(kind["phone"], F.concat(country, _refill(rest, permute_digits(F.regexp_replace(rest, "[^0-9]", ""), label("phone"))))) \
        .when(kind["social"], _refill(value, permute_digits(F.regexp_replace(value, "[^0-9]", ""), label("social")))) \
        .otherwise(_card(value, label("card")))


def pseudonymize(docs: DataFrame, key: str, text: str = "text") -> DataFrame:
    """``docs`` with personal values in ``text`` replaced; other columns, and rows without such values, stay.

    Null stays null. Text between the values is never changed. Repeated rows stay and get equal pseudonyms."""
    body = F.col(text)
    found = F.regexp_extract_all(body, F.lit(ANY), F.lit(0))
    between = F.split(body, ANY, -1)
    replaced = F.concat(F.array(F.lit("")), F.transform(found, lambda v: pseudonym(v, key)))
    joined = F.array_join(F.zip_with(replaced, between, lambda value, gap: F.concat(value, gap)), "")
    return docs.withColumn(text, F.when(body.rlike("[0-9@]|::") & body.rlike(ANY), joined).otherwise(body))


def pseudonym_key(spark: SparkSession) -> str:
    """The key in the setting ``spark.tidemark.pseudonymKey``. Where there is none, a new random key: equal values
    are then linked within this call only, and nobody can undo the pseudonyms."""
    return spark.conf.get(KEY_SETTING, None) or secrets.token_hex(32)


def document_pseudonyms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's id and its text with personal numbers, dates, mail names and keys replaced, under :func:`pseudonym_key`."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return pseudonymize(docs, pseudonym_key(spark))
