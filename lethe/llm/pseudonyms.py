"""Format-preserving pseudonyms for personal data in texts.

These values are replaced by others of the same format:

* e-mail names and IPv4 addresses;
* phone numbers with a country code, North American ones, and national ones from 0 on;
* card numbers and IBANs with right check digits;
* AWS access keys, and secrets of 40 hexadecimal digits in either case;
* dates of digits with a four-digit year: year first with hyphens, day first with dots or
  slashes, month first with slashes where the day is past the 12th. Days and months may
  have one digit.

The replacement is a keyed permutation (a Feistel network), so equal values get equal
pseudonyms in every document, different values never get the same one, and only who has the
key can undo it. Card, phone and IBAN numbers are permuted without their separators, which
then return to their places, so the spellings of one number stay linked. Values that only look like a card number, an IBAN or a date, having wrong
check digits or no such day, stay.

Native expressions only; texts without such values are scanned once and passed on.
"""

from __future__ import annotations

import secrets
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lethe.llm.native import let
from lethe.plans.linked_copies import hidden

_OCTET = r"(?:25[0-5]|2[0-4]\d|1?\d?\d)"
EMAIL = r"(?<![\w.%+-])[\w.%+-]++@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+"
PHONE = r"\+\d{1,3}[ -]?(?:\(\d{1,4}\)[ -]?)?\d{2,4}(?:[ -]?\d{2,4}){1,3}(?!\d)"
ADDRESS = rf"(?<![\d.]){_OCTET}(?:\.{_OCTET}){{3}}(?!\.?\d)"
DATE = r"(?<!\d)(?:\d{4}-\d\d?-\d\d?|\d\d?\.\d\d?\.\d{4}|\d\d?/\d\d?/\d{4})(?!\d)"
NATIONAL = (
    r"(?<![\w./-])(?:\(\d{3}\) ?\d{3}[ .-]\d{4}|\d{3}-\d{3}-\d{4}|\d{3}\.\d{3}\.\d{4}"
    r"|0\d(?:[ .-]\d\d){4}|(?:\(0\d{1,4}\) ?|0\d{2,4}[ /-])\d{3,4}[ -]?\d{3,5})(?![\w-])"
)
#: Countries by the length of their IBANs.
IBAN_LENGTHS = {
    15: "NO",
    16: "BE",
    18: "DK FI FO GL NL",
    19: "MK SI",
    20: "AT BA EE KZ LT LU XK",
    21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA",
    23: "AE GI IL IQ TL",
    24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "PT ST",
    26: "IS TR",
    27: "FR GR IT MC MR SM",
    28: "AL AZ BY CY DO GT HU LB PL SV",
    29: "BR EG PS QA UA",
    30: "JO KW MU",
    31: "MT SC",
    32: "LC",
}
IBAN = "|".join(
    rf"\b(?:{countries.replace(' ', '|')})\d\d(?: ?[0-9A-Z]{{4}}){{{(length - 5) // 4}}} ?[0-9A-Z]{{{(length - 5) % 4 + 1}}}\b"
    for length, countries in IBAN_LENGTHS.items()
)
CARD = r"(?<![\d.])(?:\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})(?!\d)"
ACCESS_KEY = r"\bA[KS]IA[0-9A-Z]{16}\b"
SECRET = r"\b[0-9a-fA-F]{40}\b"
PERSONAL = "|".join((EMAIL, PHONE, ADDRESS, DATE, CARD, ACCESS_KEY, SECRET, IBAN, NATIONAL))

#: Formats and the texts that each one stands for; no text belongs to two.
DATE_FORMATS = {
    "yyyy-MM-dd": r"\d{4}-\d\d-\d\d",
    "dd.MM.yyyy": r"\d\d\.\d\d\.\d{4}",
    "dd/MM/yyyy": r"\d\d/(?:0\d|1[0-2])/\d{4}",
    "MM/dd/yyyy": r"\d\d/(?:1[3-9]|[23]\d)/\d{4}",
    "yyyy-M-d": r"\d{4}-(?:\d-\d\d?|\d\d-\d)",
    "d.M.yyyy": r"(?:\d\.\d\d?|\d\d\.\d)\.\d{4}",
    "d/M/yyyy": r"(?:\d/(?:\d|0\d|1[0-2])|\d\d/\d)/\d{4}",
    "M/d/yyyy": r"\d/(?:1[3-9]|[23]\d)/\d{4}",
}
#: Formats whose pseudonyms are such texts, whatever the day.
WHOLE_FORMATS = ("yyyy-MM-dd", "dd.MM.yyyy", "dd/MM/yyyy")
#: Steps within which a permuted day has the format's texts again; the chance of needing more is below 1e-16.
STEPS = 64
#: 400 years from here have 189 * 773 days.
FIRST_DAY = "1800-01-01"
ALPHABETS = ("0123456789", "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ")
HEX, UPPER_HEX, MIXED_HEX = ("0123456789abcdef",), ("0123456789ABCDEF",), ("0123456789", "abcdef", "ABCDEF")
#: Characters between the digits of a number, and country codes of one to three digits.
SEPARATORS = "[ ()./-]"
COUNTRY = r"^\+(?:1|7|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{3})"
#: An even number, after which both halves are back in their places.
ROUNDS = 8


def _spelled(value: Column, other: Callable[[Column], Column]) -> Column:
    """``other`` of a number without separators, with the separators of ``value`` where they were."""

    def add(state: Column, c: Column) -> Column:
        own = c.rlike(SEPARATORS)
        text = F.concat(state["text"], F.when(own, c).otherwise(F.substring(state["number"], state["next"], F.lit(1))))
        return F.struct(text.alias("text"), state["number"].alias("number"), (state["next"] + F.when(own, 0).otherwise(1)).alias("next"))

    return let(
        let(F.regexp_replace(value, SEPARATORS, ""), other),
        lambda number: F.aggregate(
            F.split(value, ""), F.struct(F.lit("").alias("text"), number.alias("number"), F.lit(1).alias("next")), add, lambda s: s["text"]
        ),
    )


def _digest(key: str | Column, step: Column, value: Column) -> Column:
    return F.sha2(F.concat_ws("\x00", F.lit(key), step.cast("string"), value.cast("string")), 256)


def _rounds(left: Column, right: Column, turn) -> Column:
    """Feistel network: ``turn`` changes one half by the other, then the halves swap."""
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(ROUNDS)),
        F.struct(left.alias("left"), right.alias("right")),
        lambda halves, step: F.struct(
            halves["right"].alias("left"), turn(halves["left"], halves["right"], step).alias("right")
        ),
    )


def permuted_text(value: Column, key: str | Column, alphabets: tuple[str, ...] = ALPHABETS) -> Column:
    """Another text of the same length with a character of the same alphabet at each place."""

    def turn(half: Column, other: Column, step: Column) -> Column:
        def moved(stream: Column) -> Column:
            def letter(c: Column, i: Column) -> Column:
                shift = F.conv(F.substring(stream, F.pmod(i, F.lit(21)) * 3 + 1, F.lit(3)), 16, 10).cast("int")
                out = c
                for letters in alphabets:
                    at = F.instr(F.lit(letters), c) - 1
                    out = F.when(
                        (c != "") & (at >= 0), F.substring(F.lit(letters), (at + shift) % len(letters) + 1, F.lit(1))
                    ).otherwise(out)
                return out

            return F.array_join(F.transform(F.split(half, ""), letter), "")

        return let(_digest(key, step, other), moved)

    middle = F.floor(F.length(value) / 2).cast("int")
    left, right = F.substring(value, F.lit(1), middle), F.substring(value, middle + 1, F.length(value))
    return let(_rounds(left, right, turn), lambda x: F.concat(x["left"], x["right"]))


def permuted_number(value: Column, key: str | Column, high: int, low: int) -> Column:
    """Another number below ``high * low``."""

    def turn(half: Column, other: Column, step: Column) -> Column:
        size = F.when(step % 2 == 1, high).otherwise(low)
        return F.pmod(half + F.conv(F.substring(_digest(key, step, other), 1, 12), 16, 10).cast("long"), size)

    value = value.cast("long")
    halves = _rounds(F.floor(value / low), value % low, turn)
    return let(halves, lambda x: x["left"] * low + x["right"])


def _card(value: Column, key: str | Column) -> Column:
    """Valid numbers get a valid number; its last digit follows from the others."""
    valid = lambda x: F.call_function("luhn_check", x)
    rest = permuted_text(F.substring(value, F.lit(1), F.length(value) - 1), key)
    checked = let(
        rest,
        lambda x: F.get(F.filter(F.transform(F.array(*map(F.lit, "0123456789")), lambda d: F.concat(x, d)), valid), F.lit(0)),
    )
    return F.when(valid(value), checked).otherwise(value)


def _date(value: Column, key: str | Column) -> Column:
    """Another day in the same format, permuted again until its text belongs to that format."""
    first = F.lit(FIRST_DAY).cast("date")
    moved = lambda day: permuted_number(day, key, 189, 773)

    def in_format(form: str, texts: str) -> Column:
        written = lambda day: F.date_format(F.date_add(first, day.cast("int")), form)

        def other(day: Column) -> Column:
            if form in WHOLE_FORMATS:
                return written(moved(day))
            again = lambda x, _: F.when(written(x).rlike(f"^{texts}$"), x).otherwise(moved(x))
            return written(F.aggregate(F.sequence(F.lit(1), F.lit(STEPS)), moved(day), again))

        day = F.datediff(F.try_to_date(value, form), first)
        return let(day, lambda x: F.when(x.between(0, 189 * 773 - 1), other(x)).otherwise(value))

    out = value
    for form, texts in DATE_FORMATS.items():
        out = F.when(value.rlike(f"^{texts}$"), in_format(form, texts)).otherwise(out)
    return out


def _iban(value: Column, key: str | Column) -> Column:
    """Valid numbers get a valid one of the same country; its check digits follow from the rest."""

    def rest_of_97(text: Column) -> Column:
        def more(rest: Column, c: Column) -> Column:
            code = F.ascii(c).cast("long")
            return F.when(c.rlike("[0-9]"), (rest * 10 + code - 48) % 97).when(c.rlike("[A-Z]"), (rest * 100 + code - 55) % 97).otherwise(rest)

        return F.aggregate(F.split(text, ""), F.lit(0).cast("long"), more)

    country, number = F.substring(value, 1, 2), F.substring(value, F.lit(5), F.length(value))
    check = lambda x: F.lpad((98 - rest_of_97(F.concat(x, country, F.lit("00")))).cast("string"), 2, "0")
    other = let(permuted_text(number, key), lambda x: F.concat(country, check(x), x))
    return F.when(rest_of_97(F.concat(number, F.substring(value, 1, 4))) == 1, other).otherwise(value)


def _address(value: Column, key: str | Column) -> Column:
    number = F.aggregate(F.split(value, r"\."), F.lit(0).cast("long"), lambda sum_, octet: sum_ * 256 + octet.cast("long"))
    octet = lambda x, shift: F.shiftright(x, shift).bitwiseAND(F.lit(255).cast("long")).cast("string")
    return let(
        permuted_number(number, key, 1 << 16, 1 << 16), lambda x: F.concat_ws(".", *(octet(x, s) for s in (24, 16, 8, 0)))
    )


def pseudonym(value: Column, key: str | Column) -> Column:
    """Pseudonym of one value found by ``PERSONAL``."""
    whole = lambda pattern: value.rlike(f"^(?:{pattern})$")
    name, place = F.substring_index(value, "@", 1), F.concat(F.lit("@"), F.substring_index(value, "@", -1))

    def phone(number: Column) -> Column:
        """Country code or leading zero stay."""
        head = F.regexp_extract(number, COUNTRY + "|^0?", 0)
        return F.concat(head, permuted_text(F.substring(number, F.length(head) + 1, F.length(number)), key))

    return (
        F.when(F.contains(value, F.lit("@")), F.concat(permuted_text(name, key), place))
        .when(F.startswith(value, F.lit("+")), _spelled(value, phone))
        .when(whole(ADDRESS), _address(value, key))
        .when(whole(DATE), _date(value, key))
        .when(whole("[0-9a-f]{40}"), permuted_text(value, key, HEX))
        .when(whole("[0-9A-F]{40}"), permuted_text(value, key, UPPER_HEX))
        .when(whole(SECRET), permuted_text(value, key, MIXED_HEX))
        .when(whole(ACCESS_KEY), F.concat(F.substring(value, 1, 4), permuted_text(F.substring(value, F.lit(5), F.lit(16)), key)))
        .when(whole(IBAN), _spelled(value, lambda number: _iban(number, key)))
        .when(whole(NATIONAL), _spelled(value, phone))
        .otherwise(_spelled(value, lambda number: _card(number, key)))
    )


def with_pseudonyms(docs: DataFrame, key: str | None = None, text: str = "text") -> DataFrame:
    """``docs`` with the personal values in ``text`` replaced; nulls and other columns stay.

    Without a ``key``, a new secret one is drawn: values are then linked within this result,
    and nobody can undo or repeat the pseudonyms.
    """
    whole = F.col(f"row.{text}")
    pieces = F.transform(
        F.split(whole, PERSONAL, -1),
        lambda gap, i: F.concat(gap, F.coalesce(pseudonym(F.get(F.col("found"), i), F.col("key")), F.lit(""))),
    )
    return (
        docs.select(F.struct("*").alias("row"), hidden(docs.sparkSession, key or secrets.token_hex(32)).alias("key"))
        .withColumn("found", F.regexp_extract_all(whole, F.lit(PERSONAL), F.lit(0)))
        .withColumn("text", F.when(F.size("found") > 0, F.array_join(pieces, "")).otherwise(whole))
        .select(*(F.col("text").alias(text) if name == text else F.col("row")[name].alias(name) for name in docs.columns))
    )


def pseudonymized_documents(spark: SparkSession, folder: str, key: str | None = None) -> DataFrame:
    """The ``documents`` table with pseudonyms in its texts."""
    return with_pseudonyms(spark.read.parquet(f"{folder}/documents.parquet"), key)
