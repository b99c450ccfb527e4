"""Pseudonyms for personal data that keep its format.

Card numbers, phone numbers, network addresses and dates are validated and then
permuted within their own format by a keyed Feistel network: a bijection, so
equal values stay equal across documents and different ones stay different. Mail
addresses get a keyed name, and secrets such as passwords and access keys are
blanked. All of it is native SQL expressions.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

_NOT_INSIDE = r"(?<![\p{L}\p{N}._%+-])"
#: What is looked for, most specific first.
PATTERNS = {
    "email": _NOT_INSIDE + r"[\p{L}\p{N}._%+-]++@[\p{L}\p{N}-]++(?:\.[\p{L}\p{N}-]++)+",
    "access_key": r"(?<![A-Za-z0-9])(?:AKIA|ASIA)[0-9A-Z]{16}(?![A-Za-z0-9])",
    "secret": r"(?i:(?<![a-z0-9])(?:password|passwd|pwd|token|secret|api_?key)\s{0,3}[=:]\s{0,3}[\x22']?[^\s\x22']{8,}+[\x22']?)",
    "address": r"(?<![\d.])(?:(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)\.){3}(?:25[0-5]|2[0-4]\d|1\d\d|[1-9]?\d)(?!\.?\d)",
    "date": r"(?<![\d/-])(?:(?:19|20)\d\d-\d\d-\d\d|\d\d/\d\d/(?:19|20)\d\d)(?![\d/-])",
    # With a country code or brackets, or as written within a country: 030 1234 5678, 988 555 2485, 91-1234-5678.
    # Neither a run of years nor the end of a number with thousands separators.
    "phone": r"(?<![\p{L}\p{N}+])(?!\(?(?:19|20)\d\d\)?[ .-]{1,2}(?:19|20)\d\d[ .-](?:19|20)\d\d)(?!(?<=\d[ .,])\d{3}[ .]\d{3}[ .]\d{3}(?!\d))"
    r"(?:\+\d{1,3}[ .-]?(?:\(\d{2,4}\) ?|\d{2,4}[ .-])\d{3,4}[ .-]\d{3,4}|\(\d{2}\) ?\d{3,4}[ .-]\d{4}|\(\d{3,4}\) ?\d{3,4}[ .-]\d{3,4}"
    r"|0\d{1,3}[ .-]\d{3,4}[ .-]\d{3,4}|[2-9]\d\d[ .-][2-9]\d\d[ .-]\d{4}|\d{2,4}-\d{3,4}-\d{3,4})(?![\p{L}\p{N}]|-\d)",
}
_CARD_START, _CARD_END = r"(?<![\p{L}\p{N}]|\p{L}-)", r"(?![\p{L}\p{N}])"
#: An unbroken run of digits, or the groups that cards are printed in. No grouped card begins with a year.
_CARD = r"\d{13,19}|(?!(?:19|20)\d\d[ -])\d{4}(?:(?:[ -]\d{4}){3}(?:[ -]\d{3})?|[ -]\d{6}[ -]\d{4,5})|\d{6}[ -]\d{13}"
_ROUNDS = 8
_FIRST_DAY, _DAYS = "1900-01-01", (17, 4297)


def _feistel(key: Column, kind: str, left: Column, right: Column, left_size: Column, right_size: Column) -> Column:
    """Permute pairs of numbers below the two sizes; returns a struct of a and b."""

    def share(step: Column, other: Column) -> Column:
        drawn = F.sha2(F.concat_ws("|", key, F.lit(kind), left_size.cast("string"), step.cast("string"), other.cast("string")), 256)
        return F.conv(F.substring(drawn, 1, 15), 16, 10).cast("long")

    def step(s: Column, k: Column) -> Column:
        return F.when(
            k % 2 == 1, F.struct(((s["a"] + share(k, s["b"]) % left_size) % left_size).alias("a"), s["b"].alias("b"))
        ).otherwise(F.struct(s["a"].alias("a"), ((s["b"] + share(k, s["a"]) % right_size) % right_size).alias("b")))

    start = F.struct(left.cast("long").alias("a"), right.cast("long").alias("b"))
    return F.aggregate(F.array(*map(F.lit, range(1, _ROUNDS + 1))), start, step)


def _permuted_digits(key: Column, kind: str, digits: Column) -> Column:
    """Permute strings of 4 to 30 digits among those of the same length."""
    n_left = F.floor(F.length(digits) / 2).cast("int")
    n_right = F.length(digits) - n_left
    size = lambda n: F.rpad(F.lit("1"), n + 1, "0").cast("long")
    new = _feistel(key, kind, F.substring(digits, F.lit(1), n_left), F.substring(digits, n_left + 1, n_right), size(n_left), size(n_right))
    return F.concat(F.lpad(new["a"].cast("string"), n_left, "0"), F.lpad(new["b"].cast("string"), n_right, "0"))


def _luhn_sum(digits: Column) -> Column:
    """Luhn sum of digits that stand before a check digit."""
    n = F.length(digits)
    worth = F.transform(
        F.sequence(F.lit(1), n),
        lambda i: F.when((n - i) % 2 == 0, F.substring(digits, i, F.lit(1)).cast("int") * 2 - F.when(F.substring(digits, i, F.lit(1)).cast("int") > 4, 9).otherwise(0)).otherwise(F.substring(digits, i, F.lit(1)).cast("int")),
    )
    return F.aggregate(worth, F.lit(0), lambda a, b: a + b)


def _cards(text: Column) -> Column:
    """All card numbers with a right check digit, as written, joined by bars.

    Candidates may overlap, so that a number beside a card never hides it. Of
    four groups of four and one of three, the last may be a security code.
    """
    found = F.regexp_extract_all(text, F.lit(rf"(?=\d){_CARD_START}(?=({_CARD}){_CARD_END})"), F.lit(1))
    forms = F.array_distinct(F.flatten(F.transform(found, lambda c: F.array(F.substring(c, 1, 19), c))))

    def valid(form: Column) -> Column:
        digits = F.regexp_replace(form, r"\D", "")
        return (_luhn_sum(F.substring(digits, F.lit(1), F.length(digits) - 1)) + F.substring(digits, -1, 1).cast("int")) % 10 == 0

    return F.array_join(F.filter(forms, valid), "|")


def _searched(cards: Column) -> Column:
    """The pattern of all personal data of a text with these cards; no phone number reaches into a card."""
    *others, phone = PATTERNS.values()
    start = F.concat(F.lit("(?!(?:"), cards, F.lit(rf"){_CARD_END})\d{{"))
    with_cards = F.concat(F.lit("|".join(others) + f"|{_CARD_START}(?:"), cards, F.lit(f"){_CARD_END}|"), F.replace(F.lit(phone), F.lit(r"\d{"), start))
    return F.when(cards == "", F.lit("|".join(PATTERNS.values()))).otherwise(with_cards)


def _in_form(form: Column, digits: Column) -> Column:
    """Put new digits in the places of the old ones, from the last backwards."""
    n_kept = F.length(F.regexp_replace(form, r"\D", "")) - F.length(digits)
    fill = lambda i: F.length(F.regexp_replace(F.substring(form, F.lit(1), i), r"\D", "")) - n_kept
    place = lambda i: F.when(
        F.substring(form, i, F.lit(1)).rlike(r"\d") & (fill(i) > 0), F.substring(digits, fill(i), F.lit(1))
    ).otherwise(F.substring(form, i, F.lit(1)))
    return F.array_join(F.transform(F.sequence(F.lit(1), F.length(form)), place), "")


def _pseudonym(found: Column, key: Column) -> Column:
    digits = F.regexp_replace(found, r"\D", "")
    whole = lambda kind: found.rlike(f"^(?:{PATTERNS[kind]})$")

    mail = F.concat(F.lit("user-"), F.substring(F.sha2(F.concat_ws("|", key, F.lit("mail"), F.lower(found)), 256), 1, 16), F.lit("@example.invalid"))

    octets = F.split(found, r"\.")
    pair = lambda i: F.element_at(octets, i).cast("long") * 256 + F.element_at(octets, i + 1).cast("long")
    host = _feistel(key, "address", pair(1), pair(3), F.lit(65536), F.lit(65536))
    address = F.aggregate(
        F.array(host), F.lit(""), lambda _, h: F.concat_ws(".", F.floor(h["a"] / 256), h["a"] % 256, F.floor(h["b"] / 256), h["b"] % 256)
    )

    dashed = found.contains("-")
    # A date that could be read both ways is day-first.
    month_first = F.substring(found, 4, 2).try_cast("int") > 12
    form = lambda value: F.when(dashed, value("yyyy-MM-dd")).when(month_first, value("MM/dd/yyyy")).otherwise(value("dd/MM/yyyy"))
    day = form(lambda pattern: F.try_to_timestamp(found, F.lit(pattern))).cast("date")
    since = F.datediff(day, F.lit(_FIRST_DAY).cast("date"))
    moved = _feistel(key, "date", F.floor(since / _DAYS[1]), since % _DAYS[1], F.lit(_DAYS[0]), F.lit(_DAYS[1]))
    new_day = F.date_add(F.lit(_FIRST_DAY).cast("date"), (moved["a"] * _DAYS[1] + moved["b"]).cast("int"))
    date = F.when(day.isNull(), found).otherwise(form(lambda pattern: F.date_format(new_day, pattern)))

    country = F.length(F.regexp_replace(F.regexp_extract(found, r"^\+\d{1,3}", 0), r"\D", ""))
    phone = _in_form(found, _permuted_digits(key, "phone", F.substring(digits, country + 1, F.length(digits) - country)))

    body = F.substring(digits, F.lit(1), F.length(digits) - 1)
    new_body = _permuted_digits(key, "card", body)
    checked = F.aggregate(F.array(new_body), F.lit(""), lambda _, b: F.concat(b, ((10 - _luhn_sum(b) % 10) % 10).cast("string")))
    card = _in_form(found, checked)

    return (
        F.when(whole("email"), mail)
        .when(whole("access_key") | whole("secret"), F.lit("[secret]"))
        .when(whole("address"), address)
        .when(whole("date"), date)
        .when(whole("phone"), phone)
        .otherwise(card)
    )


def _hidden(spark: SparkSession, key: str) -> Column:
    """The key as the result of a subquery: plans, and so event logs, show the query but not its value."""
    return spark.sql("SELECT key FROM VALUES (:key) AS given (key)", args={"key": key}).scalar()


def with_pseudonyms(docs: DataFrame, key: str, text_col: str = "text") -> DataFrame:
    """Replace personal data in whole texts; every row and other column stays.

    Numbers that fail validation (a card number with a wrong check digit, an
    impossible date) are not personal data and stay as they are. Dates keep the
    order of day and month. Null and empty texts stay null and empty. The same
    ``key`` gives the same pseudonyms in every run; without it they cannot be
    traced back, and it does not appear in the plan.
    """
    text = F.col(text_col)
    secret = f"_secret_{uuid.uuid4().hex}"

    def replaced(every: Column) -> Column:
        new = F.transform(F.regexp_extract_all(text, every, F.lit(0)), lambda found: _pseudonym(found, F.col(secret)))
        return F.array_join(F.zip_with(F.split(text, every, -1), new, lambda a, b: F.concat(a, F.coalesce(b, F.lit("")))), "")

    # Arrays of one element, so that the cards and the pattern are found once per text.
    patterns = F.transform(F.array(_cards(text)), _searched)
    new_text = F.when(text.rlike(r"[@\d]|(?i:password|passwd|pwd|token|secret|api_?key|akia|asia)"), F.transform(patterns, replaced)[0]).otherwise(text)
    return docs.withColumn(secret, _hidden(docs.sparkSession, key)).withColumn(text_col, new_text).drop(secret)
