"""Pseudonyms for personal data that keep its format and link equal values."""

from __future__ import annotations

import datetime
import hashlib
import re
import string
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonewise.llm.columns import pack, unpack
from zonewise.session import ship_package

ROUNDS = 8
FIRST_DAY, LAST_DAY = datetime.date(1900, 1, 1).toordinal(), datetime.date(2099, 12, 31).toordinal()
#: Characters trade places with others of their own class only.
CLASSES = (string.digits, string.ascii_lowercase, string.ascii_uppercase)


def permute(value: int, size: int, key: bytes, valid: Callable[[int], bool] = lambda _: True) -> int:
    """A keyed permutation of the valid numbers below ``size``, by a Feistel network.

    Results that are out of range or not valid are permuted again, which ends
    at the latest when the cycle returns to ``value``.
    """
    left_size = max(2, int(size**0.5) if size < 2**52 else 1 << (size.bit_length() // 2))
    right_size = -(-size // left_size)
    while True:
        left, right, a, b = value // right_size, value % right_size, left_size, right_size
        for turn in range(ROUNDS):
            mixed = hashlib.blake2b(f"{turn}:{size}:{right}".encode(), key=key, digest_size=32).digest()
            left, right, a, b = right, (left + int.from_bytes(mixed)) % a, b, a
        value = left * right_size + right
        if value < size and valid(value):
            return value


def permute_text(text: str, key: bytes, valid: Callable[[str], bool] = lambda _: True) -> str:
    """Letters and digits permuted within their classes; all else stays in place."""
    kinds = [next((k for k in CLASSES if c in k), None) for c in text]

    def number(of: str) -> int:
        out = 0
        for c, kind in zip(of, kinds):
            out = out * len(kind) + kind.index(c) if kind else out
        return out

    def spelled(value: int) -> str:
        out = []
        for c, kind in zip(reversed(text), reversed(kinds)):
            if kind:
                value, at = divmod(value, len(kind))
                c = kind[at]
            out.append(c)
        return "".join(reversed(out))

    size = 1
    for kind in kinds:
        size *= len(kind) if kind else 1
    return spelled(permute(number(text), size, key, lambda v: valid(spelled(v)))) if size > 1 else text


def luhn_digit(digits: str) -> str:
    """The check digit that belongs after ``digits``."""
    doubled = [int(d) * 2 if i % 2 == 0 else int(d) for i, d in enumerate(reversed(digits))]
    return str(-sum(d - 9 if d > 9 else d for d in doubled) % 10)


def _in_place(text: str, digits: str) -> str:
    """``text`` with its digits replaced one by one."""
    new = iter(digits)
    return "".join(next(new) if c.isdigit() else c for c in text)


def _card(text: str, key: bytes) -> str | None:
    digits = re.sub(r"\D", "", text)
    if luhn_digit(digits[:-1]) != digits[-1]:
        return None
    body = permute_text(digits[1:-1], key)  # the first digit names the kind of card
    return _in_place(text, digits[0] + body + luhn_digit(digits[0] + body))


def _iban(text: str, key: bytes) -> str | None:
    def rest(code: str) -> int:
        return int("".join(str(int(c, 36)) for c in code)) % 97

    code = text.replace(" ", "")
    if rest(code[4:] + code[:4]) != 1:
        return None
    body = permute_text(code[4:], key)
    new = iter(code[:2] + f"{98 - rest(body + code[:2] + '00'):02d}" + body)
    return "".join(c if c == " " else next(new) for c in text)


def _phone(text: str, key: bytes) -> str | None:
    digits = re.sub(r"\D", "", text)
    if not 8 <= len(digits) <= 15:
        return None
    if digits[0] == "1" and len(digits) == 11:  # neither area code nor exchange starts with 0 or 1

        def dialled(d: str) -> bool:
            return d[0] > "1" and d[3] > "1"

        return _in_place(text, "1" + permute_text(digits[1:], key, dialled)) if dialled(digits[1:]) else None
    return _in_place(text, digits[:2] + permute_text(digits[2:], key))


def _address(text: str, key: bytes) -> str | None:
    parts = [int(x) for x in text.split(".")]
    if max(parts) > 255:
        return None
    value = permute(int.from_bytes(bytes(parts)), 2**32, key)
    return ".".join(str(b) for b in value.to_bytes(4))


def _social(text: str, key: bytes) -> str | None:
    def issued(d: str) -> bool:
        return d[:3] not in ("000", "666") and d[0] != "9" and d[4:6] != "00" and d[7:] != "0000"

    return permute_text(text, key, issued) if issued(text) else None


def _date(text: str, key: bytes) -> str | None:
    mark = next(c for c in text if not c.isdigit())
    orders = {"-": ["%Y-%m-%d"], ".": ["%d.%m.%Y"], "/": ["%m/%d/%Y", "%d/%m/%Y"]}[mark]
    for order in orders:
        try:
            day = datetime.datetime.strptime(text, order).date().toordinal()
        except ValueError:
            continue
        if FIRST_DAY <= day <= LAST_DAY:
            new = permute(day - FIRST_DAY, LAST_DAY - FIRST_DAY + 1, key)
            return datetime.date.fromordinal(new + FIRST_DAY).strftime(order)
    return None


def _email(text: str, key: bytes) -> str:
    name, _, host = text.partition("@")
    return f"{permute_text(name, key)}@{host}"


def _secret(text: str, key: bytes) -> str:
    at = re.match(r"\w+\s*[=:]\s*[\"']?", text).end()
    return text[:at] + permute_text(text[at:], key)


#: Kind, pattern, and what gives the pseudonym, or None for what is not valid.
KINDS = (
    ("email", r"(?<![\w.%+-])[\w.%+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", _email),
    ("secret", r"(?<!\w)(?:password|passwd|token|secret|api_key)\s?[=:]\s?[\"']?[A-Za-z0-9+/_-]{8,}", _secret),
    ("access_key", r"(?<!\w)AKIA[A-Z0-9]{16}(?!\w)", lambda t, key: "AKIA" + permute_text(t[4:], key)),
    ("iban", r"(?<!\w)[A-Z]{2}\d\d(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?(?!\w)", _iban),
    ("phone", r"(?<!\w)\+\d[\d ().-]{6,18}\d(?!\w)", _phone),
    ("date", r"(?<![\w.-])(?:\d{4}-\d\d-\d\d|\d\d\.\d\d\.\d{4}|\d\d/\d\d/\d{4})(?![\w-])", _date),
    ("social_number", r"(?<![\w-])\d{3}-\d\d-\d{4}(?![\w-])", _social),
    ("ip_address", r"(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?!\w|\.\d)", _address),
    ("card", r"(?<![\w-])\d(?:[ -]?\d){12,18}(?![\w-])", _card),
)
PATTERN = re.compile("|".join(f"(?P<{kind}>{pattern})" for kind, pattern, _ in KINDS), re.ASCII)
MARKS = re.compile(r"[0-9@]|[=:] ?[\"']?\w")
PSEUDONYMISERS = {kind: new for kind, _, new in KINDS}


#: What a value looks like that is only a part of a match: card numbers have
#: groups of four or more digits but for the last, so that rows of small numbers are none.
PARTS = {
    "card": re.compile(r"(?=(?:\D?\d){13,19}$)\d{4,}(?:[ -]\d{4,})*(?:[ -]\d{1,3})?", re.ASCII),
    "iban": re.compile(KINDS[3][1], re.ASCII),
    "phone": re.compile(r"\+\d[\d ().-]{6,18}\d", re.ASCII),
}
#: Characters of an account number, by country.
IBAN_SIZES = {
    country: size
    for size, countries in {
        15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK",
        21: "CH HR LI LV", 22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL",
        24: "AD CZ ES MD PK RO SA SE SK TN VG", 25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM",
        28: "AL AZ BY CY DO GT HU LB NI PL SV", 29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
    }.items()
    for country in countries.split()
}


def _ends(kind: str, text: str, within: bool) -> Iterator[int]:
    """Where a value at the start of ``text`` may end, likeliest first.

    A pattern also takes what follows a number after a blank, such as a card's
    expiry month. ``within`` tells that ``text`` starts inside an earlier match.
    """
    blanks = [i for i, c in enumerate(text) if c == " "]
    size = IBAN_SIZES.get(text[:2]) if kind == "iban" else None
    usual = (15 if text[:2] in ("34", "37") else 16) if kind == "card" else size
    yield from (i for i in blanks if sum(c.isalnum() for c in text[:i]) == usual and PARTS[kind].fullmatch(text, 0, i))
    if not within or kind not in PARTS or PARTS[kind].fullmatch(text):
        yield len(text)
    if kind in PARTS and not size and (kind != "phone" or sum(c.isdigit() for c in text) > 15):
        yield from (i for i in reversed(blanks) if PARTS[kind].fullmatch(text, 0, i))


def pseudonymise(text: str, key: bytes) -> tuple[str, list[str]]:
    """``text`` with pseudonyms, and the kind of each value replaced.

    Where a match fails its check, its shorter beginnings are tried, then what
    starts later in it.
    """
    kinds: list[str] = []
    if not MARKS.search(text):
        return text, kinds
    pieces, done, at, failed = [], 0, 0, 0
    while match := PATTERN.search(text, at):
        kind, start = match.lastgroup, match.start()
        secret = hashlib.blake2b(kind.encode(), key=key).digest()
        for end in _ends(kind, match[0], start < failed):
            new = PSEUDONYMISERS[kind](match[0][:end], secret)
            if new is not None:
                kinds.append(kind)
                pieces += text[done:start], new
                done = at = start + end
                break
        else:
            at, failed = start + 1, max(failed, match.end())
    return "".join([*pieces, text[done:]]), kinds


def pseudonymise_documents(docs: DataFrame, key: str) -> DataFrame:
    """Replace personal data in ``text`` and add ``kinds``, those of the values replaced.

    Card, account, phone and social security numbers, IP addresses and dates are
    checked first (check digits, ranges, the calendar) and then permuted among
    the valid values of the same format by a Feistel network under ``key``; so
    are the names in e-mail addresses, and secrets. Equal values get equal
    pseudonyms in every document, different ones different pseudonyms, and who
    has the key can reverse them. What fails its check stays, but for a shorter
    number in it that passes.

    A NULL text stays NULL. Each text is handled by itself, whole and without a
    shuffle. Columns of ``docs`` pass through, except those named as an added one.
    """
    ship_package(docs.sparkSession)
    secret = hashlib.blake2b(key.encode()).digest()

    def change(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for batch in texts:
            changed = [(None, []) if t is None else pseudonymise(t, secret) for t in batch]
            yield pd.DataFrame(changed, columns=["text", "kinds"])

    apply = F.pandas_udf(change, "text string, kinds array<string>")
    changed = pack(docs).withColumn("changed", apply(F.col("row.text")))
    return unpack(changed, text=F.col("changed.text"), kinds=F.col("changed.kinds"))
