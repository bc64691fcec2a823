"""Format-preserving pseudonyms for personal data.

Card and account numbers, phone numbers, addresses of machines and people, social security numbers and dates are
found by form and validated (checksum, number ranges, calendar).  Each is replaced by another valid
value of the same form, chosen by a keyed permutation: a Feistel network over the numbers of that
form, walked on until it gives a valid value.  Equal values get equal pseudonyms in every document, so
records stay linked; without the key they can't be traced back.
"""

from __future__ import annotations

import datetime as dt
import re
from bisect import bisect_left, insort
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from hashlib import blake2b, shake_128
from ipaddress import IPv6Address
from math import isqrt

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from immunage.llm.common import text_slices

ROUNDS = 8
#: Years that dates are moved within.
FIRST_DAY, LAST_DAY = dt.date(1900, 1, 1).toordinal(), dt.date(2099, 12, 31).toordinal()


def permuted(value: int, size: int, key: bytes, form: str) -> int:
    """The place of ``value`` in a keyed permutation of 0 to ``size`` - 1, one for each form."""
    side = isqrt(max(size - 1, 1)) + 1
    width = (side.bit_length() + 71) // 8
    while True:  # the network permutes side * side numbers; walk on until one is in range
        left, right = divmod(value, side)
        for turn in range(ROUNDS):
            seed = blake2b(f"{form}:{size}:{turn}:{right}".encode(), key=key).digest()
            left, right = right, (left + int.from_bytes(shake_128(seed).digest(width), "big")) % side
        value = left * side + right
        if value < size:
            return value


def refill(text: str, characters: str) -> str:
    """``text`` with its ASCII letters and digits replaced in order; other characters stay."""
    fresh = iter(characters)
    return "".join(next(fresh) if c.isascii() and c.isalnum() else c for c in text)


def luhn_digit(digits: str) -> str:
    """The check digit that completes a card number."""
    total = sum(int(c) for c in digits[-2::-2]) + sum(sum(divmod(2 * int(c), 10)) for c in digits[::-2])
    return str(-total % 10)


def card(text: str, key: bytes) -> str | None:
    digits = re.sub(r"\D", "", text)
    if not 13 <= len(digits) <= 19 or digits[-1] != luhn_digit(digits[:-1]) or len(set(digits)) == 1:
        return None
    size = len(digits) - 2  # the first digit names the kind of card
    body = f"{digits[0]}{permuted(int(digits[1:-1]), 10 ** size, key, 'card'):0{size}}"
    return refill(text, body + luhn_digit(body))


def phone(text: str, key: bytes) -> str | None:
    """Another number, with area and exchange codes that exist (2 to 9 first) exactly if those of ``text`` do."""
    def valid(number: str) -> bool:
        return number[0] > "1" and number[3] > "1"

    digits = re.sub(r"\D", "", text)
    fresh = given = digits[-10:]
    if not valid(given) and not re.search("[+(.-]", text):
        return None  # a plain number of ten digits
    while fresh == given or valid(fresh) != valid(given):
        fresh = f"{permuted(int(fresh), 10 ** 10, key, 'phone'):010}"
    return refill(text, digits[:-10] + fresh)


def social_security(text: str, key: bytes) -> str | None:
    def valid(number: int) -> bool:
        area, rest = divmod(number, 10 ** 6)
        return 0 < area < 900 and area != 666 and rest // 10 ** 4 > 0 and rest % 10 ** 4 > 0

    number = int(text.replace("-", ""))
    if not valid(number):
        return None
    number = permuted(number, 10 ** 9, key, "ssn")
    while not valid(number):
        number = permuted(number, 10 ** 9, key, "ssn")
    return refill(text, f"{number:09}")


def machine(text: str, key: bytes) -> str | None:
    parts = [int(p) for p in text.split(".")]
    if max(parts) > 255:
        return None
    number = permuted(int.from_bytes(bytes(parts), "big"), 2 ** 32, key, "ip")
    return ".".join(map(str, number.to_bytes(4, "big")))


def mixed(characters: str, key: bytes, form: str) -> str:
    """Other lower-case letters and digits, in the places where ``characters`` has letters and digits."""
    number, size, kinds = 0, 1, [10 if c.isdigit() else 26 for c in characters]
    for c, kind in zip(characters.lower(), kinds):
        number, size = number * kind + (int(c) if kind == 10 else ord(c) - ord("a")), size * kind
    number, fresh = permuted(number, size, key, f"{form}:{''.join('d' if k == 10 else 'a' for k in kinds)}"), []
    for kind in reversed(kinds):
        number, rest = divmod(number, kind)
        fresh.append(str(rest) if kind == 10 else chr(ord("a") + rest))
    return "".join(reversed(fresh))


def email(text: str, key: bytes) -> str | None:
    name, _, host = text.rpartition("@")
    characters = "".join(c for c in name if c.isascii() and c.isalnum())
    return f"{refill(name, mixed(characters, key, 'email'))}@{host}" if characters else None


def account(text: str, key: bytes) -> str | None:
    """Another bank account (IBAN) of the same country, with its own check digits."""
    plain = text.replace(" ", "")

    def rest(body: str) -> int:  # letters count as 10 to 35
        return int("".join(str(int(c, 36)) for c in body)) % 97

    if rest(plain[4:] + plain[:4]) != 1:
        return None
    body = mixed(plain[4:], key, "account").upper()
    return refill(text, f"{plain[:2]}{98 - rest(body + plain[:2] + '00'):02}{body}")


def machine6(text: str, key: bytes) -> str | None:
    """Another IPv6 address, written in groups of the same lengths."""
    try:
        IPv6Address(text)
    except ValueError:
        return None
    digits = text.replace(":", "")
    if not digits.strip("0") or digits == "0" * (len(digits) - 1) + "1":
        return None  # the machine itself or any machine
    return refill(text, f"{permuted(int(digits, 16), 16 ** len(digits), key, 'ip6'):0{len(digits)}x}")


def date(text: str, key: bytes) -> str | None:
    """Another date in the same form.  Slashed dates are read day first, and month first if only that is valid."""
    def read(form: str) -> int | None:
        try:
            return dt.datetime.strptime(text, form).toordinal()
        except ValueError:
            return None

    form = f"%Y{text[4]}%m{text[4]}%d" if text[4] in "-/" else f"%d{text[2]}%m{text[2]}%Y"
    day, month_first = read(form), False
    if day is None and text[2] == "/":
        form, month_first = "%m/%d/%Y", True
        day = read(form)
    if day is None or not FIRST_DAY <= day <= LAST_DAY:
        return None
    while True:
        day = FIRST_DAY + permuted(day - FIRST_DAY, LAST_DAY - FIRST_DAY + 1, key, "date")
        fresh = dt.date.fromordinal(day)
        if not month_first or fresh.day > 12:  # a month-first date stays one that can't be read day first
            return fresh.strftime(form)


@dataclass(frozen=True)
class Form:
    name: str
    mark: str  # a string that every text with such a value holds
    pattern: re.Pattern
    replace: Callable[[str, bytes], str | None]


CARD = Form("card", "", re.compile(r"(?<![\w.-])\d(?:[ -]?\d){12,}(?![\w-])", re.ASCII), card)
FORMS = (
    Form("email", "@", re.compile(r"(?<![\w.%+-])[A-Za-z0-9][\w.%+-]*@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+", re.ASCII),
         email),
    Form("phone", "", re.compile(r"(?:\+\d{1,2} ?)?\(\d{3}\) ?\d{3}[ -]\d{4}(?!\d)|"
                                 r"(?<![\w.+-])(?:\+\d{1,2}[ .-]?)?\d{3}(?:[.-]\d{3}[.-]|(?P<gap> ?)\d{3}(?P=gap))\d{4}(?![\w-]|[ .]\d)", re.ASCII), phone),
    Form("account", "", re.compile(r"(?<!\w)[A-Z]{2}\d{2}(?:[A-Z0-9]{11,30}|(?: [A-Z0-9]{4}){2,7}(?: [A-Z0-9]{1,3})?)(?!\w)", re.ASCII),
         account),
    CARD,
    Form("ssn", "-", re.compile(r"(?<![\w-])\d{3}-\d{2}-\d{4}(?![\w-])", re.ASCII), social_security),
    Form("ip", ".", re.compile(r"(?<![\w.])\d{1,3}(?:\.\d{1,3}){3}(?!\.?\w)", re.ASCII), machine),
    Form("ip6", ":", re.compile(r"(?<![\w:.])[0-9A-Fa-f]{0,4}(?::[0-9A-Fa-f]{0,4}){2,7}(?![\w:])", re.ASCII), machine6),
    Form("date", "", re.compile(r"(?<![\w.-])(?:\d{4}-\d{2}-\d{2}|\d{4}/\d{2}/\d{2}|\d{2}([./])\d{2}\1\d{4})(?![\w-])", re.ASCII), date),
)
DIGITS = re.compile("[0-9]")
#: How cards are written in groups, by the digits that issuers begin with; keeps lists of years or amounts
#: from being read as cards.
CARD_LAYOUT = re.compile(r"(?:[3-6]\d|2[2-7])\d\d(?:(?:[ -]\d{4}){3}(?:[ -]\d{1,3})?|(?:[ -]\d{4}){2}[ -]\d|"
                         r"[ -]\d{6}[ -]\d{4,5})", re.ASCII)
#: Digits of cards whose issuer has one length only.
USUAL_CARD = re.compile(r"4\d{15}|5[1-5]\d{14}|2[2-7]\d{14}|3[47]\d{13}", re.ASCII)


class Pseudonyms(dict):
    """Pseudonyms by form and value, remembered after their first use; None for values that aren't valid."""

    def __init__(self, key: bytes):
        super().__init__()
        self.key = key

    def __missing__(self, known: tuple[Form, str]) -> str | None:
        if len(self) >= 100_000:
            self.clear()
        form, value = known
        self[known] = fresh = form.replace(value, self.key)
        return fresh


def free(spans: list[tuple], start: int, end: int) -> bool:
    """True if nothing in the sorted and separate ``spans`` (start, end, ...) overlaps the place."""
    at = bisect_left(spans, (end,))
    return not at or spans[at - 1][1] <= start


def card_runs(text: str, start: int, known: Pseudonyms) -> list[tuple[int, int, str]]:
    """Cards within a run of digits and separators: the run whole, else stretches of whole groups of digits.

    Of stretches that overlap, those with the length that their first digits call for go first, then the
    leftmost and longest.
    """
    def rank(stretch: tuple[int, int, str]) -> tuple[bool, int, int]:
        a, b, _ = stretch
        return not USUAL_CARD.fullmatch(re.sub("[ -]", "", text[a:b])), a, -b

    whole = known[CARD, text]
    valid = [(0, len(text), whole)] if whole else []
    groups = [m.span() for m in re.finditer("[0-9]+", text)]
    for i, (a, first_end) in enumerate(groups):
        for _, b in groups[i:i + 5]:
            if (13 <= b - a and (b == first_end or CARD_LAYOUT.fullmatch(text, a, b))
                    and (fresh := known[CARD, text[a:b]])):
                valid.append((a, b, fresh))
    chosen: list[tuple[int, int, str]] = []
    for stretch in sorted(valid, key=rank):
        if free(chosen, *stretch[:2]):
            insort(chosen, stretch)
    return [(start + a, start + b, fresh) for a, b, fresh in chosen]


def pseudonymised(text: str, known: Pseudonyms) -> tuple[str, list[dict]]:
    """The text with pseudonyms, and kind and place (in the given text) of each value replaced."""
    found: list[tuple[int, int, str, str]] = []
    if not DIGITS.search(text) and "@" not in text:
        return text, []
    for form in FORMS:
        if form.mark not in text:
            continue
        own: list[tuple[int, int, str, str]] = []
        for m in form.pattern.finditer(text):
            fresh = (card_runs(m[0], m.start(), known) if form is CARD
                     else [(*m.span(), new)] if (new := known[form, m[0]]) else [])
            own.extend((a, b, form.name, new) for a, b, new in fresh if free(found, a, b))
        found = sorted(found + own)  # matches of one form are apart
    out, at = [], 0
    for start, end, _, new in found:
        out += [text[at:start], new]
        at = end
    return "".join(out) + text[at:], [{"kind": k, "start": a, "end": b} for a, b, k, _ in found]


def replace_personal_data(docs: DataFrame, key: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id``, ``text`` with pseudonyms and ``found`` (kind, start, end in the original) of every document.

    One row per input row.  Texts without personal data stay as they are and null texts stay null, both
    with an empty ``found``.  Numbers that fail validation are left alone.
    """
    secret = blake2b(key.encode(), digest_size=32).digest()
    spans = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Pseudonyms(secret)
        for batch in batches:
            rows = [pseudonymised(text, known) for texts in text_slices(batch.column(1)) for text in texts]
            texts = [None if null else text for null, (text, _) in zip(batch.column(1).is_null().to_pylist(), rows)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.string()),
                                              pa.array([f for _, f in rows], spans)], names=["id", "text", "found"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, f"id {rows.schema['id'].dataType.simpleString()}, text string, "
                                "found array<struct<kind:string,start:int,end:int>>")
