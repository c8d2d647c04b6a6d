"""Replace personal numbers, dates and addresses by pseudonyms of the same format.

A keyed Feistel network permutes the values of each format, so that equal values get
equal pseudonyms in every document, different ones stay different, and whoever has
the key can reverse them.
"""

from __future__ import annotations

import hmac
import re
from collections.abc import Callable, Iterator
from datetime import date, timedelta
from functools import lru_cache
from math import isqrt

import pyarrow as pa
from pyspark.sql import DataFrame

from flagrun.llm.words import pieces

ROUNDS = 8
FIRST_DAY, DAYS = date(1900, 1, 1), 73_049
DIGITS, LETTERS = "0123456789", "abcdefghijklmnopqrstuvwxyz"
LOWER_HEX, UPPER_HEX, MIXED_HEX = "0123456789abcdef", "0123456789ABCDEF", "0123456789abcdefABCDEF"


def permute(value: int, size: int, key: bytes, name: str) -> int:
    """The place of ``value`` in a keyed permutation of range(size).

    Values are split as (left, right) below a square that holds the range; a result
    outside the range is permuted again until it falls within.
    """
    side = isqrt(size - 1) + 1
    while True:
        left, right = divmod(value, side)
        for i in range(ROUNDS):
            digest = hmac.digest(key, f"{name}:{size}:{i}:{right}".encode(), "sha256")
            left, right = right, (left + int.from_bytes(digest[:16], "big")) % side
        value = left * side + right
        if value < size:
            return value


def spell(text: str, key: bytes, name: str, signs: str = "") -> str:
    """Permute letters and digits among texts with the same signs, cases and digit places.

    Those among ``signs`` can each take the place of any other of them.
    """
    alphabets = [signs if c in signs else DIGITS if c in DIGITS else LETTERS if c in LETTERS else
                 LETTERS.upper() if c in LETTERS.upper() else "" for c in text]
    value, size = 0, 1
    for char, alphabet in zip(text, alphabets, strict=True):
        if alphabet:
            value, size = value * len(alphabet) + alphabet.index(char), size * len(alphabet)
    if size == 1:
        return text
    value = permute(value, size, key, name)
    out = []
    for char, alphabet in zip(reversed(text), reversed(alphabets), strict=True):
        if alphabet:
            value, at = divmod(value, len(alphabet))
            char = alphabet[at]
        out.append(char)
    return "".join(reversed(out))


def _check_digit(digits: str) -> str:
    """The last digit that makes a card number valid (Luhn)."""
    total = sum(sum(divmod(int(d) * (2 - i % 2), 10)) for i, d in enumerate(reversed(digits)))
    return str(-total % 10)


def _card(text: str, key: bytes) -> str | None:
    digits = re.sub(r"\D", "", text)
    if _check_digit(digits[:-1]) != digits[-1]:
        return None
    body = spell(digits[:-1], key, "card")
    new = iter(body + _check_digit(body))
    return re.sub(r"\d", lambda _: next(new), text)


def _day(text: str, key: bytes) -> str | None:
    """Rename a calendar day; the month is read first only where the day can't be.

    Days up to the 12th and later ones are permuted apart: so a pseudonym is read in the
    order of its original, and a day has the same pseudonym in each order.
    """
    parts = [int(p) for p in re.split(r"\D", text)]
    for order in ["Ymd"] if len(re.match(r"\d+", text)[0]) == 4 else ["dmY", "mdY"]:
        named = dict(zip(order, parts, strict=True))
        try:
            day = new = date(named["Y"], named["m"], named["d"])
        except ValueError:
            continue
        if not 0 <= (day - FIRST_DAY).days < DAYS:
            return None
        while True:
            new = FIRST_DAY + timedelta(days=permute((new - FIRST_DAY).days, DAYS, key, "date"))
            if (new.day > 12) == (day.day > 12):
                return new.strftime(re.search(r"\D", text)[0].join(f"%{part}" for part in order))
    return None


def _address(text: str, key: bytes) -> str | None:
    parts = [int(p) for p in text.split(".")]
    if max(parts) > 255:
        return None
    new = permute(int.from_bytes(bytes(parts), "big"), 1 << 32, key, "ip")
    return ".".join(map(str, new.to_bytes(4, "big")))


def _phone(text: str, key: bytes) -> str:
    code = re.match(r"(?:\+\d{1,3}|1)[ .-]|", text)[0]
    return code + spell(text[len(code):], key, "phone")


def _email(text: str, key: bytes) -> str:
    name, dot, ending = text.rpartition(".")
    return spell(name, key, "email") + dot + ending


def _hex_alphabet(text: str) -> str:
    return LOWER_HEX if text == text.lower() else UPPER_HEX if text == text.upper() else MIXED_HEX


def _secret(text: str, key: bytes) -> str:
    """Permute among secrets in the same case, so that those in other cases get other pseudonyms."""
    alphabet = _hex_alphabet(text)
    while True:
        text = spell(text, key, "secret", alphabet)
        if _hex_alphabet(text) == alphabet:
            return text


#: Formats in order of precedence; one function each validates a match and renames it.
FORMATS: dict[str, tuple[str, Callable[[str, bytes], str | None]]] = {
    "email": (r"(?<![\w.+-])[\w.+-]+@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)*\.[A-Za-z]{2,}", _email),
    "secret": (r"(?<![0-9A-Za-z])(?=[A-Fa-f]*[0-9])[0-9A-Fa-f]{32,}(?![0-9A-Za-z])", _secret),
    "ip": (r"(?<![\d.])\d{1,3}(?:\.\d{1,3}){3}(?![\d]|\.\d)", _address),
    "date": (r"(?<!\d)(?:\d{4}([-/.])\d\d\1\d\d|\d\d([-/.])\d\d\2\d{4})(?!\d)", _day),
    "phone": (r"(?=[+(\d])(?:(?:\+\d{1,3}[ .-])?(?<!\d)\(\d{3}\) ?\d{3}[ .-]\d{4}(?!\d)"
              r"|\+\d{1,3}[ .-]\d{2,4}(?:[ .-]\d{2,4}){2,3}(?!\d)"
              r"|(?<!\d)(?<!\d[.-])(?:1[ .-])?\d{3}([ .-])\d{3}\1\d{4}(?![.-]?\d))", _phone),
    "social": (r"(?<![\d-])(?!000|666|9)\d{3}-(?!00)\d\d-(?!0000)\d{4}(?![\d-])",
               lambda text, key: spell(text, key, "social")),
    "card": (r"(?<!\d)\d(?:[ -]?\d){12,18}(?!\d)", _card),
}


@lru_cache(maxsize=1)
def _patterns() -> list[tuple[re.Pattern, Callable[[str, bytes], str | None]]]:
    return [(re.compile(pattern), rename) for pattern, rename in FORMATS.values()]


def rename_text(text: str, key: bytes) -> tuple[str, int]:
    """A text with every valid value replaced, and how many there were."""
    found: list[tuple[int, int, str]] = []
    for name, (pattern, rename) in zip(FORMATS, _patterns(), strict=True):
        if name == "email" and "@" not in text:
            continue
        for match in pattern.finditer(text):
            if any(a < match.end() and match.start() < b for a, b, _ in found):
                continue
            new = rename(match[0], key)
            if new is not None:
                found.append((match.start(), match.end(), new))
    out, at = [], 0
    for start, end, new in sorted(found):
        out += [text[at:start], new]
        at = end
    return "".join([*out, text[at:]]), len(found)


def pseudonymise(docs: DataFrame, key: bytes) -> DataFrame:
    """doc_id, text with pseudonyms, and n_replaced, for every row; null text stays null.

    Numbers that fail their format's check (card digits, calendar days, address
    parts) are not personal data and stay as they are.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in pieces(batches):
            done = [(None, 0) if t is None else rename_text(t, key) for t in batch.column("text").to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([t for t, _ in done], pa.string()),
                 pa.array([n for _, n in done], pa.int64())], ["doc_id", "text", "n_replaced"])

    return docs.select("doc_id", "text").mapInArrow(run, "doc_id long, text string, n_replaced long")
