"""Finds personal data in whole texts: patterns propose, checksums confirm, context adjusts.

Regular expressions propose spans. Card numbers must pass the Luhn check and
bank accounts (IBAN) the mod-97 check; addresses and phone numbers must have
plausible parts. Words near a span that name its kind raise its score. Kinds
that a pattern alone can't settle are reported only with such a word nearby.

Every pattern takes time in proportion to the text, also for long runs of
letters or digits.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

# Order of the kinds; the first four are reported whatever their score.
KINDS = ("email", "ip", "card", "phone", "iban", "national_id")
ALWAYS_REPORTED = 4
MIN_SCORE = 0.5

_BASE_SCORES = {"email": 0.9, "ip": 0.6, "card": 0.8, "phone": 0.7, "iban": 0.8, "national_id": 0.3}
_CONTEXT_BONUS = 0.3
_CONTEXT_CHARACTERS = 40
_CONTEXT_WORDS = {
    "email": ("mail", "contact", "write"),
    "ip": ("ip", "host", "server", "address"),
    "card": ("card", "visa", "credit", "debit", "payment"),
    "phone": ("phone", "tel", "call", "mobile", "fax"),
    "iban": ("iban", "account", "bank", "transfer"),
    "national_id": ("ssn", "social security", "national id", "taxpayer"),
}
_CONTEXT = {kind: re.compile(r"\b(?:" + "|".join(words) + ")", re.IGNORECASE) for kind, words in _CONTEXT_WORDS.items()}

_ANY = re.compile("[0-9@]")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_NOT_LOCAL = re.compile(r"[^A-Za-z0-9._%+-]")
# A match can only start where a run of digits does, so the runs are not tried digit by digit.
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_IBAN = re.compile(r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30}(?![A-Za-z0-9])")
# Characters of an IBAN by country.
_IBAN_LENGTHS = {
    country: length
    for length, countries in {
        15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
        22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
        25: "LY PT ST", 26: "IS TR", 27: "BI DJ FR GR IT MC MR SM", 28: "AL AZ BY CY DO GT HN HU LB NI PL SV",
        29: "BR EG PS QA UA", 30: "JO KW MU YE", 31: "MT SC", 32: "LC", 33: "RU",
    }.items()
    for country in countries.split()
}
_NATIONAL_ID = re.compile(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])")
_DIGITS = re.compile("[^0-9]")


@dataclass(frozen=True)
class Span:
    start: int
    end: int
    kind: str
    score: float


def passes_luhn(digits: str) -> bool:
    """The check digit of payment cards."""
    total = 0
    for k, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + k % 2)
        total += value - 9 * (value > 9)
    return total % 10 == 0


def passes_mod97(account: str) -> bool:
    """The check digits of an IBAN: country and check digits moved last, letters as 10 to 35."""
    account = account.replace(" ", "")
    return 15 <= len(account) <= 34 and int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


def _emails(text: str):
    """Like searching for local part, @ and domain, but starting from each @."""
    free, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > free and not _NOT_LOCAL.match(text[start - 1]):
            start -= 1
        domain = _DOMAIN.match(text, at) if start < at else None
        if domain:
            yield start, domain.end()
        free = domain.end() if domain else at + 1
        at = text.find("@", free)


def _ibans(text: str):
    """Each run of groups is cut at its spaces until it is an IBAN, as other words may follow one."""
    match = _IBAN.search(text)
    while match:
        account, free = match[0], match.start() + 1
        while account:
            size = len(account.replace(" ", ""))
            if size == _IBAN_LENGTHS.get(account[:2], size) and passes_mod97(account):
                free = match.start() + len(account)
                yield match.start(), free
                break
            account = account.rpartition(" ")[0]
        match = _IBAN.search(text, free)


def _proposals(text: str):
    yield from (("email", *span) for span in _emails(text))
    for match in _IP.finditer(text):
        if all(len(part.lstrip("0")) <= 3 and int(part[-4:]) <= 255 for part in match[0].split(".")):
            yield "ip", *match.span()
    for match in _CARD.finditer(text):
        digits = _DIGITS.sub("", match[0])
        if 12 <= len(digits) <= 19 and passes_luhn(digits):
            yield "card", *match.span()
    for match in _PHONE.finditer(text) if "+" in text else ():
        if 9 <= len(_DIGITS.sub("", match[0])) <= 15:
            yield "phone", *match.span()
    yield from (("iban", *span) for span in _ibans(text))
    for match in _NATIONAL_ID.finditer(text):
        yield "national_id", *match.span()


def find_spans(text: str | None) -> list[Span]:
    """The personal data in a text, by start and then by kind; positions count characters."""
    if not text or not _ANY.search(text):
        return []
    spans = []
    for kind, start, end in _proposals(text):
        near = text[max(start - _CONTEXT_CHARACTERS, 0) : start] + "\n" + text[end : end + _CONTEXT_CHARACTERS]
        score = min(_BASE_SCORES[kind] + _CONTEXT_BONUS * bool(_CONTEXT[kind].search(near)), 1.0)
        if score >= MIN_SCORE or KINDS.index(kind) < ALWAYS_REPORTED:
            spans.append(Span(start, end, kind, score))
    return sorted(spans, key=lambda span: (span.start, KINDS.index(span.kind)))


_SPANS = "array<struct<kind: string, start: long, end: long, score: double>>"


def find_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """Add to each document the array column personal_data of (kind, start, end, score).

    Spans of one kind don't overlap; spans of different kinds may. end is
    exclusive. A null or empty text has an empty array. A column of that name is
    replaced.
    """
    fields = [("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())]

    @arrow_udf(_SPANS)
    def find(text: pa.Array) -> pa.Array:
        return pa.array([[vars(span) for span in find_spans(x.as_py())] for x in text], pa.list_(pa.struct(fields)))

    return docs.withColumn("personal_data", find(text_col))


def summarize_spans(found: DataFrame) -> DataFrame:
    """Replace personal_data by counts per kind, all spans as text, and a digest of the always reported ones.

    Adds n_email, n_ip, n_card, n_phone, base_sha256 (of the comma-joined spans
    ``kind:start:end`` of these four kinds), spans (of all kinds) and max_score.
    """
    base = F.filter("personal_data", lambda s: s["kind"].isin(*KINDS[:ALWAYS_REPORTED]))
    joined = lambda spans: F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))
    count = lambda kind: F.size(F.filter("personal_data", lambda s: s["kind"] == kind)).cast("long")
    counts = {f"n_{kind}": count(kind) for kind in KINDS[:ALWAYS_REPORTED]}
    return found.withColumns(
        counts
        | {
            "base_sha256": F.sha2(joined(base), 256),
            "spans": joined(F.col("personal_data")),
            "max_score": F.array_max(F.transform("personal_data", lambda s: s["score"])),
        }
    ).drop("personal_data")


def mask_personal_data(text: str | None) -> str | None:
    """The text with each span replaced by its kind in angle brackets; overlapping spans become one."""
    if text is None:
        return None
    parts, done = [], 0
    for span in find_spans(text):
        if span.start >= done:
            parts += [text[done : span.start], f"<{span.kind}>"]
        done = max(done, span.end)
    return "".join([*parts, text[done:]])
