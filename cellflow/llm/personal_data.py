"""Find personal data in texts: patterns propose, checksums confirm, context weighs in.

Four kinds are certain by their form and are always reported: ``email``,
``ip``, ``card`` (16 to 19 digits passing the Luhn check) and ``phone``. Other
kinds could be harmless numbers. Each starts from a score for its form and
checksum and gains by telling words nearby; it is reported from ``REPORT`` on.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BASE_KINDS = ("email", "ip", "card", "phone")
REPORT = 0.6
CONTEXT_CHARS = 40
CONTEXT_GAIN = 0.3


class Span(NamedTuple):
    kind: str
    start: int
    end: int
    score: float


def passes_luhn(digits: str) -> bool:
    """Every second digit from the right is doubled; the digit sum must divide by 10."""
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def passes_mod97(account: str) -> bool:
    """The check of international bank account numbers: letters count from 10, the rest modulo 97 is 1."""
    return int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1


# Characters of an international bank account number by its country code.
ACCOUNT_LENGTHS = {entry[:2]: int(entry[2:]) for entry in (
    "AD24 AE23 AL28 AT20 AZ28 BA20 BE16 BG22 BH22 BI27 BR29 BY28 CH21 CR22 CY28 CZ24 DE22 DJ27 DK18 DO28 EE20 EG29 "
    "ES24 FI18 FK18 FO18 FR27 GB22 GE22 GI23 GL18 GR27 GT28 HN28 HR21 HU28 IE22 IL23 IQ23 IS26 IT27 JO30 KW30 KZ20 "
    "LB28 LC32 LI21 LT20 LU20 LV21 LY25 MC27 MD24 ME22 MK19 MN20 MR27 MT31 MU30 NI28 NL18 NO15 OM23 PK24 PL28 PS29 "
    "PT25 QA29 RO24 RS22 RU33 SA24 SC31 SD18 SE24 SI19 SK24 SM27 SO23 ST25 SV28 TL23 TN24 TR26 UA29 VA22 VG24 XK20 YE30"
).split()}
# Looks ahead only, so that a number can also begin inside what another start reaches over.
_ACCOUNT = re.compile(r"(?<![A-Za-z0-9])(?=([A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]){11,30})(?![A-Za-z0-9]))")


def accounts(text: str) -> Iterator[tuple[int, int]]:
    """International bank account numbers, without the capitals and digits of words that follow them.

    A number ends with a word, at the length of its country. For a country
    without a known length it is the longest that passes the checksum.
    """
    end = 0
    for m in _ACCOUNT.finditer(text):
        if m.start() < end:
            continue
        found = m[1]
        length = ACCOUNT_LENGTHS.get(found[:2])
        for stop in [len(found), *(i for i in range(len(found) - 1, 0, -1) if found[i] == " ")]:
            account = found[:stop].replace(" ", "")
            if len(account) < 15:
                break
            if length in (None, len(account)) and passes_mod97(account):
                end = m.start() + stop
                yield m.start(), end
                break


def digits_of(text: str) -> str:
    return re.sub("[^0-9]", "", text)


_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
# A match can only begin where a run of digits begins, which the look-behind
# says outright; without it a long run would be tried from each of its digits.
_IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
_DIGIT = re.compile("[0-9]")
_DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses, found from their @: the name before it reaches back over allowed characters."""
    end = last_at = 0
    for m in _DOMAIN.finditer(text):
        at = m.start()
        lead = text[max(end, last_at): at]
        start = at - (len(lead) - len(lead.rstrip(_LOCAL)))
        last_at = at + 1
        if start < at:
            end = m.end()
            yield start, end


def _is_ip(found: str) -> bool:
    return all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or "0") <= 255 for p in found.split("."))


class Proposal(NamedTuple):
    """An uncertain kind: how to find what has its form and checksum, its score without context and telling words."""

    kind: str
    find: Callable[[str], Iterator[tuple[int, int]]]
    score: float
    context: re.Pattern


def matches(pattern: str, valid: Callable[[str], bool]) -> Callable[[str], Iterator[tuple[int, int]]]:
    """A search for the matches of a pattern that are valid."""
    form = re.compile(pattern)
    return lambda text: (m.span() for m in form.finditer(text) if valid(m[0]))


PROPOSALS = (
    Proposal("iban", accounts, 0.8, re.compile(r"(?i)\b(iban|account|bank|konto|compte|cuenta)")),
    Proposal("short_card", matches(r"(?<![0-9])(?<![0-9][ -])[0-9](?:[ -]?[0-9]){12,14}(?![ -]?[0-9])",
                                   lambda s: passes_luhn(digits_of(s))), 0.4, re.compile(r"(?i)\b(card|credit|visa|amex|karte|carte|tarjeta)")),
    Proposal("social_security", matches(r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
                                        lambda s: s[:3] not in ("000", "666") and s[0] != "9" and s[4:6] != "00" and s[7:] != "0000"),
             0.4, re.compile(r"(?i)\b(ssn|social security)")),
)


def find_spans(text: str) -> list[Span]:
    """All spans of one text, by kind and then start. Spans of different kinds may overlap."""
    out = [Span("email", a, b, 1.0) for a, b in emails(text)] if "@" in text else []
    if _DIGIT.search(text) is None:
        return out
    out += [Span("ip", *m.span(), 1.0) for m in _IP.finditer(text) if _is_ip(m[0])]
    for m in _DIGITS.finditer(text):
        if m.end() - m.start() >= 16:
            digits = digits_of(m[0])
            if 16 <= len(digits) <= 19 and passes_luhn(digits):
                out.append(Span("card", *m.span(), 1.0))
    out += [Span("phone", *m.span(), 1.0) for m in _PHONE.finditer(text) if 8 <= len(digits_of(m[0])) <= 15]
    return out + _proposed(text, PROPOSALS)


def _proposed(text: str, proposals: tuple[Proposal, ...]) -> list[Span]:
    out = []
    for p in proposals:
        for start, end in p.find(text):
            near = text[max(0, start - CONTEXT_CHARS): end + CONTEXT_CHARS]
            score = p.score + (CONTEXT_GAIN if p.context.search(near) else 0)
            if score >= REPORT:
                out.append(Span(p.kind, start, end, min(score, 1.0)))
    return out


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, spans``: the kind, start, end (exclusive, in code points) and score of every finding.

    One row per input row, also without findings; a null text is empty. Ids may
    be null or repeated and are passed through. Other columns are ignored.
    """
    span = pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64()), ("score", pa.float64())])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [[s._asdict() for s in find_spans(t.as_py() or "")] for t in batch[text_col]]
            yield pa.RecordBatch.from_arrays([batch[id_col], pa.array(found, pa.list_(span))], [id_col, "spans"])

    return docs.select(id_col, text_col).mapInArrow(
        scan, f"{id_col} {dict(docs.dtypes)[id_col]}, spans array<struct<kind:string,start:bigint,end:bigint,score:double>>")


def spans_text(spans: Column) -> Column:
    """The spans as comma-joined ``kind:start:end``."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
