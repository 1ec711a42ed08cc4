"""Candidate PII span extraction and the weak labelers that vote on each span.

All patterns run in linear time because their quantifiers are possessive or bounded.
"""

from __future__ import annotations

import re
import string
from collections.abc import Callable, Iterator
from typing import NamedTuple

FOR, ABSTAIN, AGAINST = 1, 0, -1

# Strict kinds are accepted on format validation alone. Learned kinds must be accepted by the classifier.
STRICT_KINDS = ("email", "ip", "card", "phone")
LEARNED_KINDS = (
    "mailbox",
    "telephone",
    "ssn",
    "iban",
    "birthdate",
    "address",
    "name",
    "secret",
)
KINDS = STRICT_KINDS + LEARNED_KINDS

_CONTEXT_CHARACTERS = 48


class Span(NamedTuple):
    """A text span and its lowercase context words. Offsets are in code points with an exclusive end."""

    kind: str
    start: int
    end: int
    text: str
    before: list[str]
    after: list[str]


def _word_set(words: str) -> frozenset[str]:
    return frozenset(words.split())


# Gazetteers: common given names, surnames, email providers, and place and organisation terms.
_GIVEN_NAMES = _word_set(
    """ahmed alice ana andrea andrew anna anne antonio barbara bob carlos carmen charles christopher claire
    daniel david elena elizabeth emily emma fatima francisco george hans helen isabel james jane javier jean
    jennifer jessica john jose josé joseph juan julia karen klaus laura linda lisa lucia luis manuel maria maría
    marie mary matthew michael mohammed nancy nicolas olivia patricia paul pedro peter philippe pierre priya
    richard robert sarah sofia sophie stefan steven susan thomas ursula wei william wolfgang yuki"""
)
_SURNAMES = _word_set(
    """anderson becker bernard brown chen clark davis doe dubois durand fernandez fischer garcia garcía gonzalez
    harris hernandez jackson johnson jones khan kim kumar lee lefebvre lewis lopez martin martinez meyer miller
    moore moreau müller murphy nguyen patel perez robinson rodriguez rossi sanchez sato schmidt schneider silva
    singh smith taylor thompson wagner walker wang weber williams wilson zhang"""
)
_MAIL_PROVIDERS = _word_set(
    "aol gmail gmx hotmail icloud outlook proton protonmail yahoo yandex"
)
_STREET_WORDS = _word_set("ave avenue blvd boulevard lane rd road street terrace")
_NON_PERSON_WORDS = _word_set(
    """airport avenue bank bay bridge church city college company county foundation hospital hotel inc institute
    island lake license ltd mount museum new north park river road saint san school south square states station
    street the united university"""
)
_PLACEHOLDERS = (
    "changeme",
    "example",
    "placeholder",
    "redacted",
    "xxxx",
    "your",
    "****",
    "${",
    "<",
)

# Context keywords that indicate each kind, and negative cues that indicate a non-personal number.
_MAIL_CUES = _word_set("contact email mail mailto reach write")
_PHONE_CUES = _word_set("call cell dial fax mobile phone tel telephone whatsapp")
_CUES = {
    "email": _MAIL_CUES,
    "mailbox": _MAIL_CUES,
    "phone": _PHONE_CUES,
    "telephone": _PHONE_CUES,
    "ip": _word_set("address client host ip login visitor"),
    "card": _word_set("amex card credit debit mastercard payment visa"),
    "ssn": _word_set("security social ssn taxpayer"),
    "iban": _word_set("account bank iban transfer"),
    "birthdate": _word_set("birth birthdate birthday born dob"),
    "address": _word_set("address deliver home live lives resides ship"),
    "name": _word_set(
        "dear dr frau herr madame miss monsieur mr mrs ms name named prof regards signed sincerely"
    ),
    "secret": _word_set(
        "apikey bearer credential key passphrase passwd password pwd secret token"
    ),
}
_NEGATIVE_CUES = _word_set(
    "build checksum commit doi invoice isbn model order published release serial sku version"
)

_LOCAL_PART = string.ascii_letters + string.digits + "._%+-"
_DOMAIN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")
_DIGIT = re.compile("[0-9]")
_WORD = re.compile(r"[^\W\d_]+")
_KEY_FORMATS = re.compile(
    r"(?:AKIA|ASIA)[A-Z0-9]{16}|gh[opsu]_[A-Za-z0-9]{30,}+|sk-[\w-]{20,}+|xox[abp]-[\w-]{10,}+|AIza[\w-]{35}"
)
_KEY_MARKERS = ("AKIA", "ASIA", "_", "sk-", "xox", "AIza")
_CAPITALISED = r"[A-ZÀ-Þ][a-zß-ÿ]{1,20}+"

# A pattern only runs if one of its marker substrings is present. Its capture group, if any, is the span.
_PATTERNS = [
    (kind, tuple(markers), re.compile(pattern))
    for kind, markers, pattern in [
        ("ip", string.digits, r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}"),
        ("card", string.digits, r"[0-9](?:[ -]?[0-9]){12,}+"),
        ("phone", "+", r"\+[0-9][ ().0-9-]+[0-9]"),
        (
            "mailbox",
            ["[at]", "(at)", " dot "],
            r"(?<![\w.+-])[\w.+-]{1,64}+(?: ?[\[(]at[\])] ?| at )[\w-]{1,63}+"
            r"(?:(?:\.| ?[\[(]dot[\])] ?| dot )[a-z]{2,63}+){1,4}",
        ),
        (
            "telephone",
            string.digits,
            r"[(0-9](?<![\w+(.-].)[0-9]{1,4}+\)?(?:[ ./-]?[0-9]{2,4}+){2,4}+(?!\w|[./-][0-9])",
        ),
        ("ssn", string.digits, r"[0-9](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])"),
        (
            "iban",
            string.digits,
            r"[A-Z](?<!\w.)[A-Z][0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[A-Z0-9]{1,3})?\b",
        ),
        (
            "birthdate",
            string.digits,
            r"[0-9](?<![\w./-].)[0-9]{0,3}[./-][0-9]{1,2}[./-][0-9]{2,4}(?!\w|[./-][0-9])",
        ),
        (
            "address",
            string.digits,
            rf"[0-9](?<!\w.)[0-9]{{0,4}}(?: {_CAPITALISED}){{1,3}} "
            r"(?:Ave|Avenue|Blvd|Boulevard|Court|Drive|Lane|Place|Rd|Road|St|Street|Terrace|Way)\b",
        ),
        (
            "name",
            " ",
            rf"[A-ZÀ-Þ](?<!\w.)[a-zß-ÿ]{{1,20}}+(?: [A-Z]\.)?(?: {_CAPITALISED}\b){{1,3}}",
        ),
        ("secret", _KEY_MARKERS, rf"\b(?:{_KEY_FORMATS.pattern})"),
        ("secret", "=:", r"""[=:] ?["']?+(?!/)([^\s"',;]{7}(?:\.*+[^\s"',;.]++)++)"""),
    ]
]


def find_candidate_spans(text: str) -> list[Span]:
    """Return all candidate PII spans, dropping learned-kind spans fully covered by valid strict-kind spans."""
    has_marker: dict[tuple[str, ...], bool] = {}
    candidates = {("email", *bounds) for bounds in _find_emails(text)}
    for kind, markers, pattern in _PATTERNS:
        if markers not in has_marker:
            has_marker[markers] = any(marker in text for marker in markers)
        if has_marker[markers]:
            candidates.update(
                (kind, *match.span(pattern.groups)) for match in pattern.finditer(text)
            )
    spans = [_make_span(text, *candidate) for candidate in sorted(candidates)]
    covered = bytearray(len(text) if spans else 0)
    for span in filter(is_certain, spans):
        covered[span.start : span.end] = b"\1" * len(span.text)
    return [
        span
        for span in spans
        if span.kind in STRICT_KINDS or not all(covered[span.start : span.end])
    ]


def is_certain(span: Span) -> bool:
    """Return whether the span has a strict kind and passes its format validation."""
    return span.kind in STRICT_KINDS and by_format(span) == FOR


def _find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Yield email offsets by scanning outwards from each ``@``. Trying every local-part start would be quadratic."""
    cursor = 0
    for domain in _DOMAIN.finditer(text):
        start = cursor + len(text[cursor : domain.start()].rstrip(_LOCAL_PART))
        cursor = domain.end() if start < domain.start() else domain.start()
        if start < domain.start():
            yield start, domain.end()


def _make_span(text: str, kind: str, start: int, end: int) -> Span:
    if kind == "name":
        # Skip a greeting or sentence-initial word, which is capitalised but not part of the name.
        first, second, *rest = text[start:end].lower().split(" ")
        if first in _CUES[kind] or (
            rest
            and second in _GIVEN_NAMES
            and first not in _GIVEN_NAMES | _NON_PERSON_WORDS
        ):
            start += len(first) + 1
    before = _WORD.findall(text[max(start - _CONTEXT_CHARACTERS, 0) : start].lower())
    after = _WORD.findall(text[end : end + _CONTEXT_CHARACTERS].lower())
    return Span(kind, start, end, text[start:end], before[-3:], after[:1])


def _passes_luhn(digits: list[str]) -> bool:
    values = [
        int(digit) << position % 2 for position, digit in enumerate(reversed(digits))
    ]
    return sum(value - 9 * (value > 9) for value in values) % 10 == 0


def _vote(in_favour: object, against: object = True) -> int:
    return FOR if in_favour else AGAINST if against else ABSTAIN


def by_format(span: Span) -> int:
    """Vote based on value ranges, lengths, check digits and well-known formats."""
    digits = _DIGIT.findall(span.text)
    match span.kind:
        case "email":
            return FOR
        case "ip":
            octets = [octet.lstrip("0") for octet in span.text.split(".")]
            return _vote(
                all(len(octet) <= 3 and int(octet or 0) <= 255 for octet in octets)
            )
        case "card":
            return _vote(16 <= len(digits) <= 19 and _passes_luhn(digits))
        case "phone":
            return _vote(8 <= len(digits) <= 15)
        case "mailbox":
            return _vote(
                re.search(r"[\[(]at[\])]| dot (com|edu|net|org)$", span.text),
                against=False,
            )
        case "telephone":
            format_match = re.fullmatch(
                r"\(\d{3}\) ?\d{3}[ .-]\d{4}|\d{3}([.-])\d{3}\1\d{4}|0\d+([ ./]\d+)+",
                span.text,
            )
            has_valid_length = 9 <= len(digits) <= 12
            return _vote(
                format_match and has_valid_length, against=not has_valid_length
            )
        case "ssn":
            return _vote(not re.match(r"000|666|9|\d+-00|.*-0000", span.text))
        case "iban":
            compact = span.text.replace(" ", "")
            return _vote(
                int("".join(str(int(char, 36)) for char in compact[4:] + compact[:4]))
                % 97
                == 1
            )
        case "secret":
            return _vote(_KEY_FORMATS.fullmatch(span.text), against=span.text.isalpha())
    return ABSTAIN


def by_gazetteer(span: Span) -> int:
    """Vote based on lookup lists of names, providers, street terms and known false positives."""
    words = _WORD.findall(span.text.lower())
    match span.kind:
        case "email" | "mailbox":
            return _vote(
                _MAIL_PROVIDERS.intersection(words), against="noreply" in words
            )
        case "ip":
            return _vote(
                False,
                against=span.text.startswith(("0.", "10.", "127.", "192.168.", "255.")),
            )
        case "card":
            return _vote(span.text.startswith(("34", "37", "4", "5", "6")))
        case "address":
            return _vote(words[-1] in _STREET_WORDS, against=False)
        case "name":
            return (
                AGAINST
                if _NON_PERSON_WORDS.intersection(words)
                else _vote(words[0] in _GIVEN_NAMES, against=False)
            )
        case "secret":
            return _vote(
                False,
                against=any(
                    placeholder in span.text.lower() for placeholder in _PLACEHOLDERS
                ),
            )
    return ABSTAIN


def by_surname(span: Span) -> int:
    """Vote for names that end in a common surname."""
    return _vote(
        span.kind == "name" and span.text.rpartition(" ")[2].lower() in _SURNAMES,
        against=False,
    )


def by_cue(span: Span) -> int:
    """Vote for spans preceded by a context keyword. For names and secrets, it must be the previous word."""
    context_words = span.before[-1:] if span.kind in ("name", "secret") else span.before
    return _vote(_CUES[span.kind].intersection(context_words), against=False)


def by_counter_cue(span: Span) -> int:
    """Vote against spans, other than names, that are preceded by a negative cue such as "invoice"."""
    return _vote(
        False,
        against=span.kind != "name" and _NEGATIVE_CUES.intersection(span.before[-2:]),
    )


LABELERS: tuple[Callable[[Span], int], ...] = (
    by_format,
    by_gazetteer,
    by_surname,
    by_cue,
    by_counter_cue,
)
