"""Detection of personally identifiable information (PII) and credentials in text."""

from __future__ import annotations

import ipaddress
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex

from cohortlens.llm.names import GIVEN_NAMES, SURNAME, TITLES, infer_gender_from_suffix

EMAIL = "email"
PHONE = "phone"
CARD = "card"
IBAN = "iban"
SSN = "ssn"
IPV4, IPV6, SECRET = "ipv4", "ipv6", "secret"

# Separators are ignored when comparing entities of these kinds.
GROUPED_KINDS = (PHONE, CARD, IBAN, SSN)

_SECRET_KEYWORDS = "password|passwd|secret|token|api[_-]?key"
_OCTET = r"(?:25[0-5]|2[0-4][0-9]|[01]?[0-9]?[0-9])"

# Earlier patterns take precedence at the same start offset. Text before \K is not part of a match.
_PATTERNS = [
    (
        SECRET,
        rf"(?i:{_SECRET_KEYWORDS})[\"']? ?(?:= ?[\"']?|: ?[\"'])\K[A-Za-z0-9][\w+/-]{{7,}}",
    ),
    (SECRET, r"\bAKIA\K[A-Z0-9]{16}\b"),
    (EMAIL, r"(?<![\w+-])[^\W_][\w.+-]{0,63}@(?:[\w-]{1,63}\.){1,8}\p{L}{2,24}\b"),
    (
        IBAN,
        r"\b[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3}|[A-Z0-9]{1,3})?\b",
    ),
    (
        CARD,
        r"(?<![\w+]|[0-9]\.)(?:[0-9]{13,19}|[0-9]{4}([ -])[0-9]{4}\1[0-9]{4}\1[0-9]{4})\b",
    ),
    (SSN, r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}\b(?!-[0-9])"),
    (IPV4, rf"(?<!\w|[0-9]\.){_OCTET}(?:\.{_OCTET}){{3}}\b(?!\.[0-9])"),
    (IPV6, r"(?<![\w:])(?:[0-9A-Fa-f]{1,4}::?){2,7}[0-9A-Fa-f]{1,4}\b"),
    (PHONE, r"(?:\([0-9]{3}\) ?|\b[0-9]{3}[.-])[0-9]{3}[.-][0-9]{4}\b"),
    (
        PHONE,
        r"(?<!\w)\+(?:[0-9]{1,3}[ .-]|[17]|[0-9]{2})\K\(?[0-9](?:\)?[ .-]?[0-9]){6,11}\b",
    ),
]
_COMPILED_PATTERNS = [(kind, regex.compile(pattern)) for kind, pattern in _PATTERNS]

_NAME_PATTERN = r"\p{Lu}(?:['’]\p{Lu})?\p{Ll}+(?:-?\p{Lu}\p{Ll}+)?\b"
_ANY_NAME_REGEX = regex.compile(rf"\b(?:{_NAME_PATTERN}|\p{{Lu}}{{2,}}\b)")
_PERSON_REGEX = regex.compile(
    rf"\b(?:(?P<title>\L<titles>)\.? (?:(?P<given>{_NAME_PATTERN}) )?|(?:(?P<given>\L<given>) ){{1,2}})"
    rf"(?!\L<titles>\b)(?P<surname>{_NAME_PATTERN})",
    titles=list(TITLES),
    given=list(GIVEN_NAMES),
)

# Cheap prefilters, in RE2 syntax, that rule out texts with no pattern match or person name.
_PATTERN_PREFILTER = rf"[0-9@]|AKIA|(?i:{_SECRET_KEYWORDS})"
_NAME_PREFILTER = rf"(?:{'|'.join([*TITLES, *GIVEN_NAMES])})\.? \p{{Lu}}"


class Mention(NamedTuple):
    """An entity span in code point offsets. Equal ``kind`` and ``value`` mean the same entity."""

    start: int
    end: int
    kind: str
    value: str


def find_mentions(texts: pa.Array) -> Iterator[tuple[int, str, list[Mention]]]:
    """Yield (index, text, mentions) for each text that has mentions. Mentions never overlap."""
    pattern_mask, name_mask = (
        pc.match_substring_regex(texts, prefilter).to_numpy(zero_copy_only=False)
        for prefilter in (_PATTERN_PREFILTER, _NAME_PREFILTER)
    )
    for index in np.flatnonzero(pattern_mask | name_mask).tolist():
        text = texts[index].as_py()
        candidates = [*_find_pattern_mentions(text)] if pattern_mask[index] else []
        candidates += _find_person_mentions(text) if name_mask[index] else []
        mentions: list[Mention] = []
        for mention in sorted(candidates, key=lambda m: m.start):
            if not mentions or mention.start >= mentions[-1].end:
                mentions.append(mention)
        if mentions:
            yield index, text, mentions


def luhn_remainder(digits: str) -> int:
    """Return the Luhn checksum, which is 0 for a card number with a valid check digit."""
    weighted = (int(digit) << i % 2 for i, digit in enumerate(reversed(digits)))
    return sum(sum(divmod(value, 10)) for value in weighted) % 10


def iban_remainder(iban: str) -> int:
    """Return the mod-97 checksum, which is 1 for an IBAN with valid check digits."""
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97


def _find_pattern_mentions(text: str) -> Iterator[Mention]:
    for kind, pattern in _COMPILED_PATTERNS:
        if kind == EMAIL and "@" not in text:
            continue
        for match in pattern.finditer(text):
            value = match[0] if kind in (SECRET, IBAN) else match[0].lower()
            value = (
                "".join(filter(str.isalnum, value)) if kind in GROUPED_KINDS else value
            )
            if _is_valid_match(kind, value):
                yield Mention(*match.span(), kind, value)


def _is_valid_match(kind: str, value: str) -> bool:
    if kind == CARD:
        # Accept any 16 digits: a mistyped card number is nearly as sensitive as a valid one.
        return len(value) == 16 or luhn_remainder(value) == 0
    if kind == IPV6:
        try:
            ipaddress.IPv6Address(value)
        except ValueError:
            return False
    return kind != IBAN or iban_remainder(value) == 1


def _find_person_mentions(text: str) -> Iterator[Mention]:
    """Yield all occurrences of names introduced anywhere by a title or a known given name."""
    kind_by_name = {}
    for match in _PERSON_REGEX.finditer(text):
        if match["surname"] not in match.captures("given"):
            kind_by_name.setdefault(match["surname"].lower(), SURNAME)
            for name in match.captures("given"):
                known_gender = GIVEN_NAMES.get(name) or TITLES.get(match["title"])
                kind_by_name[name.lower()] = known_gender or infer_gender_from_suffix(
                    name
                )
    for match in _ANY_NAME_REGEX.finditer(text) if kind_by_name else ():
        if (name := match[0].lower()) in kind_by_name:
            yield Mention(*match.span(), kind_by_name[name], name)
