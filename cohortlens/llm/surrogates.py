"""Keyed, format-preserving surrogates for pseudonymising entities.

A candidate depends only on the secret key, the entity and the attempt number. The first attempts
preserve the format exactly. Later ones sample from progressively larger spaces, so that an unused
surrogate can be found even when every value in the original format is taken.
"""

from __future__ import annotations

import hmac
import itertools
import string
import struct
from collections.abc import Sequence

from cohortlens.llm import entities
from cohortlens.llm.names import (
    FEMALE,
    MALE,
    SURNAME,
    infer_gender_from_suffix,
    detect_script,
)

EXACT_FORMAT_ATTEMPTS = 8
LISTED_NAME_ATTEMPTS = 2

_HEX_DIGITS = string.digits + "abcdef"


class _KeyedRandom:
    """A deterministic random generator based on HMAC-SHA-256, seeded by a key and labels."""

    def __init__(self, key: bytes, *labels: object):
        messages = (ascii((*labels, counter)).encode() for counter in itertools.count())
        blocks = (hmac.digest(key, message, "sha256") for message in messages)
        self._draws = (draw for block in blocks for draw in struct.unpack(">8I", block))

    def pick[T](self, choices: Sequence[T]) -> T:
        return choices[next(self._draws) % len(choices)]


def generate_surrogate(key: bytes, kind: str, value: str, attempt: int) -> str:
    """Generate a surrogate in the same canonical form as the entity's ``value``."""
    rng = _KeyedRandom(key, kind, value, attempt)
    extra_length = max(attempt + 1 - EXACT_FORMAT_ATTEMPTS, 0)
    if kind in (FEMALE, MALE, SURNAME):
        return _generate_name(rng, kind, value, attempt)
    if kind == entities.EMAIL:
        local_part, _, domain = value.rpartition("@")
        domain_name, _, tld = domain.rpartition(".")
        # Seed with the domain alone, so addresses that share a domain also share its surrogate.
        domain_name = _generate_lookalike(
            _KeyedRandom(key, "domain", domain), domain_name
        )
        return f"{_generate_lookalike(rng, local_part + '0' * extra_length)}@{domain_name}.{tld}"
    if kind == entities.IPV4:
        ranges_by_width = {1: range(1, 10), 2: range(10, 100), 3: range(100, 255)}
        octet_ranges = (
            range(256) if extra_length else ranges_by_width[len(octet)]
            for octet in value.split(".")
        )
        return ".".join(str(rng.pick(choices)) for choices in octet_ranges)
    if kind == entities.IPV6:
        template = ":".join(["0000"] * 8) if extra_length else value
        return "".join(
            ":" if char == ":" else rng.pick(_HEX_DIGITS) for char in template
        )
    return _with_check_digits(
        kind, value, _randomize_characters(rng, value + "0" * extra_length)
    )


def format_surrogate(kind: str, mention: str, surrogate: str) -> str:
    """Format a surrogate to match the separators and capitalisation of the original mention."""
    if kind in (FEMALE, MALE, SURNAME):
        return surrogate.upper() if mention.isupper() else surrogate.title()
    if kind in entities.GROUPED_KINDS:
        remaining = iter(surrogate)
        return "".join(
            [next(remaining) if char.isalnum() else char for char in mention]
            + list(remaining)
        )
    if kind == entities.SECRET:
        return surrogate
    pairs = itertools.zip_longest(mention, surrogate, fillvalue="")
    return "".join(new.upper() if old.isupper() else new for old, new in pairs)


def _generate_name(rng: _KeyedRandom, kind: str, value: str, attempt: int) -> str:
    """Pick a known name of the same script and gender, or synthesise one on later attempts."""
    script = detect_script(value)
    if kind == SURNAME:
        gender = infer_gender_from_suffix(value)
        known_names, suffixes = script.surnames[gender], script.surname_endings[gender]
    else:
        known_names, suffixes = script.given[kind], script.given_endings[kind]

    def generate_part() -> str:
        if attempt < LISTED_NAME_ATTEMPTS:
            return rng.pick(known_names.lower().split())
        alphabets = [script.consonants, script.vowels] * (1 + attempt // 2)
        return "".join(map(rng.pick, [*alphabets, suffixes.split()]))

    return "-".join(generate_part() for _ in value.split("-"))


def _generate_lookalike(rng: _KeyedRandom, value: str) -> str:
    """Replace each digit, vowel and consonant with a random one of the same class and script."""

    def replace_char(char: str) -> str:
        if not char.isalnum():
            return char
        script = detect_script(char)
        letters = script.vowels if char in script.vowels else script.consonants
        return rng.pick(letters if char.isalpha() else string.digits)

    return "".join(map(replace_char, value))


def _randomize_characters(rng: _KeyedRandom, value: str) -> str:
    """Randomise digits and letters, preserving class and case. Hex values stay hexadecimal."""
    letters = (
        "abcdef" if set(value.lower()) <= set(_HEX_DIGITS) else string.ascii_lowercase
    )

    def replace_char(char: str) -> str:
        if char.isalpha():
            return rng.pick(letters.upper() if char.isupper() else letters)
        return rng.pick(string.digits) if char.isdigit() else char

    return "".join(map(replace_char, value))


def _with_check_digits(kind: str, value: str, candidate: str) -> str:
    """Keep the card network or IBAN country, and set check digits to pass where ``value`` does."""
    if kind == entities.CARD:
        payload = value[0] + candidate[1:-1]
        checksum = entities.luhn_remainder(value) - entities.luhn_remainder(
            payload + "0"
        )
        return f"{payload}{checksum % 10}"
    if kind == entities.IBAN:
        checksum = 98 - entities.iban_remainder(f"{value[:2]}00{candidate[4:]}")
        return f"{value[:2]}{checksum:02}{candidate[4:]}"
    return candidate
