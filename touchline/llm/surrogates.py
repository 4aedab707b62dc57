"""Generate keyed surrogate values that preserve an entity's type, gender, script and format."""

import hashlib
import hmac
import itertools
import string
import unicodedata
from collections.abc import Sequence

from touchline.llm.entities import (
    GIVEN_NAMES,
    NAME_KINDS,
    SURNAME_ENDING,
    luhn_checksum,
    iban_checksum,
)

# Per script: vowels, consonants, and typical female and male given-name endings.
_ALPHABETS = {
    "LATIN": ("aeiou", "bcdfghjklmnprstvz", {"female": "a", "male": "o"}),
    "CYRILLIC": ("аеиоу", "бвгдзклмнпрстф", {"female": "а", "male": "ий"}),
    "GREEK": ("αειου", "βγδζθκλμνπρτφ", {"female": "α", "male": "ος"}),
}
# Allowed IPv4 octet values, keyed by number of digits.
_OCTET_RANGES = {1: range(1, 10), 2: range(10, 100), 3: range(100, 255)}
# After this many collisions, treat the format as exhausted and allow a longer surrogate.
_ATTEMPTS_PER_LENGTH = 4


def is_permuted(kind: str, value: str) -> bool:
    """Return whether the value is a listed given name. These are permuted, so never collide."""
    return value in GIVEN_NAMES.get(kind, ())


def surrogate(key: bytes, kind: str, value: str, attempt: int = 0) -> str:
    """Return a deterministic surrogate. Without the key, it reveals only the value's format."""
    if is_permuted(kind, value):
        candidates = [
            name
            for name in GIVEN_NAMES[kind]
            if _get_script(name[0]) == _get_script(value[0])
        ]
        candidates.sort(key=lambda name: hmac.digest(key, name.encode(), "sha256"))
        return candidates[candidates.index(value) - 1]
    rng = _KeyedRandom(key, kind, value, attempt)
    extra_length = attempt // _ATTEMPTS_PER_LENGTH
    if kind in NAME_KINDS:
        return _generate_name(rng, kind, value, extra_length)
    padding = "0" * extra_length
    match kind:
        case "email":
            mailbox, _, domain = value.rpartition("@")
            host, _, tld = domain.rpartition(".")
            return f"{rng.like(mailbox + padding)}@{_KeyedRandom(key, domain).like(host)}.{tld}"
        case "card":
            body = value[0] + rng.like(value[1:-1] + padding)
            return f"{body}{-luhn_checksum(body + '0') % 10}"
        case "iban":
            account = rng.like(value[4:] + padding).upper()
            return f"{value[:2]}{98 - iban_checksum(f'{value[:2]}00{account}'):02}{account}"
        case "ipv4" if attempt < _ATTEMPTS_PER_LENGTH**2:
            octet_ranges = [
                range(1, 255) if extra_length else _OCTET_RANGES[len(octet)]
                for octet in value.split(".")
            ]
            return ".".join(str(rng.pick(choices)) for choices in octet_ranges)
        case "ipv4" | "ipv6":
            template = ":".join(["0000"] * 8) if extra_length else value
            return "".join(
                char if char == ":" else rng.pick("0123456789abcdef")
                for char in template
            )
    return rng.pick("2345678") + rng.like(value[1:] + padding)


class _KeyedRandom:
    """Deterministic pseudorandom generator seeded only by the key and the subject."""

    def __init__(self, key: bytes, *subject: object):
        seed = hmac.digest(key, "\0".join(map(str, subject)).encode(), "sha256")
        self._rolls = (
            hashlib.sha256(seed + b"%d" % n).digest() for n in itertools.count()
        )

    def pick(self, choices: Sequence):
        return choices[int.from_bytes(next(self._rolls)) % len(choices)]

    def like(self, text: str) -> str:
        """Replace digits with digits, vowels with vowels and other letters with consonants."""
        return "".join(self.pick(_replacement_chars(char)) for char in text)


def _get_script(letter: str) -> str:
    return unicodedata.name(letter, "").partition(" ")[0]


def _get_alphabet(letter: str) -> tuple[str, str, dict[str, str]]:
    """Return the letter's alphabet, falling back to nearby code points for unlisted scripts."""
    script = _get_script(letter)
    if script in _ALPHABETS:
        return _ALPHABETS[script]
    nearby_chars = map(chr, range(ord(letter) & ~0x7F, (ord(letter) | 0x7F) + 1))
    letters = "".join(
        c
        for c in nearby_chars
        if c.isalpha() and not c.isupper() and _get_script(c) == script
    )
    return letters or letter, letters or letter, {}


def _replacement_chars(char: str) -> str:
    if not char.isalpha():
        return string.digits if char.isdecimal() else char
    vowels, consonants, _ = _get_alphabet(char)
    return vowels if unicodedata.normalize("NFD", char)[0] in vowels else consonants


def _generate_name(
    rng: _KeyedRandom, kind: str, value: str, extra_syllables: int
) -> str:
    vowels, consonants, endings = _get_alphabet(value[0])
    while True:
        syllables = [
            rng.pick(consonants) + rng.pick(vowels)
            for _ in range(len(value) // 3 + 1 + extra_syllables)
        ]
        name = "".join(syllables) + rng.pick(consonants) + endings.get(kind, "")
        if not (
            SURNAME_ENDING.search(name)
            if kind == "surname"
            else is_permuted(kind, name)
        ):
            return name
