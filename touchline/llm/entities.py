"""Detect PII in text and format replacement values to match the originals."""

import unicodedata
from collections.abc import Iterator
from typing import NamedTuple

import regex

# Common given names in the Latin, Cyrillic and Greek scripts, by gender.
GIVEN_NAMES = {
    "female": (
        "alice anna barbara camille carmen claire elizabeth emily emma isabel jane jennifer julia "
        "laura linda lucía maria mary monika olivia patricia sarah sophie susan ursula "
        "анна елена ирина мария наталья ольга татьяна άννα ελένη κατερίνα μαρία σοφία"
    ).split(),
    "male": (
        "antonio carlos charles daniel david françois george hans jacques james john josé joseph "
        "juan jürgen klaus michael miguel paul peter pierre richard robert thomas william "
        "алексей андрей дмитрий иван михаил павел сергей γιάννης γιώργος δημήτρης κώστας νίκος"
    ).split(),
}
# Honorifics, keyed by the gender they imply.
TITLES = {
    "female": "Frau Madame Miss Mme Mrs Mrs. Ms Ms. Señora Sra. госпожа κυρία".split(),
    "male": "Herr Monsieur Mr Mr. Señor Sr. господин κύριος".split(),
    "given": "Dr Dr. Prof.".split(),
}
NAME_KINDS = ("female", "male", "given", "surname")
# Entity kinds whose letters and digits may be grouped with arbitrary separators.
NUMBER_KINDS = ("iban", "card", "phone", "ssn")
# Gendered suffixes of Russian and Greek surnames. The suffix is kept and only the stem is replaced.
SURNAME_ENDING = regex.compile(r"(?<=..)(?:(?:ов|ев|ин)а?|ск(?:ий|ая)|ο[ςυ]|ης?)$")

_GENDER_BY_WORD = {
    word: kind
    for lexicon in (GIVEN_NAMES, TITLES)
    for kind in lexicon
    for word in lexicon[kind]
}
_TITLE_PATTERN = "|".join(
    title.replace(".", r"\.") for titles in TITLES.values() for title in titles
)
_GIVEN_NAME_PATTERN = "|".join(
    name.title() for names in GIVEN_NAMES.values() for name in names
)
_CAPITALIZED_PATTERN = r"(?:O'|Ma?c)?\p{Lu}\p{Ll}+(?:-\p{Lu}\p{Ll}+)?\b"
_OCTET = r"(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[1-9]?[0-9])"
_HEXTET = r"[0-9a-fA-F]{1,4}"

# Prefilter that matches every text containing PII and is much faster than the patterns below.
PII_PREFILTER_PATTERN = (
    rf"[\p{{Nd}}@]|(?:{_TITLE_PATTERN}|{_GIVEN_NAME_PATTERN}) \p{{Lu}}"
)

_CAPITALIZED_WORD_REGEX = regex.compile(rf"\b{_CAPITALIZED_PATTERN}")
_PERSON_REGEX = regex.compile(
    rf"\b(?:(?P<title>{_TITLE_PATTERN})(?: (?:{_TITLE_PATTERN}))*(?: (?P<word>{_CAPITALIZED_PATTERN})){{1,2}}"
    rf"|(?:(?P<word>{_GIVEN_NAME_PATTERN}) ){{1,2}}(?:\p{{Lu}}\. )?(?P<word>{_CAPITALIZED_PATTERN}))"
)
_IDENTIFIER_PATTERNS = (
    r"(?P<email>\w[\w.%+-]{0,63}@(?:[\w-]{1,63}\.){1,8}\p{L}{2,24})",
    r"(?P<iban>[A-Z]{2}[0-9]{2}(?: ?[A-Z0-9]{4}){2,7}(?: ?[0-9]{1,3})?)",
    r"(?P<card>\d{13,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5})",
    rf"(?<!\d\.)(?P<ipv4>{_OCTET}(?:\.{_OCTET}){{3}})(?!\.\d)",
    rf"(?P<ipv6>{_HEXTET}(?::{_HEXTET}){{7}}|(?:{_HEXTET}:){{2,6}}(?::{_HEXTET}){{1,5}})",
    r"(?P<ssn>\d{3}-\d{2}-\d{4})",
    r"(?:\+\d{1,3}[ .-]?)?(?P<phone>(?:\(\d{3}\) ?\d{3}[ .-]|\d{3}[ .-]\d{3}[.-])\d{4})",
    r"\+(?:[17]|\d{3}(?=[ .-])|\d\d)[ .-]?(?P<phone>\(?\d(?:[ .()-]{0,2}\d){6,11})",
)
_IDENTIFIER_REGEX = regex.compile(rf"(?<!\w)(?:{'|'.join(_IDENTIFIER_PATTERNS)})(?!\w)")
_DIGIT_OR_AT_REGEX = regex.compile(r"[\d@]")


class Mention(NamedTuple):
    """An entity's span in code points, with a ``value`` normalized to ignore formatting."""

    start: int
    end: int
    kind: str
    value: str


def find_mentions(text: str) -> list[Mention]:
    """Return mentions in text order, resolving overlaps by earliest start, then longest span."""
    mentions: list[Mention] = []
    for start, end, kind in sorted(
        [*_find_identifiers(text), *_find_names(text)], key=lambda m: (m[0], -m[1])
    ):
        if not mentions or start >= mentions[-1].end:
            mentions.append(Mention(start, end, kind, _value(kind, text[start:end])))
    return mentions


def format_like(kind: str, value: str, like: str) -> str:
    """Format ``value`` with the grouping, digit script and case of the mention ``like``."""
    if kind in NAME_KINDS:
        return value.title()
    if kind not in NUMBER_KINDS:
        char_pairs = zip(value, like.ljust(len(value), like[-1]))
        return "".join(new.upper() if old.isupper() else new for new, old in char_pairs)
    remaining_chars = iter(value)

    def replace_char(old: str) -> str:
        if old.isdecimal():
            return chr(ord(old) - int(old) + int(next(remaining_chars)))
        return next(remaining_chars) if old.isalpha() else old

    return "".join([*map(replace_char, like), *remaining_chars])


def luhn_checksum(digits: str) -> int:
    """Return the Luhn checksum modulo 10, which is 0 for a valid number."""
    weighted = (int(digit) * (1 + i % 2) for i, digit in enumerate(reversed(digits)))
    return sum(product // 10 + product % 10 for product in weighted) % 10


def iban_checksum(iban: str) -> int:
    """Return the mod-97 checksum, which is 1 for a valid IBAN."""
    return (
        int("".join(str(int(character, 36)) for character in iban[4:] + iban[:4])) % 97
    )


def _value(kind: str, raw_text: str) -> str:
    if kind in NUMBER_KINDS:
        return "".join(str(unicodedata.decimal(c, c)) for c in raw_text if c.isalnum())
    return raw_text.lower()


def _find_identifiers(text: str) -> Iterator[tuple[int, int, str]]:
    """Yield the spans of addresses and numbers. Only lines with a digit or ``@`` can match."""
    line_end = 0
    while trigger := _DIGIT_OR_AT_REGEX.search(text, line_end):
        line_start = text.rfind("\n", 0, trigger.start()) + 1
        line_end = text.find("\n", trigger.end())
        line_end = len(text) if line_end < 0 else line_end
        for match in _IDENTIFIER_REGEX.finditer(text, line_start, line_end):
            kind = match.lastgroup
            if _is_plausible(kind, _value(kind, match[kind])):
                yield *match.span(kind), kind


def _is_plausible(kind: str, value: str) -> bool:
    if kind == "card":
        return value[0] in "23456" and luhn_checksum(value) == 0
    return kind != "iban" or iban_checksum(value) == 1


def _find_names(text: str) -> Iterator[tuple[int, int, str]]:
    """Yield every occurrence of each word recognized as part of a person's name in the text."""
    kind_by_word = {}
    for person in _PERSON_REGEX.finditer(text):
        *given_names, surname = person.captures("word")
        kind_by_word.setdefault(surname, "surname")
        for word in given_names:
            kind_by_word.setdefault(
                word,
                _GENDER_BY_WORD.get(word.lower()) or _GENDER_BY_WORD[person["title"]],
            )
    for word in _CAPITALIZED_WORD_REGEX.finditer(text) if kind_by_word else ():
        if kind := kind_by_word.get(word[0]):
            suffix = kind == "surname" and SURNAME_ENDING.search(word[0])
            yield word.start(), word.end() - (len(suffix[0]) if suffix else 0), kind
