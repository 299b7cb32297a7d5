"""Detect personal data (PII) in text and resolve mentions to canonical entities."""

import re
import unicodedata
from collections.abc import Iterator
from typing import NamedTuple

from tillbook.llm.names import GENDERED_ENDINGS, GIVEN_NAMES, TITLES

EMAIL = "email"
IBAN = "iban"
IP = "ip"
CARD = "card"
SSN = "ssn"
PHONE = "phone"
GIVEN_NAME = "given_name"
FAMILY_NAME = "family_name"

GENDER_BY_GIVEN_NAME = {
    name.lower(): gender for (_, gender), names in GIVEN_NAMES.items() for name in names
}

_NAME_PREFIX_PATTERN = "|".join(
    [
        *TITLES,
        *(
            case(name)
            for name in GENDER_BY_GIVEN_NAME
            for case in (str.title, str.upper)
        ),
    ]
)
# Every text containing PII matches this prefilter, which Arrow evaluates much faster than the Python search.
PII_PREFILTER_PATTERN = rf"@|\p{{Nd}}[.\p{{Nd}}]|(?:{_NAME_PREFIX_PATTERN})\.? \p{{Lu}}"

_EMAIL = re.compile(
    r"(?<![\w.%+-])[.%+-]*(\w[\w.%+-]*@[\w-]+(?:\.[\w-]+)*\.[^\W\d_]{2,})"
)
_NUMBER = re.compile(
    r"""(?=[\dA-Z(+])(?<!\w)(?<!\d\.)(?:
        (?P<iban>[A-Z]{2}[0-9]{2}(?:\ ?[A-Z0-9]{4}){3,7}(?:\ ?[0-9]{1,3})?)
      | (?P<ip>(?:[0-9]{1,3}\.){3}[0-9]{1,3})
      | (?P<card>\d{4}(?P<gap>[ -])\d{4}(?P=gap)\d{4}(?P=gap)\d{4} | \d{4}[ -]\d{6}[ -]\d{5} | \d{13,19})
      | (?P<ssn>\d{3}-\d{2}-\d{4})
      | (?:\+1[ .-]?)?(?P<phone>(?:\(\d{3}\)\ ?|\d{3}[.-])\d{3}[ .-]\d{4})
      | \+(?:\d{1,3}[ .-]|1|\d\d)(?P<phone_abroad>(?:\(\d{1,4}\)\ ?)?\d(?:[ .-]?\d){6,11})
    )(?!\w|\.\d)""",
    re.VERBOSE,
)
_WORD = r"[^\W\d_]{2,}(?:-[^\W\d_]{2,})?"
_NAME = re.compile(
    rf"\b({_NAME_PREFIX_PATTERN})(\.?) (?=((?:O')?{_WORD})\b(?: ({_WORD})\b)?)"
)
_ANY_WORD = re.compile(rf"\b(?:O')?{_WORD}\b")


class Mention(NamedTuple):
    """A span of code points from ``start`` to ``end`` that refers to ``entity``, a canonical ``kind:value`` key."""

    start: int
    end: int
    entity: str


def find_mentions(text: str) -> list[Mention]:
    """Return PII mentions in text order, resolving overlaps by earliest start and then longest span."""
    candidates = [
        *_find_email_mentions(text),
        *_find_number_mentions(text),
        *_names(text),
    ]
    mentions = []
    for mention in sorted(
        candidates, key=lambda mention: (mention.start, -mention.end)
    ):
        if not mentions or mention.start >= mentions[-1].end:
            mentions.append(mention)
    return mentions


def luhn_remainder(digits: str) -> int:
    """Return the Luhn sum modulo 10, which is 0 for a card number with a valid check digit."""
    return (
        sum(
            sum(divmod(int(digit) * (1 + position % 2), 10))
            for position, digit in enumerate(reversed(digits))
        )
        % 10
    )


def iban_remainder(iban: str) -> int:
    """Return the mod-97 checksum, which is 1 for an IBAN with valid check digits."""
    return int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97


def _find_email_mentions(text: str) -> Iterator[Mention]:
    for match in _EMAIL.finditer(text) if "@" in text else ():
        yield Mention(*match.span(1), f"{EMAIL}:{_lower_preserving_length(match[1])}")


def _find_number_mentions(text: str) -> Iterator[Mention]:
    """Yield numeric PII mentions. Phone numbers exclude the country code, and 16-digit cards skip the Luhn check."""
    for match in _NUMBER.finditer(text):
        raw_value = match[match.lastgroup]
        kind = match.lastgroup.removesuffix("_abroad")
        value = "".join(
            str(unicodedata.digit(char, char))
            for char in raw_value
            if char.isalnum() or kind == IP
        )
        if _is_valid_candidate(kind, value):
            yield Mention(*match.span(match.lastgroup), f"{kind}:{value}")


def _is_valid_candidate(kind: str, value: str) -> bool:
    if kind == IP:
        return max(map(int, value.split("."))) <= 255
    if kind == CARD:
        return len(value) == 16 or luhn_remainder(value) == 0
    return kind != IBAN or iban_remainder(value) == 1


def _names(text: str) -> Iterator[Mention]:
    """Detect names that start with a title or known given name, then yield each capitalized use of their parts."""
    entities = {}
    for prefix, dot, first_word, second_word in _NAME.findall(text):
        if (
            not first_word[0].isupper()
            or first_word == prefix
            or first_word in TITLES
            or (dot and prefix not in TITLES)
        ):
            continue
        has_second_name = second_word[:1].isupper() and (
            prefix in TITLES or first_word.lower() in GENDER_BY_GIVEN_NAME
        )
        *given_names, family_name = (
            [prefix] * (prefix not in TITLES)
            + [first_word]
            + [second_word] * has_second_name
        )
        for name in map(_lower_preserving_length, given_names):
            entities.setdefault(
                name,
                (
                    len(name),
                    f"{GIVEN_NAME}:{GENDER_BY_GIVEN_NAME.get(name) or TITLES[prefix]}:{name}",
                ),
            )
        name = _lower_preserving_length(family_name)
        suffixes = [
            suffix
            for suffix in GENDERED_ENDINGS
            if name.endswith(suffix) and len(name) > len(suffix) + 1
        ]
        stem = name.removesuffix(suffixes[0]) if suffixes else name
        entities.setdefault(name, (len(stem), f"{FAMILY_NAME}:{stem}"))
    for match in _ANY_WORD.finditer(text) if entities else ():
        if match[0][0].isupper() and _lower_preserving_length(match[0]) in entities:
            length, entity = entities[_lower_preserving_length(match[0])]
            yield Mention(match.start(), match.start() + length, entity)


def _lower_preserving_length(text: str) -> str:
    """Lowercase ``text`` without changing its length."""
    return text.replace("İ", "I").lower()
