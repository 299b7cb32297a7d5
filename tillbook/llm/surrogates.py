"""Generate keyed, format-preserving surrogates for PII."""

import hmac
import random
import unicodedata
from dataclasses import dataclass, field
from itertools import zip_longest

from tillbook.llm.names import GIVEN_NAMES, LETTERS
from tillbook.llm.personal_data import (
    CARD,
    EMAIL,
    FAMILY_NAME,
    GIVEN_NAME,
    IBAN,
    IP,
    GENDER_BY_GIVEN_NAME,
    iban_remainder,
    luhn_remainder,
)

# After this many attempts a surrogate may be longer than the original, because short formats can run out of values.
_FORMAT_PRESERVING_ATTEMPTS = 4


@dataclass(frozen=True)
class SurrogateGenerator:
    """Derives surrogates from a secret ``key``. Anyone with the key can test guesses at the original values."""

    key: bytes = field(repr=False)

    def propose(self, entity: str, attempt: int = 0) -> str:
        """Return a candidate surrogate with the same kind, gender, script and format. Attempts are independent."""
        kind, _, value = entity.partition(":")
        rng = self._random(f"{attempt}:{entity}")
        extra_length = attempt // _FORMAT_PRESERVING_ATTEMPTS
        if kind == GIVEN_NAME:
            gender, _, name = value.partition(":")
            use_synthetic = name not in GENDER_BY_GIVEN_NAME or attempt
            name = (
                _generate_name(name, rng, extra_length, gender)
                if use_synthetic
                else self._next_listed_name(name, gender)
            )
            value = f"{gender}:{name}"
        elif kind == FAMILY_NAME:
            value = "-".join(
                _generate_name(part, rng, extra_length) for part in value.split("-")
            )
        elif kind == EMAIL:
            user, _, domain = value.partition("@")
            host, _, tld = domain.rpartition(".")
            value = f"{_randomize_characters(user + 'x0' * extra_length, rng)}@{_randomize_characters(host, self._random(domain))}.{tld}"
        elif kind == IP:
            widths = [
                rng.choice([2, 3, 3]) if extra_length else len(octet)
                for octet in value.split(".")
            ]
            value = ".".join(
                str(rng.randrange(10 ** (width - 1), min(10**width, 255)))
                for width in widths
            )
        elif kind == CARD:
            payload = value[0] + _randomize_characters(value[1:-1], rng)
            value = f"{payload}{-luhn_remainder(payload + '0') % 10}"
        elif kind == IBAN:
            country = value[:2]
            account = _randomize_characters(value[4:].lower(), rng).upper()
            value = (
                f"{country}{98 - iban_remainder(f'{country}00{account}'):02d}{account}"
            )
        else:
            value = (
                value[0] if value[0] == "0" else str(rng.randint(2, 8))
            ) + _randomize_characters(value[1:], rng)
        return f"{kind}:{value}"

    def _random(self, context: str) -> random.Random:
        return random.Random(hmac.digest(self.key, context.encode(), "sha256"))

    def _next_listed_name(self, name: str, gender: str) -> str:
        """Return the next name in a keyed cyclic permutation, so listed names never collide or map to themselves."""
        script = _unicode_script(name[0])
        cycle = [given_name.lower() for given_name in GIVEN_NAMES[script, gender]]
        self._random(f"{script}:{gender}").shuffle(cycle)
        return cycle[cycle.index(name) - 1]


def format_surrogate(original: str, surrogate: str) -> str:
    """Format a surrogate to match the separators, case and digit script of the ``original`` mention."""
    kind = surrogate.partition(":")[0]
    value = surrogate.rpartition(":")[2]
    if kind in (GIVEN_NAME, FAMILY_NAME):
        return value.upper() if original.isupper() else value.title()
    if kind in (EMAIL, IP):
        return "".join(
            new.upper() if old.isupper() else new
            for old, new in zip_longest(original, value, fillvalue="")
        )
    surrogate_chars = iter(value)

    def replace_char(old: str) -> str:
        new = next(surrogate_chars) if old.isalnum() else old
        return chr(ord(old) - int(old) + int(new)) if old.isdecimal() else new

    return "".join(map(replace_char, original))


def _unicode_script(letter: str) -> str:
    return unicodedata.name(letter, "LATIN").split()[0]


def _generate_name(
    name: str, rng: random.Random, extra_length: int, gender: str | None = None
) -> str:
    if _unicode_script(name[0]) not in LETTERS:
        return _randomize_characters(name + name[0] * extra_length, rng)
    consonants, vowels, suffixes = LETTERS[_unicode_script(name[0])]
    syllables = (
        rng.choice(consonants) + rng.choice(vowels)
        for _ in range(max(len(name) // 2, 2) + extra_length)
    )
    return "".join(syllables) + (suffixes[gender] if gender else rng.choice(consonants))


def _randomize_characters(text: str, rng: random.Random) -> str:
    """Randomize digits, vowels and other letters within their class and script. Other characters are unchanged."""

    def randomize_char(char: str) -> str:
        if char.isdecimal():
            return chr(ord(char) - int(char) + rng.randrange(10))
        if not char.isalpha():
            return char
        script = _unicode_script(char)
        if script in LETTERS:
            consonants, vowels, _ = LETTERS[script]
            return rng.choice(
                vowels
                if unicodedata.normalize("NFD", char)[0] in vowels
                else consonants
            )
        block_chars = map(chr, range(ord(char) & ~0x7F, (ord(char) | 0x7F) + 1))
        return rng.choice(
            [
                letter
                for letter in block_chars
                if letter.isalpha() and _unicode_script(letter) == script
            ]
        ).lower()

    return "".join(map(randomize_char, text))
