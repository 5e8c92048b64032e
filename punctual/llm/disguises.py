"""Transducers that reverse common PII obfuscations while tracking source offsets."""

import re
import unicodedata
from collections.abc import Callable
from dataclasses import dataclass
from functools import cache
from typing import Self

import numpy as np

# Cyrillic and Greek letters, dashes and dots, mapped by position to their ASCII lookalikes.
_HOMOGLYPH_CHARS = "аеорсухіјѕԁһӏАВЕКМНОРСТХІЈЅαικνορυΑΒΕΖΗΙΚΜΝΟΡΤΥΧ‐‑‒–−。"
_ASCII_EQUIVALENTS = "aeopcyxijsdhlABEKMHOPCTXIJSaikvopuABEZHIKMNOPTYX-----."
# The words for 0 to 9 in English, German, French and Spanish.
_DIGIT_WORDS = (
    "zero one two three four five six seven eight nine",
    "null eins zwei drei vier fünf sechs sieben acht neun",
    "zéro un deux trois quatre cinq six sept huit neuf",
    "cero uno dos tres cuatro cinco seis siete ocho nueve",
)
_DIGITS = {
    word: str(digit)
    for words in _DIGIT_WORDS
    for digit, word in enumerate(words.split())
}

_DIGIT_WORD = f"(?:{'|'.join(sorted(_DIGITS, key=len, reverse=True))})"
_DOT_WORD = "(?:dot|punkt|punto)"
_BRACKETED_AT = r" ?[\[({<] ?(?:at|arroba|arobase|@) ?[\])}>] ?"
_BRACKETED_DOT = rf" ?[\[({{<] ?(?:{_DOT_WORD}|point|\.) ?[\])}}>] ?"
_OBFUSCATED_DOT = rf"(?:{_BRACKETED_DOT}| {_DOT_WORD} )"
# "at" is a common word, so treat it as @ only before a domain whose last dot is also obfuscated,
# before a major email provider, or when it is uppercase between lowercase text.
_BARE_AT = (
    rf" (?:at|@) (?!the |an? )(?=(?:[a-z0-9-]++(?:{_OBFUSCATED_DOT}|\.))*[a-z0-9-]++{_OBFUSCATED_DOT}"
    r"(?:com|org|net|edu|gov|info|[a-z]{2})\b)"
)
_MAIL_PROVIDER = r"(?:gmail|gmx|hotmail|icloud|outlook|protonmail|yahoo)\.[a-z]"
_UNAMBIGUOUS_AT = (
    rf" at (?={_MAIL_PROVIDER})| @ (?=[a-z])|(?-i:(?<=[a-z0-9]) AT (?=[a-z]))"
)
_LETTERS_AS_DIGITS = str.maketrans("OoIl", "0011")
_NUMBER_TOKEN = rf"(?:{_DIGIT_WORD}|[0-9]++)\b"


@dataclass(frozen=True)
class AlignedText:
    """Text aligned to its source: character i maps to `source[starts[i]:ends[i]]`."""

    text: str
    starts: np.ndarray
    ends: np.ndarray

    @classmethod
    def of(cls, source: str) -> Self:
        offsets = np.arange(len(source) + 1, dtype=np.int32)
        return cls(source, offsets[:-1], offsets[1:])

    def source_span(self, start: int, end: int) -> tuple[int, int]:
        return int(self.starts[start]), int(self.ends[end - 1])


@dataclass(frozen=True)
class Transducer:
    """Rewrites each match of `pattern`, in the whole text or only inside matches of `context`."""

    pattern: re.Pattern
    rewrite: Callable[[str], str]
    context: re.Pattern = re.compile(".+", re.DOTALL)

    def __call__(self, aligned: AlignedText) -> AlignedText:
        parts, starts, ends, cursor = [], [], [], 0
        for context_match in self.context.finditer(aligned.text):
            for match in self.pattern.finditer(aligned.text, *context_match.span()):
                unchanged = slice(cursor, match.start())
                replacement = self.rewrite(match[0])
                start, end = aligned.source_span(*match.span())
                parts += [aligned.text[unchanged], replacement]
                starts += [
                    aligned.starts[unchanged],
                    np.full(len(replacement), start, np.int32),
                ]
                ends += [
                    aligned.ends[unchanged],
                    np.full(len(replacement), end, np.int32),
                ]
                cursor = match.end()
        if not parts:
            return aligned
        return AlignedText(
            "".join([*parts, aligned.text[cursor:]]),
            np.concatenate([*starts, aligned.starts[cursor:]]),
            np.concatenate([*ends, aligned.ends[cursor:]]),
        )


@cache
def _homoglyphs() -> dict[str, str]:
    """Map homoglyphs, non-ASCII digits and styled forms to ASCII, and invisible characters to ''."""
    replacements = dict(zip(_HOMOGLYPH_CHARS, _ASCII_EQUIVALENTS, strict=True))
    for character in map(chr, range(0x80, 0x20000)):
        if unicodedata.category(character) == "Cf":
            replacements[character] = ""
        elif character.isdecimal():
            replacements[character] = str(int(character))
        elif (normalised := unicodedata.normalize("NFKC", character)).isascii():
            replacements[character] = normalised
    return replacements


def _homoglyph_class() -> str:
    code_points = np.sort(list(map(ord, _homoglyphs())))
    runs = np.split(code_points, np.flatnonzero(np.diff(code_points) > 1) + 1)
    return f"[{''.join(f'{chr(run[0])}-{chr(run[-1])}' for run in runs)}]"


def _normalise_number_token(spelled: str) -> str:
    """Convert a spelled-out digit or "plus" to its symbol, dropping trailing separators."""
    word = spelled.rstrip(" ,-").lower()
    return "+" if word == "plus" else _DIGITS.get(word, spelled)


@cache
def _transducers() -> tuple[Transducer, ...]:
    def compile_ignorecase(pattern: str) -> re.Pattern:
        return re.compile(pattern, re.IGNORECASE)

    number_sequence = rf"\b(?:plus )?{_NUMBER_TOKEN}(?:(?:{_OBFUSCATED_DOT}|[ ,.()-]{{1,3}}){_NUMBER_TOKEN}){{3,}}+"
    spelled_token = rf"\b(?:{_DIGIT_WORD}|plus)\b(?:[ ,-]{{1,3}}(?={_NUMBER_TOKEN}))?"
    digit_lookalikes = re.compile("(?<=[0-9])[OoIl]++(?=[ -]?[0-9])")
    return (
        Transducer(re.compile(_homoglyph_class()), _homoglyphs().__getitem__),
        Transducer(
            digit_lookalikes, lambda letters: letters.translate(_LETTERS_AS_DIGITS)
        ),
        Transducer(
            compile_ignorecase(spelled_token),
            _normalise_number_token,
            context=compile_ignorecase(number_sequence),
        ),
        Transducer(
            compile_ignorecase(f"{_BRACKETED_AT}|{_BARE_AT}|{_UNAMBIGUOUS_AT}"),
            lambda _: "@",
        ),
        Transducer(compile_ignorecase(_OBFUSCATED_DOT), lambda _: "."),
    )


@cache
def disguise_signs() -> str:
    """Return a lookaround-free prefilter regex that matches any text that can be deobfuscated."""
    spelled_number = rf"{_DIGIT_WORD}(?:[ ,.()-]{{1,3}}{_DIGIT_WORD}){{3}}"
    mixed_number = (
        rf"[0-9][ ,.()-]{{1,3}}{_DIGIT_WORD}|(?:{_DIGIT_WORD}|plus)[ ,.()-]{{1,3}}[0-9]"
    )
    email_symbols = f"{_BRACKETED_AT}|{_OBFUSCATED_DOT}| @ | at {_MAIL_PROVIDER}"
    return f"{_homoglyph_class()}|[0-9][OoIl]| AT [a-z]|(?i:{spelled_number}|{mixed_number}|{email_symbols})"


def deobfuscate(source: str) -> AlignedText:
    """Normalise homoglyphs, spelled-out numbers and obfuscated "@" and "." to plain ASCII."""
    aligned = AlignedText.of(source)
    for transducer in _transducers():
        aligned = transducer(aligned)
    return aligned
