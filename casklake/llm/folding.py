"""Text normalization that maps obfuscated spellings to plain lowercase words."""

from __future__ import annotations

import re
import unicodedata

from casklake.llm.tasks import BoundedCache

# Upper- and lowercase homoglyphs of ASCII letters: Cyrillic, Greek, and small-capital or stroked Latin.
HOMOGLYPHS = {
    "a": "аАαΑɑᴀ",
    "b": "вВьЬΒʙ",
    "c": "сСϲᴄ",
    "d": "ԁđᴅ",
    "e": "еЕεΕᴇ",
    "g": "ɡɢ",
    "h": "нНһΗħʜ",
    "i": "іІιΙıɪ",
    "j": "јЈᴊ",
    "k": "кКκΚᴋ",
    "l": "ӏłʟ",
    "m": "мМΜᴍ",
    "n": "ηΝɴ",
    "o": "оОοΟøᴏ",
    "p": "рРρΡᴘ",
    "q": "ԛ",
    "r": "ʀ",
    "s": "ѕЅꜱ",
    "t": "тТτΤᴛ",
    "u": "υᴜ",
    "v": "νᴠ",
    "w": "ԝωᴡ",
    "x": "хХχΧ",
    "y": "уУγΥʏ",
    "z": "Ζᴢ",
}
# Leetspeak substitutions. AMBIGUOUS_I_OR_L is a placeholder for either i or l.
AMBIGUOUS_I_OR_L = "1"
LEET_SUBSTITUTIONS = {
    "0": "o",
    "1": AMBIGUOUS_I_OR_L,
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": AMBIGUOUS_I_OR_L,
    "|": AMBIGUOUS_I_OR_L,
}

_HOMOGLYPH_TO_LETTER = {
    glyph: letter for letter, glyphs in HOMOGLYPHS.items() for glyph in glyphs
}
_LEET_PATTERN = re.compile(r"[0-9@$!|]+")
_LEET_TO_LETTERS = str.maketrans(LEET_SUBSTITUTIONS)
_SYMBOLS_TO_SPACES = str.maketrans("@$!|", "    ")


def normalize_words(text: str) -> list[str]:
    """Split text into words, normalizing case, accents, invisible characters, homoglyphs and leetspeak.

    Digits are decoded only next to a letter, which preserves standalone numbers. Leetspeak symbols are decoded
    inside a word, and ``@``, ``$`` and ``$$`` also at either end. All other symbols are word separators.
    """
    return _LEET_PATTERN.sub(
        _decode_leet_match, text.translate(_CHARACTER_CACHE)
    ).split()


def _normalize_character(code: int) -> str:
    def fold_character(char: str) -> str:
        if unicodedata.combining(char) or unicodedata.category(char) == "Cf":
            return ""
        if (
            unicodedata.category(char)[0] not in "LMN"
            and char not in LEET_SUBSTITUTIONS
        ):
            return " "
        return _HOMOGLYPH_TO_LETTER.get(char) or _HOMOGLYPH_TO_LETTER.get(
            char.casefold(), char.casefold()
        )

    return _HOMOGLYPH_TO_LETTER.get(chr(code)) or "".join(
        map(fold_character, unicodedata.normalize("NFKD", chr(code)))
    )


def _decode_leet_match(run: re.Match) -> str:
    text, (start, end) = run.string, run.span()
    n_adjacent_letters = (
        text[start - 1 : start].isalpha() + text[end : end + 1].isalpha()
    )
    if n_adjacent_letters == 2 or (n_adjacent_letters and run[0] in ("@", "$", "$$")):
        return run[0].translate(_LEET_TO_LETTERS)
    digits = run[0].translate(_SYMBOLS_TO_SPACES)
    return digits.translate(_LEET_TO_LETTERS) if n_adjacent_letters else digits


_CHARACTER_CACHE = BoundedCache(_normalize_character)
