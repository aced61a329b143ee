"""Normalize obfuscated spellings for lexicon matching: homoglyphs, leetspeak and invisible characters."""

import re
import unicodedata

# Maps each Latin letter to the lowercase Cyrillic and Greek letters that resemble it in either case, followed by its
# leetspeak substitutes. "1" can mean either i or l, so both letters normalize to the same character.
_HOMOGLYPHS = {
    "a": "аα4",
    "b": "вβ8",
    "c": "с",
    "d": "ԁ",
    "e": "еε3",
    "g": "9",
    "h": "нһ",
    "i": "іӏιı1l",
    "j": "ј",
    "k": "кκ",
    "m": "мμ",
    "n": "η",
    "o": "оο0",
    "p": "рρ",
    "s": "ѕ5",
    "t": "тτ7",
    "u": "υ",
    "v": "ν",
    "w": "ԝω",
    "x": "хχ",
    "y": "уγ",
    "z": "ζ2",
}
_HOMOGLYPH_TO_LATIN = {
    homoglyph: letter
    for letter, homoglyphs in _HOMOGLYPHS.items()
    for homoglyph in homoglyphs
}
# Greek letters whose uppercase and lowercase forms resemble different Latin letters.
_UPPERCASE_HOMOGLYPHS = {"Η": "h", "Ν": "n", "Υ": "y"}
_SYMBOL_TO_LETTER = str.maketrans("$@!", "sai")

# Matches one or two "$" next to a letter, or "@" or "!" inside a word. Elsewhere these symbols are punctuation.
_IN_WORD_SYMBOL_PATTERN = re.compile(
    r"[$@!](?:(?<=\w[@!])(?=\w)|(?<=[^\W\d]\$)\$?(?!\$)|(?<=\$)(?<!\$\$)\$?(?=[^\W\d]))"
)
_NUMBER_PATTERN = re.compile(r"[0-9](?<!\w[0-9])[0-9]*+(?!\w)")


class _LazyTranslationTable(dict):
    """A `str.translate` table that computes and caches each entry on first lookup."""

    def __missing__(self, code_point: int) -> str | None:
        character = chr(code_point)
        category = unicodedata.category(character)
        if category == "Cf":
            self[code_point] = None
        else:
            self[code_point] = (
                _HOMOGLYPH_TO_LATIN.get(character, character)
                if category[0] in "LMN"
                else " "
            )
        return self[code_point]


_TRANSLATION_TABLE = _LazyTranslationTable()


def tokenize_normalized(text: str) -> list[str]:
    """Tokenize text, normalizing obfuscated spellings. Accents are preserved and standalone numbers become "#"."""
    text = unicodedata.normalize("NFKC", text)
    for homoglyph, letter in _UPPERCASE_HOMOGLYPHS.items():
        text = text.replace(homoglyph, letter)
    text = _IN_WORD_SYMBOL_PATTERN.sub(
        lambda match: match[0].translate(_SYMBOL_TO_LETTER), text.casefold()
    )
    return " # ".join(
        part.translate(_TRANSLATION_TABLE) for part in _NUMBER_PATTERN.split(text)
    ).split()
