"""Normalise text so that obfuscated spellings of a word share one canonical form."""

import re
import unicodedata

# Cyrillic, Greek and other homoglyphs, each followed by its Latin equivalent.
HOMOGLYPHS = """
    аa вb еe кk мm нh оo рp сc тt уy хx ѕs іi јj ԁd ԛq ԝw
    αa βb εe Ζz Ηh ηn ιi κk Μm μu Νn νv οo ρp τt Υy υu χx ωw
    đd ıi łl øo ɑa ɡg
"""
# Leetspeak digits, each followed by the letter it represents.
LEET_DIGITS = "0o 1i 3e 4a 5s 7t 8b 9g"
# Leetspeak symbols, replaced only before a letter; "!" and "|" must also follow one.
LEET_SYMBOLS = "@a $s !i |i"
# The scripts from Devanagari to Myanmar, and Khmer. Their combining marks encode vowels and tones and must be kept.
MARKED_SCRIPTS = "\u0900-\u109f\u1780-\u17ff"
# Thai, Lao, Myanmar, Khmer, kana and Han, which do not separate words with spaces.
UNSPACED_SCRIPTS = "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u9fff\U00020000-\U0003ffff"

# Unicode categories of combining marks and invisible format characters.
_IGNORED_CATEGORIES = ("Mn", "Mc", "Me", "Cf")
_CONFUSABLES = dict(f"{HOMOGLYPHS} {LEET_DIGITS}".split())
_SYMBOL_LETTERS = str.maketrans(dict(LEET_SYMBOLS.split()))
_SYMBOLS_IN_WORD = re.compile(r"[@$!|](?:(?<=\w.)|(?<=[@$])(?<![@$!|].))[@$!|]?(?=\w)")
_BARE_NUMBER = re.compile(
    rf"[0-9](?<![^\W{UNSPACED_SCRIPTS}].)[0-9]*+(?![^\W{UNSPACED_SCRIPTS}])"
)
_UNSPACED = re.compile(f"[{UNSPACED_SCRIPTS}]")
_MARKS = "".join(
    chr(code_point)
    for code_point in range(0x1800)
    if unicodedata.category(chr(code_point))[0] == "M"
)
_VOWEL_SIGNS = re.sub(f"[^{MARKED_SCRIPTS}]", "", _MARKS)
# A vowel sign on a letter of another script is obfuscation. Zero-width joiners may precede one in valid text.
_ORPHAN_VOWEL_SIGNS = re.compile(
    f"[{_VOWEL_SIGNS}](?<![{MARKED_SCRIPTS}\u200c\u200d].)[{_VOWEL_SIGNS}]*"
)


class TextNormaliser(dict):
    """Text normaliser that caches the translation of each character.

    ``keep_accents`` does not affect word lengths, so positions are interchangeable between the two modes.
    """

    def __init__(self, keep_accents: bool = False):
        super().__init__()
        self.keep_accents = keep_accents

    def words(self, text: str) -> list[str]:
        """Split text into words, normalising case, accents, invisible characters, homoglyphs and leetspeak.

        The letter l maps to i, since 1, | and I can represent either. Standalone numbers are not leetspeak and become 2.
        Vowel signs are kept. In scripts without spaces each character is a word, so terms can match within a sentence.
        """
        composed = _ORPHAN_VOWEL_SIGNS.sub("", unicodedata.normalize("NFC", text))
        decoded = _SYMBOLS_IN_WORD.sub(
            lambda match: match[0].translate(_SYMBOL_LETTERS), composed
        )
        return _BARE_NUMBER.sub("2", decoded).translate(self).split()

    def __missing__(self, code_point: int) -> str:
        decomposed = "".join(
            _CONFUSABLES.get(char, char)
            for char in unicodedata.normalize("NFKD", chr(code_point))
        ).casefold()
        visible = [
            char
            for char in decomposed
            if _is_word_character(char)
            or unicodedata.category(char) not in _IGNORED_CATEGORIES
        ]
        canonical = "".join(
            _CONFUSABLES.get(char, char) if _is_word_character(char) else " "
            for char in visible
        ).replace("l", "i")
        is_accented = len(decomposed) > len(visible) == 1 and canonical.isalpha()
        normalised = (
            chr(code_point).lower()[0]
            if is_accented and self.keep_accents
            else canonical
        )
        self[code_point] = (
            f" {' '.join(normalised)} " if _UNSPACED.match(canonical) else normalised
        )
        return self[code_point]


def _is_word_character(character: str) -> bool:
    return character.isalnum() or character in _VOWEL_SIGNS
