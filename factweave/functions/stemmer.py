"""The English (Porter2) stemmer, based on M. F. Porter, "Snowball: A language for stemming
algorithms" (2001). Spark has no built-in stemming function.
"""

from __future__ import annotations

import re
from collections.abc import Callable

# Porter2 exception lists and suffix tables. "Y" marks a "y" that acts as a consonant.
_IRREGULAR = {
    "skis": "ski",
    "skies": "sky",
    "dying": "die",
    "lying": "lie",
    "tying": "tie",
    "idly": "idl",
    "gently": "gentl",
    "ugly": "ugli",
    "early": "earli",
    "only": "onli",
    "singly": "singl",
    **{
        word: word
        for word in ("sky", "news", "howe", "atlas", "cosmos", "bias", "andes")
    },
}
_NOT_INFLECTED = "inning outing canning herring earring proceed exceed succeed".split()
_DOUBLES = ("bb", "dd", "ff", "gg", "mm", "nn", "pp", "rr", "tt")
_STEP_2 = {
    "tional": "tion",
    "enci": "ence",
    "anci": "ance",
    "abli": "able",
    "entli": "ent",
    "izer|ization": "ize",
    "ational|ation|ator": "ate",
    "alism|aliti|alli": "al",
    "fulness|fulli": "ful",
    "ousli|ousness": "ous",
    "iveness|iviti": "ive",
    "biliti|bli": "ble",
    "(?<=l)ogi": "og",
    "lessli": "less",
    "(?<=[cdeghkmnrt])li": "",
}
_STEP_3 = {
    "tional": "tion",
    "ational": "ate",
    "alize": "al",
    "icate|iciti|ical": "ic",
    "ful|ness|ative": "",
}
_STEP_4 = {
    "al|ance|ence|er|ic|able|ible|ant|ement|ment|ent|ism|ate|iti|ous|ive|ize|(?<=[st])ion": "",
}

# Every suffix modified by any step ends with one of these.
_ALL_SUFFIXES = tuple("s e i y ed ing al ll ful er ator ion ism ic ant ent".split())

_VOWEL = re.compile("[aeiouy]")
_CONSONANT_Y = re.compile("(^|[aeiouy])y")
_SYLLABLE = re.compile("[aeiouy][^aeiouy]|$")
_FIRST_SYLLABLE = re.compile(f"^(?:gener|commun|arsen)|{_SYLLABLE.pattern}")
_SHORT_ENDING = re.compile("(?:[^aeiouy][aeiouy][^aeiouywxY]|^[aeiouy][^aeiouy])$")
_PARTICIPLE = re.compile("(?:eed|ed|ing)(?:ly)?$")


def _suffix_rule(table: dict[str, str]) -> Callable[[str, int], str]:
    """Build a function that replaces the longest matching suffix if it starts in a given region."""
    pattern = re.compile("(?:" + "|".join(f"({suffixes})" for suffixes in table) + ")$")
    replacements = list(table.values())

    def replace_suffix(word: str, region_start: int) -> str:
        match = pattern.search(word)
        if match and match.start() >= region_start:
            return word[: match.start()] + replacements[match.lastindex - 1]
        return word

    return replace_suffix


_step_2, _step_3, _step_4 = map(_suffix_rule, (_STEP_2, _STEP_3, _STEP_4))


def _strip_plural_suffix(word: str) -> str:
    if word.endswith("sses"):
        return word[:-2]
    if word.endswith(("ied", "ies")):
        return word[:-2] if len(word) > 4 else word[:-1]
    if (
        word.endswith("s")
        and not word.endswith(("us", "ss"))
        and _VOWEL.search(word[:-2])
    ):
        return word[:-1]
    return word


def _strip_participle_suffix(word: str, r1: int) -> str:
    match = _PARTICIPLE.search(word)
    if not match:
        return word
    base = word[: match.start()]
    if match.group().startswith("eed"):
        return base + "ee" if len(base) >= r1 else word
    if not _VOWEL.search(base):
        return word
    if base.endswith(_DOUBLES):
        return base[:-1]
    if base.endswith(("at", "bl", "iz")) or (
        len(base) <= r1 and _SHORT_ENDING.search(base)
    ):
        return base + "e"
    return base


def _strip_final_letter(word: str, r1: int, r2: int) -> str:
    base = word[:-1]
    if word.endswith("e") and len(base) >= (r2 if _SHORT_ENDING.search(base) else r1):
        return base
    return base if word.endswith("ll") and len(base) >= r2 else word


def stem(word: str) -> str:
    """Return the stem of ``word``, which must be lowercase and contain no apostrophes."""
    if len(word) <= 2 or word in _IRREGULAR or not word.endswith(_ALL_SUFFIXES):
        return _IRREGULAR.get(word, word)
    word = _CONSONANT_Y.sub(r"\1Y", word)
    r1 = _FIRST_SYLLABLE.search(word).end()
    r2 = _SYLLABLE.search(word, r1).end()
    word = _strip_plural_suffix(word)
    if word in _NOT_INFLECTED:
        return word
    word = _strip_participle_suffix(word, r1)
    if len(word) > 2 and word[-1] in "yY" and word[-2] not in "aeiouy":
        word = word[:-1] + "i"
    word = _step_2(word, r1)
    word = _step_3(word, r2 if word.endswith("ative") else r1)
    word = _step_4(word, r2)
    return _strip_final_letter(word, r1, r2).replace("Y", "y")
