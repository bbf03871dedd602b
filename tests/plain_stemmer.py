"""Reference English Snowball stemmer using indices and loops, to verify the rewrite rules."""

VOWELS = "aeiouy"

EXCEPTIONS = dict(
    zip(
        "skis skies dying lying tying idly gently ugly early only singly".split(),
        "ski sky die lie tie idl gentl ugli earli onli singl".split(),
    )
) | {word: word for word in "sky news howe atlas cosmos bias andes".split()}

STEP_1A_INVARIANTS = (
    "inning outing canning herring earring proceed exceed succeed".split()
)

STEP_2 = dict(
    pair.split(">")
    for pair in """tional>tion enci>ence anci>ance abli>able entli>ent izer>ize ization>ize
    ational>ate ation>ate ator>ate alism>al aliti>al alli>al fulness>ful ousli>ous ousness>ous
    iveness>ive iviti>ive biliti>ble bli>ble ogi>og fulli>ful lessli>less li>""".split()
)
STEP_3 = dict(
    pair.split(">")
    for pair in """tional>tion ational>ate alize>al icate>ic iciti>ic ical>ic ful> ness>
    ative>""".split()
)
STEP_4 = "al ance ence er ic able ible ant ement ment ent ism ate iti ous ive ize ion".split()


def _region_after(word: str, start: int) -> int:
    for i in range(start + 1, len(word)):
        if word[i] not in VOWELS and word[i - 1] in VOWELS:
            return i + 1
    return len(word)


def _ends_in_short_syllable(word: str) -> bool:
    pattern = "".join("v" if letter in VOWELS else "c" for letter in word[-3:])
    return pattern == "vc" or (pattern == "cvc" and word[-1] not in "wxY")


def _has_vowel(text: str) -> bool:
    return any(letter in VOWELS for letter in text)


def _split_suffix(word: str, suffixes) -> tuple[str, str]:
    suffix = max((s for s in suffixes if word.endswith(s)), key=len, default="")
    return word[: len(word) - len(suffix)], suffix


def _strip_plural_suffix(word: str) -> str:
    base, suffix = _split_suffix(word, ["sses", "ied", "ies", "us", "ss", "s"])
    if suffix == "sses":
        return base + "ss"
    if suffix in ("ied", "ies"):
        return base + ("i" if len(base) > 1 else "ie")
    return base if suffix == "s" and _has_vowel(base[:-1]) else word


def _strip_verb_suffix(word: str, r1: int) -> str:
    base, suffix = _split_suffix(word, ["eed", "eedly", "ed", "edly", "ing", "ingly"])
    if suffix.startswith("ee"):
        return base + "ee" if len(base) >= r1 else word
    if not suffix or not _has_vowel(base):
        return word
    if base.endswith(("at", "bl", "iz")):
        return base + "e"
    if base[-2:] in [2 * letter for letter in "bdfgmnprt"]:
        return base[:-1]
    return base + "e" if len(base) == r1 and _ends_in_short_syllable(base) else base


def stem(word: str) -> str:
    """Return the stem of a lowercase word."""
    if word in EXCEPTIONS or len(word) < 3:
        return EXCEPTIONS.get(word, word)
    for i, letter in enumerate(word):
        if letter == "y" and (i == 0 or word[i - 1] in VOWELS):
            word = f"{word[:i]}Y{word[i + 1 :]}"
    prefix_lengths = [
        len(prefix)
        for prefix in ("gener", "commun", "arsen")
        if word.startswith(prefix)
    ]
    r1 = prefix_lengths[0] if prefix_lengths else _region_after(word, 0)
    r2 = _region_after(word, r1)

    word = _strip_plural_suffix(word)
    if word in STEP_1A_INVARIANTS:
        return word
    word = _strip_verb_suffix(word, r1)
    if len(word) > 2 and word[-1] in "yY" and word[-2] not in VOWELS:
        word = word[:-1] + "i"

    base, suffix = _split_suffix(word, STEP_2)
    valid_endings = {"ogi": "l", "li": "cdeghkmnrt"}.get(suffix, base)
    if suffix and len(base) >= r1 and base[-1] in valid_endings:
        word = base + STEP_2[suffix]
    base, suffix = _split_suffix(word, STEP_3)
    if suffix and len(base) >= (r2 if suffix == "ative" else r1):
        word = base + STEP_3[suffix]
    base, suffix = _split_suffix(word, STEP_4)
    if len(base) >= r2 and (suffix != "ion" or base[-1] in "st"):
        word = base

    base, last = word[:-1], word[-1]
    if last == "e" and (
        len(base) >= r2 or (len(base) >= r1 and not _ends_in_short_syllable(base))
    ):
        word = base
    if last == "l" and len(base) >= r2 and base[-1] == "l":
        word = base
    return word.lower()
