r"""English Snowball (Porter2) stemming as a chain of regular-expression rewrites.

The rules follow M. F. Porter, "Snowball: A language for stemming algorithms" (2001). They use only
syntax supported by both Java and RE2, so Spark SQL and Arrow run the same rules. Input tokens must
be alphanumeric. The rules add temporary markers to a word during processing:

* ``|`` precedes the longest suffix matched by the current step. The rule that rewrites the suffix
  also removes the marker, so at most one rule fires per step.
* A trailing ``.`` prevents later rules from matching the word's suffix.
* An uppercase letter is a vowel that must be treated as a consonant.
"""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F


class RewriteRule(NamedTuple):
    r"""Replace every match of ``pattern``; ``\1`` in the replacement is the first capture group."""

    pattern: str
    replacement: str


class StemStep(NamedTuple):
    """Rewrite rules applied only to words matching ``trigger``, so most words can skip them."""

    trigger: str
    rewrites: Sequence[RewriteRule]

    def apply(self, word: Column) -> Column:
        """Apply this step's rewrite rules if the word matches the trigger."""
        rewritten = word
        for pattern, replacement in self.rewrites:
            rewritten = F.regexp_replace(
                rewritten, pattern, replacement.replace(r"\1", "$1")
            )
        return F.when(word.rlike(self.trigger), rewritten).otherwise(word)


class _SuffixRule(NamedTuple):
    """Replace the space-separated ``endings`` with ``target`` when the prefix matches ``head``."""

    endings: str
    target: str
    head: str


_V = "[aeiouy]"
_C = "[^aeiouy]"

# Patterns for the text preceding a suffix. Region R1 starts after the first vowel-consonant pair,
# R2 after the second.
_HAS_VOWEL = f"{_C}*{_V}.*"
_IN_R1 = f"{_C}*{_V}+{_C}.*"
_VOWEL_IN_R1 = f"{_C}*{_V}+{_C}+{_V}.*"
_IN_R2 = f"{_C}*{_V}+{_C}+{_V}+{_C}.*"
_SHORT_WORD = f"{_C}+{_V}[^aeiouywxY]|{_V}{_C}"

# The algorithm's exception lists.
_IRREGULAR_STEMS = {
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
}
_INVARIANT = "sky|news|howe|atlas|cosmos|bias|andes"
_INVARIANT_ONCE_SINGULAR = (
    "inning|outing|canning|herring|earring|proceed|exceed|succeed"
)

# R1 must start right after these prefixes, so their first vowel is marked as a consonant.
_R1_PREFIX_EXCEPTIONS = {"gener": "gEner", "commun": "cOmmun", "arsen": "Arsen"}

_EXCEPTION_RULES = (
    *(RewriteRule(f"^{word}$", f"{root}.") for word, root in _IRREGULAR_STEMS.items()),
    RewriteRule(f"^({_INVARIANT})$", r"\1."),
    *(
        RewriteRule(f"^{prefix}", marked)
        for prefix, marked in _R1_PREFIX_EXCEPTIONS.items()
    ),
)

# Step 1a.
_PLURAL_RULES = (
    RewriteRule("sses$", "ss"),
    RewriteRule("^(..+i)e[ds]$", r"\1"),
    RewriteRule("^(.?ie)[ds]$", r"\1"),
    RewriteRule(f"^({_HAS_VOWEL}[^su])s$", r"\1"),
)

# Step 1b. Removing a suffix leaves the marker in place so the cleanup rules can adjust the stem.
_VERB_SUFFIXES = (
    _SuffixRule("eed eedly", "ee", _IN_R1),
    _SuffixRule("ed edly ing ingly", "|", _HAS_VOWEL),
)
_VERB_CLEANUP_RULES = (
    RewriteRule(rf"^(.*(?:at|bl|iz)|{_SHORT_WORD})\|$", r"\1e"),
    RewriteRule(r"(bb|dd|ff|gg|mm|nn|pp|rr|tt)\|$", r"\1||"),
    RewriteRule(r".\|\|$", ""),
)

# Step 1c.
_FINAL_Y_RULE = RewriteRule(f"^(.+{_C})[yY]$", r"\1i")

# Step 2.
_COMPOUND_SUFFIXES = (
    _SuffixRule("tional", "tion", _IN_R1),
    _SuffixRule("enci", "ence", _IN_R1),
    _SuffixRule("anci", "ance", _IN_R1),
    _SuffixRule("abli", "able", _IN_R1),
    _SuffixRule("entli", "ent", _IN_R1),
    _SuffixRule("izer ization", "ize", _IN_R1),
    _SuffixRule("ational ation ator", "ate", _IN_R1),
    _SuffixRule("alism aliti alli", "al", _IN_R1),
    _SuffixRule("fulness fulli", "ful", _IN_R1),
    _SuffixRule("ousli ousness", "ous", _IN_R1),
    _SuffixRule("iveness iviti", "ive", _IN_R1),
    _SuffixRule("biliti bli", "ble", _IN_R1),
    _SuffixRule("ogi", "og", f"{_HAS_VOWEL}l"),
    _SuffixRule("lessli", "less", _IN_R1),
    _SuffixRule("li", "", f"{_HAS_VOWEL}[cdghkmnrt]|{_IN_R1}e"),
)

# Step 3.
_DERIVED_SUFFIXES = (
    _SuffixRule("tional", "tion", _IN_R1),
    _SuffixRule("ational", "ate", _IN_R1),
    _SuffixRule("alize", "al", _IN_R1),
    _SuffixRule("icate iciti ical", "ic", _IN_R1),
    _SuffixRule("ful ness", "", _IN_R1),
    _SuffixRule("ative", "", _IN_R2),
)

# Step 4.
_RESIDUAL_SUFFIXES = (
    _SuffixRule(
        "al ance ence er ic able ible ant ement ment ent ism ate iti ous ive ize",
        "",
        _IN_R2,
    ),
    _SuffixRule("ion", "", f"{_VOWEL_IN_R1}[st]"),
)

# Step 5.
_FINAL_LETTER_RULES = (
    RewriteRule(f"^({_VOWEL_IN_R1}l)l$", r"\1"),
    RewriteRule(f"^({_SHORT_WORD})e$", r"\1e."),
    RewriteRule(f"^({_IN_R1})e$", r"\1"),
)


def _build_suffix_step(
    rules: Iterable[_SuffixRule], cleanup_rules: Iterable[RewriteRule] = ()
) -> StemStep:
    """Build a step that rewrites the longest matching suffix, with no fallback to shorter ones."""
    suffix_patterns = {rule: rule.endings.replace(" ", "|") for rule in rules}
    any_suffix = f"({'|'.join(suffix_patterns.values())})$"
    replacements = (
        RewriteRule(rf"^({rule.head})\|(?:{pattern})$", rf"\1{rule.target}")
        for rule, pattern in suffix_patterns.items()
    )
    add_marker = RewriteRule(any_suffix, r"|\1")
    remove_marker = RewriteRule(r"\|", "")
    return StemStep(
        any_suffix, [add_marker, *replacements, *cleanup_rules, remove_marker]
    )


# Apply these steps in order to a lowercase word, then lowercase the result to get the stem.
STEM_STEPS = (
    StemStep("|".join(rule.pattern for rule in _EXCEPTION_RULES), _EXCEPTION_RULES),
    StemStep("y", [RewriteRule(f"(^|{_V})y", r"\1Y")]),
    StemStep("(?:s|ied)$", _PLURAL_RULES),
    StemStep("(?:ing|eed)$", [RewriteRule(f"^({_INVARIANT_ONCE_SINGULAR})$", r"\1.")]),
    _build_suffix_step(_VERB_SUFFIXES, _VERB_CLEANUP_RULES),
    StemStep("[yY]$", [_FINAL_Y_RULE]),
    _build_suffix_step(_COMPOUND_SUFFIXES),
    _build_suffix_step(_DERIVED_SUFFIXES),
    _build_suffix_step(_RESIDUAL_SUFFIXES),
    StemStep("(?:ll|[e.])$", [*_FINAL_LETTER_RULES, RewriteRule(r"\.$", "")]),
)


def stem(word: Column) -> Column:
    """Stem a single word in Spark SQL. Intended for a vocabulary of distinct words."""
    # Each step references its input three times. Wrap it in an array so it is evaluated only once.
    word_array = F.array(F.lower(word))
    for step in STEM_STEPS:
        word_array = F.transform(word_array, step.apply)
    return F.lower(word_array[0])


def stem_tokens(tokens: Column) -> Column:
    """Stem an array of tokens, preserving order. Intended for whole documents.

    Joining to a stemmed vocabulary would shuffle every token in the corpus to regroup by
    document. Instead, each Arrow batch is dictionary-encoded and its dictionary is stemmed locally.
    """
    # Serialize the rules as plain tuples so executors don't need this package installed.
    steps = [
        (step.trigger, [tuple(rule) for rule in step.rewrites]) for step in STEM_STEPS
    ]

    @F.arrow_udf("string")
    def stem_batch(documents: pa.Array) -> pa.Array:
        words = documents.values.dictionary_encode()
        vocabulary = pc.utf8_lower(words.dictionary)
        for trigger, rewrites in steps:
            match_mask = pc.match_substring_regex(vocabulary, trigger)
            rewritten = vocabulary.filter(match_mask)
            for pattern, replacement in rewrites:
                rewritten = pc.replace_substring_regex(rewritten, pattern, replacement)
            vocabulary = pc.replace_with_mask(vocabulary, match_mask, rewritten)
        stems = pc.ascii_lower(vocabulary).take(words.indices)
        doc_stems = pa.ListArray.from_arrays(
            documents.offsets, stems, mask=documents.is_null()
        )
        return pc.binary_join(doc_stems, " ")

    # Returning one string per document transfers a third less data than an array of short strings.
    return F.array_remove(F.split(stem_batch(tokens), " "), "")
