import random
from itertools import product

import pytest
from pyspark.sql import functions as F

from starsift.functions.stemming import stem, stem_tokens
from starsift.sources.tables import local_table
from tests import plain, plain_stemmer

# Derived by hand from the stemming rules, or taken from their published sample vocabulary.
KNOWN_STEMS = dict(
    pair.split(">")
    for pair in """caresses>caress ties>tie cries>cri gaps>gap gas>gas kiwis>kiwi this>this
    stopped>stop hopping>hop hoping>hope loved>love working>work agreed>agre feed>feed sing>sing
    luxuriated>luxuri cry>cri happy>happi say>say by>by is>is perfectly>perfect
    consignment>consign consistency>consist consolation>consol consolatory>consolatori
    consolidating>consolid consolingly>consol conspicuously>conspicu conspiracy>conspiraci
    conspirators>conspir constable>constabl constancy>constanc knackeries>knackeri knave>knave
    kneeling>kneel knightly>knight knitting>knit knives>knive knockers>knocker
    generously>generous general>general communism>communism arsenic>arsenic organization>organ
    skies>sky skis>ski dying>die news>news proceed>proceed proceeds>proceed outings>outing
    freely>freeli nicely>nice controlling>control yearly>year enjoying>enjoy
    1990s>1990s mp3s>mp3s""".split()
)


@pytest.fixture(scope="module")
def many_words(medium_tables) -> list[str]:
    """Return real words, all short strings of rule-relevant characters, and suffix combinations."""
    words = {
        token for document in plain.usable(medium_tables) for token in document.tokens
    }
    words |= {
        "".join(letters)
        for n in (1, 2, 3, 4)
        for letters in product("aeiysdlt1", repeat=n)
    }
    roots = [
        *"b a y ab ba bab baw bay abab babab hopp all stat gener commun arsen".split(),
        "",
    ]
    roots += [*plain_stemmer.EXCEPTIONS, *plain_stemmer.STEP_1A_INVARIANTS]
    suffixes = [*plain_stemmer.STEP_2, *plain_stemmer.STEP_3, *plain_stemmer.STEP_4]
    suffixes += [suffix[:-1] + "y" for suffix in suffixes if suffix.endswith("i")]
    suffixes += [
        *"s es sses ies ied us ss eed eedly ed edly ing ingly e l ll y t".split(),
        "",
    ]
    words |= {root + suffix for root, suffix in product(roots, suffixes)}
    rng = random.Random(7)
    words |= {
        rng.choice(roots) + "".join(rng.choices(suffixes, k=2)) for _ in range(30_000)
    }
    return sorted(words - {""})


def test_reference_stemmer_returns_known_stems():
    assert {word: plain_stemmer.stem(word) for word in KNOWN_STEMS} == KNOWN_STEMS


def test_spark_stemmers_return_known_stems(spark):
    words_df = local_table(spark, zip(KNOWN_STEMS), "word string")
    rows = words_df.select(
        "word", stem(F.col("word")), stem_tokens(F.array("word"))[0]
    ).collect()
    assert {word: native for word, native, _ in rows} == KNOWN_STEMS
    assert {word: batched for word, _, batched in rows} == KNOWN_STEMS


def test_spark_stemmers_match_reference_stemmer(spark, many_words):
    words_df = local_table(spark, zip(many_words), "word string").repartition(4)
    stems_df = words_df.select(
        "word", stem(F.col("word")), stem_tokens(F.array("word"))[0]
    )
    mismatches = [
        r for r in stems_df.collect() if not plain_stemmer.stem(r[0]) == r[1] == r[2]
    ]
    assert mismatches == []


def test_stem_tokens_preserves_order_duplicates_and_nulls(spark, configure):
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 2)
    documents = [[], None, ["Cries", "cry", "hoping", "cries"], [], None, ["skies"]]
    df = local_table(spark, zip(documents), "tokens array<string>").coalesce(1)
    stems = [row[0] for row in df.select(stem_tokens(F.col("tokens"))).collect()]
    assert stems == [[], None, ["cri", "cri", "hope", "cri"], [], None, ["sky"]]


def test_long_word_is_stemmed_without_truncation(spark):
    word = "ab" * 30_000 + "izations"
    df = local_table(spark, [(word,)], "word string")
    stems = df.select(stem(F.col("word")), stem_tokens(F.array("word"))[0]).first()
    assert set(stems) == {plain_stemmer.stem(word)}
