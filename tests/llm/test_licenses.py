import re

from starsift.llm import queries
from starsift.llm.license_templates import NOTICE_TEMPLATES, TEMPLATES
from starsift.llm.licenses import scan_licenses
from tests.comparing import assert_matches_sql
from tests.llm.made_up import documents, generate_text


def test_finds_every_license_family_mention(spark, odd_corpus, capsys):
    mentions_df = queries.license_mentions(spark, odd_corpus)
    assert_matches_sql(
        mentions_df.drop("labels", "score"), queries.LICENSE_FAMILIES_SQL, odd_corpus
    )
    mentions_df.explain()
    plan = capsys.readouterr().out
    assert not re.search("Python|Arrow", plan) and plan.count("regexp_extract_all") == 1


def test_every_template_matches_at_start_and_end_of_text(spark):
    texts = [f"{t.text}\n{generate_text(t, 500)}\n{t.text.upper()}" for t in TEMPLATES]
    for row in scan_licenses(documents(spark, texts)).collect():
        actual = [
            (match.start, match.score)
            for match in row.matches
            if match.template == row.doc_id
        ]
        assert actual == [(0, 1), ((row.n_words + 500) // 2, 1)]
        assert row.labels == sorted({match.label for match in row.matches})


def test_notice_matching_tolerates_edits_but_requires_key_phrases(spark):
    notice = NOTICE_TEMPLATES[0].text
    texts = [
        notice.replace("this software", "this very fine software"),
        notice.replace("free of charge", "for a fee"),
        " ".join(reversed(notice.split())),
        # Make the opening words more frequent so that some anchors also fall after the edit.
        "Permission is hereby granted, free of charge, to any",
    ]
    edited, missing_phrase, reversed_, _ = sorted(
        scan_licenses(documents(spark, texts)).collect()
    )
    assert edited.labels == ["mit"] and 0.3 < edited.score < 1
    assert (
        (missing_phrase.labels, missing_phrase.score)
        == (reversed_.labels, reversed_.score)
        == ([], 0)
    )


def test_truncated_notice_keeps_label_at_high_document_frequency(spark):
    truncated = (
        "Permission is hereby granted, free of charge, to any person obtaining a copy"
    )
    texts = [generate_text(n, 10) if n % 3 else truncated for n in range(300)]
    for extra_texts in ([], ["this software and associated documentation files"]):
        rows = sorted(scan_licenses(documents(spark, texts + extra_texts)).collect())
        assert [row.labels for row in rows[:300]] == [["mit"], [], []] * 100


def test_key_phrases_alone_match_directly_after_full_notice(spark):
    texts = [f"{t.text} {' '.join(t.key_phrases)}" for t in NOTICE_TEMPLATES]
    for row in scan_licenses(documents(spark, texts), NOTICE_TEMPLATES).collect():
        full_score, partial_score = (
            match.score for match in row.matches if match.template == row.doc_id
        )
        assert 0 < partial_score < full_score == 1


def test_finds_all_mentions_in_long_text(spark):
    text = f"{generate_text('filler', 48)} MIT license " * 10_000
    (row,) = scan_licenses(documents(spark, [text])).collect()
    assert [match.start for match in row.matches] == list(range(48, 500_000, 50))


def test_duplicate_rows_yield_one_row_and_count_once(repeated_rows):
    rows = sorted(scan_licenses(repeated_rows).collect())
    assert rows == [
        (doc_id, 5, [(3, 0, "mit", 1.0)], ["mit"], 1.0) for doc_id in (1, 2)
    ]
