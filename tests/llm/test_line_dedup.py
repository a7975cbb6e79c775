from pyspark.sql import functions as F

from fieldtrace.llm.line_dedup import remove_repeated_lines
from tests.llm.corpus import (
    sort_rows,
    assert_clashing_columns_preserved,
    make_documents,
    generate_words,
    with_clashing_columns,
)

RESULT_COLUMNS = ("doc_id", "text", "n_lines", "n_removed")


def test_matches_hand_computed_results(spark):
    cases = [
        (None, "n\no\np", "n\no\np", 0),
        (1, "a\nb\nc\nd", "a\nb\nc\nd", 0),
        (2, "x\n a\r\n\nb\nc\nd\n\ny", "x\n\ny", 5),
        (3, "a\nb\nother\nc\nd", "a\nb\nother\nc\nd", 0),
        (4, "n\no\np", "", 3),
        (5, "r\ns\nt\n-\nr\ns\nt", "r\ns\nt\n-", 3),
        (5, "r\ns\nt\n-\nr\ns\nt", "r\ns\nt\n-", 3),
        (6, "z\nz\nz\nz\nz", "z", 4),
        (7, "\n\n\n\n\n", "\n\n\n\n\n", 0),
        (8, "", "", 0),
        (9, None, None, 0),
    ]
    docs = with_clashing_columns(make_documents(spark, [case[:2] for case in cases]))
    actual = remove_repeated_lines(docs.withColumn("n_lines", F.lit("old"))).collect()
    assert sort_rows(
        [row[name] for name in RESULT_COLUMNS] for row in actual
    ) == sort_rows(
        (doc_id, expected_text, 0 if text is None else text.count("\n") + 1, n_removed)
        for doc_id, text, expected_text, n_removed in cases
    )
    assert_clashing_columns_preserved(actual)


def test_random_and_very_long_texts_match_brute_force(spark):
    texts = [generate_words(i, i % 12 + 1, vocabulary=6) for i in range(60)] + [
        generate_words(99, 100_000, 100)
    ]
    seen, expected = set(), []
    for doc_id, lines in enumerate(texts):
        removed_positions = set()
        for pos, window in enumerate(zip(lines, lines[1:], lines[2:])):
            if window in seen:
                removed_positions.update(range(pos, pos + 3))
            seen.add(window)
        remaining_lines = [
            line for pos, line in enumerate(lines) if pos not in removed_positions
        ]
        expected.append(
            (doc_id, "\n".join(remaining_lines), len(lines), len(removed_positions))
        )

    docs = make_documents(
        spark, [(i, "\n".join(lines)) for i, lines in enumerate(texts)][::-1]
    )
    assert (
        sorted(remove_repeated_lines(docs).select(*RESULT_COLUMNS).collect())
        == expected
    )


def test_empty_table(spark):
    assert remove_repeated_lines(make_documents(spark, [])).collect() == []
