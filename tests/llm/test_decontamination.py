import math
import re

import pytest

from fieldtrace.llm.decontamination import (
    MatchSettings,
    drop_contaminated,
    find_contamination,
)
from tests.llm.corpus import (
    sort_rows,
    assert_clashing_columns_preserved,
    make_documents,
    lower_ascii,
    generate_words,
    with_clashing_columns,
)

ITEM_COLUMNS = "item_id long, text string"
QUESTION = generate_words(1, 14)
OTHER = generate_words(2, 12)
ITEMS = [
    (9, " ".join(QUESTION)),
    (9, " ".join(QUESTION)),
    (10, " ".join(QUESTION[:10] + OTHER)),
    (11, "Ünder_score"),
    (12, "solo"),
    (None, "nameless short item here"),
    (13, None),
    (14, "?!"),
    (15, " ".join(generate_words(3, 40, vocabulary=2))),
]
DOCS = [
    (1, "Before: " + ", ".join(QUESTION).upper() + " after"),
    (2, " ".join(QUESTION[:9])),
    (3, " ".join(QUESTION[9:] + OTHER[:9] + ["changed"] + OTHER[10:])),
    (4, "ünder score, Ünder-SCORE solo solos"),
    (4, "ünder score, Ünder-SCORE solo solos"),
    (None, "a nameless short item here"),
    (5, None),
    (6, ""),
    (7, " ".join(generate_words(4, 30_000) + OTHER[2:])),
    (8, " ".join(generate_words(5, 300, vocabulary=2))),
    (8, "the same id with a clean text"),
]


def brute_force_contamination(
    text: str | None, settings: MatchSettings
) -> tuple[int, list[int], list[str]]:
    def make_shingles(words: list[str], width: int) -> list[tuple]:
        return list(zip(*(words[offset:] for offset in range(width))))

    def tokenize(raw_text: str | None) -> list[str]:
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(raw_text))

    words = tokenize(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, tokenize(item_text)) for item_id, item_text in ITEMS
    ):
        n = min(len(item_words), settings.window_words)
        vocabulary = set(item_words)
        width = min(n, settings.shingle_words)
        for start in range(len(words) - n + 1):
            if vocabulary.isdisjoint(words[start : start + n]):
                continue
            doc_shingles = make_shingles(words[start : start + n], width)
            for window in make_shingles(item_words, n):
                overlap = sum(
                    a == b for a, b in zip(doc_shingles, make_shingles(window, width))
                )
                if overlap >= math.ceil(settings.min_containment * len(doc_shingles)):
                    matched_positions.update(range(start, start + n))
                    matched_ids.add(item_id)
    return len(words), sorted(matched_positions), sorted(map(str, matched_ids - {None}))


@pytest.mark.parametrize(
    "settings",
    [
        MatchSettings(),
        MatchSettings(block_bytes=1000),
        MatchSettings(shingle_words=2, min_containment=0.75),
    ],
    ids=["exact", "in_blocks", "partial"],
)
def test_edge_cases_match_brute_force(spark, settings):
    docs = with_clashing_columns(make_documents(spark, DOCS))
    actual = find_contamination(
        docs, make_documents(spark, ITEMS, ITEM_COLUMNS), settings
    ).collect()
    expanded = [
        (doc_id, n_words, [pos for span in spans for pos in range(*span)], item_ids)
        for doc_id, n_words, spans, item_ids in actual
    ]
    assert sort_rows(expanded) == sort_rows(
        (doc_id, *brute_force_contamination(text, settings)) for doc_id, text in DOCS
    )
    (first_doc,) = (row for row in actual if row.doc_id == 1)
    assert (first_doc.spans, first_doc.item_ids) == ([(1, 15)], ["10", "9"])


@pytest.mark.parametrize("block_bytes", [1 << 20, 1000], ids=["one_block", "in_blocks"])
def test_only_contaminated_rows_are_dropped(spark, block_bytes):
    settings = MatchSettings(block_bytes=block_bytes)
    docs = with_clashing_columns(make_documents(spark, DOCS))
    clean_docs = drop_contaminated(
        docs, make_documents(spark, ITEMS, ITEM_COLUMNS), settings
    )
    rows = clean_docs.collect()
    assert clean_docs.columns == docs.columns
    assert sorted(row.doc_id for row in rows) == [2, 3, 5, 6, 8]
    assert_clashing_columns_preserved(rows)


def test_drop_contaminated_handles_multiple_chunks_without_exchange(spark, monkeypatch):
    monkeypatch.setattr("fieldtrace.llm.words.CHUNK_BYTES", 1000)
    docs = make_documents(spark, [(i, "solo" if i % 3 else "duet") for i in range(300)])
    clean_docs = drop_contaminated(docs, make_documents(spark, ITEMS, ITEM_COLUMNS))
    assert sorted(row.doc_id for row in clean_docs.collect()) == list(range(0, 300, 3))
    assert "Exchange" not in clean_docs._jdf.queryExecution().executedPlan().toString()


def test_empty_tables(spark):
    items = make_documents(spark, ITEMS, ITEM_COLUMNS)
    assert find_contamination(make_documents(spark, []), items).collect() == []
    unmatched = find_contamination(make_documents(spark, [(1, "solo")]), items.limit(0))
    assert unmatched.collect() == [(1, 1, [], [])]
    assert drop_contaminated(make_documents(spark, []), items).collect() == []
    assert (
        drop_contaminated(make_documents(spark, [(1, "solo")]), items.limit(0)).count()
        == 1
    )
