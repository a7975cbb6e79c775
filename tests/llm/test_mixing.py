from collections import Counter

import pytest

from fieldtrace.llm.mixing import MixSettings, mix_sources, plan_mix
from tests.llm.corpus import (
    sort_rows,
    assert_clashing_columns_preserved,
    make_documents,
    with_clashing_columns,
)

COLUMNS = "doc_id long, text string, source string"


def test_targets_are_iteratively_capped_and_approximately_met(spark):
    # In code point order the weights are B 5, a 2, z 1, é 5, null 2. Of 10,000 words, B is capped
    # at 300, which raises é to 4,850, above its cap of 3,600. The remaining 6,100 are split 2:1:2.
    sizes = {"a": 2000, "B": 100, None: 1700, "é": 1200, "z": 5000}
    sources = [source for source, size in sizes.items() for _ in range(size // 2)]
    rows = [(doc_id, " two\vwords\n", source) for doc_id, source in enumerate(sources)]
    plan = plan_mix(make_documents(spark, rows, COLUMNS)).collect()

    targets = {"B": 300, "é": 3600, "a": 2440, "z": 1220, None: 2440}
    assert {row.source: row.target for row in plan} == pytest.approx(targets)
    assert {row.source: row.source_size for row in plan} == sizes
    sampled_words = Counter()
    for row in plan:
        assert row.copies - int(row.rate) in (0, 1) and row.copies <= 3
        sampled_words[row.source] += row.copies * row.size
    assert sampled_words == pytest.approx(targets, rel=0.1)

    reordered_plan = plan_mix(make_documents(spark, rows[::-1], COLUMNS).repartition(2))
    assert sort_rows(reordered_plan.collect()) == sort_rows(plan)


def test_edge_case_row_counts_match_plan(spark):
    rows = [
        (1, None, "wordless"),
        (2, " \t", "wordless"),
        (3, "no\xa0break", "small"),
        (3, "no\xa0break", "small"),
        (None, "one two", None),
        (4, "word " * 300_000, "large"),
    ]
    docs = with_clashing_columns(make_documents(spark, rows, COLUMNS))
    # The budget far exceeds what three epochs can supply, so every source reaches its cap.
    settings = MixSettings(budget=10)
    plan = plan_mix(docs, settings).select("doc_id", "size", "copies")
    expected = [
        (1, 0, 0),
        (2, 0, 0),
        (3, 1, 3),
        (3, 1, 3),
        (None, 2, 3),
        (4, 300_000, 3),
    ]
    assert sort_rows(plan.collect()) == sort_rows(expected)

    mixed = mix_sources(docs, settings)
    mixed_rows = mixed.collect()
    assert mixed.columns == docs.columns
    assert Counter(row.doc_id for row in mixed_rows) == {3: 6, None: 3, 4: 3}
    assert_clashing_columns_preserved(mixed_rows)


def test_empty_table(spark):
    assert mix_sources(make_documents(spark, [], COLUMNS)).collect() == []


def test_weights_must_be_positive():
    with pytest.raises(ValueError, match="positive"):
        MixSettings(weights=(1, 0))
