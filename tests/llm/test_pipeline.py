import random
from collections import Counter

import corpus_pipeline
from fieldtrace.sources.tables import table_path
from tests.llm.corpus import (
    assert_clashing_columns_preserved,
    make_documents,
    with_clashing_columns,
)

COLUMNS = "doc_id long, text string, lang string, source string"


def text(seed: int, n_words: int = 100) -> str:
    rng = random.Random(seed)
    syllables = ("ta", "ko", "mi", "ru", "ne", "sho")
    return " ".join("".join(rng.choices(syllables, k=3)) for _ in range(n_words))


def write_input_tables(spark, data_dir: str, rows: list[tuple]) -> None:
    docs = with_clashing_columns(make_documents(spark, rows, COLUMNS))
    docs.write.parquet(table_path(data_dir, "documents"))
    benchmark = make_documents(spark, [(1, text(900, 12))], "item_id long, text string")
    benchmark.write.parquet(table_path(data_dir, "benchmark"))


def test_pipeline_applies_every_stage(spark, data_dir):
    # The first source's target is 5/7 of the 2,100 words, so its documents are upsampled 3x.
    small_source = [(i, text(i), "xx" if i else None, "a") for i in range(5)]
    large_source = [(i, text(i), "xx", None) for i in range(5, 21)]
    rows_to_drop = [
        (30, None, None, "a"),
        (31, "", "xx", "a"),
        (32, "12 34 !!", "xx", "a"),
        (33, "Совсем другой язык", None, "a"),
        (34, text(1).upper(), "xx", "a"),
        (None, text(2) + " tatata", "xx", "a"),
        small_source[3],
        (35, f"{text(35, 20_000)} {text(900, 10)}", "xx", "a"),
    ]
    write_input_tables(spark, data_dir, small_source + large_source + rows_to_drop)
    rows = corpus_pipeline.run(spark, data_dir).collect()

    counts = Counter(row[:4] for row in rows)
    assert [counts.pop(row) for row in small_source] == [3] * 5
    assert set(counts) < set(large_source) and set(counts.values()) == {1}
    assert sorted(row.slot * 16 + row.shard for row in rows) == list(range(len(rows)))
    assert_clashing_columns_preserved(rows)


def test_empty_corpus(spark, data_dir):
    write_input_tables(spark, data_dir, [])
    result = corpus_pipeline.run(spark, data_dir)
    assert result.columns[-2:] == ["shard", "slot"] and result.collect() == []
