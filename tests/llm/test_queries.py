"""Validate reports on the sample tables against reference SQL, held-out labels and invariants."""

import html
import re
import zlib

import duckdb
import pandas as pd
import pyarrow as pa
import pytest

from fieldtrace.llm import queries, queries_sql
from fieldtrace.sources.tables import table_path
from tests.comparison import assert_same_rows
from tests.llm.corpus import sort_rows, make_documents
from tests.test_executor_loss import simulate_executor_loss


def sample(sample_dir: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(table_path(sample_dir, name))


@pytest.mark.parametrize(
    "query, sql",
    [
        (queries.exact_duplicates, queries_sql.EXACT_DUPLICATES),
        (queries.benchmark_overlap, queries_sql.BENCHMARK_OVERLAP),
        (queries.deduplicated_lines, queries_sql.DEDUPLICATED_LINES),
        (queries.near_duplicates, queries_sql.NEAR_DUPLICATES),
    ],
    ids=["exact", "benchmark", "lines", "near"],
)
def test_report_matches_reference_sql_after_executor_loss(
    spark, sample_dir, query, sql
):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{table_path(sample_dir, name)}'"
            )
        expected = pa.table(connection.sql(sql))
    report = query(spark, sample_dir)
    simulate_executor_loss(spark)
    assert_same_rows(report, expected)


def test_language_accuracy_on_held_out_documents(spark, sample_dir):
    result = (
        queries.languages(spark, sample_dir)
        .toPandas()
        .merge(sample(sample_dir, "documents"))
    )
    assert result.held_out.tolist() == [
        zlib.crc32(b"%d" % doc_id) % 3 == 1 for doc_id in result.doc_id
    ]
    assert (result.lang == result.lang_pred)[result.held_out].mean() >= 0.98
    assert result.score.between(0, 1).all()


def test_quality_recall_per_class_on_held_out_documents(spark, sample_dir):
    scored = queries.quality_scores(spark, sample_dir).toPandas()
    assert (
        len(scored) == len(sample(sample_dir, "documents"))
        and scored.score.between(0, 1).all()
    )
    holdout = scored[scored.held_out].merge(sample(sample_dir, "labels"))
    assert (holdout.predicted == holdout.quality).groupby(
        holdout.quality
    ).mean().min() >= 0.9


def test_source_mix_allocates_full_word_budget(spark, sample_dir):
    mix = queries.source_mix(spark, sample_dir).toPandas()
    n_words = sum(
        len(text.encode().split()) for text in sample(sample_dir, "documents").text
    )
    assert (
        mix["size"].sum()
        == n_words
        == pytest.approx(mix.groupby("source").target.max().sum())
    )
    assert mix.taken.sum() == pytest.approx(n_words, rel=0.1)
    assert (mix.taken <= 3 * mix["size"]).all()


def test_manifest_covers_every_document(spark, sample_dir):
    docs = sample(sample_dir, "documents")
    manifest = queries.shard_manifest(spark, sample_dir).toPandas().merge(docs)
    assert sorted(manifest.slot * 16 + manifest.shard) == list(range(len(docs)))
    for text, size, checksum in zip(
        manifest.text, manifest["size"], manifest.text_crc32
    ):
        assert (size, checksum) == (len(text.encode()) + 1, zlib.crc32(text.encode()))


@pytest.mark.parametrize(
    "rows", [[], [(1, "één"), (1, "één"), (1, ""), (None, "two"), (3, None)]]
)
def test_manifest_is_read_from_shards_containing_all_documents(spark, data_dir, rows):
    docs = make_documents(
        spark, [(*row, "web") for row in rows], "doc_id long, text string, via string"
    )
    docs.write.parquet(table_path(data_dir, "documents"))
    manifest = queries.shard_manifest(spark, data_dir)

    stored_rows, expected_entries = [], []
    for file in manifest.inputFiles():
        for doc in (
            spark.read.parquet(file).select("doc_id", "text", "via", "slot").collect()
        ):
            shard = int(re.search(r"/shard=(\d+)/", file)[1])
            text = (doc.text or "").encode()
            stored_rows.append(doc[:3])
            expected_entries.append(
                (doc.doc_id, shard, doc.slot, len(text) + 1, zlib.crc32(text))
            )
    assert sort_rows(stored_rows) == sort_rows(docs.collect())
    entries = manifest.select("doc_id", "shard", "slot", "size", "text_crc32")
    assert sort_rows(entries.collect()) == sort_rows(expected_entries)


def test_main_text_matches_article_content(spark, sample_dir):
    def extract_article(page: str) -> str:
        blocks = re.split(
            "</?(?:h1|p|br)>", re.search("(?s)<article>(.*)</article>", page)[1]
        )
        lines = (
            " ".join(html.unescape(re.sub("<.*?>", "", block)).split())
            for block in blocks
        )
        return "\n".join(filter(None, lines))

    actual = (
        queries.main_texts(spark, sample_dir)
        .select("page_id", "text", "n_chars")
        .collect()
    )
    pages = sample(sample_dir, "pages")
    texts = pages.html.map(extract_article)
    assert sorted(actual) == sorted(zip(pages.page_id, texts, texts.map(len)))


def test_native_report_plans_avoid_python_udfs_and_unscalable_operators(
    spark, sample_dir, capsys
):
    empty_labels = make_documents(spark, [], "url string, blocked boolean")
    queries.deduplicated_lines(spark, sample_dir).explain()
    queries.shard_manifest(spark, sample_dir).explain()
    queries.url_verdicts(spark, sample_dir, empty_labels).explain()
    forbidden_operators = (
        "Python|Arrow|Pandas|CartesianProduct|NestedLoop|SinglePartition"
    )
    assert not re.search(forbidden_operators, capsys.readouterr().out)
