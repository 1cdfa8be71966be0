"""Test the built-in queries and the pipeline on sample, edge-case and empty corpora."""

import inspect
import zlib
from itertools import cycle

import duckdb
import pytest

import corpus_pipeline
from tests.compare import assert_same_rows, collect_rows
from tests.llm.corpora import (
    create_documents_df,
    make_edge_case_documents,
    count_by_columns,
)
from tillworks.llm import queries
from tillworks.llm.simhash import fingerprint
from tillworks.llm.tables import store

QUERIES = [
    name
    for name, function in inspect.getmembers(queries, inspect.isfunction)
    if list(inspect.signature(function).parameters) == ["spark", "data_dir"]
]


def write_corpus(spark, data_dir, rows, vectors=()):
    create_documents_df(spark, rows, "lang", "source").write.parquet(
        f"{data_dir}/documents.parquet"
    )
    embeddings = spark.createDataFrame(
        list(vectors), "vec_id long, embedding array<float>"
    )
    embeddings.write.parquet(f"{data_dir}/embeddings.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def empty_corpus(spark, tmp_path_factory):
    return write_corpus(spark, tmp_path_factory.mktemp("empty-corpus"), [])


@pytest.mark.parametrize("name", QUERIES)
def test_empty_input_returns_no_rows(spark, empty_corpus, name):
    assert getattr(queries, name)(spark, empty_corpus).collect() == []


@pytest.mark.parametrize(
    "query, statement",
    [
        (queries.exact_duplicates, queries.EXACT_DUPLICATES_SQL),
        (queries.nearest_vectors, queries.NEAREST_VECTORS_SQL),
    ],
    ids=["exact_duplicates", "nearest_vectors"],
)
def test_query_matches_reference_sql(spark, sample_dir, query, statement):
    with duckdb.connect() as db:
        for table in ("documents", "embeddings"):
            db.sql(f"CREATE VIEW {table} AS FROM '{sample_dir}/{table}.parquet'")
        assert_same_rows(
            collect_rows(query(spark, sample_dir)), db.sql(statement).fetchall()
        )


def test_predicts_held_out_languages_without_label_leakage(spark, sample_dir, tmp_path):
    rows = queries.read_documents(spark, sample_dir).collect()
    held_out = {
        row.doc_id for row in rows if zlib.crc32(str(row.doc_id).encode()) % 4 == 2
    }
    masked_rows = [
        (r.doc_id, r.text, "xx" if r.doc_id in held_out else r.lang, None) for r in rows
    ]
    predictions_df = queries.language_id(
        spark, write_corpus(spark, tmp_path, masked_rows)
    ).filter("held_out")
    predicted = dict(predictions_df.select("doc_id", "lang_pred").collect())
    assert set(predicted) == held_out and "xx" not in predicted.values()
    assert sum(predicted.get(row.doc_id) == row.lang for row in rows) > 0.98 * len(
        held_out
    )


def test_each_pipeline_stage_consumes_previous_output(spark, sample_dir, tmp_path):
    rows = collect_rows(queries.read_documents(spark, sample_dir).drop("n_chars"))
    # Add synthetic rows: a text with no letters and a duplicate that differs only in case.
    rows += [(-1, "12 34", "en", "s"), (-2, rows[0][1].replace("a", "A"), "en", "s")]
    data_dir = write_corpus(spark, tmp_path, rows)
    stage_dfs = [queries.read_documents(spark, data_dir)]
    for name, stage in corpus_pipeline.STAGES:
        stage_dfs.append(store(stage(spark, stage_dfs[-1], data_dir), name))
    raw, filtered, exact_deduped, near_deduped, mixed = (
        count_by_columns(df, "*") for df in stage_dfs[:-1]
    )
    assert all(df.dtypes == stage_dfs[0].dtypes for df in stage_dfs[:-1])

    assert (
        near_deduped < exact_deduped < filtered < raw
        and filtered.total() > 0.99 * raw.total()
    )
    assert (
        len({b"".join(row[1].encode().split()) for row in filtered})
        == exact_deduped.total()
    )
    fingerprints = [fingerprint(row[1].encode()) for row in near_deduped]
    assert all(
        (a ^ b).bit_count() > 3
        for i, a in enumerate(fingerprints)
        for b in fingerprints[:i]
    )

    def count_words(row_counts):
        return sum(
            len(row[1].encode().split()) * copies for row, copies in row_counts.items()
        )

    assert mixed <= near_deduped + near_deduped and count_words(mixed) == pytest.approx(
        1.5 * count_words(near_deduped), rel=0.02
    )
    assert count_by_columns(
        stage_dfs[-1].filter("start = 0"), "doc_id"
    ) == count_by_columns(stage_dfs[-2], "doc_id")
    assert count_by_columns(
        corpus_pipeline.run(spark, data_dir), "*"
    ) == count_by_columns(stage_dfs[-1], "*")


def test_pipeline_handles_edge_cases_and_empty_input(spark, tmp_path, empty_corpus):
    rows = [
        row + metadata
        for row, metadata in zip(
            make_edge_case_documents(), cycle([("aa", None), (None, "s")])
        )
    ]
    packed_df = corpus_pipeline.run(spark, write_corpus(spark, tmp_path, rows))
    packed_ids = {doc_id for (doc_id,) in count_by_columns(packed_df, "doc_id")}
    assert 40 in packed_ids and not packed_ids & {-2, -1, 0, 2, None}
    assert corpus_pipeline.run(spark, empty_corpus).collect() == []
