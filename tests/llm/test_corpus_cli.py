"""Smoke tests for each corpus CLI subcommand on a small table."""

import pytest

from tests.llm.corpora import generate_random_text
from tillworks.llm.cli import main
from tillworks.llm.tokens import get_tokenizer_path

# (subcommand, SQL aggregate over its output, expected value)
CASES = [
    ("languages --only aa", "count(*)", 3),
    ("quality --min-score 0.01", "count_if(text IS NULL)", 0),
    ("exact", "count(*)", 3),
    ("near", "count(*)", 3),
    ("lines", "count_if(text = '')", 1),
    ("passages", "count_if(text = '')", 2),
    ('mix --weights {"web":1} --budget 2', "count(*)", 8),
    ("pack --end-id 1 --capacity 64 --tokenizer", "max(length(ids))", 256),
    ("encode --end-id 1 --tokenizer", "sum(size(doc_ids))", 4),
    ("search --queries vec_id=1 --k 1 --scale 1", "sum(score)", 3),
]


@pytest.fixture(scope="module")
def table(spark, tmp_path_factory):
    texts = [
        generate_random_text(1, 80),
        generate_random_text(1, 80),
        generate_random_text(2, 80),
        None,
    ]
    rows = [(i, text, "aa", "web", i, [float(i)]) for i, text in enumerate(texts)]
    columns = ["doc_id", "text", "lang", "source", "vec_id", "embedding"]
    path = str(tmp_path_factory.mktemp("corpus") / "table")
    spark.createDataFrame(rows, columns).coalesce(1).write.parquet(path)
    return path


@pytest.mark.parametrize(
    "command, figure, expected", CASES, ids=[c.split()[0] for c, *_ in CASES]
)
def test_subcommand(spark, table, tmp_path, command, figure, expected):
    tokenizer_args = [get_tokenizer_path("byte_bpe_50k.json")] * command.endswith(
        "--tokenizer"
    )
    main(
        [
            *command.split(),
            *tokenizer_args,
            "--input",
            table,
            "--output",
            f"{tmp_path}/out",
        ]
    )
    assert (
        spark.read.parquet(f"{tmp_path}/out").selectExpr(figure).first()[0] == expected
    )
