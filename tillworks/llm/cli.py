"""Corpus preparation CLI. Each subcommand reads a Parquet table and writes a new one."""

import argparse
import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.llm import (
    exact_dedup,
    language,
    line_dedup,
    mixing,
    packing,
    quality,
    simhash,
)
from tillworks.llm.substring_dedup import remove_repeated_passages
from tillworks.llm.tables import TEXT_SETTINGS
from tillworks.llm.token_files import write_token_files
from tillworks.llm.top_k import quantize, find_top_inner_products
from tillworks.session import build_session, default_settings

Command = Callable[[DataFrame, argparse.Namespace], DataFrame | None]


def _languages(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Filter documents by language, using a model trained on the lang column."""
    labelled_df = (
        docs.sparkSession.read.parquet(args.labelled) if args.labelled else docs
    )
    model = language.train_language_model(labelled_df)
    return language.filter_by_language(docs, model, args.min_score, args.only)


def _quality(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Filter documents by quality, using a classifier trained on heuristic labels."""
    return quality.filter_by_quality(
        docs, quality.train_quality_model(docs), args.min_score
    )


def _exact(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Drop exact duplicate documents, ignoring whitespace."""
    return exact_dedup.drop_exact_duplicates(docs)


def _near(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Drop near-duplicate documents using SimHash fingerprints."""
    return simhash.drop_near_duplicates(docs, max_distance=args.max_distance)


def _lines(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Remove lines that duplicate an earlier line, exactly or within a few word edits."""
    return line_dedup.remove_repeated_lines(
        docs, line_dedup.LineMatchRule(max_edits=args.max_edits)
    )


def _passages(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Remove long repeated substrings, keeping the first occurrence."""
    deduped_df = remove_repeated_passages(docs, args.min_length)
    return deduped_df.withColumn(
        "text", F.make_valid_utf8(F.col("kept").cast("string"))
    ).drop("kept")


def _mix(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Upsample and downsample documents to match the target source weights."""
    return mixing.mix_sources(docs, args.weights, args.budget, args.max_copies)


def _pack(docs: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Tokenize documents and pack them into training sequences."""
    pieces_df = packing.split_documents(
        docs, args.tokenizer, args.end_id, args.capacity
    )
    packed_df = packing.pack_pieces(pieces_df, args.capacity)
    return packing.assemble_sequences(packed_df, args.pad_id, args.capacity)


def _encode(docs: DataFrame, args: argparse.Namespace) -> None:
    """Tokenize documents and write the token ids as compressed blocks."""
    write_token_files(docs, args.output, args.tokenizer, args.end_id)


def _search(vectors: DataFrame, args: argparse.Namespace) -> DataFrame:
    """Run a top-k inner product search on a table of vec_id and embedding."""
    vector = quantize("embedding", args.scale)
    return find_top_inner_products(vectors, vector, F.expr(args.queries), args.k)


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser with all subcommands."""
    parser = argparse.ArgumentParser(
        prog="tillworks.llm", description="Prepare a text corpus."
    )
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, handler: Command, **defaults: float
    ) -> argparse.ArgumentParser:
        command = commands.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        command.set_defaults(run=handler)
        for path_flag in ("--input", "--output"):
            command.add_argument(path_flag, required=True, metavar="PATH")
        for option, value in defaults.items():
            flag = f"--{option.replace('_', '-')}"
            command.add_argument(
                flag, type=type(value), default=value, help=f"default: {value}"
            )
        return command

    languages = add_command("languages", _languages, min_score=0.5)
    languages.add_argument(
        "--labelled", metavar="PATH", help="another table to learn from"
    )
    languages.add_argument(
        "--only", nargs="+", metavar="LANG", help="the languages to keep"
    )
    add_command("quality", _quality, min_score=0.5)
    add_command("exact", _exact)
    add_command("near", _near, max_distance=3)
    add_command("lines", _lines, max_edits=1)
    add_command("passages", _passages, min_length=100)
    add_command("mix", _mix, budget=1.0, max_copies=2).add_argument(
        "--weights",
        type=json.loads,
        required=True,
        help='by source, such as {"web": 1, "wiki": 3}',
    )
    for command in (
        add_command("pack", _pack, capacity=2048, pad_id=0),
        add_command("encode", _encode),
    ):
        command.add_argument("--tokenizer", required=True, metavar="FILE")
        command.add_argument(
            "--end-id", type=int, required=True, help="follows every document"
        )
    add_command("search", _search, k=10, scale=1024).add_argument(
        "--queries",
        required=True,
        metavar="CONDITION",
        help="SQL that picks the query rows",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected subcommand."""
    args = build_parser().parse_args(argv)
    spark = build_session("tillworks.llm", args.master)
    result_df = args.run(spark.read.parquet(args.input), args)
    if result_df is not None:
        with default_settings(spark, TEXT_SETTINGS):
            result_df.write.parquet(args.output)
