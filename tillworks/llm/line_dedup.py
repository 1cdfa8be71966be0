"""Line-level deduplication across a corpus, by exact match or bounded edit distance.

Exact duplicates are first reduced to their earliest occurrence, so boilerplate never becomes a hot
key. Each distinct line then emits a hashed join key for every variant obtained by deleting up to
``max_edits`` tokens. Lines are joined on these keys, candidate pairs are verified by edit distance,
and the later line is removed. A line that shares no segment key (:func:`compute_segment_keys`)
with another line cannot have a match, so no variants are generated for it.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillworks.llm.batches import Columns, map_texts, lengths_to_offsets
from tillworks.llm.edit_distance import (
    hash_deletion_variants,
    compute_segment_keys,
    is_within_edit_distance,
)
from tillworks.llm.tables import (
    doc_id,
    id_order,
    row_key,
    without_broadcast,
    store,
    materialize_and_clean_up,
    ensure_materialized,
    text_bytes,
)

# A line's position in the corpus. These columns are the sort key that decides which line is earlier.
_POSITION_COLUMNS = ("id_order", "row_key", "line_no")
_POSITION_SCHEMA = "id_order long, row_key long, line_no int"


def words(line: bytes) -> list[bytes]:
    """Split a line into tokens on ASCII whitespace."""
    return line.split()


def characters(line: bytes) -> list[bytes]:
    """Split a line into character tokens, ignoring leading and trailing whitespace."""
    return [character.encode() for character in line.strip().decode(errors="replace")]


@dataclass(frozen=True)
class LineMatchRule:
    """Lines match if their tokens are equal, or if both are long enough and within ``max_edits``.

    Fuzzy matching requires at least ``tokens_per_edit`` tokens per allowed edit. Without this
    minimum, all single-word lines would match each other.
    """

    tokenize: Callable[[bytes], list[bytes]] = words
    max_edits: int = 1
    tokens_per_edit: int = 5

    def may_differ(self, tokens: list[bytes]) -> bool:
        """Return whether a line with these tokens is eligible for fuzzy matching."""
        return 0 < self.max_edits * self.tokens_per_edit <= len(tokens)


def remove_repeated_lines(
    docs: DataFrame, rule: LineMatchRule = LineMatchRule()
) -> DataFrame:
    """Remove each line that matches an earlier one. Lines are delimited by line feeds.

    Lines are ordered by document id, then by position in the document. Null ids sort last, and
    rows with the same id follow storage order. Matching runs against the input, so a removed line
    still causes its own later matches to be removed. Blank lines are always kept.

    Returns one row per input row: doc_id, the remaining ``text``, n_lines and ``removed_lines``
    (zero-based line numbers). Null text stays null and, like empty text, has no lines.
    """
    docs = ensure_materialized(docs)
    is_null = F.col("text").isNull().alias("is_null")
    texts = docs.select(row_key(docs), doc_id(), id_order(), is_null, text_bytes())

    def find_retained_lines() -> DataFrame:
        distinct_lines = store(_get_distinct_lines(texts, rule), "lines")
        candidates = store(
            _find_candidate_lines(texts, distinct_lines), "suspect-lines"
        )
        near_duplicates = _find_near_duplicate_lines(candidates, rule)
        deduplicated = distinct_lines.join(
            near_duplicates, ["row_key", "line_no"], "anti"
        )
        return deduplicated.groupBy("row_key").agg(
            F.collect_list("line_no").alias("line_nos")
        )

    retained_lines = materialize_and_clean_up(
        docs.sparkSession, "kept-lines", find_retained_lines
    )

    def rebuild_texts(batch: pa.RecordBatch) -> Columns:
        results = []
        for text, line_nos in zip(
            batch["text"].to_pylist(), batch["line_nos"].to_pylist()
        ):
            lines, retained = text.split(b"\n") if text else [], set(line_nos or ())
            removed = {
                i
                for i, line in enumerate(lines)
                if i not in retained and rule.tokenize(line)
            }
            remaining = b"\n".join(
                line for i, line in enumerate(lines) if i not in removed
            )
            results.append((remaining, len(lines), sorted(removed)))
        return batch["doc_id"], batch["is_null"], *zip(*results)

    schema = "doc_id long, is_null boolean, text binary, n_lines long, removed_lines array<int>"
    return map_texts(
        texts.join(retained_lines, "row_key", "left"), rebuild_texts, schema
    ).selectExpr(
        "doc_id",
        "IF(is_null, NULL, CAST(text AS string)) AS text",
        "n_lines",
        "removed_lines",
    )


def _get_distinct_lines(texts: DataFrame, rule: LineMatchRule) -> DataFrame:
    """Deduplicate lines by 128-bit token digest, returning the earliest position and segment keys."""

    def hash_lines(batch: pa.RecordBatch) -> Columns:
        row_indices = []
        line_nos = []
        digests = []
        key_counts = []
        keys = []
        for row, text in enumerate(batch["text"].to_pylist()):
            for line_no, tokens in enumerate(map(rule.tokenize, text.split(b"\n"))):
                if tokens:
                    segment_keys = (
                        compute_segment_keys(tokens, rule.max_edits)
                        if rule.may_differ(tokens)
                        else []
                    )
                    row_indices.append(row)
                    line_nos.append(line_no)
                    digests.append(xxhash.xxh3_128_digest(b" ".join(tokens)))
                    key_counts.append(len(segment_keys))
                    keys += segment_keys
        keys = np.array(keys, np.uint64).view(np.int64)
        segment_keys = pa.ListArray.from_arrays(
            lengths_to_offsets(np.array(key_counts, np.int64)), keys
        )
        return *_places(batch, row_indices), line_nos, digests, segment_keys

    lines = map_texts(
        texts, hash_lines, f"{_POSITION_SCHEMA}, digest binary, parts array<long>"
    )
    earliest = F.min(F.struct(*_POSITION_COLUMNS, "parts")).alias("line")
    return lines.groupBy("digest").agg(earliest).select("line.*")


def _find_candidate_lines(texts: DataFrame, distinct_lines: DataFrame) -> DataFrame:
    """Return the position and text of each distinct line that shares a segment key with another."""
    segment_keys = distinct_lines.select(
        "row_key", "line_no", F.explode("parts").alias("part")
    )
    line_nos = F.collect_set("line_no").alias("wanted")
    candidate_line_nos = (
        _keep_repeated_keys(segment_keys, "part").groupBy("row_key").agg(line_nos)
    )

    def extract_candidates(batch: pa.RecordBatch) -> Columns:
        def iter_candidates() -> Iterator[tuple[int, int, bytes]]:
            for row, text in enumerate(batch["text"].to_pylist()):
                lines = text.split(b"\n")
                yield from ((row, i, lines[i]) for i in batch["wanted"][row].as_py())

        row_indices, line_nos, lines = zip(*iter_candidates())
        return *_places(batch, row_indices), line_nos, lines

    # Avoid a broadcast join: these lists grow with the corpus, and compress so well that their
    # file size underestimates their size in memory.
    candidate_docs = texts.join(
        without_broadcast(store(candidate_line_nos, "wanted-lines")), "row_key"
    )
    return map_texts(
        candidate_docs, extract_candidates, f"{_POSITION_SCHEMA}, text binary"
    )


def _find_near_duplicate_lines(candidates: DataFrame, rule: LineMatchRule) -> DataFrame:
    """Return row_key and line_no of the materialized ``candidates`` that match an earlier one."""
    lines = candidates.select(
        row_key(candidates).alias("line"), *_POSITION_COLUMNS, "text"
    )
    deletion_cols = [f"mark_{i}" for i in range(rule.max_edits)]

    def generate_variants(batch: pa.RecordBatch) -> Columns:
        tokens = map(rule.tokenize, batch["text"].to_pylist())
        hashes, deletion_positions = zip(
            *(hash_deletion_variants(line, rule.max_edits) for line in tokens)
        )
        line_ids = np.repeat(batch["line"].to_numpy(), list(map(len, hashes)))
        return (
            np.concatenate(hashes).view(np.int64),
            line_ids,
            *np.concatenate(deletion_positions).T,
        )

    schema = ", ".join(
        ["variant long", "line long", *(f"{name} int" for name in deletion_cols)]
    )
    variants = map_texts(lines.select("line", "text"), generate_variants, schema)
    shared_variants = _keep_repeated_keys(store(variants, "variants"), "variant").join(
        lines.drop("text"), "line"
    )
    shared_variants = shared_variants.select(
        "variant", *deletion_cols, F.struct(*_POSITION_COLUMNS, "line").alias("place")
    )
    pairs = _find_earliest_matches(
        store(shared_variants, "shared-variants"), deletion_cols
    )

    def verify_pairs(batch: pa.RecordBatch) -> Columns:
        tokenized = (
            map(rule.tokenize, batch[name].to_pylist())
            for name in ("text", "earlier_text")
        )
        is_match = [
            is_within_edit_distance(left, right, rule.max_edits)
            for left, right in zip(*tokenized)
        ]
        return batch.select(["row_key", "line_no"]).filter(is_match).columns

    earlier_lines = lines.selectExpr("line AS earlier_line", "text AS earlier_text")
    text_pairs = pairs.join(without_broadcast(lines), "line").join(
        without_broadcast(earlier_lines), "earlier_line"
    )
    return map_texts(text_pairs, verify_pairs, "row_key long, line_no int")


def _find_earliest_matches(
    shared_variants: DataFrame, deletion_cols: list[str]
) -> DataFrame:
    """Pair each ``line`` with the earliest ``earlier_line`` that matches it on a shared variant.

    Lines with ``own`` and ``other`` deletions match if they share at least
    ``own + other - max_edits`` deletion positions. With those positions in the join key, every
    line on one side matches every line on the other. Only the earliest line of each side then
    needs to be joined, which avoids a many-to-many join on hot keys.
    """
    deletion_counts = range(len(deletion_cols) + 1)
    join_keys_sql = ", ".join(
        f"struct({own} AS own, {other} AS other, array({', '.join(['-1', *common])}) AS common)"
        for own, other in product(deletion_counts, deletion_counts)
        for common in combinations(
            deletion_cols[:own], max(own + other - len(deletion_cols), 0)
        )
    )
    n_deletions = sum(
        ((F.col(name) >= 0).cast("int") for name in deletion_cols), F.lit(0)
    )
    keyed = shared_variants.selectExpr("*", f"inline(array({join_keys_sql}))").filter(
        F.col("own") == n_deletions
    )
    earliest = keyed.groupBy("variant", "common", "own", "other").agg(F.min("place"))
    earliest = store(
        earliest.toDF("variant", "common", "other", "own", "earlier"), "earliest"
    )
    return (
        keyed.join(earliest, ["variant", "common", "own", "other"])
        .filter("earlier < place")
        .groupBy(F.col("place.line").alias("line"))
        .agg(F.min("earlier").line.alias("earlier_line"))
    )


def _keep_repeated_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the rows of ``df`` whose ``key`` occurs more than once."""
    duplicate_keys = df.groupBy(key).count().filter("count > 1").select(key)
    return df.join(store(duplicate_keys, "shared-keys"), key)


def _places(batch: pa.RecordBatch, row_indices: list[int]) -> list[pa.Array]:
    return (
        batch.select(["id_order", "row_key"])
        .take(np.array(row_indices, np.int64))
        .columns
    )
