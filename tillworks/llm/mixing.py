"""Resample whole documents to match target source weights. Runs entirely in Spark SQL.

A source's target gives each of its documents a fractional expected number of copies. Rounding these
independently would give an error that grows with the square root of the document count. Pivotal
sampling (Deville and Tillé, 1998) rounds them in pairs instead: mass, measured in words, is randomly
transferred between two documents until one is rounded up or down, and the other carries over to the
next pair. Total mass is conserved, so a source's only error comes from rounding its last document.
"""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworks.llm.tables import (
    doc_id,
    repeat_rows,
    row_key,
    store,
    ensure_materialized,
)
from tillworks.operators.joins import lookup
from tillworks.operators.ordering import with_running_totals, with_position

Weights = Mapping[str | None, float] | Sequence[float]

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
    fan_in: int = 256,
) -> DataFrame:
    """Compute how many copies of each document to include in the mix. Sizes are word counts.

    A total of ``budget`` times the corpus size is allocated to the sources by weight. Each target
    is capped at ``max_copies`` times the source's size, and the excess is redistributed to the
    other sources. ``weights`` is either a mapping from source to weight (0 for missing sources) or
    a sequence assigned round-robin to the sources in name order. Null is a source and sorts last.

    Returns one row per input row: doc_id, source, size, source_size, target, copies, taken (size
    times copies) and row_key. Each source's sampled word count is within half a document of its
    target. For a document with no words, copies is its source's sampling rate, rounded. The plan
    is deterministic for the same rows and ``seed``, regardless of partitioning. ``fan_in`` is the
    branching factor of the aggregation tree.
    """
    docs = ensure_materialized(docs)
    text = F.coalesce(F.col("text").cast("string"), F.lit(""))
    doc_sizes = docs.select(
        row_key(docs),
        doc_id(),
        F.col("source").cast("string").alias("source"),
        F.regexp_count(text, F.lit(_WORD_PATTERN)).cast("long").alias("size"),
        F.xxhash64(F.lit(seed), doc_id(), text).alias("lot"),
    )
    doc_sizes = store(doc_sizes, "sizes")
    sources = doc_sizes.groupBy("source").agg(
        F.sum("size").alias("source_size"), F.count("*").alias("documents")
    )
    targets = _compute_source_targets(
        _assign_weights(store(sources, "sources"), weights), budget, max_copies
    )
    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    doc_rates = lookup(
        with_position(doc_sizes, ["lot", "row_key"], by=["source"]), targets, ["source"]
    )
    doc_rates = store(doc_rates.withColumn("rate", rate), "due")

    max_source_docs = targets.agg(F.max("documents")).first()[0] or 0
    rounded_up = _select_pivotal_sample(
        doc_rates, max_source_docs, seed, fan_in
    ).withColumn("extra", F.lit(1))
    copies = F.floor("rate") + F.coalesce("extra", F.lit(0))
    copies = F.when(F.col("size") > 0, copies).otherwise(F.round("rate").cast("long"))
    return doc_rates.join(rounded_up, "row_key", "left").select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        copies.alias("copies"),
        (copies * F.col("size")).alias("taken"),
        "row_key",
    )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    budget: float = 1.0,
    max_copies: int = 2,
    seed: int = 0,
) -> DataFrame:
    """Return the rows of ``docs`` unchanged, each repeated according to :func:`plan_mix`."""
    docs = ensure_materialized(docs)
    return repeat_rows(docs, plan_mix(docs, weights, budget, max_copies, seed))


def _assign_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    if isinstance(weights, Mapping):
        cases = [
            F.when(F.col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        ]
        return sources.withColumn("weight", F.coalesce(*cases, F.lit(0.0)))
    weight_array = F.lit([float(weight) for weight in weights])
    numbered = with_position(sources, [F.asc_nulls_last("source")])
    weight_index = ((F.col("position") - 1) % len(weights)).cast("int")
    return numbered.withColumn("weight", weight_array[weight_index]).drop("position")


def _compute_source_targets(
    sources: DataFrame, budget: float, max_copies: int
) -> DataFrame:
    """Allocate target word counts by water-filling: equal words per unit weight, up to each cap.

    Sources saturate in order of cap divided by weight. For each source, assuming that only the
    preceding ones are saturated gives a candidate level for the rest. The true level is the
    maximum of these candidates.
    """
    cap = F.when(F.col("weight") > 0, F.col("source_size") * max_copies).otherwise(0)
    sources = sources.withColumn("ceiling", cap)
    order = [F.try_divide("ceiling", "weight"), "source"]
    sum_cols = {name: name for name in ("ceiling", "weight", "source_size")}
    running_totals = store(with_running_totals(sources, order, sum_cols), "filling")
    remaining_words = budget * F.col("source_size_overall") - F.col("ceiling_before")
    level = F.max(
        F.try_divide(remaining_words, F.col("weight_overall") - F.col("weight_before"))
    )
    level = running_totals.filter("weight > 0").agg(level).first()[0] or 0.0
    target = F.least(F.col("ceiling").cast("double"), level * F.col("weight"))
    return running_totals.select(
        "source", "source_size", "documents", target.alias("target")
    )


def _select_pivotal_sample(
    doc_rates: DataFrame, max_source_docs: int, seed: int, fan_in: int
) -> DataFrame:
    """Return the row keys of the documents whose fractional copy count is rounded up.

    Runs as a tree aggregation: each node resolves up to ``fan_in`` documents of one source and
    passes the remaining undecided document to its parent. At the root, that document's fraction
    is rounded to the nearest integer.
    """
    mass = (F.col("rate") - F.floor("rate")) * F.col("size")
    undecided = doc_rates.filter(mass > 0).select(
        "source",
        (F.col("position") - 1).alias("node"),
        F.struct("row_key", "size", mass.alias("mass")).alias("unit"),
    )
    selected_dfs, n_nodes = [], max_source_docs
    while n_nodes > 1:
        uniform_draw = (
            F.xxhash64(F.lit(seed), F.lit(len(selected_dfs)), "source", "node")
            / 2.0**64
            + 0.5
        )
        candidates = F.sort_array(
            F.collect_list(F.struct("node", "unit", uniform_draw.alias("draw")))
        )
        round_results = (
            undecided.groupBy("source", F.expr(f"node div {fan_in}").alias("parent"))
            .agg(_run_pivotal_round(candidates).alias("outcome"))
            .select("source", F.col("parent").alias("node"), "outcome")
        )
        round_results = store(round_results, "pairings")
        selected_dfs.append(
            round_results.select(F.explode("outcome.winners").alias("row_key"))
        )
        undecided = round_results.select("source", "node", "outcome.unit").filter(
            "unit.mass > 0"
        )
        n_nodes = -(-n_nodes // fan_in)
    selected_dfs.append(
        undecided.filter("2 * unit.mass >= unit.size").select("unit.row_key")
    )
    return reduce(DataFrame.union, selected_dfs)


def _run_pivotal_round(candidates: Column) -> Column:
    """Pair each candidate with the current undecided unit; return selected keys and the last unit."""
    initial_state = F.expr(
        "named_struct('winners', CAST(array() AS array<long>),"
        " 'unit', CAST(NULL AS struct<row_key: long, size: long, mass: double>))"
    )

    def merge_candidate(state: Column, candidate: Column) -> Column:
        current, incoming = state.unit, candidate.unit
        to_current = F.least(current["size"] - current.mass, incoming.mass)
        to_incoming = F.least(incoming["size"] - incoming.mass, current.mass)
        # This probability preserves the expected mass of both units.
        current_gains = candidate.draw * (to_current + to_incoming) < to_incoming
        return (
            F.when(
                current.isNull(),
                _build_sampling_state(state.winners, incoming, incoming.mass),
            )
            .when(
                current_gains,
                _transfer_mass(state.winners, gainer=current, loser=incoming),
            )
            .otherwise(_transfer_mass(state.winners, gainer=incoming, loser=current))
        )

    return F.aggregate(candidates, initial_state, merge_candidate)


def _transfer_mass(selected_keys: Column, gainer: Column, loser: Column) -> Column:
    """Transfer mass until ``gainer`` reaches its size (selected) or ``loser`` reaches 0 (rejected)."""
    mass = gainer.mass + loser.mass
    selected_state = _build_sampling_state(
        F.concat(selected_keys, F.array(gainer.row_key)), loser, mass - gainer["size"]
    )
    return F.when(mass >= gainer["size"], selected_state).otherwise(
        _build_sampling_state(selected_keys, gainer, mass)
    )


def _build_sampling_state(selected_keys: Column, unit: Column, mass: Column) -> Column:
    unit = F.struct(
        unit.row_key.alias("row_key"), unit["size"].alias("size"), mass.alias("mass")
    )
    return F.struct(selected_keys.alias("winners"), unit.alias("unit"))
