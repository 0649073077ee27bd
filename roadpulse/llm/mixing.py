"""Mix sources to target weights by pivotal sampling (Deville and Tillé, 1998), using only DataFrame functions.

A source with a sampling rate of 1.4 gives each document one copy and a 0.4 probability of a second. Sampling these
independently would miss the target by an error that grows with the source size. Instead, each pivotal step takes two
undecided documents and randomly transfers expected word count (mass) between them until one is decided, preserving
both their total mass and each one's inclusion probability. The undecided document, the *pivot*, is paired with the
next, first within a small group and then up a reduction tree, so each source ends within one document of its target.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.prefix_sums import prefix_sums
from roadpulse.llm.rows import (
    KEY,
    WORD,
    distinct_rows,
    doc_id_from_key,
    row_key,
    text_or_empty,
)
from roadpulse.operators.joins import lookup_join
from roadpulse.operators.splits import number_duplicates
from roadpulse.sources.scratch import materialize, materialized


@dataclass(frozen=True)
class MixSettings:
    """Settings for a mix of ``volume`` times the corpus word count, with at most ``max_copies`` of any document.

    ``fan_in`` is the number of documents per reduction tree node: an average for leaves and a maximum for other nodes.
    """

    volume: float = 1.5
    max_copies: int = 2
    fan_in: int = 64
    seed: int = 0

    def __post_init__(self) -> None:
        if self.volume < 0 or self.max_copies < 1 or self.fan_in < 2:
            raise ValueError("A mix needs volume >= 0, max_copies >= 1 and fan_in >= 2")


@materialized
def cyclic_weights(docs: DataFrame, cycle: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin from ``cycle``, in code point order with nulls last."""
    sources = materialize(docs.select(_source_key()).distinct(), "sources")
    ranked = prefix_sums(sources, ["source_key"], {"rank": F.lit(1)})
    weight = F.get(
        F.lit([float(value) for value in cycle]),
        (F.col("rank") % len(cycle)).cast("int"),
    )
    return ranked.select("source_key.source", weight.alias("weight"))


@materialized
def plan_mix(
    docs: DataFrame, weights: DataFrame, settings: MixSettings = MixSettings()
) -> DataFrame:
    """Compute how many copies of each row to include in the mix.

    Returns ``doc_id``, ``size``, ``source_size``, ``target``, ``taken``, ``copies``, ``source`` and ``row_key``.

    Sizes are word counts. The mix is allocated in proportion to ``weights`` (``source``, ``weight``). Each source is
    capped at ``max_copies`` times its size, and any excess is redistributed to the others. The plan is deterministic
    for the same rows and seed.

    Null is treated as a regular source, and a source without a positive weight contributes nothing. A null or empty
    text has size 0, and its copy count is its source's sampling rate rounded down. Null IDs are allowed, duplicate
    rows are sampled separately, and an empty corpus returns no rows.
    """
    size = F.regexp_count(text_or_empty(), F.lit(WORD)).cast("bigint").alias("size")
    sized = materialize(docs.select(row_key(docs), _source_key(), size), "sizes")
    targets = _source_targets(sized, weights, settings)

    rate = F.least(
        F.zeroifnull(F.try_divide("target", "source_size")), F.lit(settings.max_copies)
    )
    row_seed = F.xxhash64(F.lit(settings.seed), KEY, "occurrence")
    entries = lookup_join(
        number_duplicates(sized, "occurrence"), targets, ["source_key"]
    )
    entries = materialize(
        entries.withColumns(
            {"rate": rate, "draw": row_seed, "entry": F.monotonically_increasing_id()}
        )
    )
    max_source_rows = targets.agg(F.max("source_rows")).first()[0] or 0
    rounded_up = _select_rounded_up(
        entries, max_source_rows, settings.fan_in
    ).withColumn("extra", F.lit(1))

    copies = F.floor("rate") + F.zeroifnull("extra")
    return entries.join(rounded_up, "entry", "left").select(
        doc_id_from_key(),
        "size",
        "source_size",
        "target",
        (copies * F.col("size")).alias("taken"),
        copies.cast("int").alias("copies"),
        "source_key.source",
        KEY,
    )


def mix_sources(
    docs: DataFrame, weights: DataFrame, settings: MixSettings = MixSettings()
) -> DataFrame:
    """Return the rows of ``docs``, unchanged, each repeated according to its copy count from :func:`plan_mix`."""
    plan = plan_mix(docs, weights, settings)
    sampled = lookup_join(
        distinct_rows(docs, plan),
        plan.filter("copies > 0").select(KEY, "copies"),
        [KEY],
        "inner",
    )
    return sampled.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select(
        "row.*"
    )


def _source_key() -> Column:
    """Return a null-safe join key for ``source`` that sorts nulls last."""
    source = F.col("source").cast("string")
    return F.struct(source.isNull().alias("unnamed"), source.alias("source")).alias(
        "source_key"
    )


@materialized
def _source_targets(
    sized: DataFrame, weights: DataFrame, settings: MixSettings
) -> DataFrame:
    """Return each source's size, row count and ``target`` word count, allocated by weighted water-filling.

    A target is the smaller of the source's capacity and a common level times its weight. Sources saturate in order of
    capacity per unit weight. Assuming that exactly the sources before a given one are saturated yields a lower bound
    on the level, which is exact for the first unsaturated source. The level is therefore the maximum of these bounds.
    """
    valid_weights = weights.filter("weight > 0 and not isnan(weight)")
    source_weights = valid_weights.groupBy(_source_key()).agg(
        F.max("weight").cast("double").alias("weight")
    )
    capacity = (F.col("source_size") * settings.max_copies).cast("double")
    sources = materialize(
        sized.groupBy("source_key")
        .agg(F.sum("size").alias("source_size"), F.count("*").alias("source_rows"))
        .join(source_weights, "source_key", "left")
        .withColumn("full_at", capacity / F.col("weight"))
    )
    total_words, total_weight = (
        total or 0
        for total in sources.agg(F.sum("source_size"), F.sum("weight")).first()
    )
    prefix_sum_cols = {"ceiling_before": capacity, "weight_before": F.col("weight")}
    running_totals = prefix_sums(
        sources.filter("weight > 0"), ["full_at", "source_key"], prefix_sum_cols
    )
    level_bound = F.try_divide(
        settings.volume * total_words - F.col("ceiling_before"),
        total_weight - F.col("weight_before"),
    )
    level = running_totals.agg(F.max(level_bound)).first()[0] or 0.0
    target = F.least(capacity, level * F.zeroifnull("weight"))
    return sources.select(
        "source_key", "source_size", "source_rows", target.alias("target")
    )


def _select_rounded_up(
    entries: DataFrame, max_source_rows: int, fan_in: int
) -> DataFrame:
    """Select the entries that get an extra copy. Only each node's undecided pivot moves up to the next tree level."""
    mass = (F.col("rate") % 1) * F.col("size")
    undecided = entries.filter(mass > 0).select(
        "source_key",
        F.pmod("draw", F.ceil(F.col("source_rows") / fan_in)).alias("node"),
        F.struct("size", "draw", "entry", mass.alias("mass")).alias("holder"),
    )
    selected_by_level, level = [], 0
    while level == 0 or fan_in**level < max_source_rows:
        # Process long documents first, so the one left undecided at the root tends to be short.
        candidates = F.sort_array(F.collect_list("holder"), asc=False).alias("field")
        nodes = (
            undecided.groupBy("source_key", "node")
            .agg(candidates)
            .withColumn("outcome", _pivotal_sample(F.col("field"), level))
        )
        node_results = materialize(nodes.drop("field"), "duels")
        selected_by_level.append(
            node_results.select(F.explode("outcome.won").alias("entry"))
        )
        undecided = node_results.select(
            "source_key", F.expr(f"node div {fan_in}").alias("node"), "outcome.holder"
        )
        level += 1
    pivot = F.col("holder")
    selected_at_root = undecided.filter(
        _uniform_for_level(pivot, level) * pivot["size"] < pivot["mass"]
    ).select("holder.entry")
    return reduce(DataFrame.unionByName, selected_by_level, selected_at_root)


def _pivotal_sample(candidates: Column, level: int) -> Column:
    """Run sequential pivotal sampling over an array of undecided entries.

    Returns a struct of the remaining pivot (``holder``) and the selected entry IDs (``won``).
    """

    def make_state(pivot: Column, selected: Column) -> Column:
        return F.struct(pivot.alias("holder"), selected.alias("won"))

    def pivotal_step(state: Column, candidate: Column) -> Column:
        pivot, selected = state["holder"], state["won"]
        total_mass = pivot["mass"] + candidate["mass"]

        def transfer_mass(dst: Column, src: Column) -> Column:
            selected_state = make_state(
                src.withField("mass", total_mass - dst["size"]),
                F.array_append(selected, dst["entry"]),
            )
            return F.when(total_mass >= dst["size"], selected_state).otherwise(
                make_state(dst.withField("mass", total_mass), selected)
            )

        # Move the pivot to its minimum or maximum feasible mass, with probabilities that preserve its expected mass.
        min_mass = F.greatest(total_mass - candidate["size"], F.lit(0.0))
        max_mass = F.least(total_mass, pivot["size"])
        pivot_gains_mass = (
            _uniform_for_level(candidate, level) * (max_mass - min_mass)
            < pivot["mass"] - min_mass
        )
        return F.when(pivot_gains_mass, transfer_mass(pivot, candidate)).otherwise(
            transfer_mass(candidate, pivot)
        )

    initial_state = make_state(F.get(candidates, 0), F.array()).cast(
        "struct<holder: struct<size: bigint, draw: bigint, entry: bigint, mass: double>, won: array<bigint>>"
    )
    return F.aggregate(
        F.slice(candidates, 2, F.size(candidates)), initial_state, pivotal_step
    )


def _uniform_for_level(entry: Column, level: int) -> Column:
    return F.shiftrightunsigned(F.xxhash64(entry["draw"], F.lit(level)), 11) / float(
        2**53
    )
