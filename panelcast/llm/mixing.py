"""Mix sources to target weights, where a document may belong to several sources.

Word counts are aggregated by membership pattern, the set of sources a document belongs to. A
min-cost flow allocates each pattern's words to the source quotas (see ``routing``). Each word counts
toward only one source, and the marginal cost grows with repetition, so shared documents are not
oversampled. Each pattern supplies its allocation as full epochs over its documents plus a seeded
sample of them.
"""

import math
from collections import Counter
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import cycle

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from panelcast.llm.routing import Pattern, compute_capped_targets, min_cost_max_flow
from panelcast.llm.rows import annotate_from, column, document_key, text_or_empty
from panelcast.llm.running import with_exclusive_cumsum
from panelcast.llm.words import word_count
from panelcast.operators.joins import join_dimension
from panelcast.operators.ranking import top_n_per_key
from panelcast.sources.scratch import (
    materialize_and_clean_up,
    materialize,
    create_local_table,
)

# Weights by source, or a function that builds them from the sorted list of sources (null last).
Weights = (
    Mapping[str | None, float]
    | Callable[[list[str | None]], Mapping[str | None, float]]
)

# Gaps up to this many words are filled in one step, from fewer than 7,500 documents per pattern.
_SMALL_GAP_WORDS = 1000


@dataclass(frozen=True)
class Mix:
    """The result of :func:`mix_sources`.

    ``documents`` has the input rows with their ``size`` and their number of ``copies`` in the mix.
    ``sources`` has each ``source`` with its ``source_size``, ``weight``, ``target`` and the words
    ``routed`` to it. ``routes`` has the ``words`` allocated from each ``pattern`` to each ``source``.
    """

    documents: DataFrame
    sources: DataFrame
    routes: DataFrame


def cycled_weights(weights: Sequence[float]) -> Weights:
    """Return a function that assigns ``weights`` to the sources in order, cycling as needed."""
    return lambda sources: dict(zip(sources, cycle(weights)))


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    share: float = 1.0,
    max_epochs: int = 3,
    seed: int = 0,
    cost_steps: int = 16,
    max_patterns: int = 200_000,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> Mix:
    """Compute the number of copies of each document that brings every source close to its target.

    A budget of ``share`` times the corpus word count is split among the sources by weight. Targets
    are capped at ``max_epochs`` times the source size, and documents at ``max_epochs`` copies.
    Sources that overlap heavily may be unable to meet all their targets; ``routed`` then shows the
    shortfall. Documents are sampled whole, and sampling is deterministic for a given ``seed``.

    Sampling is greedy: it skips a document that does not fit and tries all later ones. If a gap
    remains, the smallest unselected document is swapped in for selected ones when that reduces the
    error. Duplicate rows are sampled together, so a source with a few long or heavily duplicated
    texts can still miss its ``routed`` count; the actual word count is ``size`` times ``copies``.

    ``source_column`` holds a source or an array of sources. The flow is solved on one row per
    pattern, in ``cost_steps`` steps per epoch; more than ``max_patterns`` patterns raise an error.

    Null is treated as a regular source, and a null or empty array maps to it. A missing weight
    defaults to 0. Null and empty texts have size 0 and are never selected; long texts are counted
    in full. Null and non-unique ids are allowed. Duplicate rows are all counted and get the same
    number of copies. Empty input produces an empty mix. ``size`` and ``copies`` overwrite existing
    columns of the same name.
    """
    spark = docs.sparkSession
    text = text_or_empty(text_column)
    pattern = _membership_pattern(docs, source_column)
    doc_key = document_key(id_column, text, F.to_json(pattern))
    units = materialize(
        docs.select(
            doc_key.alias("key"),
            pattern.alias("pattern"),
            word_count(text).alias("size"),
        )
        .groupBy("key", "pattern", "size")
        .agg(F.sum("size").alias("words"))
    )

    supply = _collect_pattern_supply(units, max_patterns)
    source_sizes = Counter()
    for pattern_key, words in supply.items():
        source_sizes.update(dict.fromkeys(pattern_key, words))
    sources = sorted(source_sizes, key=_source_sort_key)
    configured_weights = weights(sources) if callable(weights) else weights
    source_weights = {
        source: float(configured_weights.get(source, 0)) for source in sources
    }
    if not all(0 <= value < math.inf for value in [share, *source_weights.values()]):
        raise ValueError("The share and the weights must be finite and not negative.")
    targets = compute_capped_targets(
        source_sizes, source_weights, share * sum(supply.values()), max_epochs
    )
    quotas = {source: round(target) for source, target in targets.items()}
    flow = min_cost_max_flow(supply, quotas, max_epochs, cost_steps)

    words_by_pattern = Counter()
    words_by_source = Counter()
    for (pattern_key, source), words in flow.items():
        words_by_pattern[pattern_key] += words
        words_by_source[source] += words
    plan = create_local_table(
        spark,
        (
            (pattern_key, *divmod(words, supply[pattern_key]))
            for pattern_key, words in words_by_pattern.items()
        ),
        "pattern array<string>, epochs int, extra long",
    )
    copies = materialize_and_clean_up(
        spark, lambda: _assign_copies(join_dimension(units, plan, ["pattern"]), seed)
    )
    return Mix(
        annotate_from(
            docs,
            doc_key,
            copies,
            lambda matched: {"size": matched["size"], "copies": matched["copies"]},
        ),
        create_local_table(
            spark,
            (
                (
                    src,
                    source_sizes[src],
                    source_weights[src],
                    targets[src],
                    words_by_source[src],
                )
                for src in sources
            ),
            "source string, source_size long, weight double, target double, routed long",
        ),
        create_local_table(
            spark,
            ((*route, words) for route, words in flow.items()),
            "pattern array<string>, source string, words long",
        ),
    )


def explode_epochs(documents: DataFrame) -> DataFrame:
    """Explode the documents of a mix into one row per copy, with a zero-based ``epoch``."""
    epochs = F.explode(F.sequence(F.lit(0), F.col("copies") - 1))
    return documents.filter("copies > 0").withColumn("epoch", epochs)


def _membership_pattern(docs: DataFrame, name: str) -> Column:
    sources = column(name)
    if not isinstance(docs.select(sources).schema[0].dataType, ArrayType):
        return F.array(sources.cast("string"))
    distinct_sources = F.array_sort(F.array_distinct(sources.cast("array<string>")))
    return F.when(F.size(sources) > 0, distinct_sources).otherwise(
        F.array(F.lit(None).cast("string"))
    )


def _source_sort_key(source: str | None) -> tuple[bool, str]:
    return source is None, source or ""


def _collect_pattern_supply(units: DataFrame, max_patterns: int) -> dict[Pattern, int]:
    totals = (
        units.groupBy("pattern").agg(F.sum("words")).limit(max_patterns + 1).collect()
    )
    if len(totals) > max_patterns:
        raise ValueError(
            f"The documents have more than {max_patterns} membership patterns."
        )
    sorted_totals = sorted(
        totals, key=lambda row: [_source_sort_key(source) for source in row[0]]
    )
    return {tuple(pattern): words for pattern, words in sorted_totals}


def _assign_copies(units: DataFrame, seed: int) -> DataFrame:
    """Assign each document ``epochs`` copies, plus one if it is sampled for the ``extra`` words."""
    selected = _sample_extra_units(
        units.filter("extra > 0 AND words > 0"), F.xxhash64(F.lit(seed), "key")
    )
    return join_dimension(
        units, selected.withColumn("selected", F.lit(True)), ["key"]
    ).selectExpr(
        "key",
        "size",
        "if(words > 0 AND epochs IS NOT NULL, epochs + int(selected IS NOT NULL), 0) AS copies",
    )


def _sample_extra_units(units: DataFrame, sort_key: Column) -> DataFrame:
    """Return the keys of the units sampled to fill each pattern's ``extra`` word budget.

    After the greedy fill, any unselected unit would exceed the budget. The smallest one is swapped
    in for the last selected units that fit within its excess, if that gets closer to the budget.
    """
    units = units.select("pattern", "key", "words", F.col("extra").alias("gap"))
    selected = _fill_gaps(units, sort_key)
    smallest_unselected = top_n_per_key(
        units.join(selected, "key", "left_anti"), ["pattern"], ["words", "key"], 1
    )
    swaps = materialize(
        _with_pattern_total(smallest_unselected, selected, "filled")
        .filter("filled < gap")
        .selectExpr(
            "pattern", "key", "gap - filled AS missing", "filled + words - gap AS gap"
        )
    )
    if swaps.isEmpty():
        return selected.select("key")
    removable = join_dimension(
        selected, swaps.select("pattern", "gap"), ["pattern"], "inner"
    )
    proposed_removals = _fill_gaps(removable, F.bitwise_not(sort_key))
    accepted_swaps = materialize(
        _with_pattern_total(swaps, proposed_removals, "back").filter(
            "gap - back < missing"
        )
    )
    removals = proposed_removals.join(accepted_swaps, "pattern", "left_semi")
    return (
        selected.join(removals, "key", "left_anti")
        .select("key")
        .union(accepted_swaps.select("key"))
    )


def _fill_gaps(units: DataFrame, sort_key: Column) -> DataFrame:
    """Greedily select units in ``sort_key`` order that fit their pattern's remaining ``gap``.

    Each pass selects the longest prefix that fits, which has at least one unit. The next pass
    continues with the units that fit the reduced gap, until every gap is small enough to fill in
    one step.
    """
    selections = []
    fits_gap = F.expr("before + words <= gap")
    max_gap = units.agg(F.max("gap")).first()[0] or 0
    while max_gap > _SMALL_GAP_WORDS:
        candidates = units.filter("words <= gap")
        cumulative = materialize(
            with_exclusive_cumsum(
                candidates, "before", F.col("pattern"), sort_key, F.col("words")
            )
        )
        selections.append(cumulative.filter(fits_gap).select("pattern", "key", "words"))
        gaps = (
            cumulative.filter(~fits_gap)
            .groupBy("pattern")
            .agg(
                F.max(F.expr("gap - before")).alias("gap"),
                F.min("words").alias("least"),
            )
            .filter("least <= gap")
            .drop("least")
            .collect()
        )
        max_gap = max((row.gap for row in gaps), default=0)
        remaining_gaps = create_local_table(
            units.sparkSession, gaps, "pattern array<string>, gap long"
        )
        units = join_dimension(
            cumulative.filter(~fits_gap).drop("before", "gap"),
            remaining_gaps,
            ["pattern"],
            "inner",
        )
    return reduce(
        DataFrame.union, selections, materialize(_fill_small_gaps(units, sort_key))
    )


def _fill_small_gaps(units: DataFrame, sort_key: Column) -> DataFrame:
    """Run the greedy selection of :func:`_fill_gaps` in a single step for small gaps.

    Once a unit does not fit, no later unit of the same size does. Only the first ``gap / words``
    units of each size are therefore candidates, regardless of the input size.
    """

    def add_if_fits(acc: Column, unit: Column) -> Column:
        gap = acc["gap"] - unit["words"]
        selected = F.array_append(acc["taken"], unit)
        return F.when(
            gap >= 0, F.struct(gap.alias("gap"), selected.alias("taken"))
        ).otherwise(acc)

    size_window = Window.partitionBy("pattern", "words").orderBy("draw", "key")
    queues = (
        units.filter("words <= gap")
        .withColumn("draw", sort_key)
        .withColumn("place", F.row_number().over(size_window))
        .filter(f"place <= {_SMALL_GAP_WORDS} AND place * words <= gap")
        .groupBy("pattern", "gap")
        .agg(
            F.sort_array(F.collect_list(F.struct("draw", "key", "words"))).alias(
                "queue"
            )
        )
    )
    final_state = F.aggregate(
        "queue", F.struct("gap", F.slice("queue", 1, 0).alias("taken")), add_if_fits
    )
    return queues.select("pattern", F.inline(final_state["taken"])).drop("draw")


def _with_pattern_total(df: DataFrame, units: DataFrame, name: str) -> DataFrame:
    """Add a column ``name`` with the total word count of ``units`` for each row's pattern."""
    totals = units.groupBy("pattern").agg(F.sum("words").alias(name))
    return join_dimension(df, totals, ["pattern"]).fillna(0, [name])
