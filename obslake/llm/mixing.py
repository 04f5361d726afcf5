"""Mixing sources to target weights by systematic sampling, in built-in functions only."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    call_function,
    coalesce,
    col,
    count,
    explode,
    get,
    least,
    lit,
    nvl,
    pmod,
    struct,
    try_divide,
    when,
    xxhash64,
)

from obslake.llm.ordering import (
    join_key_table,
    build_row_key,
    build_key_table,
    temp_column_name,
    with_prefix_sum,
)
from obslake.llm.texts import word_count
from obslake.operators.skew import join_with_hot_key_broadcast
from obslake.sources.scratch import materialize

# Adds a non-negative ``weight`` to a table that has one row per ``source``, with its ``source_size``.
WeightFunction = Callable[[DataFrame], DataFrame]

MAX_COPIES = 3

# Expected copies are counted in these parts of a copy, so that their sums are exact in any order.
_WEIGHT_SCALE = 10**12
_BIG_INTEGER_TYPE = "decimal(30, 0)"


def weights_by_name(
    weights: Mapping[str | None, float], default: float = 0.0
) -> WeightFunction:
    """Weigh sources by name. ``None`` names the null source, and sources not listed get ``default``."""
    _validate_weights([*weights.values(), default])

    def weigh(sources: DataFrame) -> DataFrame:
        listed = (
            when(col("source").eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        )
        return sources.withColumn("weight", coalesce(*listed, lit(float(default))))

    return weigh


def round_robin_weights(cycle: Sequence[float]) -> WeightFunction:
    """Deal the weights of ``cycle``, again and again, to the sources in code point order, null last."""
    _validate_weights(cycle)

    def weigh(sources: DataFrame) -> DataFrame:
        ranked = with_prefix_sum(sources, lit(1), [asc_nulls_last("source")])
        weight = get(
            lit([float(weight) for weight in cycle]),
            (col("before") % len(cycle)).cast("int"),
        )
        return ranked.select(*sources.columns, weight.alias("weight"))

    return weigh


def plan_mix(
    documents: DataFrame,
    weights: WeightFunction,
    volume: float = 1.0,
    max_copies: int = MAX_COPIES,
    seed: int = 0,
) -> DataFrame:
    """Decide how often each row appears in a mix of ``volume`` times the corpus's words. Adds:

    - ``size`` and ``source_size``: the words of the text and of its whole ``source``. Null is a source like any other.
    - ``target``: the source's share of the words, by weight. No target exceeds ``max_copies`` times the source's
      size; the excess goes to the other sources by weight, for as long as one can take it.
    - ``copies``: ``target / source_size``, rounded up or down. It is 0 in a source without words.

    Within a source, the expected copies are summed from a random offset, and a row is taken once for each integer
    that its step crosses. Rows follow each other by size, and ties in a fixed pseudo-random order. So a source's words
    miss their target by less than its longest text, and the result depends on ``seed`` but not on partitioning.
    """
    # As a struct, the null source joins like any other.
    key = build_row_key(col("source"))
    origin = struct("source")
    ledger = build_key_table(documents, key, origin=origin, size=word_count())
    sources = ledger.groupBy(col("origin.source").alias("source")).agg(
        F.sum(col("size") * col("repeats")).alias("source_size"),
        count("*").alias("entries"),
    )
    targets = _with_target_sizes(
        materialize(weights(sources), "sources"), volume, max_copies
    )
    rate = least(nvl(try_divide("target", "source_size"), lit(0)), lit(max_copies))
    rates = targets.select(
        origin.alias("origin"),
        "entries",
        "source_size",
        "target",
        F.round(rate * _WEIGHT_SCALE).cast(_BIG_INTEGER_TYPE).alias("step"),
        pmod(xxhash64(lit(seed), "source"), lit(_WEIGHT_SCALE)).alias("offset"),
    )
    steps = join_with_hot_key_broadcast(ledger, rates, ["origin"], "entries")
    steps = with_prefix_sum(
        steps, col("step") * col("repeats"), ["size", "key"], within=["origin"]
    )

    def results(entry: Column, repeat: Column) -> dict[str, Column]:
        start = entry["offset"] + entry["before"] + entry["step"] * repeat
        crossed = call_function(
            "div", start % _WEIGHT_SCALE + entry["step"], lit(_WEIGHT_SCALE)
        )
        return {name: entry[name] for name in ("size", "source_size", "target")} | {
            "copies": crossed.cast("int")
        }

    return join_key_table(
        documents, key, steps.drop("origin", "entries", "repeats"), results
    )


def mix_sources(documents: DataFrame, weights: WeightFunction, **options) -> DataFrame:
    """Every row, unchanged, as often as :func:`plan_mix` decides, given ``options``."""
    rows = documents.select("doc_id", "text", "source", struct("*").alias("row"))
    copy = explode(array_repeat(lit(0), "copies")).alias(temp_column_name())
    return plan_mix(rows, weights, **options).select("row", copy).select("row.*")


def _with_target_sizes(sources: DataFrame, volume: float, max_copies: int) -> DataFrame:
    """Raise the words per unit of weight until the sources that are not full take all that the full ones cannot."""
    ceiling = col("source_size") * float(max_copies)
    words_per_weight = 0.0
    while True:
        full = col("weight") * words_per_weight >= ceiling
        left_over = F.sum("source_size") * volume - F.sum(
            when(full, ceiling).otherwise(0)
        )
        [raised] = sources.select(
            try_divide(left_over, F.sum(when(~full, col("weight"))))
        ).first()
        if raised is None or raised <= words_per_weight:
            return sources.withColumn(
                "target", least(col("weight") * words_per_weight, ceiling)
            )
        words_per_weight = raised


def _validate_weights(weights: Sequence[float]) -> None:
    if not weights or not all(0 <= weight < float("inf") for weight in weights):
        raise ValueError(
            f"weights must be finite and not negative, not {list(weights)}"
        )
