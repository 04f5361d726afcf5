"""Skew-resistant ordered operations on time series, where one key may hold a large share of all rows.

A window partitioned by the key alone would sort that key's entire history in one task. These operators split each
series into time slices and run in up to three steps:

1. a window within each slice computes everything that does not depend on other slices;
2. only slice boundary rows are shuffled into one partition per key, while interior rows are salted by slice;
3. where needed, results on a boundary row are propagated to the rest of its slice.

Slices end at each minute boundary and at ``cuts``, the range bounds from
:func:`~obslake.operators.bursts.sample_range_bounds`, which split bursts even within a single timestamp. The largest
partition is therefore either one slice of one key (at most about 0.1% of the rows) or two rows per slice. If ``cuts``
is given, an operator reads its input once; otherwise it first samples the input for bursts. ``tie_break`` columns
must be integers.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    expr,
    lag,
    last,
    lead,
    lit,
    pmod,
    row_number,
    struct,
    unix_micros,
    when,
    xxhash64,
    zeroifnull,
)

from obslake.functions.readings import all_not_null
from obslake.functions.times import HOUR, MICROS_PER_SECOND, MINUTE, epoch_bucket
from obslake.operators.bursts import (
    BURST_SECONDS,
    RangeBounds,
    sample_range_bounds,
    find_range_index,
)

SLICE_SECONDS = MINUTE
# Wider than SLICE_SECONDS because a rolling window aggregates over all of its slices. Must divide an hour evenly.
ROLLING_SLICE_SECONDS = BURST_SECONDS

_SLICE_COLUMN = "_slice"
_SALT_COLUMN = "_lane"


def with_adjacent_rows(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_cols: Sequence[str] = (),
    tie_break: Sequence[str] = (),
    cuts: RangeBounds | None = None,
) -> DataFrame:
    """Add ``previous`` and ``next`` structs holding the lag and lead of ``time_col`` and ``value_cols`` per key.

    ``time_col`` and ``tie_break`` must uniquely order the rows of each key.
    """
    point = struct(time_col, *value_cols)
    slice_window = Window.partitionBy(*keys, _SLICE_COLUMN).orderBy(
        time_col, *tie_break
    )
    boundary_window = Window.partitionBy(*keys, _SALT_COLUMN).orderBy(
        time_col, *tie_break
    )
    return (
        df.withColumn(_SLICE_COLUMN, _slice(df, keys, time_col, tie_break, cuts))
        .withColumns(
            {
                "previous": lag(point).over(slice_window),
                "next": lead(point).over(slice_window),
            }
        )
        .withColumn(
            _SALT_COLUMN, _lane(on_edge=expr("previous IS NULL OR next IS NULL"))
        )
        .withColumns(
            {
                "previous": coalesce("previous", lag(point).over(boundary_window)),
                "next": coalesce("next", lead(point).over(boundary_window)),
            }
        )
        .drop(_SLICE_COLUMN, _SALT_COLUMN)
    )


def with_row_number(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    output_col: str,
    tie_break: Sequence[str] = (),
    cuts: RangeBounds | None = None,
) -> DataFrame:
    """Add a 1-based row number per key, ordered by ``time_col`` and ``tie_break``."""
    return with_rank(
        df,
        keys,
        _slice(df, keys, time_col, tie_break, cuts),
        [time_col, *tie_break],
        output_col,
    )


def with_rank(
    df: DataFrame,
    keys: Sequence[str],
    slice_id: Column,
    order_by: Sequence[Column | str],
    output_col: str,
) -> DataFrame:
    """Add a 1-based row number per key, ordered by ``order_by``.

    ``slice_id`` assigns rows to slices and must be an integer that is non-decreasing in that order.
    """
    slice_window = Window.partitionBy(*keys, _SLICE_COLUMN).orderBy(*order_by)
    numbered_df = df.withColumn(_SLICE_COLUMN, slice_id).withColumns(
        {
            output_col: row_number().over(slice_window),
            _SALT_COLUMN: _lane(on_edge=_is_last_row(slice_window)),
        }
    )
    offset_df = _propagate_within_slice(
        _aggregate_preceding_slices(numbered_df, keys, {"_before": F.sum(output_col)}),
        keys,
        ["_before"],
    )
    return offset_df.withColumn(
        output_col, col(output_col) + zeroifnull("_before")
    ).drop(_SLICE_COLUMN, _SALT_COLUMN, "_before")


def collapse_runs(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_cols: Sequence[str],
    tie_break: Sequence[str] = (),
    cuts: RangeBounds | None = None,
) -> DataFrame:
    """Return one row per maximal run of a key's consecutive rows with equal ``value_cols`` (gaps and islands).

    Each run has its keys and values, ``started_at``, ``ended_at``, its ``length`` in rows and the ``tie_break`` of its
    first row. ``time_col`` and ``tie_break`` must uniquely order the rows of each key.
    """
    unit_runs = df.withColumn(
        _SLICE_COLUMN, _slice(df, keys, time_col, tie_break, cuts)
    )
    unit_runs = unit_runs.withColumns(
        {"started_at": col(time_col), "ended_at": col(time_col), "length": lit(1)}
    )
    start_cols = ["started_at", "sequence", *tie_break]
    slice_window = Window.partitionBy(*keys, _SLICE_COLUMN).orderBy(
        "ended_at", *tie_break
    )
    unit_runs = unit_runs.withColumns(
        {
            "sequence": row_number().over(slice_window),
            "_closes": _is_last_row(slice_window),
        }
    )
    partial_runs = _merge_adjacent_runs(
        unit_runs, slice_window, value_cols, start_cols, touches=lit(True)
    )

    is_first_in_slice = col("sequence") == 1
    partial_runs = partial_runs.withColumn(
        _SALT_COLUMN, _lane(on_edge=is_first_in_slice | col("_closes"))
    )
    boundary_window = Window.partitionBy(*keys, _SALT_COLUMN).orderBy(
        _SLICE_COLUMN, "sequence"
    )
    runs = _merge_adjacent_runs(
        partial_runs, boundary_window, value_cols, start_cols, touches=is_first_in_slice
    )
    return runs.select(
        *keys, *value_cols, "started_at", "ended_at", "length", *tie_break
    )


def as_of_join(
    probes: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    probe_time: str,
    history_time: str,
    tie_break: Sequence[str] = (),
    cuts: RangeBounds | None = None,
) -> DataFrame:
    """Add a ``found`` struct to each probe row: the latest history row for its key at or before the probe's time.

    Ties are broken by the greatest of the remaining history columns, in order, with nulls lowest. Null keys and null
    timestamps never match, and ``found`` is null for unmatched probes. ``tie_break`` names probe columns used to
    spread probes with the same timestamp across tasks.
    """
    if cuts is None:
        cuts = sample_range_bounds(
            probes, keys, probe_time, tie_break
        ) | sample_range_bounds(history, keys, history_time)
    value_cols = [name for name in history.columns if name not in (*keys, history_time)]
    history_events = (
        history.filter(all_not_null([*keys, history_time]))
        .distinct()
        .select(
            *keys,
            col(history_time).alias("_at"),
            struct(history_time, *value_cols).alias("found"),
        )
    )
    probe_events = probes.withColumns({"_at": col(probe_time), "_asks": lit(True)})
    # At equal timestamps, history rows come before probes because their null _asks sorts before true.
    slice_window = Window.partitionBy(*keys, _SLICE_COLUMN).orderBy("_at", "_asks")
    events = history_events.unionByName(probe_events, allowMissingColumns=True)
    timeline = (
        events.withColumn(_SLICE_COLUMN, _slice(events, keys, "_at", tie_break, cuts))
        .withColumns(
            {
                "found": F.max("found").over(_cumulative_window(slice_window)),
                "_slice_asks": F.max("_asks").over(_cumulative_window(slice_window)),
                _SALT_COLUMN: _lane(on_edge=_is_last_row(slice_window)),
            }
        )
        .filter(f"_asks OR {_SALT_COLUMN} IS NULL")
    )
    forward_filled_df = _aggregate_preceding_slices(
        timeline, keys, {"_earlier": F.max("found")}
    ).filter("_slice_asks")
    joined_df = _propagate_within_slice(forward_filled_df, keys, ["_earlier"]).filter(
        "_asks"
    )
    return joined_df.select(
        *probes.columns, coalesce("found", "_earlier").alias("found")
    )


def rolling_statistics(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    hours: int,
    cuts: RangeBounds | None = None,
) -> DataFrame:
    """Compute the rolling ``count``, ``min``, ``max`` and ``mean`` of ``value_col`` per key and distinct timestamp.

    The window covers the trailing ``hours``, excluding its start and including its end. Spark recomputes a sliding
    frame for every row, which is quadratic for a hot key. This instead combines three single-pass partial aggregates:
    the current slice up to the row (head), the complete slices before it (middle), and the remainder of the slice in
    which the window starts (tail). Rows are shuffled once; the middle part is computed from per-slice totals.
    """
    slice_id, num_slices = _periodic_slice(
        time_col,
        hours * HOUR,
        sample_range_bounds(df, keys, time_col) if cuts is None else cuts,
    )
    merge_fns = {"count": F.sum, "sum": F.sum, "min": F.min, "max": F.max}
    # Spark normalizes floating-point keys per operator, causing another shuffle. Partitioning by their hash avoids it.
    slice_keys = ["_hash", _SLICE_COLUMN, "_key"]
    # Emit each row twice: in its own slice, and as an expiry row (_leaver) in the slice where it leaves the window.
    events = (
        df.select(
            struct(*keys).alias("_key"),
            time_col,
            value_col,
            explode(lit([False, True])).alias("_leaver"),
        )
        .withColumn(_SLICE_COLUMN, slice_id + col("_leaver").cast("int") * num_slices)
        .filter(col(_SLICE_COLUMN).isNotNull())
        .withColumn("_hash", xxhash64(_SLICE_COLUMN, "_key"))
        .repartition("_hash")
        .groupBy(*slice_keys, time_col, "_leaver")
        .agg(*(expr(f"{name}({value_col})").alias(name) for name in merge_fns))
        .withColumn(
            "_offset",
            pmod(unix_micros(time_col), ROLLING_SLICE_SECONDS * MICROS_PER_SECOND),
        )
    )
    # At equal offsets, the expiry row is exactly one window length old. It sorts after the current row and is excluded.
    desc_window = Window.partitionBy(*slice_keys).orderBy(desc("_offset"), "_leaver")
    asc_window = Window.partitionBy(*slice_keys).orderBy("_offset")
    is_expiry = col("_leaver")
    tail_aggs = {
        f"tail_{name}": fn(when(is_expiry, col(name))).over(
            _cumulative_window(desc_window)
        )
        for name, fn in merge_fns.items()
    }
    head_aggs = {
        f"head_{name}": fn(name).over(_cumulative_window(asc_window))
        for name, fn in merge_fns.items()
    }
    head_tail_df = (
        events.withColumns(tail_aggs).filter(~is_expiry).withColumns(head_aggs)
    )
    # Mask expiry rows instead of filtering them, so that both branches reuse the same shuffle.
    slice_aggs = [
        fn(when(~is_expiry, col(name))).alias(name) for name, fn in merge_fns.items()
    ]
    slice_totals = (
        events.groupBy(*slice_keys).agg(*slice_aggs).filter("count IS NOT NULL")
    )
    preceding_window = (
        Window.partitionBy("_key")
        .orderBy(_SLICE_COLUMN)
        .rangeBetween(1 - num_slices, -1)
    )
    middle_aggs = [
        fn(name).over(preceding_window).alias(f"middle_{name}")
        for name, fn in merge_fns.items()
    ]
    # Express the equality as a range predicate so that Spark does not use it as a join key.
    is_same_slice = struct(*slice_keys).between(col("_place"), col("_place"))
    joined_df = head_tail_df.join(
        slice_totals.select("_hash", struct(*slice_keys).alias("_place"), *middle_aggs),
        "_hash",
    ).filter(is_same_slice)
    count_expr = "head_count + zeroifnull(middle_count) + zeroifnull(tail_count)"
    return joined_df.selectExpr(
        "_key.*",
        time_col,
        f"{count_expr} AS count",
        "least(head_min, middle_min, tail_min) AS min",
        "greatest(head_max, middle_max, tail_max) AS max",
        f"try_divide(zeroifnull(head_sum) + zeroifnull(middle_sum) + zeroifnull(tail_sum), {count_expr}) AS mean",
    )


def _merge_adjacent_runs(
    partial_runs: DataFrame,
    window: WindowSpec,
    value_cols: Sequence[str],
    start_cols: Sequence[str],
    touches: Column,
) -> DataFrame:
    """Merge each partial run into the previous one if they are adjacent (``touches``) and have equal values.

    ``start_cols`` are taken from the first partial run, and the other columns from the last.
    """
    run_values = struct(*value_cols)
    run_start = when(
        col("_starts"), struct(*start_cols, expr("_through - length AS before"))
    )
    return (
        partial_runs.withColumns(
            {
                "_starts": ~(
                    touches & run_values.eqNullSafe(lag(run_values).over(window))
                ),
                "_through": F.sum("length").over(_cumulative_window(window)),
            }
        )
        .withColumns(
            {
                "_origin": last(run_start, ignorenulls=True).over(
                    _cumulative_window(window)
                ),
                "_ends": lead("_starts", default=True).over(window),
            }
        )
        .filter("_ends")
        .withColumns({name: col("_origin")[name] for name in start_cols})
        .withColumn("length", expr("_through - _origin.before"))
    )


def _slice(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    tie_break: Sequence[str],
    cuts: RangeBounds | None,
) -> Column:
    """Return a slice ID that increases at every minute boundary and every range bound."""
    cuts = sample_range_bounds(df, keys, time_col, tie_break) if cuts is None else cuts
    return epoch_bucket(time_col, SLICE_SECONDS) + find_range_index(
        cuts, unix_micros(time_col), *tie_break
    )


def _periodic_slice(
    time_col: str, period_seconds: int, cuts: RangeBounds
) -> tuple[Column, int]:
    """Return the slice ID and the number of slices per period, with every range bound repeated in each period."""
    period_micros = period_seconds * MICROS_PER_SECOND
    phases = frozenset((bound[0] % period_micros,) for bound in cuts)
    period_offset = epoch_bucket(time_col, period_seconds) * len(phases)
    range_index = period_offset + find_range_index(
        phases, pmod(unix_micros(time_col), period_micros)
    )
    return epoch_bucket(
        time_col, ROLLING_SLICE_SECONDS
    ) + range_index, period_seconds // ROLLING_SLICE_SECONDS + len(phases)


def _lane(on_edge: Column) -> Column:
    """Return the salt: null for boundary rows, so they share one partition per key, and the slice ID otherwise."""
    return when(~on_edge, col(_SLICE_COLUMN))


def _is_last_row(window: WindowSpec) -> Column:
    return lead(lit(False), default=True).over(window)


def _cumulative_window(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _aggregate_preceding_slices(
    df: DataFrame, keys: Sequence[str], aggregates: Mapping[str, Column]
) -> DataFrame:
    """For each slice's boundary row, compute ``aggregates`` over the boundary rows of all preceding slices."""
    preceding_window = (
        Window.partitionBy(*keys, _SALT_COLUMN)
        .orderBy(_SLICE_COLUMN)
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    return df.withColumns(
        {
            name: aggregate.over(preceding_window)
            for name, aggregate in aggregates.items()
        }
    )


def _propagate_within_slice(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Copy ``columns`` that are populated only on a slice's boundary row to every row in the slice."""
    slice_window = Window.partitionBy(*keys, _SLICE_COLUMN)
    return df.withColumns({name: F.max(name).over(slice_window) for name in columns})
