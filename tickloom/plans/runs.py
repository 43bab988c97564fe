"""Find maximal runs of consecutive rows (gaps and islands) in series that are split into pieces."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tickloom.plans.pieces import Pieces

ContinuationPredicate = Callable[[Column, Column], Column]


def find_runs(
    df: DataFrame,
    pieces: Pieces,
    value_col: str,
    is_same_run: ContinuationPredicate,
    run_filter: Column | None = None,
) -> DataFrame:
    """Return one row per run, with the series keys, ``first``, ``last``, ``size`` and ``peak``.

    ``df`` must be labelled with ``piece``. ``first`` and ``last`` are structs of the order columns and ``value_col``,
    and ``peak`` is the maximum absolute value. ``is_same_run(a, b)`` takes two such structs for adjacent rows and
    tests whether they belong to one run. Duplicate rows count once. ``run_filter`` selects the runs to return,
    and is applied before they are shuffled where possible.
    """
    run_filter = F.lit(True) if run_filter is None else run_filter
    runs = _runs_in_pieces(df, pieces, value_col, is_same_run)
    if pieces.is_split:
        runs = _merge_boundary_runs(
            runs.filter(F.col("is_outer") | run_filter), pieces, is_same_run
        )
    return runs.filter(run_filter).select(*pieces.keys, "first", "last", "size", "peak")


def _runs_in_pieces(
    df: DataFrame, pieces: Pieces, value_col: str, is_same_run: ContinuationPredicate
) -> DataFrame:
    """Find the runs in each piece with a single sort, by forward-filling each run's start and keeping its last row."""
    window_spec = pieces.within()
    point = F.struct(*pieces.order, value_col)
    rank = F.dense_rank().over(window_spec)
    run_start = F.when(
        _is_run_break(is_same_run, F.col("previous"), point),
        F.struct("rank", point.alias("point")),
    )
    return (
        pieces.spread(df)
        .withColumns(
            {
                "rank": rank,
                "previous": F.lag(point).over(window_spec),
                "following": F.lead(point).over(window_spec),
            }
        )
        .withColumn(
            "opening",
            F.last(run_start, ignorenulls=True).over(_cumulative_window(window_spec)),
        )
        .withColumn(
            "top",
            F.max(F.struct("opening.rank", F.abs(value_col).alias("peak"))).over(
                _cumulative_window(window_spec)
            ),
        )
        .filter(_is_run_break(is_same_run, point, F.col("following")))
        .select(
            *pieces.group,
            F.col("opening.point").alias("first"),
            point.alias("last"),
            F.expr("bigint(rank - opening.rank + 1) AS size"),
            "top.peak",
            F.expr("opening.rank = 1 OR following IS NULL AS is_outer"),
        )
    )


def _merge_boundary_runs(
    runs: DataFrame, pieces: Pieces, is_same_run: ContinuationPredicate
) -> DataFrame:
    """Merge runs that span pieces. Only a piece's first and last runs can, so each interior run is its own group."""
    group_keys = [*pieces.keys, "inner"]
    window_spec = Window.partitionBy(*group_keys).orderBy("first")
    return (
        runs.withColumn("inner", F.when(~F.col("is_outer"), F.col("first")))
        .withColumn("previous", F.lag("last").over(window_spec))
        .withColumn(
            "run",
            F.count_if(
                _is_run_break(is_same_run, F.col("previous"), F.col("first"))
            ).over(_cumulative_window(window_spec)),
        )
        .groupBy(*group_keys, "run")
        .agg(
            F.min("first").alias("first"),
            F.max("last").alias("last"),
            F.sum("size").alias("size"),
            F.max("peak").alias("peak"),
        )
    )


def _is_run_break(is_same_run: ContinuationPredicate, a: Column, b: Column) -> Column:
    return ~F.coalesce(is_same_run(a, b), F.lit(False))


def _cumulative_window(window_spec: WindowSpec) -> WindowSpec:
    return window_spec.rowsBetween(Window.unboundedPreceding, Window.currentRow)
