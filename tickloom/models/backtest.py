"""Backtest a mean-reversion strategy on stored z-scores, using fill prices free of look-ahead bias."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.numbers import is_finite
from tickloom.operators.anomalies import ANOMALY_ZSCORE
from tickloom.operators.documents import STORE_ORDER
from tickloom.operators.ticks import positive_ticks
from tickloom.plans.lookup import salted_join
from tickloom.plans.pieces import SampledPieces
from tickloom.plans.scratch import materialize, stored
from tickloom.schemas import DOCUMENT_KEY

_SERIES_KEY = ["symbol", "window_label"]


def simulate_trades(
    documents: DataFrame, ticks: DataFrame, threshold: float = ANOMALY_ZSCORE
) -> DataFrame:
    """Simulate contrarian trades that open when ``abs(z) >= threshold`` and close when z is zero or changes sign.

    A signal is the earliest stored score for its key, filled at the first price at or after its insertion time.
    No iteration is needed: each run of same-sign signals opens at most one trade, and the first signal of the next
    run closes it.
    """
    first = F.min(F.struct(*STORE_ORDER, "zscore_price")).alias("first")
    signals = (
        documents.dropna(subset=list(DOCUMENT_KEY))
        .groupBy(*DOCUMENT_KEY)
        .agg(first)
        .select(*_SERIES_KEY, "first.*")
    )
    signals = stored(
        _fill_signals(
            stored(signals.filter(is_finite(F.col("zscore_price"))).dropna()), ticks
        )
    )

    partitioner = SampledPieces(signals, _SERIES_KEY, *STORE_ORDER)
    sign = F.signum("zscore_price")
    flagged = partitioner.with_neighbour(
        partitioner.label(signals), "sign_before", sign
    )
    flagged = flagged.withColumn("is_turn", ~sign.eqNullSafe(F.col("sign_before")))
    runs = materialize(
        partitioner.with_running(flagged, "run", F.sum, F.col("is_turn").cast("int"))
    )

    entry = F.min(F.struct(*STORE_ORDER, "price", sign.alias("sign"))).alias("entry")
    entries = (
        runs.filter(F.abs("zscore_price") >= threshold)
        .groupBy(*_SERIES_KEY, "run")
        .agg(entry)
    )
    exits = runs.filter("is_turn").selectExpr(
        *_SERIES_KEY, "run - 1 AS run", "document_id", "price"
    )
    return entries.join(exits, [*_SERIES_KEY, "run"], "left").selectExpr(
        "entry.document_id AS entry_document_id",
        *_SERIES_KEY,
        "if(entry.sign > 0, 'short', 'long') AS side",
        "entry.price AS entry_price",
        "document_id AS exit_document_id",
        "price AS exit_price",
        "if(entry.sign > 0, 1 - price / entry.price, price / entry.price - 1) AS trade_return",
    )


def _fill_signals(signals: DataFrame, ticks: DataFrame) -> DataFrame:
    """As-of join each signal to the first tick ``price`` at or after its ``inserted_at``, dropping unmatched signals.

    Ticks and signals are unioned into one series per symbol and scanned in reverse chronological order.
    """
    quotes = positive_ticks(ticks).selectExpr(
        "symbol",
        "event_time AS inserted_at",
        "struct(event_time, tick_id, price) AS quote",
    )
    events = quotes.unionByName(
        signals.select("symbol", "inserted_at").distinct(), allowMissingColumns=True
    )
    sort_keys = (
        "-2 * unix_micros(inserted_at) + int(quote IS NULL) AS place",
        "nvl(quote.tick_id, 0) AS tie",
    )
    events = events.selectExpr("*", *sort_keys)
    partitioner = SampledPieces(events, ["symbol"], "place", "tie")
    fills = partitioner.with_running(
        partitioner.label_thinned(events), "fill", F.min, F.col("quote")
    )
    fills = fills.filter("quote IS NULL AND fill IS NOT NULL").select(
        "symbol", "inserted_at", "fill.price"
    )
    return salted_join(signals, fills, ["symbol", "inserted_at"], "document_id")
