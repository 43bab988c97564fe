"""Join a large DataFrame with potentially skewed keys to a lookup table with one row per key."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.plans.scratch import materialize, stored

MAX_BROADCAST_BYTES = 16 << 20

ROWS_PER_SALT = 1000
# Maximum number of hot keys to salt. Less frequent keys have too small a share of the rows to need salting.
_HOT_KEYS = 1 << 16


def broadcast_if_small(table: DataFrame) -> DataFrame:
    """Materialize the table and add a broadcast hint if its JSON size is at most ``MAX_BROADCAST_BYTES``."""
    table = materialize(table)
    size_bytes = (
        table.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0
    )
    return F.broadcast(table) if size_bytes <= MAX_BROADCAST_BYTES else table


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    join_keys: list[str],
    row_id: str,
    how: str = "inner",
) -> DataFrame:
    """Join ``rows`` to a table of any size, salting by ``row_id`` to distribute each key across all tasks.

    A lookup row is replicated only for the salts that occur for its key, so rare keys cost nothing extra.
    """
    salted_df = rows.withColumn("salt", F.pmod(F.xxhash64(row_id), _max_salts(rows)))
    salted_lookup = (
        salted_df.select(*join_keys, "salt").distinct().join(table, join_keys)
    )
    return salted_df.join(salted_lookup, [*join_keys, "salt"], how).drop("salt")


def look_up_counted(
    rows: DataFrame,
    table: DataFrame,
    key: str,
    row_id: str,
    how: str = "inner",
    keep: Callable[[DataFrame], DataFrame] = stored,
) -> DataFrame:
    """Like ``salted_join``, but scan ``rows`` once, taking per-key row counts from the table's ``uses`` column.

    Only hot keys are salted. Their number is capped and they are broadcast, so ``key`` must be fixed-width.
    ``keep`` materializes the salted table. For wide rows, passing ``broadcast_if_small`` may avoid shuffling them.
    """
    num_salts = F.least(
        F.ceil(F.col("uses") / ROWS_PER_SALT), F.lit(_max_salts(rows))
    ).cast("int")
    salted_lookup = keep(
        table.withColumn("salt", F.explode(F.sequence(F.lit(0), num_salts - 1)))
    )
    hot_keys = (
        salted_lookup.filter("salt = 1")
        .orderBy(F.desc("uses"), key)
        .limit(_HOT_KEYS)
        .select(key, num_salts.alias("salt"))
    )
    row_salt = F.pmod(F.hash(row_id), F.coalesce("salt", F.lit(1)))
    salted_df = rows.join(F.broadcast(hot_keys), key, "left").withColumn(
        "salt", row_salt
    )
    return salted_df.join(salted_lookup, [key, "salt"], how).drop("salt", "uses")


def _max_salts(rows: DataFrame) -> int:
    return 4 * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
