"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

Doc = tuple[int | None, str | None]

# Column names that the operators also use, added to test inputs to expose name collisions.
CONFLICTING_COLUMNS = "id text_hash doc row data size shard slot lane group spans start end score kept count length rank".split()

_SYLLABLES = "an ble ch der é ing ko la mi ñ or que re sch th ü ver wh".split()


def random_words(random: Random, count: int) -> list[str]:
    return [
        "".join(random.choices(_SYLLABLES, k=random.randint(1, 4)))
        for _ in range(count)
    ]


def prose(random: Random, count: int) -> str:
    return " ".join(random_words(random, count))


def replace_random_words(random: Random, text: str, num_replacements: int) -> str:
    """Return the text with ``num_replacements`` randomly chosen words replaced."""
    words = text.split(" ")
    for i in random.sample(range(len(words)), num_replacements):
        words[i] = f"x{random.randrange(10**6)}"
    return " ".join(words)


def make_df(
    spark: SparkSession, rows: Iterable[tuple], **column_types: pa.DataType
) -> DataFrame:
    """Build a multi-partition DataFrame with the given columns plus ``CONFLICTING_COLUMNS``."""
    rows = list(rows)
    columns = {
        name: pa.array([row[i] for row in rows], dtype)
        for i, (name, dtype) in enumerate(column_types.items())
    }
    extra_columns = {
        name: pa.array(["extra"] * len(rows), pa.string())
        for name in CONFLICTING_COLUMNS
    }
    return spark.createDataFrame(pa.table(extra_columns | columns)).repartition(3)


def make_documents_df(spark: SparkSession, docs: Iterable[Doc]) -> DataFrame:
    return make_df(spark, docs, doc_id=pa.int64(), text=pa.string())


def collect_row_counts(df: DataFrame, *columns: str) -> Counter[tuple]:
    """Evaluate the SQL expressions and count the occurrences of each distinct row."""
    selected_df = df.selectExpr(
        *(f"{column} AS c{i}" for i, column in enumerate(columns))
    )
    return Counter(zip(*selected_df.toArrow().to_pydict().values()))


def plan_of(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
