"""Dense surrogate keys 1..N in a global order, computed in parallel.

A global ``row_number()`` window runs in a single task.  Instead, rows are
range-partitioned on the full sort order, sorted within each partition and
given their position there; the table is then materialised (written once to
the shared folder) so positions can never change, the rows per partition are
counted, and each partition's offset is added to the position.  Only one
number per partition reaches the driver.

Identical rows are first collapsed with a copy count and re-expanded with a
copy number, so the sort order is total and range partitions stay balanced
even when one group of copies holds a large share of the rows.  Copies are made
in chunks spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from starmart.session import materialize

_POSITION_BITS = 33  # monotonically_increasing_id keeps the row's position in the low 33 bits
_COPY_CHUNK = 1_000_000


@dataclass(frozen=True)
class Keyed:
    """A materialised table with dense keys, its exact row count and approximate size."""

    df: DataFrame
    rows: int
    approx_bytes: int


def _number(tasks: int | None) -> list[int]:
    return [] if tasks is None else [tasks]


def expand_copies(
    rows: DataFrame, count: str, number: str, chunk: int = _COPY_CHUNK, tasks: int | None = None
) -> DataFrame:
    """Each row as often as its column ``count`` says, with ``number`` counting the copies from 1.

    Copies are made in chunks that are dealt to all tasks, so no task makes all copies of a frequent row.
    ``tasks`` sets their number; otherwise Spark does.
    """
    chunks = F.sequence(F.lit(0).cast("bigint"), F.floor((F.col(count) - 1) / chunk))
    copies = F.sequence(F.col("_chunk") * chunk + 1, F.least(F.col(count), (F.col("_chunk") + 1) * chunk))
    dealt = rows.withColumn("_chunk", F.explode(chunks)).repartition(*_number(tasks), "_chunk", *rows.columns)
    return dealt.withColumn(number, F.explode(copies)).drop("_chunk", count)


def assign_surrogate_keys(
    df: DataFrame, order_by: Sequence[str], name: str, chunk: int = _COPY_CHUNK, tasks: int | None = None
) -> Keyed:
    """Number the rows of ``df`` 1..N in ascending ``order_by``, NULL first.

    Ties are ordered by the remaining columns, so only identical rows can swap
    keys between runs.  The numbered rows are written once to the session's
    shared folder (``spark.checkpoint.dir``); every later use of the returned
    DataFrame sees the same keys.  Column ``name`` comes first.  ``tasks`` sets how many
    tasks share the rows; otherwise Spark does.
    """
    columns = df.columns
    sort_cols = list(order_by) + [c for c in columns if c not in order_by]
    copies = df.groupBy(*columns).agg(F.count(F.lit(1)).alias("_copies"))
    rows = expand_copies(copies, "_copies", "_copy", chunk, tasks)
    order = [F.col(c).asc_nulls_first() for c in sort_cols] + [F.col("_copy").asc()]
    positioned = (
        rows.repartitionByRange(*_number(tasks), *order)
        .sortWithinPartitions(*order)
        .withColumn("_pos", F.monotonically_increasing_id())
        .drop("_copy")
    )
    # Positions are stored with the rows, so keys no longer depend on how the
    # stored copy is split into partitions when it is read.
    stored = materialize(positioned, f"keys-{name}")

    text_cols = [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]
    width = F.lit(8 * (len(columns) - len(text_cols) + 1))
    for c in text_cols:
        width = width + F.coalesce(F.octet_length(F.col(c)), F.lit(0))
    per_partition = (
        stored.groupBy(F.shiftright("_pos", _POSITION_BITS).alias("_part"))
        .agg(F.count(F.lit(1)).alias("n"), F.sum(width).alias("bytes"))
        .collect()
    )
    counts = {int(r["_part"]): int(r["n"]) for r in per_partition}
    total_bytes = sum(int(r["bytes"] or 0) for r in per_partition)
    offsets, running = [], 0
    for part in range(max(counts, default=-1) + 1):
        offsets.append(running)
        running += counts.get(part, 0)

    part = F.shiftright("_pos", _POSITION_BITS)
    position = F.col("_pos").bitwiseAND((1 << _POSITION_BITS) - 1)
    if offsets:
        offset = F.element_at(F.array(*[F.lit(o).cast("bigint") for o in offsets]), (part + 1).cast("int"))
    else:
        offset = F.lit(0).cast("bigint")
    keyed = stored.select((offset + position + 1).cast("bigint").alias(name), *columns)
    return Keyed(keyed, running, total_bytes)
