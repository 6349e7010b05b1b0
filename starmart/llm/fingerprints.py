"""Document fingerprints by one-permutation MinHash.

Every shingle of a text is hashed once.  The hash picks one of ``bins`` bins and
each bin keeps its smallest value; an empty bin copies the value of the first
filled bin in its own fixed random order (optimal densification), so texts that
share most shingles also fill their empty bins alike.  Only the low ``bits`` bits
of each value are stored, and the likeness of two fingerprints corrects for
values that agree by chance.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from starmart.llm.words import mix, scan_words, shingle_hashes, slices

_SLICE_BYTES = 4 << 20


@dataclass(frozen=True)
class Sketch:
    """Shape of a fingerprint: words per shingle, number of bins, bits kept of each bin."""

    shingle: int = 5
    bins: int = 512
    bits: int = 4


@lru_cache(maxsize=4)
def _donor_order(bins: int) -> np.ndarray:
    """Row i ranks all bins by how early empty bin i asks them for a value."""
    asks = mix(np.arange(bins * bins, dtype=np.uint64), 11).reshape(bins, bins)
    return asks.argsort(axis=1).argsort(axis=1).astype(np.uint16)


def fingerprints(texts: pa.Array, sketch: Sketch) -> list[bytes]:
    """One packed fingerprint per text; a text without words gets an empty one."""
    out: list[bytes] = []
    order = _donor_order(sketch.bins)
    per_byte = 8 // sketch.bits
    shifts = (np.arange(per_byte) * sketch.bits).astype(np.uint8)
    for begin, end in slices(texts, _SLICE_BYTES):
        part = texts.slice(begin, end - begin)
        hashes, text = shingle_hashes(scan_words(part), sketch.shingle)
        bounds = np.searchsorted(text, np.arange(len(part) + 1))
        bins = (hashes % np.uint64(sketch.bins)).astype(np.int64)
        values = hashes // np.uint64(sketch.bins)
        for i in range(len(part)):
            rows = slice(bounds[i], bounds[i + 1])
            if rows.start == rows.stop:
                out.append(b"")
                continue
            least = np.full(sketch.bins, np.iinfo(np.uint64).max, np.uint64)
            np.minimum.at(least, bins[rows], values[rows])
            empty = least == np.iinfo(np.uint64).max
            if empty.any():
                filled = np.flatnonzero(~empty)
                least[empty] = least[filled[order[np.ix_(empty, filled)].argmin(axis=1)]]
            low = (mix(least) & np.uint64((1 << sketch.bits) - 1)).astype(np.uint8)
            out.append((low.reshape(-1, per_byte) << shifts).sum(axis=1).astype(np.uint8).tobytes())
    return out


def likeness(left: bytes, right: bytes, sketch: Sketch) -> float:
    """Estimated Jaccard likeness of two texts' shingle sets, from 0 to 1.

    Two texts without words are alike (1), one without and one with words are not (0).
    """
    if not left or not right:
        return float(left == right)
    differs = np.frombuffer(left, np.uint8) ^ np.frombuffer(right, np.uint8)
    mask = np.uint8((1 << sketch.bits) - 1)
    equal = sum(
        int(np.count_nonzero(((differs >> np.uint8(k)) & mask) == 0)) for k in range(0, 8, sketch.bits)
    )
    chance = 2.0**-sketch.bits
    return min(1.0, max(0.0, (equal / sketch.bins - chance) / (1 - chance)))


def fingerprint_documents(df: DataFrame, text_column: str, sketch: Sketch = Sketch()) -> DataFrame:
    """``df`` with a binary ``fingerprint`` column; null and wordless texts get an empty one."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            column = batch.column(batch.schema.get_field_index(text_column))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(fingerprints(column, sketch), pa.binary())],
                names=[*batch.schema.names, "fingerprint"],
            )

    df = df.drop("fingerprint")
    schema = StructType([*df.schema.fields, StructField("fingerprint", BinaryType())])
    return df.mapInArrow(add, schema)


def with_following(df: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Columns (id, text, closing) partitioned and sorted so that each id meets its successor.

    Ids are cut into contiguous parts at approximate quantiles.  The first row of
    each part is sent a second time, as the closing row, to the part before it
    (the very first to the last part), so no part needs to look into another.
    One id per part is all that is gathered.
    """
    spark = df.sparkSession
    rows = df.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    parts = max(2, int(spark.conf.get("spark.sql.shuffle.partitions")))
    cuts = rows.agg(F.percentile_approx("id", [k / parts for k in range(1, parts)])).first()[0] or [0]
    buckets = Bucketizer(
        splits=[-math.inf, *sorted({float(c) for c in cuts}), math.inf], inputCol="place", outputCol="part"
    )
    rows = buckets.transform(rows.withColumn("place", F.col("id").cast("double")))
    rows = rows.withColumn("part", F.col("part").cast("int"))
    firsts = sorted((r["part"], r["id"]) for r in rows.groupBy("part").agg(F.min("id").alias("id")).collect())
    closing = [(first, firsts[k - 1][0]) for k, (_, first) in enumerate(firsts)]
    closing = spark.createDataFrame(closing, "id long, closes int")
    seats = F.array(
        F.struct(F.col("part").alias("part"), F.lit(False).alias("closing")),
        F.when(
            F.col("closes").isNotNull(), F.struct(F.col("closes").alias("part"), F.lit(True).alias("closing"))
        ),
    )
    return (
        rows.join(F.broadcast(closing), "id", "left")
        .select("id", "text", F.explode(F.filter(seats, lambda s: s.isNotNull())).alias("seat"))
        .select("id", "text", "seat.closing", "seat.part")
        .repartitionById(len(buckets.getSplits()) - 1, F.col("part"))
        .sortWithinPartitions("closing", "id")
        .select("id", "text", "closing")
    )


def compare_with_edits(
    df: DataFrame, id_column: str, text_column: str, sketch: Sketch = Sketch()
) -> DataFrame:
    """Fingerprint every text and an edited form of it, and compare each with its neighbours.

    The edited form replaces the last half of a text's characters (rounded down)
    by as many first characters of the next text in id order, or all it has; the
    last text is followed by the first.  Returns id, ``n_chars``,
    ``edited_sha256``, ``fingerprint`` and ``edited_fingerprint`` (hexadecimal),
    ``near_edited`` and ``near_next``.  Ids are unique whole numbers; a null text
    is an empty one, with an empty fingerprint; an empty table gives no rows.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = None  # the previous row of the part: id, text, fingerprint
        for batch in batches:
            for begin, end in slices(batch.column(1), _SLICE_BYTES):
                part = batch.slice(begin, end - begin)
                texts = [t or "" for t in part.column(1).to_pylist()]
                prints = fingerprints(pa.array(texts, pa.large_string()), sketch)
                pairs = []
                for row in zip(part.column(0).to_pylist(), texts, prints, part.column(2).to_pylist(), strict=True):
                    if waiting:
                        pairs.append((waiting, row))
                    waiting = row
                edited = [
                    text[: len(text) - len(text) // 2] + following[: len(text) // 2]
                    for (_, text, _, _), (_, following, _, _) in pairs
                ]
                changed = fingerprints(pa.array(edited, pa.large_string()), sketch)
                yield pa.RecordBatch.from_pylist(
                    [
                        {
                            id_column: row[0],
                            "n_chars": len(row[1]),
                            "edited_sha256": sha256(new.encode("utf-8", "surrogatepass")).hexdigest(),
                            "fingerprint": row[2].hex(),
                            "edited_fingerprint": other.hex(),
                            "near_edited": likeness(row[2], other, sketch),
                            "near_next": likeness(row[2], following[2], sketch),
                        }
                        for (row, following), new, other in zip(pairs, edited, changed, strict=True)
                    ],
                    schema=arrow,
                )

    schema = (
        f"`{id_column}` long, n_chars long, edited_sha256 string, fingerprint string, "
        "edited_fingerprint string, near_edited double, near_next double"
    )
    arrow = pa.schema(
        [
            (id_column, pa.int64()),
            ("n_chars", pa.int64()),
            *((c, pa.string()) for c in ("edited_sha256", "fingerprint", "edited_fingerprint")),
            ("near_edited", pa.float64()),
            ("near_next", pa.float64()),
        ]
    )
    return with_following(df, id_column, text_column).mapInArrow(compare, schema)
