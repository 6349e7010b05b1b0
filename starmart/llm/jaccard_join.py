"""Exact Jaccard join of texts on word shingles by prefix filters under several token orders.

Two sets whose likeness reaches the threshold must share a token within a short
prefix of each, whatever global order the tokens are sorted in.  Texts are
indexed by their prefix in an order that puts rare shingles first, so few texts
meet; those that do must also agree on their prefixes in two hash orders before
their whole sets are compared.

What travels with a text grows only as it earns it: first the counts of its shingles
in a few buckets, which rule out texts that meet by chance; then its shingles cut to a few
bits, for the prefix filters; and whole sets for the pairs that pass all filters.

Large groups of near copies would still meet in all pairs.  So texts are first
compared with one text of similar size for each prefix token they share, which links
most of a group, and then only with texts outside their own group, in blocks of
bounded size.  Of tokens that exactly the same texts share, one is enough.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmart.llm.words import mix, scan_words, shingle_hashes, slices
from starmart.operators.components import connected_components
from starmart.operators.joins import broadcast_if_small
from starmart.session import Intermediates

_SLICE_BYTES = 2 << 20
_CHUNK = 1 << 15
_MOST_NARROW = 2048
_COLUMNS = 1 << 12
_MARK_BITS = 25


@dataclass(frozen=True)
class Likeness:
    """Words per shingle and the least likeness of linked texts, in per cent."""

    shingle: int = 5
    percent: int = 80
    counter_bits: int = 21
    block_rows: int = 1024

    def overlap(self, size):
        """Shingles that a set of this size shares with any set it is linked to, at least."""
        return -(-self.percent * size // 100)


def _sets(texts: pa.Array, shingle: int) -> Iterator[np.ndarray]:
    """The distinct shingle hashes of every text, sorted; empty for texts without words."""
    for begin, end in slices(texts, _SLICE_BYTES):
        hashes, text = shingle_hashes(scan_words(texts.slice(begin, end - begin)), shingle)
        bounds = np.searchsorted(text, np.arange(end - begin + 1))
        for k in range(end - begin):
            yield np.unique(hashes[bounds[k] : bounds[k + 1]])


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Batches with texts in the second column, cut so that neither they nor their sets get large."""
    for batch in batches:
        for begin, end in slices(batch.column(1), _SLICE_BYTES):
            yield batch.slice(begin, end - begin)


def _frequency_levels(texts: DataFrame, rule: Likeness) -> np.ndarray:
    """How often shingles occur, as half powers of two, by the first bits of their hash.

    Shingles share a fixed number of counters, so the result has the same size for
    any corpus.  It only sets the order of tokens; no result depends on its accuracy.
    """
    shift = np.uint64(64 - rule.counter_bits)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << rule.counter_bits, np.int64)
        for batch in batches:
            for begin, end in slices(batch.column(0), _SLICE_BYTES):
                hashes, _ = shingle_hashes(scan_words(batch.column(0).slice(begin, end - begin)), rule.shingle)
                np.add.at(counts, (hashes >> shift).astype(np.int64), 1)
        chunks = np.minimum(counts, 65_535).astype("<u2").reshape(-1, _CHUNK)
        used = np.flatnonzero(chunks.any(axis=1))
        yield pa.RecordBatch.from_arrays(
            [pa.array(used), pa.array([chunks[k].tobytes() for k in used], pa.binary())], names=["chunk", "counts"]
        )

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for chunk, counts in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                part = np.frombuffer(counts.as_py(), "<u2")
                sums[chunk] = sums.get(chunk, 0) + part.astype(np.int64)
        levels = [(2 * np.log2(np.maximum(s, 1))).astype(np.uint8).tobytes() for s in sums.values()]
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(sums), pa.int64()), pa.array(levels, pa.binary())], names=["chunk", "levels"]
        )

    chunks = texts.mapInArrow(count, "chunk long, counts binary").repartition("chunk")
    levels = np.zeros(1 << rule.counter_bits, np.uint8)
    for row in chunks.mapInArrow(add, "chunk long, levels binary").collect():
        levels[row["chunk"] * _CHUNK : (row["chunk"] + 1) * _CHUNK] = np.frombuffer(row["levels"], np.uint8)
    return levels


def _bucket_counts(tokens: np.ndarray) -> bytes:
    """How many of the sorted tokens lie in each of 2^k equal ranges, about 16 in each."""
    bits = min(max(len(tokens) // 16, 1).bit_length() + 1, 16)
    counts = np.bincount((tokens >> np.uint64(64 - bits)).astype(np.int64), minlength=1 << bits)
    return np.minimum(counts, 255).astype(np.uint8).tobytes()


def _most_shared(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """An upper bound of the tokens that one set shares with each of several, from their bucket counts."""
    bound = np.minimum(left, right).sum(axis=-1, dtype=np.int64)
    # Full counters say nothing about their true counts.
    full = ((left == 255) & (right == 255)).any(axis=-1)
    return np.where(full, np.iinfo(np.int64).max, bound)


def _folded(counts: np.ndarray, buckets: int) -> np.ndarray:
    whole = counts.reshape(*counts.shape[:-1], buckets, -1)
    return np.where((whole == 255).any(axis=-1), 255, np.minimum(whole.sum(axis=-1, dtype=np.int64), 255)).astype(np.uint8)


def _needed(n, m, percent: int):
    """Tokens that linked sets of these sizes share at least."""
    return -(-percent * (n + m) // (100 + percent))


def _index(texts: DataFrame, rule: Likeness, levels: np.ndarray) -> DataFrame:
    """Set size, a 128-bit digest of the set, and the prefix of rarest shingles of every text."""
    shift = np.uint64(64 - rule.counter_bits)

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _parts(batches):
            sizes, digests, prefixes, counts = [], [], [], []
            for tokens in _sets(batch.column(1), rule.shingle):
                n = len(tokens)
                level = levels[(tokens >> shift).astype(np.int64)].astype(np.uint64)
                order = np.sort((level << np.uint64(56)) | (tokens >> np.uint64(8)))
                sizes.append(n)
                counts.append(_bucket_counts(tokens))
                digests.append((int(mix(tokens, 1).sum().view(np.int64)), int(mix(tokens, 2).sum().view(np.int64))))
                prefixes.append(order[: n - rule.overlap(n) + 1 if n else 0].view(np.int64))
            first, second = zip(*digests, strict=True) if digests else ((), ())
            bounds = np.cumsum([0, *map(len, prefixes)]).astype(np.int32)
            tokens = np.concatenate(prefixes) if prefixes else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(0),
                    pa.array(sizes, pa.int64()),
                    pa.array(first, pa.int64()),
                    pa.array(second, pa.int64()),
                    pa.ListArray.from_arrays(bounds, tokens),
                    pa.array(counts, pa.binary()),
                ],
                names=["id", "n", "d1", "d2", "prefix", "counts"],
            )

    return texts.mapInArrow(index, "id long, n long, d1 long, d2 long, prefix array<long>, counts binary")


def _slot(column: str) -> F.Column:
    return F.pmod(F.xxhash64(column), F.lit(1 << _MARK_BITS))


def _marks(ids: DataFrame) -> np.ndarray:
    """One bit for each slot that an ``id`` falls in, of the same size for any number of ids."""
    slots = ids.select(_slot("id").alias("slot"))
    bit = F.expr("shiftleft(1L, cast(slot & 63 AS int))")
    words = slots.groupBy(F.shiftright("slot", 6).alias("word")).agg(F.bit_or(bit).alias("bits")).toArrow()
    marks = np.zeros(1 << (_MARK_BITS - 6), np.int64)
    marks[words["word"].to_numpy()] = words["bits"].to_numpy()
    return marks.view(np.uint8)


def _marked(batches: Iterator[pa.RecordBatch], marks: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The rows whose third column is a marked slot, in small parts."""
    for batch in batches:
        slots = batch.column(2).to_numpy()
        yield from _parts([batch.filter(pa.array((marks[slots >> 3] >> (slots & 7)) & 1 == 1))])


def _whole_sets(texts: DataFrame, marks: np.ndarray, rule: Likeness) -> DataFrame:
    """The shingles of every marked text.  Some texts share a slot with a marked one and come along."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _marked(batches, marks):
            sets = [s.view(np.int64) for s in _sets(batch.column(1), rule.shingle)]
            bounds = np.cumsum([0, *map(len, sets)]).astype(np.int32)
            tokens = np.concatenate(sets) if sets else np.zeros(0, np.int64)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.ListArray.from_arrays(bounds, tokens)], names=["id", "tokens"]
            )

    return texts.select("id", "text", _slot("id")).mapInArrow(read, "id long, tokens array<long>")


def _short_sets(texts: DataFrame, marks: np.ndarray, rule: Likeness) -> DataFrame:
    """The shingles of every marked text in hash order, cut to 16 bits each, or 32 for large sets."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _marked(batches, marks):
            short = []
            for tokens in _sets(batch.column(1), rule.shingle):
                wide = len(tokens) > _MOST_NARROW
                short.append((tokens >> np.uint64(32 if wide else 48)).astype("<u4" if wide else "<u2").tobytes())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(short, pa.binary())], names=["id", "short"])

    return texts.select("id", "text", _slot("id")).mapInArrow(read, "id long, short binary")


def _telling_tokens(rows: DataFrame) -> DataFrame:
    """Of all tokens that exactly the same texts share, the smallest: the others bring no new pairs."""
    own = F.xxhash64("id")
    held = rows.groupBy("token").agg(
        F.count(F.lit(1)).alias("texts"),
        F.min("id").alias("first"),
        F.max("id").alias("last"),
        F.bit_xor(own).alias("odd"),
        F.sum(F.shiftright(own, 24)).alias("sum"),
    )
    return held.groupBy("texts", "first", "last", "odd", "sum").agg(F.min("token").alias("token")).select("token")


def _with_partners(rows: DataFrame, rule: Likeness, group: str) -> DataFrame:
    """The rows whose token is also in a text of similar size from another ``group``.

    ``least`` is the smallest group among those texts.  Sizes are compared in bands
    so wide that linked sets lie in the same or in neighbouring ones.
    """
    band = F.floor(F.log("n") / (math.log(100 / rule.percent) + 1e-6))
    met = (
        rows.select("token", group, F.explode(F.array(band - 1, band, band + 1)).alias("band"))
        .groupBy("token", "band")
        .agg(F.min(group).alias("least"), F.max(group).alias("_most"))
        .filter("least <> _most")
        .drop("_most")
    )
    return rows.withColumn("band", band).join(met, ["token", "band"]).drop("band")


def _plausible(pairs: DataFrame, index: DataFrame, rule: Likeness) -> DataFrame:
    """Those of the pairs (``a``, ``b``) whose sizes and bucket counts allow a link."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            columns = (batch.column(k).to_pylist() for k in range(2, 6))
            for n, m, left, right in zip(*columns, strict=True):
                left, right = np.frombuffer(left, np.uint8), np.frombuffer(right, np.uint8)
                buckets = min(len(left), len(right))
                bound = _most_shared(_folded(left, buckets), _folded(right, buckets))
                keep.append(bool(bound >= _needed(n, m, rule.percent)))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    left = index.select(F.col("id").alias("a"), F.col("n").alias("left"), F.col("counts").alias("left_counts"))
    right = index.select(F.col("id").alias("b"), F.col("n").alias("right"), F.col("counts").alias("right_counts"))
    similar = 100 * F.least("left", "right") >= rule.percent * F.greatest("left", "right")
    both = pairs.join(left, "a").join(right, "b").filter(similar)
    return both.select("a", "b", "left", "right", "left_counts", "right_counts").mapInArrow(check, "a long, b long")


def _verified(pairs: DataFrame, texts: DataFrame, rule: Likeness, kept: Intermediates) -> DataFrame:
    """Those of the stored pairs (``a``, ``b``) whose whole sets are alike enough, stored."""
    paired = pairs.select(F.explode(F.array("a", "b")).alias("id"))
    sets = kept.store(_whole_sets(texts, _marks(paired), rule), "shingle-sets")
    # Sets are shuffled by pair, so no text that is in many pairs is a hot key.
    left = sets.withColumnsRenamed({"id": "a", "tokens": "left"}).join(pairs, "a")
    right = sets.withColumnsRenamed({"id": "b", "tokens": "right"}).join(pairs, "b")
    shared = F.size(F.array_intersect("left", "right")).cast("long")
    union = F.size("left") + F.size("right") - shared
    alike = left.join(right, ["a", "b"]).filter(100 * shared >= rule.percent * union)
    links = kept.store(alike.select("a", "b"), "links")
    kept.remove(sets)
    return links


def _shared(groups: list[np.ndarray]) -> np.ndarray:
    """How many tokens each two lists have in common, as a sum of matrix products of bounded size."""
    sizes = [len(g) for g in groups]
    tokens, column, count = np.unique(np.concatenate(groups), return_inverse=True, return_counts=True)
    common = count > 1
    place = np.cumsum(common) - 1
    keep = common[column]
    rows, column = np.repeat(np.arange(len(groups)), sizes)[keep], place[column[keep]]
    order = np.argsort(column, kind="stable")
    rows, column = rows[order], column[order]
    total = np.zeros((len(groups), len(groups)), np.float32)
    for first in range(0, int(common.sum()), _COLUMNS):
        part = slice(*np.searchsorted(column, (first, first + _COLUMNS)))
        held = np.zeros((len(groups), _COLUMNS), np.float32)
        held[rows[part], column[part] - first] = 1
        total += held @ held.T
    return total


def _apart(block: pa.Table, rule: Likeness) -> np.ndarray:
    """Which two texts of a block may be linked by size, and are not in one group or seen in another block."""
    ids, group = block["id"].to_numpy(), block["component"].to_numpy()
    sizes = block["n"].to_numpy().astype(np.int32)
    small, large = np.minimum.outer(sizes, sizes), np.maximum.outer(sizes, sizes)
    passed = (ids[:, None] < ids) & (group[:, None] != group) & (100 * small >= rule.percent * large)
    side = block["side"].to_numpy()
    if block["i"][0].as_py() != block["j"][0].as_py():
        passed &= side[:, None] != side
    return passed


def _with_plausible_partner(block: pa.Table, rule: Likeness) -> pa.Table:
    """The rows of a block that some other row may be linked to, by their bucket counts."""
    passed = _apart(block, rule)
    sizes = block["n"].to_numpy()
    counts = [np.frombuffer(c, np.uint8) for c in block["counts"].to_pylist()]
    widths = np.array([len(c) for c in counts])
    keep = np.zeros(len(sizes), bool)
    for width in np.unique(widths):
        # Linked sets have as many buckets or twice as many.
        near = np.flatnonzero((widths == width) | (widths == 2 * width))
        folded = np.stack([_folded(counts[k], width) for k in near])
        for nth, k in enumerate(near):
            others = np.flatnonzero(passed[k, near] | passed[near, k])
            bound = _most_shared(folded[nth], folded[others])
            likely = others[bound >= _needed(sizes[k], sizes[near[others]], rule.percent)]
            keep[near[likely]] = True
    return block.drop_columns(["counts"]).filter(pa.array(keep))


def _numbered(tokens: np.ndarray) -> np.ndarray:
    """Sorted short tokens with a number among equal ones, so that sets of them intersect like lists."""
    return (tokens.astype(np.int64) << 24) + np.arange(len(tokens)) - np.searchsorted(tokens, tokens)


def _candidates(block: pa.Table, rule: Likeness) -> pa.Table:
    """Pairs of one block of a token's texts that pass the prefix filters under every order."""
    passed = _apart(block, rule)
    ids, sizes = block["id"].to_numpy(), block["n"].to_numpy().astype(np.int32)
    wide = sizes > _MOST_NARROW
    short = [np.frombuffer(t, "<u4" if w else "<u2") for t, w in zip(block["short"].to_pylist(), wide, strict=True)]
    if not wide.all():
        short = [t >> np.uint32(16) if w else t for t, w in zip(short, wide, strict=True)]
    # Linked sets differ in at most so many tokens that their prefixes must share the rest.
    needed = _needed(sizes[:, None], sizes, rule.percent)
    lengths = np.minimum(sizes - rule.overlap(sizes) + 65, sizes)
    least = np.minimum.outer(lengths - sizes, lengths - sizes) + needed
    for prefixes in ([t[:k] for t, k in zip(short, lengths, strict=True)], [t[-k:] for t, k in zip(short, lengths, strict=True)]):
        if passed.any():
            passed &= _shared([_numbered(p) for p in prefixes]) >= least
    a, b = np.nonzero(passed)
    numbered = lru_cache(maxsize=256)(lambda k: _numbered(short[k]))
    alike = [
        len(np.intersect1d(numbered(i), numbered(j), assume_unique=True)) >= needed[i, j]
        for i, j in zip(a.tolist(), b.tolist(), strict=True)
    ]
    alike = np.array(alike, bool)
    return pa.table({"a": ids[a[alike]], "b": ids[b[alike]]})


def link_similar_texts(df: DataFrame, id_column: str, text_column: str, rule: Likeness = Likeness()) -> DataFrame:
    """Group the texts of ``df`` that are linked by chains of like texts.

    A text's set holds its distinct runs of ``rule.shingle`` words (ASCII letters in
    lower case, words end at ASCII white space); a text with fewer words is one run.
    Returns id, ``n_shingles`` and ``component_id``, the smallest id reachable.
    Null, empty and wordless texts have no shingles and are linked with nothing.
    Ids are unique whole numbers.  The result is exact up to 64-bit hash collisions.
    """
    texts = df.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    levels = _frequency_levels(texts.select("text"), rule)
    kept = Intermediates()
    index = kept.store(_index(texts, rule, levels), "shingle-index")

    # Texts with equal sets are one text from here on: the one with the smallest id.
    copies = index.filter("n > 0").groupBy("n", "d1", "d2").agg(F.min("id").alias("first"))
    copies = kept.store(copies, "equal-sets")
    tokens = index.join(copies.select(F.col("first").alias("id")), "id").select("id", "n", F.explode("prefix").alias("token"))
    # Most tokens are in one text only; they go before anything else about the tokens is shuffled.
    common = kept.store(tokens.groupBy("token").count().filter("count > 1").select("token"), "common-tokens")
    rows = kept.store(tokens.join(broadcast_if_small(common, 16 * common.count()), "token"), "token-texts")
    kept.remove(common)
    telling = rows.join(_telling_tokens(rows), "token")
    token_texts, rows = rows, kept.store(_with_partners(telling, rule, "id"), "shared-tokens")
    kept.remove(token_texts)

    near = rows.filter("id <> least").select(F.col("least").alias("a"), F.col("id").alias("b")).distinct()
    near = kept.store(_plausible(near, index, rule), "pairs")
    links = _verified(near, texts, rule, kept)
    kept.remove(near)
    groups = connected_components(links)

    # Only tokens whose texts are not all in one group can lead to further links.
    grouped = rows.join(groups.withColumnRenamed("node", "id"), "id", "left").select(
        "token", "id", "n", F.coalesce("component", "id").alias("component")
    )
    grouped = kept.store(_with_partners(grouped, rule, "component").drop("least"), "open-tokens")
    open_tokens = grouped.groupBy("token").agg(F.ceil(F.count(F.lit(1)) / rule.block_rows).alias("blocks"))
    side = F.pmod(F.xxhash64("id"), "blocks")
    other = F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1))
    blocks = (
        grouped.join(open_tokens, "token")
        .select("token", "id", "n", "component", side.alias("side"), other.alias("other"))
        .select("token", "id", "n", "component", "side", F.least("side", "other").alias("i"), F.greatest("side", "other").alias("j"))
    )
    place = ["token", "i", "j"]
    likely = blocks.join(index.select("id", "counts"), "id").groupBy(*place)
    likely = likely.applyInArrow(lambda block: _with_plausible_partner(block, rule), blocks.select("id", *(c for c in blocks.columns if c != "id")).schema)
    likely = kept.store(likely, "likely-tokens")
    short = _short_sets(texts, _marks(likely.select("id")), rule)
    further = likely.join(short, "id").groupBy(*place).applyInArrow(lambda block: _candidates(block, rule), "a long, b long")
    further = kept.store(further.distinct(), "pairs")
    more = _verified(further, texts, rule, kept)
    groups = connected_components(links.unionByName(more)).withColumnRenamed("node", "first")
    kept.remove(rows, grouped, likely, further, links, more)

    known = copies.join(groups, "first", "left").select("n", "d1", "d2", F.coalesce("component", "first").alias("component"))
    return index.select("id", "n", "d1", "d2").join(known, ["n", "d1", "d2"], "left").select(
        F.col("id").alias(id_column), F.col("n").alias("n_shingles"), F.coalesce("component", "id").alias("component_id")
    )
