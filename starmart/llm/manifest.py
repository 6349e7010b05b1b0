"""A hash tree over a table, and the check of received rows against its root.

Every row is a leaf.  Runs of leaves are hashed to nodes, level by level, first
within each group of rows and then over the groups.  The levels are stored as
rows that name their parent, so a recursive query can climb from any leaf: each
step appends the digests beside the path to the row's proof and folds the digest of
the received row into the next one, up to a root that must equal the published one.

The leaves of one run share their path from there on, so they climb as one row.
Digests are stored as 32 bytes; hashes are taken over their hexadecimal text.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.operators.joins import broadcast_if_small
from starmart.operators.keys import assign_surrogate_keys
from starmart.session import materialize, new_work_dir

_ROW_LIMIT = "spark.sql.cteRecursionRowLimit"

# ``place`` is where a node stands in its parent's run; ``digests`` are those of a whole run.
_CLIMB = """
WITH RECURSIVE climb (run, parent, place, folded, beside) AS (
    SELECT node, parent, place, folded, CAST('' AS BINARY) FROM {starts}
    UNION ALL
    SELECT
        climb.run,
        above.parent,
        above.place,
        transform(climb.folded, received -> unhex(sha2(lower(hex(concat(
            substring(above.digests, 1, 32 * climb.place), received, substring(above.digests, 32 * climb.place + 33)
        ))), 256))),
        concat(
            climb.beside,
            substring(above.digests, 1, 32 * climb.place),
            substring(above.digests, 32 * climb.place + 33)
        )
    FROM climb JOIN {nodes} AS above ON climb.parent = above.node
)
SELECT run, folded, beside FROM climb WHERE parent IS NULL
"""


def _hash(digests: Column) -> Column:
    return F.unhex(F.sha2(F.lower(F.hex(digests)), 256))


def _text(digest: str) -> Column:
    return F.lower(F.hex(digest))


def row_digest(columns: Sequence[Column]) -> Column:
    """SHA-256 of a row's values: ``-`` for a null, else the UTF-8 length, a colon and the value."""
    values = [c.cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]
    return F.unhex(F.sha2(F.concat(*parts), 256))


def _joined(members: Column) -> Column:
    """The digests of a run as one binary value."""
    return F.aggregate(members, F.lit(b""), lambda all_, m: F.concat(all_, m["digest"]))


def _level(nodes: DataFrame, level: int, width: int, groups: int) -> DataFrame:
    """Hash runs of ``nodes`` (tree, count, nth, digest) to the nodes of the next level."""
    run = F.floor(F.col("nth") / width)
    above = nodes.groupBy("tree", "count", run.alias("nth")).agg(
        F.sort_array(F.collect_list(F.struct("nth", "digest"))).alias("members")
    )
    count = F.ceil(F.col("count") / width)
    name = F.concat_ws("/", "tree", F.lit(level), "nth")
    parent, place = _parent(F.col("tree"), level, F.col("nth"), count, width, groups)
    return above.select(
        "tree",
        count.alias("count"),
        "nth",
        _joined(F.col("members")).alias("digests"),
        name.alias("node"),
        parent.alias("parent"),
        place.alias("place"),
    ).withColumn("digest", _hash(F.col("digests")))


def _parent(tree: Column, level: int, nth: Column, count: Column, width: int, groups: int) -> tuple[Column, Column]:
    """The name of a node's parent and its place there; the root of a group stands in tree 0."""
    own = F.concat_ws("/", tree, F.lit(level + 1), F.floor(nth / width))
    root = (tree == 0) | F.lit(groups == 1)
    top = F.concat_ws("/", F.lit(0), F.lit(1), F.floor((tree - 1) / width))
    parent = F.when(count > 1, own).when(~root, top)
    return parent, F.when(count > 1, nth % width).otherwise((tree - 1) % width).cast("int")


def verify_rows(
    df: DataFrame,
    id_column: str,
    group_column: str,
    columns: Sequence[str],
    received: Mapping[str, str] | None = None,
    width: int = 8,
) -> DataFrame:
    """Build the hash tree of ``df`` and check what was received of each row against its root.

    Leaves hash ``columns`` and ascend by id within their group (null first), groups ascend by
    value (null first); every ``width`` consecutive nodes become one.  ``received`` names,
    for columns that were transferred, the columns that hold the values as received.

    Returns per row: id, ``leaf``, ``subroot`` (of its group), ``root``, ``proof_sha256`` (hash of
    all digests beside the row's path, upwards), ``folded_root`` (the root that the received row
    leads to) and ``verified``.  Rows with equal ids are leaves one by one, ordered by their
    digests; an empty table gives no rows.
    """
    spark = df.sparkSession
    received = received or {}
    leaves = df.select(
        F.col(group_column).alias("group"),
        F.col(id_column).alias("id"),
        row_digest([F.col(c) for c in columns]).alias("digest"),
        row_digest([F.col(received.get(c, c)) for c in columns]).alias("received"),
    )
    numbered = assign_surrogate_keys(leaves, ["group", "id"], "row").df
    groups = numbered.groupBy("group").agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("count"))
    keyed = assign_surrogate_keys(groups, ["group"], "tree")
    if not keyed.rows:
        return df.select(id_column, *(F.lit("").alias(c) for c in _RESULT), F.lit(True).alias("verified"))
    trees = keyed.df.withColumnRenamed("group", "of")
    known = numbered.join(
        broadcast_if_small(trees, keyed.approx_bytes), F.col("group").eqNullSafe(F.col("of"))
    ).select("tree", "count", (F.col("row") - F.col("first")).alias("nth"), "id", "digest", "received")

    # Runs of leaves, with all that their rows need at the end; a lone leaf is its own root.
    runs = known.groupBy("tree", "count", F.floor(F.col("nth") / width).alias("nth")).agg(
        F.sort_array(F.collect_list(F.struct("nth", "id", "digest", "received"))).alias("members")
    )
    lone = F.col("count") == 1
    above = F.ceil(F.col("count") / width)
    parent, place = _parent(F.col("tree"), 1, F.col("nth"), above, width, keyed.rows)
    digests = _joined(F.col("members"))
    folded = F.transform(
        "members",
        lambda m, k: F.when(lone, m["received"]).otherwise(
            _hash(F.concat(F.substring(digests, F.lit(1), 32 * k), m["received"], F.substring(digests, 32 * k + 33, F.lit(32 * width))))
        ),
    )
    runs = materialize(
        runs.select(
            "tree", above.alias("count"), "nth", "members", digests.alias("digests"),
            F.concat_ws("/", "tree", F.lit(1), "nth").alias("node"),
            parent.alias("parent"), place.alias("place"), folded.alias("folded"),
            F.when(lone, F.col("members")[0]["digest"]).otherwise(_hash(digests)).alias("digest"),
        ),
        "manifest-leaves",
    )

    # Higher levels, each stored in a folder of its own before the next one is built from it.
    folder = new_work_dir(spark, "manifest-nodes")
    stored: list[DataFrame] = []

    def climb_levels(nodes: DataFrame, level: int, tier: str) -> DataFrame:
        """Store all levels over ``nodes``; returns the root of every tree."""
        roots = nodes.filter("count = 1").select("tree", "digest")
        while not nodes.filter("count > 1").isEmpty():
            level += 1
            path = f"{folder}/{tier}-{level}"
            _level(nodes.filter("count > 1"), level, width, keyed.rows).write.parquet(path)
            nodes = spark.read.parquet(path)
            stored.append(nodes)
            roots = roots.unionByName(nodes.filter("count = 1").select("tree", "digest"))
        return roots

    subroots = materialize(climb_levels(runs, 1, "groups"), "manifest-groups")
    tops = subroots.select(
        F.lit(0).cast("bigint").alias("tree"), F.lit(keyed.rows).alias("count"), (F.col("tree") - 1).alias("nth"), "digest"
    )
    root = climb_levels(tops, 0, "top").first()["digest"].hex()

    nodes = spark.createDataFrame([], "node string, parent string, place int, digests binary")
    for level_nodes in stored:
        nodes = nodes.unionByName(level_nodes.select("node", "parent", "place", "digests"))
    limit = spark.conf.get(_ROW_LIMIT)
    spark.conf.set(_ROW_LIMIT, "-1")
    try:
        starts = runs.select("node", "parent", "place", "folded")
        climbed = materialize(spark.sql(_CLIMB, starts=starts, nodes=nodes), "manifest-proofs")
    finally:
        spark.conf.set(_ROW_LIMIT, limit)

    subroots = broadcast_if_small(subroots.select("tree", F.col("digest").alias("subroot")), 48 * keyed.rows)
    rows = (
        runs.select("tree", "node", "digests", "members")
        .join(climbed, F.col("node") == F.col("run"))
        .join(subroots, "tree")
        .select("subroot", "digests", "folded", "beside", F.posexplode("members").alias("k", "leaf"))
    )
    k = F.col("k")
    own = F.concat(F.substring("digests", F.lit(1), 32 * k), F.substring("digests", 32 * k + 33, F.lit(32 * width)))
    folded_root = F.lower(F.hex(F.col("folded")[k]))
    return rows.select(
        F.col("leaf.id").alias(id_column),
        _text("leaf.digest").alias("leaf"),
        _text("subroot").alias("subroot"),
        F.lit(root).alias("root"),
        F.sha2(F.lower(F.hex(F.concat(own, "beside"))), 256).alias("proof_sha256"),
        folded_root.alias("folded_root"),
        (folded_root == root).alias("verified"),
    )


_RESULT = ("leaf", "subroot", "root", "proof_sha256", "folded_root")
