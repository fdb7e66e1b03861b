"""A tamper-evident manifest of a table: a hash tree over its rows.

Every row is a leaf. The leaves of each group (such as a source) form a tree of
their own, and the groups' roots form the tree above, whose root stands for the
whole table. Whoever holds the root can check a copy of any single row: its
hash, folded with the hashes of its siblings on every level, must give the root.

Three nodes make one on the next level, and the nodes are stored six levels at
a time: a row per node with its siblings on these levels, and a link to the node
that the levels end in. A recursive query follows the links from every leaf to
the root.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm.ranks import ranked
from strata.operators.joins import BROADCAST_MAX_ROWS, lookup_join
from strata.session import new_work_dir

#: Nodes that make one on the next level, levels per stored row, and so nodes per stored block.
RUN = 3
LEVELS = 6
BLOCK = RUN**LEVELS

#: The number of the tree above the groups; theirs count from 0.
TOP = -1


def row_hash(columns: list[Column]) -> Column:
    """SHA-256 of a row: each value as its byte count, a colon and its text; ``-`` for null."""
    texts = [c.cast("string") for c in columns]
    parts = [F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]
    return F.sha2(F.concat(*parts), 256)


def _parents(hashes: Column) -> Column:
    """The next level: the hash of every three consecutive hashes."""
    starts = F.sequence(F.lit(1), F.size(hashes), F.lit(RUN))
    return F.transform(starts, lambda s: F.sha2(F.array_join(F.slice(hashes, s, F.lit(RUN)), ""), 256))


def _link(nodes: DataFrame, step: int) -> DataFrame:
    """Rows to store for ``nodes``: their siblings on the next six levels (fewer at a
    tree's end) and the node that these levels end in.

    ``nodes`` holds tree, place, size (the tree's nodes on this level), hash and carried.
    """
    blocks = nodes.groupBy("tree", "size", F.floor(F.col("place") / BLOCK).alias("block")).agg(
        F.sort_array(F.collect_list(F.struct("place", "hash", "carried"))).alias("members")
    )
    size = F.col("size")
    # A tree ends on the first level with a single node.
    levels = F.coalesce(*[F.when(size <= RUN**level, level) for level in range(LEVELS)], F.lit(LEVELS))
    grown = blocks.withColumn("levels", levels).withColumn("h0", F.col("members.hash"))
    for level in range(1, LEVELS + 1):
        grown = grown.withColumn(f"h{level}", F.when(F.col("levels") >= level, _parents(F.col(f"h{level - 1}"))))

    def siblings(level: int) -> Column:
        hashes, place = F.col(f"h{level}"), F.floor(F.col("at") / RUN**level).cast("int")
        start = place - place % RUN
        left = F.array_join(F.slice(hashes, start + 1, place - start), "")
        right = F.array_join(F.slice(hashes, place + 2, start + RUN - 1 - place), "")
        return F.when(F.col("levels") > level, F.struct(F.unhex(left).alias("left"), F.unhex(right).alias("right")))

    done = size <= BLOCK
    return grown.select("*", F.posexplode("members").alias("at", "member")).select(
        "tree",
        F.lit(step).alias("step"),
        "member.place",
        "size",
        "member.hash",
        "member.carried",
        F.array_compact(F.array(*[siblings(level) for level in range(LEVELS)])).alias("siblings"),
        # The root of a group's tree is a leaf of the tree above; that one's root leads nowhere.
        F.when(~done, F.col("tree")).when(F.col("tree") != TOP, TOP).cast("long").alias("up_tree"),
        F.when(done, 0).otherwise(step + 1).alias("up_step"),
        F.when(done, F.col("tree")).otherwise(F.col("block")).alias("up_place"),
        F.coalesce(*[F.get(f"h{level}", F.lit(0)) for level in range(LEVELS, -1, -1)]).alias("up_hash"),
    )


def _grow(leaves: DataFrame, largest: int, folder: str) -> list[str]:
    """Store whole trees over their leaves; returns the table of every step."""
    spark, nodes, steps = leaves.sparkSession, leaves, []
    while True:
        steps.append(f"{folder}/step-{len(steps)}")
        _link(nodes, len(steps) - 1).write.parquet(steps[-1])
        if largest <= BLOCK:
            return steps
        firsts = spark.read.parquet(steps[-1]).where(F.col("place") % BLOCK == 0)
        nodes = firsts.where(F.col("size") > BLOCK).select(
            "tree",
            F.floor(F.col("place") / BLOCK).alias("place"),
            F.ceil(F.col("size") / BLOCK).alias("size"),
            F.col("up_hash").alias("hash"),
            F.lit(None).cast(leaves.schema["carried"].dataType).alias("carried"),
        )
        largest = -(-largest // BLOCK)


def _roots(spark: SparkSession, steps: list[str]) -> DataFrame:
    """The last stored node of each tree; ``up_hash`` is the tree's root."""
    return spark.read.parquet(*steps).where((F.col("size") <= BLOCK) & (F.col("place") == 0))


@dataclass(frozen=True)
class Manifest:
    """The stored tree: a row per leaf, a row per node above, and the root (none for an empty table)."""

    leaves: DataFrame
    nodes: DataFrame
    root: str | None


def build(rows: DataFrame, leaf: Column, group: str, order: str, carry: dict[str, Column]) -> Manifest:
    """Hash trees over ``rows``, one per ``group``, leaves in the order of ``order``.

    ``leaf`` is each row's hash; ``carry`` names what the leaves keep besides.
    Nulls come first in both orders, rows that share their place in the order are
    sorted by hash, and text sorts by its UTF-8 bytes.
    """
    spark, folder = rows.sparkSession, new_work_dir(rows.sparkSession, "manifest")
    small = rows.select(
        F.col(group).alias("group"), F.col(order).alias("order"), leaf.alias("hash"), F.struct(*[c.alias(n) for n, c in carry.items()]).alias("carried")
    )
    placed, total = ranked(small, ["group", "order", "hash"])
    if not total:
        return Manifest(placed, placed, None)
    groups, trees = ranked(placed.groupBy("group").agg(F.min("place").alias("first"), F.count(F.lit(1)).alias("size")), ["first"])
    numbered = groups.select(F.col("group").alias("tree_group"), "first", "size", F.col("place").alias("tree"))
    leaves = lookup_join(placed, numbered, F.col("group").eqNullSafe(F.col("tree_group")), "inner")
    largest = groups.agg(F.max("size")).first()[0]
    counted = leaves.select("tree", (F.col("place") - F.col("first")).alias("place"), "size", "hash", "carried")
    steps = _grow(counted, largest, f"{folder}/groups")
    above = _roots(spark, steps).select(
        F.lit(TOP).cast("long").alias("tree"),
        F.col("tree").alias("place"),
        F.lit(trees).cast("long").alias("size"),
        F.col("up_hash").alias("hash"),
        F.lit(None).cast(small.schema["carried"].dataType).alias("carried"),
    )
    top = _grow(above, trees, f"{folder}/top")
    return Manifest(spark.read.parquet(steps[0]), spark.read.parquet(*steps[1:], *top), _roots(spark, top).first().up_hash)


# Every row starts at its leaf and follows the links. It gathers the siblings it
# passes and folds the hash presented for it with them.
_CLIMB = """
WITH RECURSIVE climb AS (
  SELECT kept, unhex(hash) AS leaf, CAST(NULL AS BINARY) AS subroot, up_tree, up_step, up_place,
         aggregate(siblings, unhex(presented), (h, s) -> unhex(sha2(concat_ws('', lower(hex(s.left)), lower(hex(h)), lower(hex(s.right))), 256))) AS folded,
         aggregate(siblings, X'', (p, s) -> concat(p, s.left, s.right)) AS passed
  FROM {leaves}
  UNION ALL
  SELECT c.kept, c.leaf, coalesce(c.subroot, CASE WHEN n.tree = {top} THEN unhex(n.hash) END), n.up_tree, n.up_step, n.up_place,
         aggregate(n.siblings, c.folded, (h, s) -> unhex(sha2(concat_ws('', lower(hex(s.left)), lower(hex(h)), lower(hex(s.right))), 256))),
         aggregate(n.siblings, c.passed, (p, s) -> concat(p, s.left, s.right))
  FROM climb c JOIN {nodes} n ON c.up_tree = n.tree AND c.up_step = n.step AND c.up_place = n.place
)
SELECT kept, lower(hex(leaf)) AS leaf, lower(hex(subroot)) AS subroot, lower(hex(folded)) AS folded_root,
       sha2(lower(hex(passed)), 256) AS proof_sha256
FROM climb WHERE up_tree IS NULL LIMIT ALL
"""


def check(manifest: Manifest, presented: str) -> DataFrame:
    """Check the hash presented for every row against the root.

    ``presented`` names a carried column. Returns what else the leaves carry, and leaf,
    subroot (of the row's group), root, proof_sha256 (of all siblings in order),
    folded_root and verified.
    """
    spark = manifest.leaves.sparkSession
    kept = [f"carried.{name}" for name in manifest.leaves.schema["carried"].dataType.names if name != presented]
    if manifest.root is None:
        columns = ("leaf", "subroot", "root", "proof_sha256", "folded_root")
        nothing = [F.lit(None).cast("string").alias(c) for c in columns]
        return manifest.leaves.select(*kept, *nothing, F.lit(None).cast("boolean").alias("verified"))
    leaves = manifest.leaves.select(
        F.struct(*kept).alias("kept"), F.col(f"carried.{presented}").alias("presented"), "hash", "siblings", "up_tree", "up_step", "up_place"
    )
    nodes = manifest.nodes.select("tree", "step", "place", "hash", "siblings", "up_tree", "up_step", "up_place")
    # A block of leaves has one node above it.
    if nodes.count() <= BROADCAST_MAX_ROWS:
        nodes = F.broadcast(nodes)
    climbed, root = spark.sql(_CLIMB, leaves=leaves, nodes=nodes, top=TOP), F.lit(manifest.root)
    return climbed.select("kept.*", "leaf", "subroot", root.alias("root"), "proof_sha256", "folded_root", (F.col("folded_root") == root).alias("verified"))
