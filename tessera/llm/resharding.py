"""Moves documents between shards so that new capacities are met and the fewest bytes move.

Each old shard is a set of blocks, chosen by a hash of the document id. A minimum-cost flow from old shard sizes to new capacities
tells how many bytes each shard hands to each other, and blocks are picked to make up these transfers.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import read_table, scratch_path

#: Blocks of an old shard; their sizes go to the driver, and a block is what moves.
BLOCKS = 1024
#: Bytes of text to aim at in a file.
FILE_BYTES = 128 << 20


def transfers(sizes: dict[int, int], capacities: dict[int, int]) -> dict[tuple[int, int], int]:
    """Bytes that each old shard hands to each new one, with the fewest bytes changing shard.

    Successive shortest augmenting paths from old shards to new ones; a byte that stays costs nothing, one that moves costs 1.
    The capacities must hold all bytes.
    """
    if sum(sizes.values()) > sum(capacities.values()):
        raise ValueError("the capacities don't hold all bytes")
    flow: dict[tuple[int, int], int] = defaultdict(int)
    supply, room = dict(sizes), dict(capacities)
    while any(supply.values()):
        # Bellman-Ford over old shards (True, k) and new ones (False, k).
        cost = {(True, k): 0 for k, left in supply.items() if left}
        before: dict[tuple[bool, int], tuple[bool, int]] = {}
        changed = True
        while changed:
            changed = False
            for old in sizes:
                for new in capacities:
                    price = int(old != new)
                    steps = [((True, old), (False, new), price)]
                    if flow[old, new]:
                        steps.append(((False, new), (True, old), -price))
                    for a, b, c in steps:
                        if a in cost and cost[a] + c < cost.get(b, 1 << 60):
                            cost[b], before[b], changed = cost[a] + c, a, True
        end = min(((False, k) for k, left in room.items() if left), key=lambda n: cost[n])
        path = [end]
        while path[-1] in before:
            path.append(before[path[-1]])
        path.reverse()
        back = [flow[b[1], a[1]] for a, b in zip(path, path[1:]) if not a[0]]
        amount = min(supply[path[0][1]], room[end[1]], *back)
        for a, b in zip(path, path[1:]):
            if a[0]:
                flow[a[1], b[1]] += amount
            else:
                flow[b[1], a[1]] -= amount
        supply[path[0][1]] -= amount
        room[end[1]] -= amount
    return {k: n for k, n in flow.items() if n}


def block_targets(blocks: list[tuple[int, int, int]], flow: dict[tuple[int, int], int]) -> list[tuple[int, int, int]]:
    """A new shard for each block (old shard, block, bytes), close to the transfers: large blocks first."""
    left: dict[int, dict[int, int]] = defaultdict(dict)
    room: dict[int, int] = defaultdict(int)
    for (old, new), amount in flow.items():
        left[old][new] = amount
        room[new] += amount
    found = []
    for old, block, size in sorted(blocks, key=lambda b: (-b[2], b[0], b[1])):
        # While a transfer has room for the block the largest is served, then the shard with most room left.
        open_ = [new for new, amount in left[old].items() if amount >= size]
        new = max(open_, key=lambda k: (left[old][k], -k)) if open_ else max(left[old], key=lambda k: (room[k], -k))
        left[old][new] -= size
        room[new] -= size
        found.append((old, block, new))
    return found


def text_bytes(text: Column) -> Column:
    """UTF-8 bytes of a text, none for null, and one for its end."""
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1


def reshard(docs: DataFrame, old: Column, shards: int, folder: str, filed: bool = True) -> DataFrame:
    """Writes ``docs`` to ``folder`` as ``shard=K`` with shards 0 to ``shards - 1`` of near equal bytes, and reads them again.

    ``old`` is each row's present shard, an integer. A shard that neither gives nor gets a block keeps its old files and isn't
    written, unless ``filed`` is false. Returns the rows written with ``shard`` and ``slot``, the place in the shard from 0
    without gaps. Null texts count one byte, rows without an id lie in one block, equal rows stay together, and an empty table gives no
    rows. Columns named ``shard`` or ``slot`` are replaced.
    """
    spark = docs.sparkSession
    block = F.pmod(F.xxhash64("doc_id"), F.lit(BLOCKS)).cast("int")
    keys = {"_old": old.cast("int"), "_block": block}
    rows = docs.drop("shard", "slot").withColumns(keys)
    blocks = [tuple(r) for r in rows.groupBy("_old", "_block").agg(F.sum(text_bytes(F.col("text")))).collect()]
    sizes: dict[int, int] = defaultdict(int)
    for k, _, size in blocks:
        sizes[k] += size
    total = sum(sizes.values())
    flow = transfers(sizes, {k: (total + k) // shards for k in range(shards)})
    targets = block_targets(blocks, flow)
    touched = {k for o, _, new in targets if o != new for k in (o, new)} if filed else set(range(shards))

    moves = spark.createDataFrame([t for t in targets if t[2] in touched], "_old int, _block int, shard int")
    files = max(1, round(total / shards / FILE_BYTES))
    placed = rows.join(F.broadcast(moves), ["_old", "_block"])  # at most BLOCKS rows for each old shard
    part = F.pmod(F.col("_block"), F.lit(files))
    placed.repartition("shard", part).drop("_old", "_block").write.partitionBy("shard").parquet(folder)
    return with_slots(spark.read.schema(placed.drop("_old", "_block").schema).parquet(folder))


def with_slots(shards: DataFrame) -> DataFrame:
    """Rows of shard files with ``slot``: their place in the file after all files of the shard that come before."""
    rows = shards.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    files = rows.groupBy("shard", "_file").agg(F.count("*").alias("_n"))
    before = F.expr("sum(_n) OVER (PARTITION BY shard ORDER BY _file) - _n")
    starts = files.select("_file", before.alias("_start"))
    return rows.join(starts, "_file").withColumn("slot", F.col("_start") + F.col("_row")).drop("_file", "_row", "_start")


def document_shards(spark: SparkSession, base_dir: str, before: int = 12, shards: int = 16) -> DataFrame:
    """Documents that lie in shards by their source, one far larger than the others, dealt out to more shards of near equal bytes."""
    docs = read_table(spark, base_dir, "documents").select("doc_id", "source", "text")
    old = F.pmod(F.crc32(F.coalesce("source", F.lit("")).cast("binary")), F.lit(before))
    rows = reshard(docs, old, shards, scratch_path(spark, "shards"), filed=False)
    return rows.select(
        "doc_id",
        text_bytes(F.col("text")).alias("size"),
        F.coalesce(F.crc32(F.col("text").cast("binary")), F.lit(0)).cast("long").alias("text_crc32"),
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )
