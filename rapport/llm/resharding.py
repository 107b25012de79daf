"""Moving a sharded table to new shard sizes while moving as few bytes as possible.

Which old shard sends how much to which new one is a minimum-cost flow over
the shard totals, a graph as small as the number of shards.  Each old shard
is then cut along its running byte count, and every document goes where its
stretch goes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rapport.llm.places import running_total

# What a document takes up besides its text.
ROW_BYTES = 8


def cheapest_transfers(supply: list[int], demand: list[int], cost: list[list[int]] | None = None) -> dict[tuple[int, int], int]:
    """Ship all of ``supply`` into ``demand`` (equal sums) at the least cost: ``{(old, new): amount}``.

    By default leaving bytes in the shard of the same number is free and
    moving one costs 1.  Successive shortest paths: each round sends as much
    as possible along the cheapest path that still has room, which may take
    back earlier transfers.
    """
    olds, news = len(supply), len(demand)
    cost = cost or [[int(i != j) for j in range(news)] for i in range(olds)]
    supply, demand, flow = list(supply), list(demand), {}
    while any(supply):
        # Distances from old shards with bytes left, over transfers and, backwards, over what can be taken back.
        far = sum(map(sum, cost)) + 1
        old_at = [0 if supply[i] else far for i in range(olds)]
        new_at, came_old, came_new = [far] * news, [None] * olds, [None] * news
        changed = True
        while changed:
            changed = False
            for i in range(olds):
                for j in range(news):
                    if old_at[i] + cost[i][j] < new_at[j]:
                        new_at[j], came_new[j], changed = old_at[i] + cost[i][j], i, True
            for (i, j), amount in flow.items():
                if amount and new_at[j] - cost[i][j] < old_at[i]:
                    old_at[i], came_old[i], changed = new_at[j] - cost[i][j], j, True
        end = min((j for j in range(news) if demand[j]), key=new_at.__getitem__)
        path, j = [], end
        while True:
            i = came_new[j]
            path.append((i, j, 1))
            if came_old[i] is None:
                break
            path.append((i, came_old[i], -1))
            j = came_old[i]
        amount = min([supply[i], demand[end], *(flow[a, b] for a, b, way in path if way < 0)])
        for a, b, way in path:
            flow[a, b] = flow.get((a, b), 0) + way * amount
        supply[i] -= amount
        demand[end] -= amount
    return {pair: amount for pair, amount in flow.items() if amount}


def equal_shares(total: int, shards: int) -> list[int]:
    """Split ``total`` into parts that differ by one at most."""
    return [total // shards + (shard < total % shards) for shard in range(shards)]


def reshard(
    documents: DataFrame, old_shard: str, shards: int | list[int], path: str, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """Write the documents to ``path`` in new shards and return what was written.

    ``shards`` is the number of shards of nearly equal bytes, or a list with
    the bytes that each has room for.  ``old_shard`` names the column with the
    present shard, a whole number from 0, or null for documents that are in
    none yet.  Bytes stay in the shard of the same number as far as it has room.
    Cuts run through the largest documents first, so the last and most
    frequent ones pass between small documents.  A new shard's size differs
    from its share by less than the documents at its cuts.  Only Spark writes
    and commits the files; a lost executor's part is written again.  Null
    keys and texts and repeated rows are kept as they are.  Columns are those
    of ``documents`` and ``shard``, which takes the place of one of that name.
    """
    spark = documents.sparkSession
    size = F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + ROW_BYTES
    totals = dict(documents.groupBy(old_shard).agg(F.sum(size)).collect())
    news = shards if isinstance(shards, int) else len(shards)
    # Documents without a shard come from a number that no shard has.
    nowhere = max([news - 1, *(shard for shard in totals if shard is not None)]) + 1
    supply = [totals.get(shard, 0) for shard in range(nowhere)] + [totals.get(None, 0)]
    demand = equal_shares(sum(supply), shards) if isinstance(shards, int) else shards
    spare = sum(demand) - sum(supply)
    if spare < 0:
        raise ValueError(f"the new shards lack room for {-spare} bytes")
    # Room that stays empty is filled from nowhere at no cost, wherever that moves the fewest bytes.
    cost = [[int(old != new) for new in range(news)] for old in range(len(supply))] + [[0] * news]
    transfers = {pair: n for pair, n in cheapest_transfers([*supply, spare], demand, cost).items() if pair[0] < len(supply)}
    cuts, reached = [], [0] * len(supply)
    for old, new in sorted(transfers, key=lambda pair: (pair[0] != pair[1], pair)):
        cuts.append((old, new, reached[old], reached[old] + transfers[old, new]))
        reached[old] = cuts[-1][3]
    table = spark.createDataFrame(cuts, "_old int, _new int, _from long, _to long")

    # Larger powers of two come first; within one, documents are spread over 16 parts.
    part = (64 - F.floor(F.log2(size))).cast("int") * 16 + F.pmod(F.xxhash64(key), F.lit(16)).cast("int")
    home = F.coalesce(F.col(old_shard), F.lit(nowhere)).cast("int")
    placed = running_total(documents.withColumn("_home", home), ["_home"], size, part, [key, text], "_before")
    middle = F.col("_before") + F.floor(size / 2)
    placed = placed.join(
        F.broadcast(table), (F.col("_home") == F.col("_old")) & (middle >= F.col("_from")) & (middle < F.col("_to"))
    )  # one row for each transfer, fewer than old and new shards together
    kept = [name for name in documents.columns if name.lower() != "shard"]
    placed.select(*kept, F.col("_new").alias("shard")).write.partitionBy("shard").parquet(path)
    schema = documents.select(*kept, F.lit(0).alias("shard")).schema
    return spark.read.schema(schema).parquet(path)
