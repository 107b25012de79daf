"""Graph analyses of the friendship network: components, ranks, cores,
communities, distances, triangles and suggestions.

Graphs are edge DataFrames; every round of an iterative algorithm is a set
of joins and aggregates over them, and rounds are checkpointed to the shared
checkpoint folder so lineage stays short.  Vertex state is one row per
vertex; only single numbers (a convergence measure, a dangling mass) reach
the driver between rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rapport.operators import graph
from rapport.operators.iterate import RoundKeeper, materialize
from rapport.operators.ranking import top_k_per_group

# Damping factor of PageRank: the share of rank that follows links.
DAMPING = 0.85


def prepared_edges(friendships: DataFrame) -> DataFrame:
    """The simple undirected graph in both directions, stored once for all rounds of an iterative job."""
    return materialize(graph.both_directions(graph.undirected_edges(friendships)))


# Connected components


def connected_components(friendships: DataFrame) -> DataFrame:
    """Label every id with the smallest id of its connected component (direction ignored).

    Min-label propagation with pointer jumping: each round every vertex takes
    the smallest label among itself and its neighbours, then the label of its
    label.  Labels only decrease and always name a vertex of the same
    component, so at the fixed point every component carries its minimum.
    Jumping makes long chains converge in logarithmically many rounds.
    """
    edges = prepared_edges(friendships)
    labels = graph.vertices(friendships).select(F.col("person_id").alias("v"), F.col("person_id").alias("label"))
    # All labels are still the vertices themselves, so the first offers need no join.
    offered = edges.groupBy(F.col("dst").alias("v")).agg(F.min("src").alias("offer"))
    while True:
        stepped = labels.join(offered, "v", "left").select(
            "v", F.least("label", F.coalesce("offer", "label")).alias("label"), F.col("label").alias("old")
        )
        parents = stepped.select(F.col("v").alias("label"), F.col("label").alias("grand"))
        jumped = materialize(stepped.join(parents, "label").select("v", F.col("grand").alias("label"), "old"))
        labels = jumped.drop("old")
        if jumped.agg(F.count_if(F.col("label") != F.col("old"))).first()[0] == 0:
            break
        known = labels.withColumnRenamed("v", "src")
        offered = edges.join(known, "src").groupBy(F.col("dst").alias("v")).agg(F.min("label").alias("offer"))
    return labels.select(F.col("v").alias("person_id"), F.col("label").alias("component"))


# PageRank


def dealt_links(links: DataFrame) -> DataFrame:
    """Deal links out by ``src`` and sort them once, so that in every round only the ranks travel to them."""
    parts = int(links.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = links.repartition(parts, "src").sortWithinPartitions("src").persist()
    dealt.count()
    return dealt


def pagerank(vertices: DataFrame, edges: DataFrame, tolerance: float = 5e-4, checkpoint_every: int = 4) -> DataFrame:
    """Stationary PageRank with damping 0.85 and dangling mass spread evenly.

    ``vertices`` has ``v``; ``edges`` has ``src``, ``dst`` and a positive
    ``weight`` (no self-loops).  rank(v) = 0.15/N + 0.85 (sum of
    rank(u) w(u,v)/W(u) over in-edges + D/N), with W(u) the out-weight of u
    and D the rank held by vertices without out-edges.

    Power iteration contracts the error by at least 0.85 per round, so once
    no rank moves by more than ``tolerance`` of itself in a round, the error
    left is at most about ``tolerance * 0.85 / 0.15`` (under 0.3% of each
    rank at the default).  Rounds are chained lazily with each state cached;
    D is a scalar subquery inside the round, and convergence is checked (and
    the state is checkpointed every ``checkpoint_every`` rounds; each round's
    convergence aggregate is the job that fills its cache.
    """
    spark = vertices.sparkSession
    n = vertices.count()
    if n == 0:
        return spark.createDataFrame([], "person_id bigint, rank double")
    out_weight = edges.groupBy("src").agg(F.sum("weight").alias("out_w"))
    links = dealt_links(
        materialize(edges.join(out_weight, "src").select("src", "dst", (F.col("weight") / F.col("out_w")).alias("share")))
    )
    state = materialize(
        vertices.join(out_weight.withColumnRenamed("src", "v"), "v", "left").select(
            "v", F.col("out_w").isNull().alias("dangling"), F.lit(1.0 / n).alias("rank")
        )
    )
    keeper = RoundKeeper(every=checkpoint_every)
    while True:
        dangling_mass = state.where("dangling").agg(F.coalesce(F.sum("rank"), F.lit(0.0))).scalar()
        inflow = (
            links.join(state.select(F.col("v").alias("src"), "rank"), "src")
            .groupBy(F.col("dst").alias("v"))
            .agg(F.sum(F.col("rank") * F.col("share")).alias("inflow"))
        )
        base = F.lit((1.0 - DAMPING) / n) + F.lit(DAMPING / n) * dangling_mass
        nxt = state.join(inflow, "v", "left").select(
            "v",
            "dangling",
            (base + F.lit(DAMPING) * F.coalesce("inflow", F.lit(0.0))).alias("rank"),
            F.col("rank").alias("old"),
        )
        nxt = keeper.keep(nxt)
        state = nxt.drop("old")
        delta = nxt.agg(F.max(F.abs(F.col("rank") - F.col("old")) / F.col("rank"))).first()[0]
        if delta is None or delta <= tolerance:
            break
    # Stored before the caches go, so that the last rounds aren't computed again.
    ranks = materialize(state.select(F.col("v").alias("person_id"), "rank"))
    keeper.release()
    links.unpersist()
    return ranks


def friendship_pagerank(friendships: DataFrame) -> DataFrame:
    """PageRank over distinct directed listings (self-loops dropped) of every id in the listings."""
    vertices = graph.vertices(friendships).select(F.col("person_id").alias("v"))
    edges = (
        friendships.where(F.col("person_id") != F.col("my_friend"))
        .select(F.col("person_id").alias("src"), F.col("my_friend").alias("dst"))
        .distinct()
        .withColumn("weight", F.lit(1.0))
    )
    return pagerank(vertices, edges)


def visit_pagerank(access_logs: DataFrame) -> DataFrame:
    """PageRank over the visit graph, each visitor-to-page link weighted by its number of visits."""
    vertices = (
        access_logs.select(F.explode(F.array("by_who", "what_page")).alias("v")).distinct()
    )
    edges = (
        access_logs.where(F.col("by_who") != F.col("what_page"))
        .groupBy(F.col("by_who").alias("src"), F.col("what_page").alias("dst"))
        .agg(F.count(F.lit(1)).cast("double").alias("weight"))
    )
    return pagerank(vertices, edges)


# Distances


def hops_from_person(friendships: DataFrame, source: int) -> DataFrame:
    """Least number of links from ``source`` to every vertex it reaches (direction ignored).

    Breadth-first search: each round expands the frontier by one hop.  A
    neighbour of the frontier lies at most one hop nearer than it, so only the
    last two rounds are looked through for vertices already reached.  Rounds
    equal the source's eccentricity.
    """
    edges = prepared_edges(friendships)
    start = graph.vertices(friendships).where(F.col("person_id") == F.lit(source))
    frontier = materialize(start.select(F.col("person_id").alias("v"), F.lit(0).alias("hops")))
    reached = before = frontier
    while not frontier.isEmpty():
        found = frontier.select(F.col("v").alias("src"), (F.col("hops") + 1).alias("hops")).join(edges, "src")
        found = found.select(F.col("dst").alias("v"), "hops").distinct()
        recent = before.unionByName(frontier).select("v")
        before, frontier = frontier, materialize(found.join(recent, "v", "left_anti"))
        reached = reached.unionByName(frontier)
    return reached.select(F.col("v").alias("person_id"), F.col("hops").cast("int").alias("hops"))


# Communities and cores


def label_propagation_communities(friendships: DataFrame, rounds: int = 5) -> DataFrame:
    """Community label after ``rounds`` synchronous label-propagation rounds.

    Each round a vertex takes the label most frequent among its neighbours
    (each neighbour once), ties to the smallest label; vertices without
    neighbours keep theirs.  Label counts are aggregated per (vertex, label)
    with partial aggregates, so a hub's many neighbours reduce to one row per
    distinct label before the choice.
    """
    edges = prepared_edges(friendships)
    labels = materialize(graph.vertices(friendships).select(F.col("person_id").alias("v"), F.col("person_id").alias("label")))
    for _ in range(rounds):
        votes = (
            edges.join(labels.withColumnRenamed("v", "dst"), "dst")
            .groupBy(F.col("src").alias("v"), "label")
            .agg(F.count(F.lit(1)).alias("votes"))
        )
        winner = votes.groupBy("v").agg(F.max(F.struct("votes", (-F.col("label")).alias("neg"))).alias("best")).select(
            "v", (-F.col("best.neg")).alias("new_label")
        )
        labels = materialize(
            labels.join(winner, "v", "left").select("v", F.coalesce("new_label", "label").alias("label"))
        )
    return labels.select(F.col("v").alias("person_id"), F.col("label").alias("community"))


def k_core_number(friendships: DataFrame) -> DataFrame:
    """Core number of every vertex of the simple undirected graph.

    Starts from each vertex's degree and repeatedly lowers it to the h-index
    of its neighbours' current values (the largest h with at least h
    neighbours at h or more), until nothing changes; the fixed point is the
    core number.  The h-index is computed from counts per (vertex, value), so
    no vertex's neighbour list is ever gathered in one place.
    """
    edges = prepared_edges(friendships)
    degree = edges.groupBy(F.col("src").alias("v")).agg(F.count(F.lit(1)).alias("core"))
    core = materialize(
        graph.vertices(friendships).select(F.col("person_id").alias("v")).join(degree, "v", "left").select(
            "v", F.coalesce("core", F.lit(0)).alias("core")
        )
    )
    while True:
        values = (
            edges.join(core.withColumnRenamed("v", "dst"), "dst")
            .groupBy(F.col("src").alias("v"), "core")
            .agg(F.count(F.lit(1)).alias("n"))
        )
        at_least = Window.partitionBy("v").orderBy(F.desc("core")).rowsBetween(Window.unboundedPreceding, Window.currentRow)
        h = (
            values.withColumn("c", F.sum("n").over(at_least))
            .groupBy("v")
            .agg(F.max(F.least("core", "c")).alias("h"))
        )
        nxt = core.join(h, "v", "left").select(
            "v", F.least("core", F.coalesce("h", F.lit(0))).alias("core"), F.col("core").alias("old")
        )
        nxt = materialize(nxt)
        changed = nxt.agg(F.count_if(F.col("core") != F.col("old"))).first()[0]
        core = nxt.drop("old")
        if changed == 0:
            break
    return core.select(F.col("v").alias("person_id"), F.col("core").cast("int").alias("core"))


# Triangles


def _simple_degrees(edges: DataFrame) -> DataFrame:
    return graph.both_directions(edges).groupBy(F.col("src").alias("v")).agg(F.count(F.lit(1)).alias("degree"))


def triangles(edges: DataFrame) -> DataFrame:
    """Every triangle ``(x, y, z)`` of the simple graph ``edges`` (columns ``a < b``), once.

    Edges are oriented from the lower to the higher (degree, id); each
    triangle is then the unique path x -> y -> z closed by x -> z.  Under this
    order a vertex's out-degree is at most about the square root of twice the
    edge count, so joining out-edges at their middle vertex never multiplies a
    hub's large neighbourhood by itself.
    """
    deg = _simple_degrees(edges)
    ranked = (
        edges.join(deg.select(F.col("v").alias("a"), F.col("degree").alias("da")), "a")
        .join(deg.select(F.col("v").alias("b"), F.col("degree").alias("db")), "b")
    )
    a_first = (F.col("da") < F.col("db")) | ((F.col("da") == F.col("db")) & (F.col("a") < F.col("b")))
    oriented = materialize(
        ranked.select(
            F.when(a_first, F.col("a")).otherwise(F.col("b")).alias("lo"),
            F.when(a_first, F.col("b")).otherwise(F.col("a")).alias("hi"),
        )
    )
    first = oriented.select(F.col("lo").alias("x"), F.col("hi").alias("y"))
    second = oriented.select(F.col("lo").alias("y"), F.col("hi").alias("z"))
    closing = oriented.select(F.col("lo").alias("x"), F.col("hi").alias("z"))
    return first.join(second, "y").join(closing, ["x", "z"], "left_semi").select("x", "y", "z")


def triangle_count(friendships: DataFrame) -> DataFrame:
    """Triangles containing each id of the listings (0 included)."""
    tri = triangles(graph.undirected_edges(friendships))
    per_vertex = tri.select(F.explode(F.array("x", "y", "z")).alias("person_id")).groupBy("person_id").agg(
        F.count(F.lit(1)).alias("triangles")
    )
    return graph.vertices(friendships).join(per_vertex, "person_id", "left").select(
        "person_id", F.coalesce("triangles", F.lit(0)).cast("bigint").alias("triangles")
    )


def local_clustering(friendships: DataFrame) -> DataFrame:
    """Local clustering coefficient of every vertex with at least two neighbours."""
    edges = graph.undirected_edges(friendships)
    deg = _simple_degrees(edges).where(F.col("degree") >= 2)
    tri = triangles(edges)
    per_vertex = tri.select(F.explode(F.array("x", "y", "z")).alias("v")).groupBy("v").agg(
        F.count(F.lit(1)).alias("triangles")
    )
    return deg.join(per_vertex, "v", "left").select(
        F.col("v").alias("person_id"),
        "degree",
        F.coalesce("triangles", F.lit(0)).cast("bigint").alias("triangles"),
        (F.coalesce("triangles", F.lit(0)) / (F.col("degree") * (F.col("degree") - 1) / 2)).alias("coefficient"),
    )


def mutual_friend_counts(friendships: DataFrame) -> DataFrame:
    """For every linked pair, how many vertices are linked to both (0 included)."""
    edges = graph.undirected_edges(friendships)
    tri = triangles(edges)
    sides = tri.select(
        F.explode(
            F.array(
                F.struct(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")),
                F.struct(F.least("x", "z").alias("a"), F.greatest("x", "z").alias("b")),
                F.struct(F.least("y", "z").alias("a"), F.greatest("y", "z").alias("b")),
            )
        ).alias("e")
    ).select("e.a", "e.b")
    common = sides.groupBy("a", "b").agg(F.count(F.lit(1)).alias("common"))
    return edges.join(common, ["a", "b"], "left").select(
        F.col("a").alias("person_a"), F.col("b").alias("person_b"), F.coalesce("common", F.lit(0)).cast("bigint").alias("common")
    )


# Suggestions and reach


def friend_suggestions(friendships: DataFrame, max_connector_degree: int = 1000, k: int = 10) -> DataFrame:
    """Up to ``k`` suggestions per person: non-linked people sharing the most ordinary friends.

    Only connectors with at most ``max_connector_degree`` neighbours introduce
    people to each other, so the pairs a connector generates are bounded by
    the square of that limit; busier people are never expanded.
    """
    edges = graph.both_directions(graph.undirected_edges(friendships))
    deg = edges.groupBy(F.col("src").alias("w")).agg(F.count(F.lit(1)).alias("d"))
    connectors = deg.where(F.col("d") <= max_connector_degree).select("w")
    spokes = edges.select(F.col("src").alias("w"), F.col("dst").alias("p")).join(connectors, "w", "left_semi")
    pairs = (
        spokes.join(spokes.withColumnRenamed("p", "c"), "w")
        .where(F.col("p") != F.col("c"))
        .groupBy("p", "c")
        .agg(F.count(F.lit(1)).alias("mutual"))
    )
    linked = edges.select(F.col("src").alias("p"), F.col("dst").alias("c"))
    candidates = pairs.join(linked, ["p", "c"], "left_anti")
    top = top_k_per_group(candidates, ["p"], [F.desc("mutual"), F.asc("c")], k)
    return top.select(
        F.col("p").alias("person_id"), F.col("rank").cast("int").alias("rank"), F.col("c").alias("suggestion"), "mutual"
    )


def two_hop_reach(friendships: DataFrame, exact_below: int = 1000, lg_config_k: int = 12) -> DataFrame:
    """Distinct people within two hops of each vertex with a neighbour.

    A vertex whose own degree and whose neighbours' degrees are all below
    ``exact_below`` has a reach under that bound's square; its reach is
    counted exactly from the two-hop paths through such small neighbours.
    Any other vertex provably reaches at least ``exact_below`` people, and its
    reach is estimated by merging HyperLogLog sketches of its neighbours'
    neighbourhoods (relative standard error about 1.6% at the default size,
    so 99.8% of estimates fall within 5%), and no hub's neighbourhood is ever
    expanded pairwise.  Each neighbour's sketch travels once per edge; a
    sketch is a few kilobytes at most and far smaller for ordinary people.
    """
    edges = graph.both_directions(graph.undirected_edges(friendships))
    deg = edges.groupBy(F.col("src").alias("v")).agg(F.count(F.lit(1)).alias("d"))
    with_nbr_deg = edges.join(deg.select(F.col("v").alias("dst"), F.col("d").alias("dd")), "dst")
    per_vertex = with_nbr_deg.groupBy("src").agg(F.max("dd").alias("max_nbr_d"), F.count(F.lit(1)).alias("d"))
    small = per_vertex.where((F.col("d") < exact_below) & (F.col("max_nbr_d") < exact_below)).select(
        F.col("src").alias("p")
    )
    large = per_vertex.join(small.withColumnRenamed("p", "src"), "src", "left_anti").select(F.col("src").alias("p"))

    # Exact: two-hop paths p - w - q through small middles w, plus direct neighbours.
    spokes = edges.select(F.col("dst").alias("w"), F.col("src").alias("p")).join(small, "p", "left_semi")
    second = edges.select(F.col("src").alias("w"), F.col("dst").alias("q"))
    two = spokes.join(second, "w").select("p", "q")
    one = spokes.select("p", F.col("w").alias("q"))
    exact = (
        two.unionByName(one)
        .where(F.col("p") != F.col("q"))
        .distinct()
        .groupBy("p")
        .agg(F.count(F.lit(1)).alias("reach"))
    )

    # Estimated: union of the sketches of N(w) + {w} over the neighbours w of p.
    closed = edges.select(F.col("src").alias("w"), F.col("dst").alias("m")).unionByName(
        deg.select(F.col("v").alias("w"), F.col("v").alias("m"))
    )
    sketches = closed.groupBy("w").agg(F.hll_sketch_agg("m", lg_config_k).alias("sk"))
    links = edges.select(F.col("src").alias("p"), F.col("dst").alias("w")).join(large, "p", "left_semi")
    estimated = (
        links.join(sketches, "w")
        .groupBy("p")
        .agg(F.hll_union_agg("sk").alias("sk"))
        .select("p", (F.hll_sketch_estimate("sk") - 1).alias("reach"))
    )
    return exact.unionByName(estimated).select(F.col("p").alias("person_id"), F.col("reach").cast("bigint").alias("reach"))
