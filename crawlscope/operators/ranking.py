"""PageRank and HITS on an indexed link graph.

Layout for iteration:

* URLs are replaced by ``vid`` numbers assigned in URL byte order (so the smallest
  ``vid`` is the smallest URL), and the vertex table is written once.
* The weighted edges are stored once. A round joins them to the scores and sums by the
  other end. No layout is fixed beforehand, so adaptive execution can split the edges of
  a page or host that very many others link to.
* Each round's scores are stored as a numbered snapshot, which both cuts the lineage (the
  plan does not grow with the round number) and lets a stopped run resume from its last
  complete round.
* Totals that a round needs (leaf rank, node count, vector norms) are scalar
  subqueries, computed once per round and applied as constants.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from crawlscope.session import StepStore, scratch_path


@dataclass
class IndexedGraph:
    """Vertices (vid, url, doc_id, is_leaf, out_degree) and weighted vid edges."""

    vertices: DataFrame
    edges: DataFrame
    n: int
    store: str


def _spark(df: DataFrame) -> SparkSession:
    return df.sparkSession


def index_graph(nodes: DataFrame, weights: DataFrame, store: str | None = None) -> IndexedGraph:
    """Number the vertices and store vertices and edges under ``store``.

    ``nodes`` is (url, doc_id, out_degree[, is_leaf]); ``weights`` is (src, dst, weight)
    by URL. What ``store`` already holds is reused, which keeps vertex numbers stable
    across a resumed run.
    """
    spark = _spark(nodes)
    store = store or scratch_path(spark, "graph")
    steps = StepStore(spark, store)
    if "is_leaf" not in nodes.columns:
        nodes = nodes.withColumn("is_leaf", F.col("out_degree") == 0)
    numbered = nodes.orderBy("url").withColumn("vid", F.monotonically_increasing_id())
    vertices = steps.save("vertices", numbered.select("vid", "url", "doc_id", "is_leaf", "out_degree"))
    src_ids = vertices.select(
        F.col("vid").alias("src_vid"), F.col("url").alias("src"), F.col("out_degree").alias("src_deg")
    )
    dst_ids = vertices.select(F.col("vid").alias("dst_vid"), F.col("url").alias("dst"))
    edges = (
        weights.join(src_ids, "src")
        .join(dst_ids, "dst")
        .select(
            F.col("src_vid").alias("src"),
            F.col("dst_vid").alias("dst"),
            F.col("weight").cast("double").alias("weight"),
            (F.col("weight") / F.col("src_deg")).alias("share"),
        )
    )
    return IndexedGraph(vertices, steps.save("edges", edges), vertices.count(), store)


def laid_out(links: DataFrame, end: str) -> DataFrame:
    """``links`` kept on the executors, partitioned and sorted by ``end``, so that joins by it move only the other side."""
    parts = int(_spark(links).conf.get("spark.sql.shuffle.partitions"))
    return links.repartition(parts, end).sortWithinPartitions(end).persist()


def _write_round(state: DataFrame, store: str, i: int, kind: str = "pagerank") -> DataFrame:
    return StepStore(_spark(state), store).save(f"{kind}/iteration={i}", state)


def _rounds(spark: SparkSession, store: str, kind: str) -> dict[int, str]:
    """Folders of all complete rounds by number."""
    lead = f"{kind}/iteration="
    notes = StepStore(spark, store).notes()
    return {int(name.removeprefix(lead)): f"{store}/{part}" for name, part in notes.items() if name.startswith(lead)}


def _run_rounds(graph: IndexedGraph, kind: str, iterations: int, initial: DataFrame, step) -> DataFrame:
    """The state after ``iterations`` rounds, going on from the last complete one up to there."""
    spark = _spark(graph.vertices)
    done = {i: path for i, path in _rounds(spark, graph.store, kind).items() if i <= iterations}
    last = max(done, default=0)
    state = spark.read.parquet(done[last]) if done else _write_round(initial, graph.store, 0, kind)
    for i in range(last + 1, iterations + 1):
        state = _write_round(step(state), graph.store, i, kind)
    return state


def read_snapshots(spark: SparkSession, store: str, kind: str = "pagerank") -> DataFrame:
    """All complete rounds of one algorithm with their ``iteration`` number.

    A filter on ``iteration`` leaves only that round's files to read.
    """
    rounds = sorted(_rounds(spark, store, kind).items())
    return reduce(DataFrame.unionByName, (spark.read.parquet(path).withColumn("iteration", F.lit(i)) for i, path in rounds))


# ----------------------------------------------------------------------- PageRank


def dangling_mass(state: DataFrame) -> DataFrame:
    """(leaf_rank, total_nodes) of a rank state (vid, is_leaf, rank)."""
    return state.agg(
        F.coalesce(F.sum(F.when(F.col("is_leaf"), F.col("rank"))), F.lit(0.0)).alias("leaf_rank"),
        F.count(F.lit(1)).alias("total_nodes"),
    )


def initial_ranks(graph: IndexedGraph) -> DataFrame:
    """Round 0: every vertex with rank 1.0."""
    return graph.vertices.select("vid", "is_leaf", F.lit(1.0).alias("rank"))


def _rank_sums(graph: IndexedGraph, state: DataFrame) -> DataFrame:
    ranks = state.select(F.col("vid").alias("src"), "rank")
    return (
        graph.edges.join(ranks, "src")
        .groupBy("dst")
        .agg(F.sum(F.col("share") * F.col("rank")).alias("s"))
        .withColumnRenamed("dst", "vid")
    )


def pagerank_step(
    graph: IndexedGraph, state: DataFrame, damping: float = 0.85, with_change: bool = False
) -> DataFrame:
    """One round: r'(v) = d * (sum of w(u,v) r(u) / outdeg(u) + L / N) + (1 - d).

    L is the previous total rank of leaves and N the node count; a vertex without
    in-links gets d * L / N + (1 - d). With ``with_change`` the result also carries
    ``change``, |r'(v) - r(v)|, taken from the same join.
    """
    leaf = dangling_mass(state).select("leaf_rank").scalar()
    spread = leaf / F.lit(float(graph.n))
    joined = state.join(_rank_sums(graph, state), "vid", "left")
    rank = F.lit(damping) * (F.coalesce("s", F.lit(0.0)) + spread) + F.lit(1.0 - damping)
    cols = [F.col("vid"), F.col("is_leaf"), rank.alias("rank")]
    if with_change:
        cols.append(F.abs(rank - F.col("rank")).alias("change"))
    return joined.select(*cols)


def pagerank(
    graph: IndexedGraph,
    iterations: int = 7,
    damping: float = 0.85,
    step=None,
    initial: DataFrame | None = None,
) -> DataFrame:
    """Ranks after ``iterations`` rounds, storing every round as a numbered snapshot.

    Resumes from the last complete snapshot in the graph's store, so a stopped run
    restarts where it was and a longer run extends a shorter one. Rounds stored with another
    damping are refused.
    """
    step = step or pagerank_step
    StepStore(_spark(graph.vertices), graph.store).require("pagerank damping", f"{damping!r} ({step.__name__})")
    start = initial if initial is not None else initial_ranks(graph)
    return _run_rounds(graph, "pagerank", iterations, start, lambda state: step(graph, state, damping))


def pagerank_compat_step(graph: IndexedGraph, state: DataFrame, damping: float = 0.85) -> DataFrame:
    """A round on the earlier graph layout, which adds every URL that receives rank.

    ``state`` holds only the vertices present so far; N and L come from it. A vertex
    first reached here enters as a non-leaf without links, so its rank leaks later.
    """
    totals = dangling_mass(state)
    spread = totals.select("leaf_rank").scalar() / totals.select(F.col("total_nodes").cast("double")).scalar()
    joined = state.join(_rank_sums(graph, state), "vid", "full")
    rank = F.lit(damping) * (F.coalesce("s", F.lit(0.0)) + spread) + F.lit(1.0 - damping)
    return joined.select("vid", F.coalesce("is_leaf", F.lit(False)).alias("is_leaf"), rank.alias("rank"))


def pagerank_converged(
    graph: IndexedGraph, tol: float = 1e-10, max_rounds: int = 200, damping: float = 0.85
) -> tuple[DataFrame, int]:
    """Iterate until no rank moves by more than ``tol`` (at most ``max_rounds``).

    The links stay in memory, laid out by their source, so a round moves only ranks. It is a single
    pass: the greatest change is observed while the round is written, over the one before the last.
    """
    spark = _spark(graph.vertices)
    store = scratch_path(spark, "pagerank-converged")

    def kept(state: DataFrame, k: int) -> DataFrame:
        path = f"{store}/round={k % 2}"
        state.write.mode("overwrite").parquet(path)
        return spark.read.schema(state.schema).parquet(path)

    links = laid_out(graph.edges.select("src", "dst", "share"), "src")
    near = replace(graph, edges=links)
    state = kept(initial_ranks(graph), 0)
    rounds = 0
    while rounds < max_rounds:
        rounds += 1
        seen = Observation()
        state = kept(pagerank_step(near, state, damping, with_change=True).observe(seen, F.max("change").alias("change")), rounds)
        delta = seen.get.get("change")
        if delta is None or delta <= tol:
            break
    links.unpersist()
    return state.drop("change"), rounds


# --------------------------------------------------------------------------- HITS


def initial_hits(graph: IndexedGraph) -> DataFrame:
    """Round 0: authority and hub 1.0 for every vertex."""
    return graph.vertices.select("vid", F.lit(1.0).alias("authority"), F.lit(1.0).alias("hub"))


def _authority_sums(graph: IndexedGraph, hub: DataFrame) -> DataFrame:
    h = hub.select(F.col("vid").alias("src"), F.col("hub"))
    return (
        graph.edges.join(h, "src")
        .groupBy("dst")
        .agg(F.sum(F.col("weight") * F.col("hub")).alias("a"))
        .withColumnRenamed("dst", "vid")
    )


def _hub_sums(graph: IndexedGraph, authority: DataFrame) -> DataFrame:
    a = authority.select(F.col("vid").alias("dst"), F.col("authority"))
    return (
        graph.edges.join(a, "dst")
        .groupBy("src")
        .agg(F.sum(F.col("weight") * F.col("authority")).alias("h"))
        .withColumnRenamed("src", "vid")
    )


def hits_step(graph: IndexedGraph, state: DataFrame, scale: float = 0.1) -> DataFrame:
    """One simultaneous update from the previous round only.

    authority'(v) = scale * sum of w(u,v) hub(u); hub'(u) = scale * sum of w(u,v)
    authority(v); a vertex without such links gets 0. There is no normalization.
    """
    a = _authority_sums(graph, state)
    h = _hub_sums(graph, state)
    joined = state.select("vid").join(a, "vid", "left").join(h, "vid", "left")
    return joined.select(
        "vid",
        (F.lit(scale) * F.coalesce("a", F.lit(0.0))).alias("authority"),
        (F.lit(scale) * F.coalesce("h", F.lit(0.0))).alias("hub"),
    )


def hits(
    graph: IndexedGraph, iterations: int = 5, scale: float = 0.1, initial: DataFrame | None = None
) -> DataFrame:
    """Scores after ``iterations`` scaled rounds, every round stored and resumable.

    ``initial`` (vid, authority, hub) replaces the scores of 1.0 as round 0.
    """
    StepStore(_spark(graph.vertices), graph.store).require("hits scale", repr(scale))
    start = initial if initial is not None else initial_hits(graph)
    return _run_rounds(graph, "hits", iterations, start, lambda state: hits_step(graph, state, scale))


def _unit(df: DataFrame, col: str) -> DataFrame:
    norm = df.agg(F.sqrt(F.sum(F.col(col) * F.col(col)))).scalar()
    return df.withColumn(col, F.when(norm > 0, F.col(col) / norm).otherwise(F.lit(0.0)))


def hits_normalized(
    graph: IndexedGraph, tol: float = 1e-12, max_rounds: int = 500, batch: int = 8
) -> tuple[DataFrame, int]:
    """Kleinberg's hub and authority vectors, each scaled to unit length, to convergence.

    A round is authority = A^T hub, then hub = A authority. Scaling does not change a
    vector's direction, so rounds run in batches with one normalization at the end of
    each batch; the lineage is cut there too. Inside a run the vectors hold only the
    vertices that receive a score (a zero adds nothing to the next sums), so a round is
    two edge joins; the other vertices get 0 at the end. The run stops when a batch
    changes no normalized hub score by more than ``tol``.
    """
    spark = _spark(graph.vertices)
    store = scratch_path(spark, "hits-normalized")
    ids = graph.vertices.select("vid")
    hub = _write_round(ids.withColumn("hub", F.lit(1.0)), store, 0)
    hub = _write_round(_unit(hub, "hub"), store, 1)
    rounds, k = 0, 1
    while rounds < max_rounds:
        h = hub
        for _ in range(min(batch, max_rounds - rounds)):
            a = _authority_sums(graph, h).withColumnRenamed("a", "authority")
            h = _hub_sums(graph, a).withColumnRenamed("h", "hub")
            rounds += 1
        k += 1
        new = _write_round(_unit(h, "hub"), store, k)
        delta = (
            new.alias("n").join(hub.alias("o"), "vid", "full")
            .agg(F.max(F.abs(F.coalesce("n.hub", F.lit(0.0)) - F.coalesce("o.hub", F.lit(0.0)))).alias("d"))
            .first()["d"]
        )
        hub = new
        if delta is None or delta <= tol:
            break
    auth = _unit(_authority_sums(graph, hub).withColumnRenamed("a", "authority"), "authority")
    scores = ids.join(auth, "vid", "left").join(hub, "vid", "left").select(
        "vid",
        F.coalesce("authority", F.lit(0.0)).alias("authority"),
        F.coalesce("hub", F.lit(0.0)).alias("hub"),
    )
    return _write_round(scores, store, k + 1), rounds


# ------------------------------------------------------------------------ reports


def with_urls(graph: IndexedGraph, state: DataFrame, *cols: str) -> DataFrame:
    """Attach url and the given vertex columns to a vid-keyed state."""
    return state.join(graph.vertices.select("vid", "url", *cols), "vid")
