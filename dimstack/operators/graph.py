"""Property-graph tables and graph algorithms over group memberships.

Vertices are ``(identifier, type, properties)``, edges ``(subject_identifier,
subject_type, object_identifier, object_type, edge_type, properties)``, with
properties as JSON text.

Co-appearance graphs (players in games, actors in films) are kept as the
bipartite membership table ``(member, group)``. Components, hop distances
and PageRank run on it directly, so no job ever materialises all pairs within
a group; only :func:`member_pairs`, whose output *is* the pairs, does.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimstack.functions.columns import json_object
from dimstack.sources.warehouse import new_run_dir, shared_root


def vertices(df: DataFrame, identifier: Column, vertex_type: str, **props: Column) -> DataFrame:
    """Vertex rows: the id as text, a constant type and a JSON object of ``props``."""
    return df.select(identifier.cast("string").alias("identifier"), F.lit(vertex_type).alias("type"),
                     json_object(**props).alias("properties"))


def edges(df: DataFrame, subject: Column, subject_type: str, obj: Column, object_type: str,
          edge_type: str | Column, **props: Column) -> DataFrame:
    """Edge rows with ids as text and a JSON object of ``props``."""
    et = F.lit(edge_type) if isinstance(edge_type, str) else edge_type
    return df.select(subject.cast("string").alias("subject_identifier"),
                     F.lit(subject_type).alias("subject_type"),
                     obj.cast("string").alias("object_identifier"),
                     F.lit(object_type).alias("object_type"), et.alias("edge_type"),
                     json_object(**props).alias("properties"))


def member_pairs(df: DataFrame, group: str, member: str, a: str, b: str, aggs: Sequence[Column],
                 carry: Sequence[str] = (), condition: Column | None = None,
                 group_by: Sequence[Column] = ()) -> DataFrame:
    """Aggregates over pairs of different members of one group, ``a`` < ``b``.

    An equi-join of the memberships with themselves on ``group`` plus the
    residual ``a < b`` (or ``condition``), then one aggregation per pair. The
    carried columns appear as ``_l_<col>`` and ``_r_<col>``. A group of n
    members yields n(n-1)/2 pairs; adaptive execution splits a skewed group's
    join partition across tasks.
    """
    left = df.select(F.col(group).alias("_g"), F.col(member).alias("_l"),
                     *[F.col(c).alias(f"_l_{c}") for c in carry])
    right = df.select(F.col(group).alias("_g"), F.col(member).alias("_r"),
                      *[F.col(c).alias(f"_r_{c}") for c in carry])
    cond = (left["_g"] == right["_g"])
    cond = cond & (condition if condition is not None else (left["_l"] < right["_r"]))
    pairs = left.join(right, cond).select(left["_g"].alias(group), "_l", "_r",
                                          *[f"_l_{c}" for c in carry], *[f"_r_{c}" for c in carry])
    return (pairs.groupBy(F.col("_l").alias(a), F.col("_r").alias(b), *group_by).agg(*aggs))


def bipartite_components(memberships: DataFrame) -> DataFrame:
    """Connected components of members linked through shared groups.

    ``memberships`` has columns ``member`` and ``group`` (distinct pairs; a
    member with a null group is alone). Each round gives every group the
    smallest label of its members and every member the smallest label of its
    groups, then jumps each label to its own label's label, which roughly
    halves the remaining distance. Labels are checkpointed every round, so
    the plan never grows. Returns ``member, component, component_size``:
    the component is the smallest member id reachable.
    """
    shared_root(memberships.sparkSession)
    m = memberships.select("member", "group").where(F.col("member").isNotNull()).distinct()
    m = m.persist(StorageLevel.MEMORY_AND_DISK)
    edges_ = m.where(F.col("group").isNotNull())
    labels = m.select("member").distinct().withColumn("label", F.col("member")).checkpoint()
    while True:
        group_min = (edges_.join(labels, "member").groupBy("group").agg(F.min("label").alias("glabel")))
        member_min = edges_.join(group_min, "group").groupBy("member").agg(F.min("glabel").alias("mlabel"))
        step = (labels.join(member_min, "member", "left")
                .select("member", F.least("label", F.coalesce("mlabel", "label")).alias("label"), "label"
                        ).toDF("member", "new", "old"))
        jumped = (step.alias("s").join(step.select(F.col("member").alias("_m"), F.col("new").alias("_n")).alias("j"),
                                       F.col("s.new") == F.col("j._m"), "left")
                  .select("member", F.least("new", F.coalesce("_n", "new")).alias("label"), "old"))
        jumped = jumped.checkpoint()
        changed = jumped.where(F.col("label") != F.col("old")).limit(1).count()
        labels = jumped.select("member", "label")
        if changed == 0:
            break
    m.unpersist()
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "label").select("member", F.col("label").alias("component"), "component_size")


def bipartite_hops(memberships: DataFrame, source: Column | object) -> DataFrame:
    """Fewest groups linking each member to ``source`` (breadth-first, level by level).

    One hop is two members sharing a group. Unreachable members are absent.
    Returns ``member, hops``. Each level is written once, beside the others. What
    a level reaches lies at most one level before it, so only the last two levels
    and the groups of the last one have to be kept out of the next.
    """
    m = memberships.select("member", "group").where(F.col("member").isNotNull() & F.col("group").isNotNull()).distinct()
    m = m.persist(StorageLevel.MEMORY_AND_DISK)
    spark = memberships.sparkSession
    folder = new_run_dir(spark, "hops")

    def written(members: DataFrame, level: int) -> DataFrame:
        members.select("member").write.mode("overwrite").parquet(f"{folder}/hops={level}")
        return spark.read.schema(members.select("member").schema).parquet(f"{folder}/hops={level}")

    frontier = written(spark.range(1).select(F.lit(source).alias("member")), 0)
    before, groups, level = frontier, None, 0
    while frontier.limit(1).count():
        level += 1
        touched = m.join(frontier, "member").select("group").distinct()
        groups = (touched if groups is None else touched.join(groups, "group", "left_anti")).checkpoint()
        found = m.join(groups, "group").select("member").distinct()
        before, frontier = frontier, written(
            found.join(frontier, "member", "left_anti").join(before, "member", "left_anti"), level)
    m.unpersist()
    kind = frontier.schema["member"].dataType.simpleString()
    return spark.read.schema(f"member {kind}, hops int").parquet(folder)


def weighted_pagerank(memberships: DataFrame, damping: float = 0.85, tol: float = 1e-5) -> DataFrame:
    """PageRank over the co-membership graph weighted by shared groups.

    Weight w(a, b) is the number of groups holding both a != b. The update
    r'(v) = (1-d)/N + d (sum_u r(u) w(u,v)/W(u) + D/N), D being the rank of
    members without any neighbour (known from their number alone), is computed per group: a group's members
    send r(u)/W(u) to the group sum, and each member receives the sums of its
    groups minus its own share. No pair is ever formed.

    Iterates until every rank is within a relative ``tol`` of the fixed point.
    As w is symmetric, a step never makes the largest change per weight,
    max |r'(v) - r(v)| / W(v), more than d times what it was. What is still to
    come of r(v) is then at most W(v) d/(1-d) times that change. So the number
    of iterations doesn't depend on how many members there are.

    Every iteration checkpoints the new ranks (one row per member), so each
    step's plan is the same few joins over stored tables; one aggregate over
    the stored ranks says how far it is from the end.
    """
    shared_root(memberships.sparkSession)
    m = memberships.select("member", "group").where(F.col("member").isNotNull()).distinct()
    sizes = m.where(F.col("group").isNotNull()).groupBy("group").agg(F.count(F.lit(1)).alias("_gs"))
    mg = m.where(F.col("group").isNotNull()).join(sizes, "group")
    deg = mg.groupBy("member").agg(F.sum(F.col("_gs") - 1).alias("W"), F.count(F.lit(1)).alias("k"))
    members = m.select("member").distinct()
    info = members.join(deg, "member", "left").fillna({"W": 0, "k": 0}).checkpoint()
    n, isolated, total = info.agg(F.count(F.lit(1)), F.count_if(F.col("W") == 0), F.sum("W")).first()
    d = damping
    base = (1 - d) / (n - d * isolated)  # (1-d)/N + d D/N, which is all that a member without neighbours has
    mg_w = mg.join(info.where(F.col("W") > 0).select("member", "W"), "member").select("member", "group")
    # The membership table is stored twice, hash-partitioned once by member and
    # once by group; both joins of an iteration then keep it in place and only
    # the per-member and per-group sums move.
    by_member = mg_w.repartition("member").checkpoint()
    by_group = mg_w.repartition("group").checkpoint()
    even = F.when(F.col("W") > 0, F.lit(base / (1 - d))).otherwise(F.lit(base))  # right for each connected part as a whole
    rank = info.select("member", "W", "k", even.alias("rank")).checkpoint()
    while total:
        share = rank.where(F.col("W") > 0).select("member", (F.col("rank") / F.col("W")).alias("share"))
        gsum = by_member.join(share, "member").groupBy("group").agg(F.sum("share").alias("gs"))
        recv = by_group.join(gsum, "group").groupBy("member").agg(F.sum("gs").alias("recv"))
        own = F.col("k") * F.col("rank") / F.col("W")
        new = (rank.join(recv, "member", "left")
               .select("member", "W", "k", "rank",
                       (F.lit(base) + F.when(F.col("W") > 0, F.lit(d) * (F.col("recv") - own)).otherwise(0.0)).alias("new_rank"))
               .checkpoint())
        linked = new.where(F.col("W") > 0)
        change, weight = linked.agg(F.max(F.abs(F.col("new_rank") - F.col("rank")) / F.col("W")),
                                    F.max(F.col("W") / F.col("new_rank"))).first()
        rank = new.select("member", "W", "k", F.col("new_rank").alias("rank"))
        if change * weight * d / (1 - d) < tol:
            break
    return rank.select("member", "rank")
