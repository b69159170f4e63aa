"""Field lineage as graph operators on edge tables.

A node is (model, stage, field); stage is a stage of the model or a raw extract
name. Edges lead from a derived field to the field it reads. Graph walks are
iterated frontier joins: each round joins the frontier to the edges, drops nodes
already reached (``left_anti``) and checkpoints the result to the shared
checkpoint folder, so lineage stays short however deep the graph is. The loop
ends when the frontier is empty; only that emptiness test reaches the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loanbook.session import checkpoint_dir

EDGE_COLUMNS = ["model", "cte", "field_name", "source_cte", "source_field"]


def _fix(df: DataFrame) -> DataFrame:
    """Materialise an iteration's result in the shared checkpoint folder."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def raw_fields(catalog: DataFrame) -> DataFrame:
    """(stage, field) of every raw extract column documented in any catalog snapshot."""
    return catalog.where(F.col("section") == "sources") \
        .select(F.col("node").alias("stage"), F.col("column_name").alias("field")).distinct()


def stage_fields(projections: DataFrame, catalog: DataFrame) -> DataFrame:
    """(model, stage, field) for every field a stage exposes: its explicit fields plus, through each
    wildcard, every field of the source stage or raw extract, to a fixed point."""
    proj = projections.select(*EDGE_COLUMNS).distinct()
    explicit = proj.where(F.col("field_name") != "*").select("model", F.col("cte").alias("stage"),
                                                            F.col("field_name").alias("field")).distinct()
    wild = proj.where((F.col("field_name") == "*") & F.col("source_cte").isNotNull()) \
        .select("model", F.col("cte").alias("stage"), F.col("source_cte").alias("src")).distinct()
    raw = raw_fields(catalog).withColumnRenamed("stage", "src")
    from_raw = wild.join(raw, "src").select("model", "stage", "field")
    known = _fix(explicit.unionByName(from_raw).distinct())
    frontier = known
    while True:
        step = wild.join(frontier.withColumnRenamed("stage", "src"), ["model", "src"]) \
            .select("model", "stage", "field").distinct()
        new = _fix(step.join(known, ["model", "stage", "field"], "left_anti"))
        if new.isEmpty():
            return known
        known = _fix(known.unionByName(new))
        frontier = new


def lineage_edges(projections: DataFrame, catalog: DataFrame) -> DataFrame:
    """Field-level edges: each explicit declaration as declared, plus (M, s, f, X, f) for every field f that a
    wildcard of stage s draws from X and that s does not declare explicitly."""
    proj = projections.select(*EDGE_COLUMNS).distinct()
    explicit = proj.where(F.col("field_name") != "*")
    declared = explicit.select("model", "cte", "field_name").distinct()
    wild = proj.where((F.col("field_name") == "*") & F.col("source_cte").isNotNull()) \
        .select("model", "cte", "source_cte").distinct()
    # Fields of a wildcard's source: an earlier stage's fields, or a raw extract's documented columns.
    raw = raw_fields(catalog).withColumnRenamed("stage", "source_cte")
    raw_of_model = wild.select("model", "source_cte").distinct().join(raw, "source_cte") \
        .select("model", "source_cte", "field")
    fields = stage_fields(projections, catalog).withColumnRenamed("stage", "source_cte").unionByName(raw_of_model)
    expanded = wild.join(fields, ["model", "source_cte"]) \
        .select("model", "cte", F.col("field").alias("field_name"), "source_cte", F.col("field").alias("source_field"))
    expanded = expanded.join(declared, ["model", "cte", "field_name"], "left_anti")
    return explicit.unionByName(expanded.select(*EDGE_COLUMNS)).distinct()


def _graph(edges: DataFrame) -> DataFrame:
    """(model, tstage, tfield, sstage, sfield) without constants and self-edges."""
    e = edges.where(F.col("source_cte").isNotNull() & F.col("source_field").isNotNull())
    e = e.where(~((F.col("cte") == F.col("source_cte")) & (F.col("field_name") == F.col("source_field"))))
    return e.select("model", F.col("cte").alias("tstage"), F.col("field_name").alias("tfield"),
                    F.col("source_cte").alias("sstage"), F.col("source_field").alias("sfield")).distinct()


def reachable(starts: DataFrame, step: DataFrame) -> DataFrame:
    """Shortest distances by breadth-first frontier joins.

    starts(origin..., model, stage, field); step(model, stage, field, nstage, nfield).
    Returns the start columns plus (stage, field) of every node reachable in one or
    more steps, with the fewest steps as ``distance``; cycles end because reached
    nodes are never revisited.
    """
    origin = [c for c in starts.columns if c not in ("model", "stage", "field")]
    key = [*origin, "model", "stage", "field"]
    frontier = starts.select(*origin, "model", "stage", "field")
    reached = None
    d = 0
    while True:
        d += 1
        nxt = frontier.join(step, ["model", "stage", "field"]) \
            .select(*origin, "model", F.col("nstage").alias("stage"), F.col("nfield").alias("field")).distinct()
        if reached is not None:
            nxt = nxt.join(reached.select(*key), key, "left_anti")
        nxt = _fix(nxt.withColumn("distance", F.lit(d)))
        if nxt.isEmpty():
            break
        reached = nxt if reached is None else _fix(reached.unionByName(nxt))
        frontier = nxt.drop("distance")
    if reached is None:
        return starts.select(*origin, "model", "stage", "field").withColumn("distance", F.lit(0)).limit(0)
    return reached


def upstream(edges: DataFrame, targets: DataFrame) -> DataFrame:
    """targets(model, stage, field) -> every node each target depends on, with the shortest distance.
    Output: model, target_field, source_stage, source_field, distance."""
    g = _graph(edges)
    step = g.select("model", F.col("tstage").alias("stage"), F.col("tfield").alias("field"),
                    F.col("sstage").alias("nstage"), F.col("sfield").alias("nfield"))
    starts = targets.select(F.col("field").alias("target_field"), "model", "stage", "field")
    r = reachable(starts, step)
    return r.select("model", "target_field", F.col("stage").alias("source_stage"), F.col("field").alias("source_field"),
                    F.col("distance").cast("int"))


def downstream(edges: DataFrame, raw_stages: DataFrame) -> DataFrame:
    """Every model field affected by each raw extract column, over reversed edges.
    raw_stages(stage) names the raw extracts. Output: raw_table, raw_field, model, stage, field, distance."""
    g = _graph(edges)
    step = g.select("model", F.col("sstage").alias("stage"), F.col("sfield").alias("field"),
                    F.col("tstage").alias("nstage"), F.col("tfield").alias("nfield"))
    starts = g.join(raw_stages.select(F.col("stage").alias("sstage")), "sstage") \
        .select("model", F.col("sstage").alias("stage"), F.col("sfield").alias("field")).distinct() \
        .select(F.col("stage").alias("raw_table"), F.col("field").alias("raw_field"), "model", "stage", "field")
    r = reachable(starts, step)
    return r.select("raw_table", "raw_field", "model", "stage", "field", F.col("distance").cast("int"))


def stage_order(projections: DataFrame) -> DataFrame:
    """Longest-path depth of every stage node of every model, by iterated relaxation; nodes on or
    downstream of a cycle never settle and are reported with in_cycle and NULL depth."""
    proj = projections.where(F.col("source_cte").isNotNull() & (F.col("source_cte") != F.col("cte")))
    edges = _fix(proj.select("model", F.col("source_cte").alias("u"), F.col("cte").alias("v")).distinct())
    nodes = projections.select("model", F.col("cte").alias("node")).unionByName(
        projections.where(F.col("source_cte").isNotNull()).select("model", F.col("source_cte").alias("node"))).distinct()
    indeg = edges.groupBy("model", F.col("v").alias("node")).agg(F.count(F.lit(1)).alias("preds"))
    nodes = _fix(nodes.join(indeg, ["model", "node"], "left").fillna(0, ["preds"]))
    settled = _fix(nodes.where(F.col("preds") == 0).select("model", "node", F.lit(0).alias("depth")))
    while True:
        # A node settles once all its predecessors have: depth = 1 + max predecessor depth.
        cand = edges.join(settled.select("model", F.col("node").alias("u"), "depth"), ["model", "u"]) \
            .groupBy("model", F.col("v").alias("node")).agg(F.count(F.lit(1)).alias("done"),
                                                            F.max("depth").alias("d"))
        ready = cand.join(nodes, ["model", "node"]).where(F.col("done") == F.col("preds")) \
            .select("model", "node", (F.col("d") + 1).alias("depth"))
        new = _fix(ready.join(settled, ["model", "node"], "left_anti"))
        if new.isEmpty():
            break
        settled = _fix(settled.unionByName(new))
    out = nodes.join(settled, ["model", "node"], "left")
    return out.select("model", F.col("node").alias("stage"), F.col("depth").cast("int"),
                      F.col("depth").isNull().alias("in_cycle"))
