"""Lineage jobs over the declared field projections of the models and the documented raw extract columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.operators import lineage as lg
from loanbook.session import output_dir
from loanbook.sources import tables as tb


def _inputs(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    return tb.read_table(spark, root, "lineage_projections"), tb.read_table(spark, root, "catalog_columns")


def edges(spark: SparkSession, root: str) -> DataFrame:
    proj, cat = _inputs(spark, root)
    return lg.lineage_edges(proj, cat)


def lineage_edges(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Field-level lineage edges of every model, wildcards resolved; written as CSV with a header."""
    e = edges(spark, root)
    out = out or output_dir(spark, "lineage_edges")
    e.write.mode("overwrite").option("header", True).csv(out)
    return spark.read.option("header", True).schema(
        "model string, cte string, field_name string, source_cte string, source_field string").csv(out)


_FIELDS_CTE = """
proj AS (SELECT DISTINCT model, cte, field_name, source_cte, source_field FROM lineage_projections),
raw AS (SELECT DISTINCT node AS stage, column_name AS field FROM catalog_columns WHERE section = 'sources'),
wild AS (SELECT DISTINCT model, cte AS stage, source_cte AS src FROM proj WHERE field_name = '*' AND source_cte IS NOT NULL),
fields(model, stage, field) AS (
    SELECT model, cte, field_name FROM proj WHERE field_name <> '*'
    UNION SELECT w.model, w.stage, r.field FROM wild w JOIN raw r ON w.src = r.stage
    UNION SELECT w.model, w.stage, f.field FROM wild w JOIN fields f ON f.model = w.model AND f.stage = w.src),
srcfields AS (SELECT model, stage, field FROM fields
              UNION SELECT DISTINCT w.model, r.stage, r.field FROM wild w JOIN raw r ON w.src = r.stage),
edges AS (
    SELECT * FROM proj WHERE field_name <> '*'
    UNION
    SELECT w.model, w.stage AS cte, f.field AS field_name, w.src AS source_cte, f.field AS source_field
    FROM wild w JOIN srcfields f ON f.model = w.model AND f.stage = w.src
    WHERE NOT EXISTS (SELECT 1 FROM proj p WHERE p.model = w.model AND p.cte = w.stage AND p.field_name = f.field))
"""

LINEAGE_EDGES_SQL = "WITH RECURSIVE " + _FIELDS_CTE + "SELECT DISTINCT * FROM edges"


def upstream_fields(spark: SparkSession, root: str) -> DataFrame:
    """Every field each explicitly derived output field of a model's 'final' stage depends on, with the
    shortest distance."""
    proj, cat = _inputs(spark, root)
    e = lg.lineage_edges(proj, cat)
    targets = proj.where((F.col("cte") == "final") & (F.col("field_name") != "*")) \
        .select("model", F.col("cte").alias("stage"), F.col("field_name").alias("field")).distinct()
    return lg.upstream(e, targets)


_GRAPH_CTE = """,
g AS (SELECT DISTINCT model, cte AS ts, field_name AS tf, source_cte AS ss, source_field AS sf FROM edges
      WHERE source_cte IS NOT NULL AND source_field IS NOT NULL AND NOT (cte = source_cte AND field_name = source_field))
"""

UPSTREAM_FIELDS_SQL = "WITH RECURSIVE " + _FIELDS_CTE + _GRAPH_CTE + """,
tg AS (SELECT DISTINCT model, field_name AS target_field FROM lineage_projections WHERE cte = 'final' AND field_name <> '*'),
walk(model, target_field, stage, field, distance) USING KEY (model, target_field, stage, field) AS (
    SELECT g.model, tg.target_field, g.ss, g.sf, 1 FROM tg JOIN g ON g.model = tg.model AND g.ts = 'final' AND g.tf = tg.target_field
    UNION
    SELECT w.model, w.target_field, g.ss, g.sf, w.distance + 1 FROM walk w
    JOIN g ON g.model = w.model AND g.ts = w.stage AND g.tf = w.field
    WHERE NOT EXISTS (FROM recurring.walk r WHERE r.model = w.model AND r.target_field = w.target_field
                      AND r.stage = g.ss AND r.field = g.sf))
SELECT model, target_field, stage AS source_stage, field AS source_field, CAST(min(distance) AS INTEGER) AS distance
FROM walk GROUP BY 1, 2, 3, 4
"""


def downstream_impact(spark: SparkSession, root: str) -> DataFrame:
    """Every model field affected by a change to each raw extract column, with the shortest distance."""
    proj, cat = _inputs(spark, root)
    e = lg.lineage_edges(proj, cat)
    raw = lg.raw_fields(cat).select("stage").distinct()
    return lg.downstream(e, raw)


DOWNSTREAM_IMPACT_SQL = "WITH RECURSIVE " + _FIELDS_CTE + _GRAPH_CTE + """,
walk(raw_table, raw_field, model, stage, field, distance) USING KEY (raw_table, raw_field, model, stage, field) AS (
    SELECT g.ss, g.sf, g.model, g.ts, g.tf, 1 FROM g WHERE g.ss IN (SELECT stage FROM raw)
    UNION
    SELECT w.raw_table, w.raw_field, w.model, g.ts, g.tf, w.distance + 1 FROM walk w
    JOIN g ON g.model = w.model AND g.ss = w.stage AND g.sf = w.field
    WHERE NOT EXISTS (FROM recurring.walk r WHERE r.raw_table = w.raw_table AND r.raw_field = w.raw_field
                      AND r.model = g.model AND r.stage = g.ts AND r.field = g.tf))
SELECT raw_table, raw_field, model, stage, field, CAST(min(distance) AS INTEGER) AS distance FROM walk GROUP BY 1, 2, 3, 4, 5
"""


def model_stage_order(spark: SparkSession, root: str) -> DataFrame:
    """Topological depth of every stage of every model (longest path), with stages caught in cycles."""
    return lg.stage_order(tb.read_table(spark, root, "lineage_projections"))
