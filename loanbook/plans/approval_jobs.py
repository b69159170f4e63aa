"""The three approval ledgers (code, data checks, documentation checks): recording decisions, the trail of what was
decided against which baseline, and the test whether documentation needs approval again."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from loanbook.operators.quality import catalog_contents, digest_sums
from loanbook.plans.quality_jobs import CODE_DRIFT_SQL, append_new, code_drift_result
from loanbook.session import output_dir
from loanbook.sources import tables as tb

CHECKS = {"data": ("data_attestations", "extract_run", "manifest_hash"), "docs": ("docs_baselines", "snapshot", "docs_hash")}


def is_approved() -> F.Column:
    return (F.col("status") == "APPROVED") & F.col("approved_at").isNotNull()


def ledger(spark: SparkSession, root: str, name: str, approvals: str | None = None) -> DataFrame:
    """An approval ledger, with the decisions recorded under the folder ``approvals`` if one is given."""
    schema = tb.SCHEMAS[name]
    given = tb.read_table(spark, root, name).select(*schema.names)
    more = tb.read_if_written(spark, f"{approvals}/{name}", schema) if approvals else None
    return given if more is None else given.unionByName(more)


def record_data_and_docs_approvals(spark: SparkSession, root: str, approver: str | None = None, approved_at=None,
                                   data_run: str | None = None, docs_run: str | None = None,
                                   out: str | None = None) -> DataFrame:
    """Approve the newest undecided data check and documentation check, or the given ones, and return the new rows.

    Delivered ledgers are never rewritten: approvals are appended to ``<out>/data_attestations`` and
    ``<out>/docs_baselines``, in the ledgers' own columns, and count as decisions from then on. A check that has any
    row other than PENDING is decided, so approving it again adds nothing. Approver and time default to the user
    of the Spark session and the present time.
    """
    out = out or output_dir(spark, "approvals")
    approver, approved_at = approver or spark.sparkContext.sparkUser(), approved_at or datetime.now()
    added = []
    for (kind, (name, subject, digest)), wanted in zip(CHECKS.items(), (data_run, docs_run)):
        rows = ledger(spark, root, name, out)
        undecided = rows.groupBy("run_id").agg(F.every(F.col("status").eqNullSafe(F.lit("PENDING"))).alias("open")).where("open")
        if wanted is not None:
            undecided = undecided.where(F.col("run_id") == wanted)
        newest = undecided.agg(F.max("run_id").alias("run_id"))
        decided = rows.join(newest, "run_id", "left_semi").select("run_id", subject, digest).distinct().select(
            "*", F.lit("APPROVED").alias("status"), F.lit(approver).alias("approved_by"),
            F.lit(approved_at).cast("timestamp").alias("approved_at"))
        added.append(append_new(spark, decided, f"{out}/{name}").select(
            F.lit(kind).alias("kind"), "run_id", F.col(subject).alias("subject"), F.col(digest).alias("content_hash"),
            "status", "approved_by", "approved_at"))
    return added[0].unionByName(added[1])


def governance_audit_trail(spark: SparkSession, root: str, approvals: str | None = None) -> DataFrame:
    """Every code, data and documentation run with its decision, the approved run it was judged against, and
    whether its content differs from that one's. Undecided runs are held against the latest approval.

    The baseline is found day by day: the last approval of earlier days comes from one row per day, that of the same
    day from a window over the day, so no ledger is sorted in one task.
    """
    items = [ledger(spark, root, "code_ledger", approvals).withColumn("item", F.struct("file_path", "file_hash"))]
    items += [ledger(spark, root, name, approvals).withColumn("item", F.struct(F.col(digest).alias("hash")))
              for name, _, digest in CHECKS.values()]
    rows = None
    for kind, df in zip(("code", *CHECKS), items):
        df = df.select(F.lit(kind).alias("kind"), "run_id", F.sha2(F.to_json("item"), 256).alias("item"), "status",
                       "approved_by", "approved_at")
        rows = df if rows is None else rows.unionByName(df)
    run = ["kind", "run_id"]
    decision = F.max(F.when(F.col("approved_at").isNotNull(), F.struct("approved_at", "status", "approved_by")))
    per_item = rows.groupBy(*run, "item").agg(decision.alias("d"))
    runs = per_item.groupBy(*run).agg(F.max("d").alias("d"), digest_sums(F.col("item")).alias("content")).select(
        *run, F.when(F.col("d").isNull(), "PENDING").otherwise(F.col("d.status")).alias("status"), "d.approved_by",
        "d.approved_at", "content")

    base = F.when(is_approved(), F.struct("approved_at", "run_id", "content"))
    dated = runs.where(F.col("approved_at").isNotNull()).withColumn("day", F.to_date("approved_at"))
    before = W.partitionBy("kind").orderBy("day").rowsBetween(W.unboundedPreceding, -1)
    days = dated.groupBy("kind", "day").agg(F.max(base).alias("last")).select("kind", "day", F.max("last").over(before).alias("earlier"))
    within = W.partitionBy("kind", "day").orderBy(F.unix_micros("approved_at")).rangeBetween(W.unboundedPreceding, -1)
    decided = dated.withColumn("today", F.max(base).over(within)).join(days, ["kind", "day"]) \
        .withColumn("base", F.coalesce("today", "earlier"))
    latest = runs.groupBy("kind").agg(F.max(base).alias("base"))
    undecided = runs.where(F.col("approved_at").isNull()).join(latest, "kind")
    columns = [*run, "status", "approved_by", "approved_at", F.col("base.run_id").alias("baseline_run_id"),
               (~F.col("content").eqNullSafe(F.col("base.content"))).alias("changed")]
    return decided.select(*columns).unionByName(undecided.select(*columns))


GOVERNANCE_AUDIT_TRAIL_SQL = """
WITH rows AS (
    SELECT 'code' AS kind, run_id, concat(file_path, chr(0), file_hash) AS item, status, approved_by, approved_at FROM code_ledger
    UNION ALL SELECT 'data', run_id, manifest_hash, status, approved_by, approved_at FROM data_attestations
    UNION ALL SELECT 'docs', run_id, docs_hash, status, approved_by, approved_at FROM docs_baselines),
content AS (SELECT kind, run_id, list_sort(list(DISTINCT item)) AS items FROM rows GROUP BY kind, run_id),
decision AS (SELECT kind, run_id, status, approved_by, approved_at FROM rows WHERE approved_at IS NOT NULL
             QUALIFY row_number() OVER (PARTITION BY kind, run_id
                                        ORDER BY approved_at DESC, status DESC, approved_by DESC NULLS LAST) = 1),
runs AS (SELECT kind, run_id, items, coalesce(status, 'PENDING') AS status, approved_by, approved_at
         FROM content LEFT JOIN decision USING (kind, run_id)),
judged AS (SELECT r.*, b.run_id AS baseline_run_id, b.items AS base_items FROM runs r LEFT JOIN runs b
           ON b.kind = r.kind AND b.status = 'APPROVED' AND b.approved_at IS NOT NULL
              AND (r.approved_at IS NULL OR b.approved_at < r.approved_at)
           QUALIFY row_number() OVER (PARTITION BY r.kind, r.run_id ORDER BY b.approved_at DESC NULLS LAST, b.run_id DESC) = 1)
SELECT kind, run_id, status, approved_by, approved_at, baseline_run_id, items IS DISTINCT FROM base_items AS changed FROM judged
"""


def docs_drift_gate(spark: SparkSession, root: str, code_changed: bool | None = None, approvals: str | None = None,
                    out: str | None = None) -> DataFrame:
    """Whether each documentation snapshot needs approval: it differs from the approved one, and the code changed.

    ``code_changed`` is judged from the code ledger unless given. Without any approval every node counts as
    changed. The verdicts are saved as JSON for the approval step and read back.
    """
    if code_changed is None:
        code_changed = not code_drift_result(ledger(spark, root, "code_ledger", approvals)).isEmpty()
    approved = ledger(spark, root, "docs_baselines", approvals).where(is_approved()).agg(
        F.max(F.struct("approved_at", "run_id", "snapshot")).alias("a")).select(F.col("a.snapshot").alias("baseline_snapshot"))
    nodes = catalog_contents(tb.read_table(spark, root, "catalog_columns"))
    base = nodes.join(approved, F.col("snapshot") == F.col("baseline_snapshot")).select("node", F.col("content").alias("old"))
    seen = nodes.join(base, "node", "left").groupBy("snapshot").agg(
        F.count_if(~F.col("content").eqNullSafe(F.col("old"))).alias("differ"), F.count("old").alias("shared"))
    gone = base.agg(F.count(F.lit(1))).scalar() - F.col("shared")
    verdicts = seen.select(
        "snapshot", approved.scalar().alias("baseline_snapshot"), F.lit(code_changed).alias("code_changed"),
        (F.col("differ") + gone).alias("changed_nodes")).withColumn("bootstrap", F.col("baseline_snapshot").isNull())
    verdicts = verdicts.select("snapshot", "baseline_snapshot", "bootstrap", "code_changed", "changed_nodes", (
        F.col("code_changed") & (F.col("bootstrap") | (F.col("changed_nodes") > 0))).alias("has_drift"))
    out = out or output_dir(spark, "docs_drift_gate")
    verdicts.write.mode("overwrite").json(out)
    return spark.read.schema(verdicts.schema).json(out)


DOCS_DRIFT_GATE_SQL = """
WITH base AS (SELECT snapshot FROM docs_baselines WHERE status = 'APPROVED' AND approved_at IS NOT NULL
              ORDER BY approved_at DESC, run_id DESC, snapshot DESC LIMIT 1),
nodes AS (SELECT snapshot, node, concat_ws(chr(1), max(node_description) FILTER (WHERE node_description NOT IN ('', ' ')),
                 string_agg(DISTINCT column_name || chr(2) || description, chr(3) ORDER BY column_name || chr(2) || description)
                 FILTER (WHERE description NOT IN ('', ' '))) AS content
          FROM catalog_columns GROUP BY snapshot, node),
pairs AS (SELECT s.snapshot, n.node FROM (SELECT DISTINCT snapshot FROM nodes) s,
                 (SELECT DISTINCT node FROM nodes) n),
c AS (SELECT p.snapshot, count(*) FILTER (WHERE a.content IS DISTINCT FROM b.content) AS changed_nodes
      FROM pairs p LEFT JOIN nodes a ON a.snapshot = p.snapshot AND a.node = p.node
      LEFT JOIN nodes b ON b.snapshot = (SELECT snapshot FROM base) AND b.node = p.node GROUP BY p.snapshot),
code AS (SELECT count(*) > 0 AS code_changed FROM (""" + CODE_DRIFT_SQL + """))
SELECT snapshot, (SELECT snapshot FROM base) AS baseline_snapshot, (SELECT count(*) FROM base) = 0 AS bootstrap,
       code_changed, changed_nodes, code_changed AND ((SELECT count(*) FROM base) = 0 OR changed_nodes > 0) AS has_drift
FROM c, code
"""
