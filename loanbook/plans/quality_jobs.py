"""Data-quality, drift and governance jobs: portfolio validation, manifests, fingerprints, row and field
drift, the data drift report, code snapshots and drift against the approved baseline, approvals, catalog
documentation drift and the governance cycle that chains them."""

from __future__ import annotations

import json
import uuid
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.operators import quality as qa
from loanbook.plans import sqltext as q
from loanbook.session import output_dir
from loanbook.sources import tables as tb


def validate_portfolio(spark: SparkSession, root: str, allow_business_gt_80: bool = False,
                       strict: bool = False) -> DataFrame:
    """The loan book's business rules per run: LVR within [0, 1.5] and business loans not above 80%."""
    loans = tb.loans(spark, root, columns=["RunTimestamp", "AccountID", "AccountType", "AccountBalance", "MarketValue"])
    return qa.validate_portfolio(loans, allow_business_gt_80, strict)


VALIDATE_PORTFOLIO_SQL = f"""
WITH l AS (SELECT *, {q.LVR} AS LVR FROM {q.LOANS}),
c AS (SELECT RunTimestamp, count(*) FILTER (WHERE LVR < 0 OR LVR > 1.5) AS a,
             count(*) FILTER (WHERE AccountType = 'Business Loan' AND LVR > 0.80) AS b FROM l GROUP BY RunTimestamp)
SELECT RunTimestamp, 'lvr_out_of_range' AS rule, a AS violations, a = 0 AS passed FROM c
UNION ALL SELECT RunTimestamp, 'business_lvr_above_80', b, b = 0 FROM c
"""


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def manifests(spark: SparkSession, root: str) -> DataFrame:
    return _union([qa.field_manifest(tb.read_table(spark, root, t), t) for t in tb.EXTRACT_TABLES])


_MANIFEST = ("table_name string, RunTimestamp string, field_name string, data_type string, null_count long, "
             "row_count long, field_count int")


def stored_manifests(spark: SparkSession, root: str, store: str) -> DataFrame:
    """Manifests of all delivered runs, kept in a table at ``store`` from one call to the next.

    Only runs that the store lacks, or holds with another number of rows, are scanned and replace what was stored of
    them. Of the other runs just the run stamps are read, to count their rows. Runs no longer delivered stay stored
    but are not returned. Only the row counts per table and run reach the driver.
    """
    delivered = {(r.table_name, r.RunTimestamp): r.rows for r in _row_counts(spark, root).collect()}
    stored = tb.read_if_written(spark, store, _MANIFEST)
    known = stored.select("table_name", "RunTimestamp", "row_count").distinct().collect() if stored is not None else []
    missing = delivered.items() - {((r.table_name, r.RunTimestamp), r.row_count) for r in known}
    new = []
    for table in sorted({table for (table, _), _ in missing}):
        runs = sorted(run for (name, run), _ in missing if name == table)
        new.append(qa.field_manifest(tb.read_table(spark, root, table).where(F.col("RunTimestamp").isin(runs)), table))
    if new:
        _union(new).write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
            .partitionBy("RunTimestamp", "table_name").parquet(store)
    runs = spark.createDataFrame(list(delivered), "table_name string, RunTimestamp string")
    found = tb.read_if_written(spark, store, _MANIFEST)
    return (spark.createDataFrame([], _MANIFEST) if found is None else found).join(runs, runs.columns, "left_semi") \
        .select(*[part.split()[0] for part in _MANIFEST.split(", ")])


def field_manifest(spark: SparkSession, root: str) -> DataFrame:
    """Manifest of every extract per run: rows, fields and each field's type and NULL count."""
    return manifests(spark, root)


def table_fingerprint(spark: SparkSession, root: str) -> DataFrame:
    """Order-insensitive content fingerprint of each extract per run."""
    return _union([qa.table_fingerprint(tb.read_table(spark, root, t), t) for t in tb.EXTRACT_TABLES])


def _row_counts(spark: SparkSession, root: str) -> DataFrame:
    return _union([tb.read_table(spark, root, t).groupBy("RunTimestamp").count()
                   .select(F.lit(t).alias("table_name"), "RunTimestamp", F.col("count").alias("rows"))
                   for t in tb.EXTRACT_TABLES])


def row_count_drift(spark: SparkSession, root: str) -> DataFrame:
    """Each extract's row count against its previous run: stable, alert or block."""
    return qa.row_count_drift(_row_counts(spark, root))


ROW_COUNT_DRIFT_SQL = " UNION ALL ".join(
    f"""SELECT '{t}' AS table_name, RunTimestamp, baseline_run, baseline_rows, current_rows, variance,
       CASE WHEN variance > 0.20 THEN 'block' WHEN variance > 0.05 THEN 'alert' ELSE 'stable' END AS status
FROM (SELECT RunTimestamp, lag(RunTimestamp) OVER (ORDER BY RunTimestamp) AS baseline_run,
             lag(n) OVER (ORDER BY RunTimestamp) AS baseline_rows, n AS current_rows,
             abs(n - lag(n) OVER (ORDER BY RunTimestamp)) / greatest(lag(n) OVER (ORDER BY RunTimestamp), 1) AS variance
      FROM (SELECT RunTimestamp, count(*) AS n FROM {t} GROUP BY RunTimestamp)) WHERE baseline_run IS NOT NULL"""
    for t in tb.EXTRACT_TABLES)


def column_drift(spark: SparkSession, root: str) -> DataFrame:
    """Fields added, removed or newly holding NULLs against each extract's previous run."""
    return qa.column_drift(manifests(spark, root))


def data_drift_report(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Row-count and field drift of all extracts per run with the overall verdict and manifest hash; written
    as JSON per run, with the manifest hashes stored beside the runs for approval.

    The manifests stay in ``out``, so that a later report scans only the runs delivered since."""
    out = out or output_dir(spark, "data_drift")
    m = stored_manifests(spark, root, f"{out}/manifests")
    rows = m.select("table_name", "RunTimestamp", F.col("row_count").alias("rows")).distinct()
    report = qa.drift_report(qa.row_count_drift(rows), qa.column_drift(m), qa.manifest_hash(m))
    report.write.mode("overwrite").partitionBy("RunTimestamp").json(f"{out}/report")
    qa.manifest_hash(m).write.mode("overwrite").partitionBy("RunTimestamp").parquet(f"{out}/manifest_hashes")
    back = spark.read.json(f"{out}/report", schema="table_name string, issues array<string>, blocking boolean, "
                                                   "run_has_drift boolean, manifest_hash string, RunTimestamp string")
    return back.select(*report.columns)


def _ledger(spark: SparkSession, root: str) -> DataFrame:
    return tb.read_table(spark, root, "code_ledger")


def code_content_snapshot(spark: SparkSession, root: str) -> DataFrame:
    """SHA-256 of every code file in every ledger run, checked against the stored hash."""
    return qa.content_snapshot(_ledger(spark, root), ["run_id", "file_path"])


CODE_CONTENT_SNAPSHOT_SQL = """
SELECT DISTINCT run_id, file_path, sha256(file_content) AS content_hash,
       coalesce(lower(sha256(file_content)) = lower(file_hash), false) AS hash_matches,
       CAST(octet_length(encode(file_content)) AS BIGINT) AS content_bytes
FROM code_ledger
"""


def _with_approvals(spark: SparkSession, root: str, approvals: str | None) -> DataFrame:
    """The ledger, with the approvals recorded at a path if one is given and written to."""
    ledger = _ledger(spark, root)
    more = tb.read_if_written(spark, approvals, tb.SCHEMAS["code_ledger"]) if approvals else None
    return ledger if more is None else ledger.unionByName(more)


def latest_approved_baseline(spark: SparkSession, root: str, approvals: str | None = None) -> DataFrame:
    """All files of the most recently approved code run, the baseline for code drift.

    ``approvals`` names a table that ``record_approval`` appends to, to count as well."""
    return qa.latest_approved(_with_approvals(spark, root, approvals))


LATEST_APPROVED_BASELINE_SQL = """
WITH best AS (SELECT run_id FROM code_ledger WHERE status = 'APPROVED' AND approved_at IS NOT NULL
              ORDER BY approved_at DESC, run_id DESC LIMIT 1)
SELECT DISTINCT ON (file_path) run_id, file_path, file_hash, approved_at
FROM code_ledger WHERE run_id IN (SELECT run_id FROM best)
"""


def code_drift_result(ledger: DataFrame, current_run: str | None = None) -> DataFrame:
    """Files added, modified or deleted in the newest (or given) run against the latest approved baseline."""
    runs = ledger.agg(F.max("run_id").alias("current_run"))
    if current_run is not None:
        runs = runs.select(F.lit(current_run).alias("current_run"))
    base_run = qa.latest_approved_run(ledger).select(F.col("run_id").alias("baseline_run"))
    hashed = ledger.dropDuplicates(["run_id", "file_path"]).select(
        "run_id", "file_path", F.sha2("file_content", 256).alias("hash"))
    cur = hashed.join(runs, hashed["run_id"] == runs["current_run"]).select("file_path", "hash")
    base = hashed.join(base_run, hashed["run_id"] == base_run["baseline_run"]).select("file_path", "hash")
    no_baseline = base_run.agg(F.count(F.lit(1)).alias("n"))
    same = runs.join(base_run, runs["current_run"] == base_run["baseline_run"], "inner").agg(
        F.count(F.lit(1)).alias("same"))
    drift = qa.content_drift(base, cur).drop("bootstrap")
    drift = drift.crossJoin(F.broadcast(no_baseline)).crossJoin(F.broadcast(same))
    drift = drift.where(F.col("same") == 0)
    return drift.select("file_path", "change", "baseline_hash", "current_hash", (F.col("n") == 0).alias("bootstrap"))


def code_drift(spark: SparkSession, root: str, current_run: str | None = None, out: str | None = None,
               approvals: str | None = None) -> DataFrame:
    """The newest submitted code run against the latest approved baseline; saved as JSON for the approval step.

    ``approvals`` names a table that ``record_approval`` appends to, to count as well."""
    result = code_drift_result(_with_approvals(spark, root, approvals), current_run)
    out = out or output_dir(spark, "code_drift")
    result.write.mode("overwrite").json(out)
    return spark.read.json(out, schema="file_path string, change string, baseline_hash string, "
                                       "current_hash string, bootstrap boolean")


CODE_DRIFT_SQL = """
WITH l AS (SELECT DISTINCT run_id, file_path, sha256(file_content) AS h FROM code_ledger),
cur_run AS (SELECT max(run_id) AS r FROM code_ledger),
base_run AS (SELECT run_id AS r FROM code_ledger WHERE status = 'APPROVED' AND approved_at IS NOT NULL
             ORDER BY approved_at DESC, run_id DESC LIMIT 1),
c AS (SELECT file_path, h FROM l WHERE run_id = (SELECT r FROM cur_run)),
b AS (SELECT file_path, h FROM l WHERE run_id = (SELECT r FROM base_run)),
j AS (SELECT coalesce(c.file_path, b.file_path) AS file_path,
             CASE WHEN b.h IS NULL THEN 'added' WHEN c.h IS NULL THEN 'deleted' WHEN b.h <> c.h THEN 'modified' END AS change,
             b.h AS baseline_hash, c.h AS current_hash
      FROM c FULL JOIN b ON c.file_path = b.file_path)
SELECT file_path, change, baseline_hash, current_hash, (SELECT count(*) FROM base_run) = 0 AS bootstrap
FROM j WHERE change IS NOT NULL
  AND (SELECT r FROM cur_run) IS DISTINCT FROM (SELECT r FROM base_run)
"""


def append_new(spark: SparkSession, rows: DataFrame, path: str) -> DataFrame:
    """Append the rows that the table at ``path`` does not hold yet, and return them."""
    existing = tb.read_if_written(spark, path, rows.schema)
    if existing is not None:
        same = [existing[c].eqNullSafe(rows[c]) for c in rows.columns]
        rows = rows.join(existing, same, "left_anti")
    staged = f"{output_dir(spark, 'approval_batches')}/{uuid.uuid4().hex}"
    rows.write.parquet(staged)
    rows = spark.read.schema(rows.schema).parquet(staged)
    rows.write.mode("append").parquet(path)
    return rows


def record_approval(spark: SparkSession, root: str, approver: str | None = None, approved_at=None,
                    run_id: str | None = None, ledger_out: str | None = None) -> DataFrame:
    """Append an approval of a submitted run to the approvals table and return the appended rows.

    ``run_id`` defaults to the greatest PENDING run, ``approver`` to the user of the Spark
    session and ``approved_at`` to the present time. Rows already recorded at ``ledger_out``
    (Parquet, append-only) are not appended again, so a repeated approval adds nothing.
    """
    ledger = _ledger(spark, root)
    rid = run_id or ledger.where(F.col("status") == "PENDING").agg(F.max("run_id")).first()[0]
    if rid is None:
        return spark.createDataFrame([], tb.SCHEMAS["code_ledger"])
    approver, approved_at = approver or spark.sparkContext.sparkUser(), approved_at or datetime.now()
    rows = qa.approval_rows(ledger, rid, approver, approved_at).select(*tb.SCHEMAS["code_ledger"].names)
    return append_new(spark, rows, ledger_out or output_dir(spark, "code_approvals"))


def catalog_docs_drift(spark: SparkSession, root: str) -> DataFrame:
    """Nodes whose documented content changed between consecutive catalog snapshots."""
    return qa.catalog_drift(tb.read_table(spark, root, "catalog_columns"))


CATALOG_DOCS_DRIFT_SQL = """
WITH cat AS (SELECT DISTINCT ON (snapshot, node, column_name) * FROM catalog_columns),
ord AS (SELECT snapshot, lead(snapshot) OVER (ORDER BY snapshot) AS nxt FROM (SELECT DISTINCT snapshot FROM cat)),
nodes AS (SELECT snapshot, node, max(CASE WHEN node_description IS NULL OR node_description IN ('', ' ') THEN NULL
                                          ELSE node_description END) AS nd FROM cat GROUP BY 1, 2),
pairs AS (SELECT snapshot, node, column_name, description AS d FROM cat
          WHERE description IS NOT NULL AND description NOT IN ('', ' ')),
bpairs AS (SELECT o.nxt AS snapshot, p.node, p.column_name, p.d AS bd FROM pairs p JOIN ord o ON p.snapshot = o.snapshot
           WHERE o.nxt IS NOT NULL),
diff AS (SELECT coalesce(a.snapshot, b.snapshot) AS snapshot, coalesce(a.node, b.node) AS node,
                (CASE WHEN a.d IS NOT NULL THEN 1 ELSE 0 END) + (CASE WHEN b.bd IS NOT NULL THEN 1 ELSE 0 END) AS n
         FROM pairs a FULL JOIN bpairs b ON a.snapshot = b.snapshot AND a.node = b.node AND a.column_name = b.column_name
         WHERE a.d IS DISTINCT FROM b.bd),
ch AS (SELECT snapshot, node, sum(n) AS c FROM diff GROUP BY 1, 2),
bnodes AS (SELECT o.nxt AS snapshot, n.node, n.nd AS bnd FROM nodes n JOIN ord o ON n.snapshot = o.snapshot WHERE o.nxt IS NOT NULL),
st AS (SELECT coalesce(a.snapshot, b.snapshot) AS snapshot, coalesce(a.node, b.node) AS node, a.node IS NOT NULL AS is_now,
              b.node IS NOT NULL AS was, a.nd, b.bnd FROM nodes a FULL JOIN bnodes b ON a.snapshot = b.snapshot AND a.node = b.node),
res AS (SELECT st.snapshot, st.node,
               CASE WHEN NOT was THEN 'added' WHEN NOT is_now THEN 'removed'
                    WHEN coalesce(ch.c, 0) > 0 OR nd IS DISTINCT FROM bnd THEN 'modified' END AS change,
               CAST(coalesce(ch.c, 0) AS BIGINT) AS changed_columns
        FROM st LEFT JOIN ch ON st.snapshot = ch.snapshot AND st.node = ch.node)
SELECT * FROM res WHERE change IS NOT NULL
"""


def governance_cycle(spark: SparkSession, root: str, approver: str | None = None, approved_at=None,
                     out: str | None = None) -> DataFrame:
    """Code drift, then data drift, then documentation drift, in order, recording approvals and stopping at
    the first blocking drift. Returns one row per step: step, status and a JSON detail of counts.

    Approvals of code go to ``<out>/code_approvals``, those of data and documentation, with the run or snapshot
    they concern, to ``<out>/approvals``. Only drift of the newest run blocks. Approver and time default as in
    ``record_approval``. Only counts per step reach the driver.
    """
    out = out or output_dir(spark, "governance")
    approver, approved_at = approver or spark.sparkContext.sparkUser(), approved_at or datetime.now()
    when = F.lit(str(approved_at)).cast("timestamp")
    steps = []

    def approve(kind: str, subject: str) -> tuple[str, str, dict]:
        row = spark.range(1).select(F.lit(kind).alias("kind"), F.lit(subject).alias("subject"),
                                    F.lit(approver).alias("approved_by"), when.alias("approved_at"))
        new = append_new(spark, row, f"{out}/approvals").count()
        return f"{kind}_approval", "recorded", {"approver": approver, "subject": subject, "new_rows": new}

    drift = code_drift(spark, root, out=f"{out}/code_drift", approvals=f"{out}/code_approvals")
    counts = {r["change"]: r["n"] for r in drift.groupBy("change").agg(F.count(F.lit(1)).alias("n")).collect()}
    steps.append(("code_drift", "changed" if counts else "unchanged", counts))
    approved = record_approval(spark, root, approver, approved_at, ledger_out=f"{out}/code_approvals")
    steps.append(("code_approval", "recorded", {"files": approved.count()}))

    report = data_drift_report(spark, root, out=f"{out}/data_drift")
    newest = report.agg(F.max("RunTimestamp")).first()[0]
    summary = report.where(F.col("RunTimestamp") == newest).agg(
        F.count_if("blocking").alias("blocking"), F.count(F.lit(1)).alias("checked")).first()
    blocking = int(summary["blocking"] or 0)
    steps.append(("data_drift", "blocking" if blocking else "passed",
                  {"blocking_tables": blocking, "checked": int(summary["checked"]), "run": newest}))
    if blocking:
        for step in ("data_approval", "docs_drift", "docs_approval"):
            steps.append((step, "skipped", {"reason": "blocking data drift"}))
    else:
        steps.append(approve("data", newest))
        docs = catalog_docs_drift(spark, root)
        dcounts = {r["change"]: r["n"] for r in docs.groupBy("change").agg(F.count(F.lit(1)).alias("n")).collect()}
        steps.append(("docs_drift", "changed" if dcounts else "unchanged", dcounts))
        snapshot = tb.read_table(spark, root, "catalog_columns").agg(F.max("snapshot")).first()[0]
        steps.append(approve("docs", snapshot) if dcounts else ("docs_approval", "not_needed", {}))
    rows = [(i + 1, s, st, json.dumps(d, sort_keys=True)) for i, (s, st, d) in enumerate(steps)]
    return spark.createDataFrame(rows, "step_order int, step string, status string, detail string")
