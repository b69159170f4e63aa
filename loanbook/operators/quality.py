"""Data quality, drift and approval ledgers as table operators.

Every check reduces a table to small per-run summaries with one aggregation
(``groupBy`` with map-side partial aggregation); only those summaries are
compared, joined or reported. Nothing collects a table to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loanbook.functions.expr import div

INT32_MIN, INT32_MAX = -(2 ** 31), 2 ** 31 - 1


def type_name(dt: T.DataType) -> str:
    return dt.simpleString()


def compact_type_profile(df: DataFrame, table: str) -> DataFrame:
    """Per column: type as read, non-NULL count, exact distinct count and the compact storage type.

    bigint becomes int when every value fits 32 bits; double becomes float; string
    becomes category when distinct values < max(256, 1% of rows); all-NULL columns
    keep their type. One aggregation pass over the table.
    """
    aggs = [F.count(F.lit(1)).alias("__rows")]
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        aggs += [F.count(c).alias(f"nn__{f.name}"), F.count_distinct(c).alias(f"nd__{f.name}")]
        if isinstance(f.dataType, T.LongType):
            aggs += [F.min(c).alias(f"lo__{f.name}"), F.max(c).alias(f"hi__{f.name}")]
    stats = df.agg(*aggs)
    rows = []
    for f in df.schema.fields:
        nn, nd = F.col(f"nn__{f.name}"), F.col(f"nd__{f.name}")
        t = type_name(f.dataType)
        if isinstance(f.dataType, T.LongType):
            fits = (F.col(f"lo__{f.name}") >= INT32_MIN) & (F.col(f"hi__{f.name}") <= INT32_MAX)
            compact = F.when((nn > 0) & fits, "int").otherwise("bigint")
        elif isinstance(f.dataType, T.DoubleType):
            compact = F.when(nn > 0, "float").otherwise("double")
        elif isinstance(f.dataType, T.StringType):
            limit = F.greatest(F.lit(256.0), F.col("__rows") * 0.01)
            compact = F.when((nn > 0) & (nd < limit), "category").otherwise("string")
        else:
            compact = F.lit(t)
        rows.append(F.struct(F.lit(f.name).alias("column_name"), F.lit(t).alias("data_type"),
                             nn.cast("long").alias("non_null"), nd.cast("long").alias("distinct_values"),
                             compact.alias("compact_type")))
    out = stats.select(F.explode(F.array(*rows)).alias("r")).select("r.*")
    return out.select(F.lit(table).alias("table_name"), "*")


def field_manifest(df: DataFrame, table: str, by: str = "RunTimestamp") -> DataFrame:
    """Per run and field: upper-cased field name, type as read, NULL count, the run's row count and the
    table's field count. One aggregation per table, then an unpivot of the small result."""
    fields = df.schema.fields
    aggs = [F.count(F.lit(1)).alias("__rows")]
    aggs += [F.count_if(F.col(f"`{f.name}`").isNull()).alias(f"nulls__{i}") for i, f in enumerate(fields)]
    stats = df.groupBy(by).agg(*aggs)
    cells = [F.struct(F.lit(f.name.upper()).alias("field_name"), F.lit(type_name(f.dataType)).alias("data_type"),
                      F.col(f"nulls__{i}").cast("long").alias("null_count")) for i, f in enumerate(fields)]
    out = stats.select(F.col(by).alias("RunTimestamp"), F.col("__rows").cast("long").alias("row_count"),
                       F.explode(F.array(*cells)).alias("c"))
    return out.select(F.lit(table).alias("table_name"), "RunTimestamp", "c.field_name", "c.data_type",
                      "c.null_count", "row_count", F.lit(len(fields)).alias("field_count"))


def row_digest(df: DataFrame) -> F.Column:
    """SHA-256 of a row's canonical JSON: field order fixed, NULL fields omitted, '' kept, so NULL and empty
    text differ and field boundaries are unambiguous."""
    return F.sha2(F.to_json(F.struct(*[F.col(f"`{c}`") for c in df.columns])), 256)


def digest_sums(digest: Column | str) -> Column:
    """Aggregate: the SHA-256 of the count and of the exact sums of four 60-bit slices of hex digests, which is
    the same in any order."""
    slices = [F.conv(F.substring(digest, 1 + 15 * i, 15), 16, 10).cast("decimal(38,0)") for i in range(4)]
    return F.sha2(F.concat_ws("|", F.count(F.lit(1)).cast("string"), *[F.sum(s).cast("string") for s in slices]), 256)


def table_fingerprint(df: DataFrame, table: str, by: str | None = "RunTimestamp") -> DataFrame:
    """Order-insensitive content fingerprint per run: the SHA-256 of the row count and the exact sums of four
    60-bit slices of every row digest. Sums are commutative, so order and partitioning do not matter,
    and a repeated row adds its digest again. An empty table gives ''."""
    scored = df.select(*([F.col(by)] if by else []), row_digest(df).alias("digest"))
    agg = scored.groupBy(*([by] if by else [])).agg(F.count(F.lit(1)).alias("row_count"), digest_sums("digest").alias("fp"))
    out = agg.select(*([by] if by else []), "row_count",
                     F.when(F.col("row_count") > 0, F.col("fp")).otherwise(F.lit("")).alias("fingerprint"))
    return out.select(F.lit(table).alias("table_name"), *out.columns)


def drift_status(variance: F.Column) -> F.Column:
    return F.when(variance > 0.20, "block").when(variance > 0.05, "alert").otherwise("stable")


def row_count_drift(counts: DataFrame) -> DataFrame:
    """counts(table_name, RunTimestamp, rows) -> each run against the table's previous run in string order:
    variance = |current - baseline| / max(baseline, 1) and stable / alert / block."""
    w = Window.partitionBy("table_name").orderBy("RunTimestamp")
    out = counts.select("table_name", "RunTimestamp", F.col("rows").alias("current_rows"),
                        F.lag("RunTimestamp").over(w).alias("baseline_run"),
                        F.lag("rows").over(w).alias("baseline_rows")).where(F.col("baseline_run").isNotNull())
    variance = F.abs(F.col("current_rows") - F.col("baseline_rows")) / F.greatest(F.col("baseline_rows"), F.lit(1))
    out = out.withColumn("variance", variance.cast("double"))
    return out.select("table_name", "RunTimestamp", "baseline_run", F.col("baseline_rows").cast("long"),
                      F.col("current_rows").cast("long"), "variance", drift_status(F.col("variance")).alias("status"))


def column_drift(manifest: DataFrame) -> DataFrame:
    """Field drift of each run against the table's previous run: added or removed fields block; fields that
    had no NULL and now have some alert."""
    runs = manifest.select("table_name", "RunTimestamp").distinct()
    w = Window.partitionBy("table_name").orderBy("RunTimestamp")
    pairs = runs.withColumn("baseline_run", F.lag("RunTimestamp").over(w)).where(F.col("baseline_run").isNotNull())
    cur = manifest.select("table_name", "RunTimestamp", "field_name", F.col("null_count").alias("cur_nulls"))
    base = manifest.select("table_name", F.col("RunTimestamp").alias("baseline_run"), "field_name",
                           F.col("null_count").alias("base_nulls"))
    cur = cur.join(pairs, ["table_name", "RunTimestamp"])
    base = base.join(pairs, ["table_name", "baseline_run"])
    both = cur.join(base, ["table_name", "RunTimestamp", "baseline_run", "field_name"], "full")
    issue = (F.when(F.col("base_nulls").isNull(), "added").when(F.col("cur_nulls").isNull(), "removed")
             .when((F.col("base_nulls") == 0) & (F.col("cur_nulls") > 0), "new_nulls"))
    out = both.withColumn("issue", issue).where(F.col("issue").isNotNull())
    return out.select("table_name", "RunTimestamp", "field_name", "issue",
                      F.when(F.col("issue") == "new_nulls", "alert").otherwise("block").alias("severity"))


def manifest_hash(manifest: DataFrame) -> DataFrame:
    """Per (table, run): SHA-256 of the manifest content only (row and field counts and the sorted
    (field, type, NULL count) list), so identical manifests hash alike whatever the run stamp."""
    entry = F.struct("field_name", "data_type", "null_count")
    g = manifest.groupBy("table_name", "RunTimestamp").agg(
        F.first("row_count").alias("row_count"), F.first("field_count").alias("field_count"),
        F.sort_array(F.collect_list(entry)).alias("fields"))
    content = F.to_json(F.struct("row_count", "field_count", "fields"))
    return g.select("table_name", "RunTimestamp", F.sha2(content, 256).alias("manifest_hash"))


def drift_report(row_drift: DataFrame, col_drift: DataFrame, hashes: DataFrame) -> DataFrame:
    """One row per (table, run) with a baseline: sorted issues, blocking, the run-wide verdict and the manifest hash."""
    rc = row_drift.select("table_name", "RunTimestamp", "status")
    cd = col_drift.groupBy("table_name", "RunTimestamp").agg(
        F.collect_list(F.concat(F.col("issue"), F.lit(":"), F.col("field_name"))).alias("col_issues"),
        F.max(F.col("severity") == "block").alias("col_block"))
    rep = rc.join(cd, ["table_name", "RunTimestamp"], "left")
    row_issue = F.when(F.col("status") != "stable", F.array(F.concat(F.lit("ROW_COUNT:"), F.col("status")))) \
        .otherwise(F.array().cast("array<string>"))
    issues = F.sort_array(F.concat(row_issue, F.coalesce(F.col("col_issues"), F.array().cast("array<string>"))))
    blocking = (F.col("status") == "block") | F.coalesce(F.col("col_block"), F.lit(False))
    rep = rep.select("table_name", "RunTimestamp", issues.alias("issues"), blocking.alias("blocking"))
    verdict = rep.groupBy("RunTimestamp").agg(F.max("blocking").alias("run_has_drift"))
    rep = rep.join(verdict, "RunTimestamp").join(hashes, ["table_name", "RunTimestamp"], "left")
    return rep.select("table_name", "RunTimestamp", "issues", "blocking", "run_has_drift", "manifest_hash")


def content_snapshot(df: DataFrame, key: Sequence[str], content: str = "file_content",
                     stored_hash: str | None = "file_hash") -> DataFrame:
    """SHA-256 of each keyed text (UTF-8, exactly as stored) with its byte length, and whether it matches a
    stored hash (case-insensitive)."""
    h = F.sha2(F.col(content), 256)
    out = df.dropDuplicates(list(key)).select(*key, h.alias("content_hash"),
                                              *([F.col(stored_hash)] if stored_hash else []),
                                              F.octet_length(content).cast("long").alias("content_bytes"))
    if stored_hash:
        out = out.withColumn("hash_matches",
                             F.coalesce(F.lower(F.col("content_hash")) == F.lower(F.col(stored_hash)), F.lit(False)))
        out = out.select(*key, "content_hash", "hash_matches", "content_bytes")
    return out


def latest_approved_run(ledger: DataFrame) -> DataFrame:
    """One row (run_id) for the run of the approved row with the greatest approval time, ties by run id;
    no row when nothing is approved. A single global aggregate over the ledger."""
    cand = ledger.where((F.col("status") == "APPROVED") & F.col("approved_at").isNotNull())
    best = cand.agg(F.max_by("run_id", F.struct("approved_at", "run_id")).alias("run_id"))
    return best.where(F.col("run_id").isNotNull())


def latest_approved(ledger: DataFrame) -> DataFrame:
    """Every ledger row of the latest approved run, one per file."""
    run = latest_approved_run(ledger)
    rows = ledger.join(run, "run_id", "left_semi").dropDuplicates(["file_path"])
    return rows.select("run_id", "file_path", "file_hash", "approved_at")


def content_drift(baseline: DataFrame, current: DataFrame, key: str = "file_path",
                  bootstrap: F.Column | bool = False) -> DataFrame:
    """Keys added, deleted or modified between two keyed hash tables (key, hash); unchanged keys give no row."""
    b = baseline.select(key, F.col("hash").alias("baseline_hash"))
    c = current.select(key, F.col("hash").alias("current_hash"))
    j = b.join(c, key, "full")
    change = (F.when(F.col("baseline_hash").isNull(), "added").when(F.col("current_hash").isNull(), "deleted")
              .when(F.col("baseline_hash") != F.col("current_hash"), "modified"))
    j = j.withColumn("change", change).where(F.col("change").isNotNull())
    return j.select(key, "change", "baseline_hash", "current_hash",
                    (bootstrap if isinstance(bootstrap, F.Column) else F.lit(bootstrap)).alias("bootstrap"))


def approval_rows(ledger: DataFrame, run_id: F.Column | str, approver: str, approved_at) -> DataFrame:
    """Rows to append for approving a submitted run: each PENDING row of the run, one per file, stamped
    APPROVED with the approver and time; rows the ledger already holds are not repeated."""
    rid = F.lit(run_id) if isinstance(run_id, str) else run_id
    pend = ledger.where((F.col("status") == "PENDING") & (F.col("run_id") == rid)).dropDuplicates(["file_path"])
    new = pend.select("run_id", "file_path", "file_hash", "file_content", F.lit("APPROVED").alias("status"),
                      F.lit(approver).alias("approved_by"),
                      F.lit(approved_at).cast("timestamp").alias("approved_at"))
    done = ledger.where(F.col("status") == "APPROVED").select("run_id", "file_path", "approved_by", "approved_at")
    return new.join(done, ["run_id", "file_path", "approved_by", "approved_at"], "left_anti")


UNDOCUMENTED = ["", " "]


def documented(desc: F.Column) -> F.Column:
    """A description counts when it is not NULL, '' or a single space."""
    return F.when(desc.isNull() | desc.isin(UNDOCUMENTED), F.lit(None)).otherwise(desc)


def catalog_contents(catalog: DataFrame) -> DataFrame:
    """Documented content of every node of each snapshot: its description and the set of its documented columns."""
    d = documented(F.col("description"))
    columns = F.sort_array(F.collect_set(F.when(d.isNotNull(), F.struct("column_name", d.alias("description")))))
    return catalog.groupBy("snapshot", "node").agg(
        F.struct(F.max(documented(F.col("node_description"))).alias("node"), columns.alias("columns")).alias("content"))


def catalog_drift(catalog: DataFrame) -> DataFrame:
    """Nodes whose documented content changed between consecutive snapshots (string order).

    Documented content is the node description plus the set of (column, description) pairs
    with a real description. The first snapshot has no baseline, so all its nodes are added.
    changed_columns counts documented pairs present on one side only. Each snapshot's
    content is compared with the previous snapshot's by shifting the latter forward one
    step (a small snapshot-order table) and joining on (snapshot, node[, column]).
    """
    cat = catalog.dropDuplicates(["snapshot", "node", "column_name"])
    order = cat.select("snapshot").distinct() \
        .withColumn("next", F.lead("snapshot").over(Window.orderBy("snapshot")))
    shift = order.where(F.col("next").isNotNull()).select(F.col("snapshot").alias("from_snapshot"), "next")

    def forward(df: DataFrame) -> DataFrame:
        return df.join(shift, df["snapshot"] == shift["from_snapshot"]) \
            .drop("snapshot", "from_snapshot").withColumnRenamed("next", "snapshot")

    nodes = cat.groupBy("snapshot", "node").agg(F.max(documented(F.col("node_description"))).alias("nd"))
    pairs = cat.select("snapshot", "node", "column_name", documented(F.col("description")).alias("d")) \
        .where(F.col("d").isNotNull())
    base_pairs = forward(pairs).withColumnRenamed("d", "bd")
    diff = pairs.join(base_pairs, ["snapshot", "node", "column_name"], "full").where(~F.col("d").eqNullSafe(F.col("bd")))
    changed = diff.groupBy("snapshot", "node").agg(
        F.sum(F.when(F.col("d").isNotNull(), 1).otherwise(0) + F.when(F.col("bd").isNotNull(), 1).otherwise(0))
        .cast("long").alias("changed_columns"))
    base_nodes = forward(nodes).select("snapshot", "node", F.col("nd").alias("base_nd"), F.lit(True).alias("was"))
    status = nodes.withColumn("is", F.lit(True)).join(base_nodes, ["snapshot", "node"], "full") \
        .join(changed, ["snapshot", "node"], "left")
    n_changed = F.coalesce(F.col("changed_columns"), F.lit(0))
    change = (F.when(F.col("was").isNull(), "added").when(F.col("is").isNull(), "removed")
              .when((n_changed > 0) | ~F.col("nd").eqNullSafe(F.col("base_nd")), "modified"))
    out = status.withColumn("change", change).where(F.col("change").isNotNull())
    return out.select("snapshot", "node", "change", n_changed.cast("long").alias("changed_columns"))


def validate_portfolio(loans: DataFrame, allow_business_gt_80: bool = False, strict: bool = False,
                       lvr: Column | None = None) -> DataFrame:
    """Violations per run of the loan-book rules: LVR outside [0, 1.5], and business loans above 0.80 unless
    allowed. LVR is balance over market value unless ``lvr`` gives it. NULL LVR passes. Every run gets both rules, zero counts included. ``strict`` raises
    ``ValueError`` when any rule has violations (only the small per-run result reaches the driver)."""
    required = ["AccountBalance", "AccountID", "AccountType", "MarketValue", "RunTimestamp"]
    missing = [c for c in required if c not in loans.columns]
    if missing:
        raise ValueError(f"missing required columns: {missing}")
    lvr = div("AccountBalance", "MarketValue") if lvr is None else lvr
    out_of_range = F.coalesce((lvr < 0) | (lvr > 1.5), F.lit(False))
    biz = F.coalesce((F.col("AccountType") == "Business Loan") & (lvr > 0.80), F.lit(False))
    if allow_business_gt_80:
        biz = F.lit(False)
    counts = loans.groupBy("RunTimestamp").agg(F.count_if(out_of_range).alias("lvr_out_of_range"),
                                               F.count_if(biz).alias("business_lvr_above_80"))
    out = counts.select("RunTimestamp", F.explode(F.array(
        F.struct(F.lit("lvr_out_of_range").alias("rule"), F.col("lvr_out_of_range").alias("violations")),
        F.struct(F.lit("business_lvr_above_80").alias("rule"), F.col("business_lvr_above_80").alias("violations")),
    )).alias("r")).select("RunTimestamp", "r.rule", F.col("r.violations").cast("long").alias("violations"))
    out = out.withColumn("passed", F.col("violations") == 0)
    if strict:
        bad = out.where(~F.col("passed")).limit(1).count()
        if bad:
            raise ValueError("portfolio validation failed")
    return out
