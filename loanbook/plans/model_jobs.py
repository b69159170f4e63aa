"""Model jobs: feature selection and preparation, the PD/LGD/EAD/RAROC regressors, stage classifiers,
the twelve-month default classifier, the balance forecast, calibration, anomaly scores, segments and
the training suite that runs them together.

The loan models read one stored table of distinct loan rows, joined to the side extracts
once and labelled for all targets (``training_table``); pass it to several trainers to
share it. Every trainer samples reproducibly by hash order, reports held-out rows keyed
by (RunTimestamp, AccountID), and writes its fitted model, metrics and, for trees, the
features of largest gain under its output folder.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from multiprocessing.pool import ThreadPool

from pyspark import inheritable_thread_target
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanbook.functions.expr import md5_prefix_int
from loanbook.operators import accounts as acc
from loanbook.operators import metrics as mt
from loanbook.operators import ml
from loanbook.operators import sampling as smp
from loanbook.operators.credit import default_labels, stage_of
from loanbook.operators.customers import customer_exposure
from loanbook.operators.ranking import kth_keys
from loanbook.plans import core
from loanbook.plans.sampling_jobs import training_order
from loanbook.session import output_dir
from loanbook.sources import tables as tb

KEYS = ["RunTimestamp", "AccountID"]
TARGETS = ["PD", "LGD", "ExposureAtDefault", "RAROC", "StageOfECL"]
SEED = 7
TOP_FEATURES = 30


@dataclass(frozen=True)
class TrainingTable:
    """Loan rows with every raw column and a column per target, and the distinct values of each string column."""

    rows: DataFrame
    distinct: dict[str, int]

    def features(self, target: str) -> tuple[list[str], list[str]]:
        """The numeric and string columns that may predict ``target``."""
        raw = self.rows.drop(*TARGETS, "Default12M")
        chosen = [c for c, reason in ml.select_features(raw, target, self.distinct) if reason is None and c != target]
        # Columns for deposits alone are NULL on every loan, so no median can fill them.
        return ml.usable_features(raw, [c for c in chosen if c not in core.DEPOSIT_PARAMS])


def _wide_loans(spark: SparkSession, root: str) -> DataFrame:
    return core.loan_rows(spark, root, core.all_sides("loan")).drop("product_table")


def inputs_digest(spark: SparkSession, root: str) -> str:
    """Changes whenever a file behind the loan tables or their side extracts is added, replaced or removed."""
    names = [*tb.LOAN_TABLES, *core.SIDE_COLUMNS]
    file = F.concat_ws("|", "_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time")
    files = tb.read_table(spark, root, names[0]).select(file.alias("file"))
    for name in names[1:]:
        files = files.union(tb.read_table(spark, root, name).select(file))
    total = files.distinct().agg(F.sum(F.xxhash64("file").cast("decimal(38,0)"))).first()[0]
    return hashlib.md5(str(total).encode()).hexdigest()


def training_table(spark: SparkSession, root: str, store: str | None = None) -> TrainingTable:
    """The table that all loan models train on, built only if ``store`` does not hold it for the present input files.

    Each state of the inputs has a folder of its own in ``store``. The counts of distinct strings are written last, so a
    build that broke off is started anew. Dates other than DateOf... are days since the portfolio date.
    """
    folder = os.path.join(store or output_dir(spark, "training_table"), inputs_digest(spark, root))
    counts = "column_name string, distinct_values long"
    if tb.read_if_written(spark, f"{folder}/strings", counts) is None:
        wide = _wide_loans(spark, root)
        frame = acc.tenor_fields(wide, acc.FRAME)
        frame = acc.affordability(acc.repayments(acc.periodic_rates(frame, acc.FRAME), acc.FRAME))
        frame = acc.loan_to_value(frame, acc.SQL).withColumn("StageOfECL", stage_of())
        labelled = default_labels(frame).select(*wide.columns, "Default12M")
        full = core.loan_fields(labelled.withColumn("product_table", F.lit(None).cast("string")))
        ml.dates_as_days(full.select(*wide.columns, *TARGETS, "Default12M")) \
            .write.mode("overwrite").parquet(f"{folder}/rows")
        distinct = ml.string_cardinalities(spark.read.parquet(f"{folder}/rows"))
        spark.createDataFrame(list(distinct.items()), counts).write.mode("overwrite").parquet(f"{folder}/strings")
    strings = tb.read_if_written(spark, f"{folder}/strings", counts)
    return TrainingTable(spark.read.parquet(f"{folder}/rows"), dict(map(tuple, strings.collect())))


def feature_selection(spark: SparkSession, root: str) -> DataFrame:
    """For each target, which columns of the wide loan table may be features, and why the others may not."""
    wide = _wide_loans(spark, root)
    card = ml.string_cardinalities(wide)
    rows = []
    for t in TARGETS:
        for col, reason in ml.select_features(wide, t, card):
            rows.append((t, col, reason is None, reason))
    return spark.createDataFrame(rows, "target string, column_name string, selected boolean, reason string")


def feature_preparation(spark: SparkSession, root: str) -> DataFrame:
    """The PD feature matrix: median-filled scaled numbers and mode-filled one-hot strings, per loan row."""
    table = training_table(spark, root)
    prep = ml.prepare_features(*table.features("PD"), encoding="onehot", scale=True)
    return prep.fit(table.rows).transform(table.rows).select(*KEYS, "features")


def _at_once(spark: SparkSession, jobs: list[Callable[[], object]], parallel: int = 5) -> list:
    """The results of independent jobs, up to ``parallel`` of them running side by side: boosting is a long chain of
    short stages, so one model alone leaves most cores idle."""
    if not jobs:
        return []
    with ThreadPool(min(parallel, len(jobs))) as pool:
        return pool.map(inheritable_thread_target(spark)(lambda job: job()), jobs)


def _stored(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def _by_portfolio_date(df: DataFrame) -> DataFrame:
    """First 80% of the rows by DateOfPortfolio, ties by the sampling hash order, are 'train'."""
    order = training_order(SEED)
    day = F.col("DateOfPortfolio")
    return smp.ordered_split(df, [day, *smp.hash_steps(order[0])], [day, *order])


def _by_hash(df: DataFrame) -> DataFrame:
    """First 80% of the rows in the sampling hash order are 'train'."""
    order = training_order(SEED)
    return smp.ordered_split(df, smp.hash_steps(order[0]), order)


def sampled_rows(table: TrainingTable, target: str) -> DataFrame:
    """Rows of the capped loan sample whose target is known.

    The table holds each loan once, so the sample is found by filtering it; the extracts are not read again."""
    sample = smp.capped_sample(table.rows, training_order(SEED))
    return sample.where(F.col(target).isNotNull()).dropna(subset=KEYS)


def _save_model(spark: SparkSession, model: PipelineModel, features: tuple[list[str], list[str]], out: str) -> None:
    """Write a fitted tree model and its features of largest gain."""
    model.write().overwrite().save(os.path.join(out, "model"))
    spark.createDataFrame(ml.feature_importance(model, *features, TOP_FEATURES), "feature string, gain double") \
        .write.mode("overwrite").parquet(os.path.join(out, "top_features"))


def _regression_job(spark: SparkSession, root: str, target: str, table: TrainingTable | None, out: str | None,
                    kind: str = "gbt", split=_by_portfolio_date) -> DataFrame:
    table = table or training_table(spark, root)
    out = out or output_dir(spark, f"model_{target.lower()}")
    features = table.features(target)
    data = _stored(split(sampled_rows(table, target)), os.path.join(out, "_data"))
    model = ml.fit_regressor(data.where(F.col("split") == "train"), *features, target, kind=kind, seed=SEED)
    _save_model(spark, model, features, out)
    test = data.where(F.col("split") == "test")
    scored = model.transform(test).select(*KEYS, F.col(target).cast("double").alias("actual"),
                                          F.col("prediction").cast("double").alias("prediction"))
    scored = _stored(scored, os.path.join(out, "test_predictions"))
    mt.regression_metrics(scored).write.mode("overwrite").parquet(os.path.join(out, "metrics"))
    return scored


def pd_regressor(spark: SparkSession, root: str, table: TrainingTable | None = None,
                 out: str | None = None) -> DataFrame:
    """Boosted-tree regressor for PD on the capped loan sample; held-out predictions (R2 and MAE saved)."""
    return _regression_job(spark, root, "PD", table, out)


def lgd_regressor(spark: SparkSession, root: str, table: TrainingTable | None = None,
                  out: str | None = None) -> DataFrame:
    """Boosted-tree regressor for LGD on the capped loan sample; held-out predictions."""
    return _regression_job(spark, root, "LGD", table, out)


def ead_regressor(spark: SparkSession, root: str, table: TrainingTable | None = None,
                  out: str | None = None) -> DataFrame:
    """Boosted-tree regressor for exposure at default on the capped loan sample; held-out predictions."""
    return _regression_job(spark, root, "ExposureAtDefault", table, out)


def raroc_regressor(spark: SparkSession, root: str, table: TrainingTable | None = None,
                    out: str | None = None) -> DataFrame:
    """200-tree random forest for RAROC, 80/20 by hash order, scored on held-out rows only."""
    return _regression_job(spark, root, "RAROC", table, out, kind="forest", split=_by_hash)


def combined_risk_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Held-out PD, LGD and EAD predictions lined up by run and account (full outer match on both)."""
    table = training_table(spark, root)
    trainers = [pd_regressor, lgd_regressor, ead_regressor]
    scored = _at_once(spark, [partial(train, spark, root, table) for train in trainers])
    return line_up_predictions(list(zip(scored, ["pd_prediction", "lgd_prediction", "ead_prediction"])))


def line_up_predictions(frames: list[tuple[DataFrame, str]]) -> DataFrame:
    """Predictions of several models by run and account, a column each, and how many are there."""
    out = None
    for df, name in frames:
        df = df.select(*KEYS, F.col("prediction").alias(name))
        out = df if out is None else out.join(df, KEYS, "full")
    present = sum(F.when(F.col(n).isNotNull(), 1).otherwise(0) for _, n in frames)
    return out.withColumn("models_present", present.cast("int"))


def ecl_stage_classifier(spark: SparkSession, root: str, table: TrainingTable | None = None,
                         out: str | None = None) -> DataFrame:
    """Depth-6 decision tree for the impairment stage on the capped sample, stratified 80/20; held-out
    predictions (macro F1 saved)."""
    table = table or training_table(spark, root)
    out = out or output_dir(spark, "model_stage")
    features = table.features("StageOfECL")
    data = smp.holdout_split(sampled_rows(table, "StageOfECL"), "StageOfECL", training_order(SEED), 0.2)
    data = _stored(data, os.path.join(out, "_data"))
    model = ml.fit_tree_classifier(data.where(F.col("split") == "train"), *features, "StageOfECL", 6, SEED)
    _save_model(spark, model, features, out)
    test = data.where(F.col("split") == "test")
    scored = model.transform(test).select(*KEYS, F.col("StageOfECL").cast("int").alias("actual"),
                                          F.col("prediction").cast("int").alias("prediction"))
    mt.macro_f1(scored).write.mode("overwrite").parquet(os.path.join(out, "metrics"))
    return scored


def _stage3_data(table: TrainingTable, out: str) -> DataFrame:
    data = table.rows.withColumn("label", F.when(stage_of() == 3, 1).otherwise(0))
    return _stored(smp.holdout_split(data, "label", training_order(SEED), 0.2), os.path.join(out, "_data"))


def _held_out_probabilities(model: PipelineModel, data: DataFrame, out: str) -> DataFrame:
    scored = ml.positive_probability(model.transform(data.where(F.col("split") == "test"))).select(
        *KEYS, F.col("label").cast("int"), F.col("probability_1").alias("probability"))
    scored = _stored(scored, os.path.join(out, "test_predictions"))
    mt.binary_metrics(scored, score="probability").write.mode("overwrite").parquet(os.path.join(out, "metrics"))
    return scored


def stage3_boosted_classifier(spark: SparkSession, root: str, table: TrainingTable | None = None,
                              out: str | None = None) -> DataFrame:
    """Class-weighted boosted trees for stage-3 loans with early stopping on a validation part of the training
    rows; held-out probabilities (ROC AUC, PR AUC, Brier and the 30 top features saved)."""
    table = table or training_table(spark, root)
    out = out or output_dir(spark, "model_stage3")
    features = table.features("PD")
    data = _stage3_data(table, out)
    train = ml.class_weights(data.where(F.col("split") == "train"))
    part = F.pmod(md5_prefix_int(F.concat_ws("|", "RunTimestamp", "AccountID")), F.lit(5))
    model = ml.fit_boosted_classifier(train.withColumn("is_validation", part == 0), *features, "label", SEED,
                                      validation="is_validation", weight="weight")
    _save_model(spark, model, features, out)
    return _held_out_probabilities(model, data, out)


def stage3_network_classifier(spark: SparkSession, root: str, table: TrainingTable | None = None,
                              out: str | None = None) -> DataFrame:
    """Feed-forward network (128 and 64 hidden units) for stage-3 loans; held-out probabilities."""
    table = table or training_table(spark, root)
    out = out or output_dir(spark, "model_stage3_network")
    data = _stage3_data(table, out)
    train = data.where(F.col("split") == "train")
    if train.select("label").distinct().count() < 2:
        raise ValueError("the training rows hold a single class")
    model = ml.fit_network(train, *table.features("PD"), "label", SEED)
    model.write().overwrite().save(os.path.join(out, "model"))
    return _held_out_probabilities(model, data, out)


def probability_calibration(spark: SparkSession, root: str) -> DataFrame:
    """Isotonic calibration of the stage-3 classifier's held-out probabilities, averaged over three folds."""
    scored = stage3_boosted_classifier(spark, root)
    fold = F.pmod(md5_prefix_int(F.col("AccountID")), F.lit(3))
    cal = ml.isotonic_calibration(scored, fold, "label", "probability", 3)
    return cal.select(*KEYS, "label", "probability", "calibrated")


def default_12m_classifier(spark: SparkSession, root: str, table: TrainingTable | None = None,
                           out: str | None = None, folds: int = 5, max_rounds: int = 60) -> DataFrame:
    """Twelve-month default classifier, tried on customer-grouped folds and refitted on all rows.

    Each fold is scored by a model of the others. How many rounds that model gets is tried out on the customers of the
    next fold. The model saved is fitted on all rows for the mean number of rounds. Positives weigh more
    throughout. One row per fold: held-out ROC AUC and rounds, with the mean and population spread of the AUCs and
    the rounds of the final model. Folds whose training rows hold one class are left out.
    """
    table = table or training_table(spark, root)
    out = out or output_dir(spark, "model_default12m")
    features = table.features("PD")
    data = table.rows.withColumn("label", F.col("Default12M"))
    data = _stored(smp.group_folds(data, "CustomerID", folds), os.path.join(out, "_data"))
    counts = {r["fold"]: (r["n"], r["positives"]) for r in
              data.groupBy("fold").agg(F.count(F.lit(1)).alias("n"), F.sum("label").alias("positives")).collect()}

    def try_fold(fold: int) -> tuple | None:
        stop = (fold + 1) % folds
        others = [c for k, c in counts.items() if k is not None and k not in (fold, stop)]
        if stop not in counts or not 0 < sum(p for _, p in others) < sum(n for n, _ in others):
            return None
        train = ml.class_weights(data.where(F.col("fold") != fold)).withColumn("is_validation", F.col("fold") == stop)
        model = ml.fit_boosted_classifier(train, *features, "label", SEED, max_rounds, "is_validation", "weight")
        scored = ml.positive_probability(model.transform(data.where(F.col("fold") == fold)), "score")
        m = mt.binary_metrics(scored.select("label", "score")).first()
        return fold, *counts[fold], m["roc_auc"], ml.rounds(model)

    tried = _at_once(spark, [partial(try_fold, k) for k in sorted(k for k in counts if k is not None)])
    results = [r for r in tried if r]
    aucs = [r[3] for r in results if r[3] is not None]
    mean = sum(aucs) / len(aucs) if aucs else None
    std = (sum((a - mean) ** 2 for a in aucs) / len(aucs)) ** 0.5 if aucs else None
    final = sum(r[4] for r in results) // len(results) if results else None
    if final:
        model = ml.fit_boosted_classifier(ml.class_weights(data), *features, "label", SEED, final, weight="weight")
        _save_model(spark, model, features, out)
    report = spark.createDataFrame([(*r, mean, std, final) for r in results],
                                   "fold int, test_rows long, positives long, roc_auc double, rounds int, "
                                   "mean_auc double, std_auc double, final_rounds int")
    return _stored(report, os.path.join(out, "metrics"))


def balance_forecast_model(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Boosted-tree regressor for next-month balance over all account rows, ordered 80/20 split; held-out
    predictions and residuals (RMSE and MAE saved).

    The trees learn the change against the present balance, which is added back: a few very large
    balances would otherwise share one histogram bin and get one forecast."""
    loans = core.loan_rows(spark, root, core.all_sides("loan"))
    deps = core.deposit_rows(spark, root, core.all_sides("deposit"))
    rows = loans.unionByName(deps, allowMissingColumns=True).drop("product_table")
    out = out or output_dir(spark, "model_balance")
    data = _stored(ml.dates_as_days(acc.project_balance(rows).where(F.col("BalanceNextMonth").isNotNull())),
                   os.path.join(out, "_rows"))
    names = [c for c in rows.columns if c.upper() not in ml.ID_COLUMNS and not c.upper().startswith("DATEOF")]
    card = ml.string_cardinalities(data.select(*names))
    data = ml.bucket_strings(data, [c for c in names if card.get(c, 0) >= ml.HIGH_CARDINALITY])
    features = ml.usable_features(data, names)
    data = data.withColumn("BalanceChange", F.col("BalanceNextMonth") - F.col("AccountBalance"))
    data = _stored(_by_portfolio_date(data), os.path.join(out, "_data"))
    model = ml.fit_regressor(data.where(F.col("split") == "train"), *features, "BalanceChange", seed=SEED)
    _save_model(spark, model, features, out)
    test = data.where(F.col("split") == "test")
    scored = model.transform(test).select(*KEYS, F.col("BalanceNextMonth").alias("actual"),
                                          (F.col("AccountBalance") + F.col("prediction")).alias("prediction"))
    scored = _stored(scored.withColumn("residual", F.col("actual") - F.col("prediction")),
                     os.path.join(out, "test_predictions"))
    mt.regression_metrics(scored).write.mode("overwrite").parquet(os.path.join(out, "metrics"))
    return scored


ANOMALY_FEATURES = ["AccountBalance", "AccountPrincipal", "AnnualRate", "MonthlyRate", "ArrearsAmount", "ArrearsDays",
                    "DebtServiceRatio", "LVR", "PD", "LGD", "ExposureAtDefault", "RiskWeight", "TotalRWA",
                    "CapitalCharge"]


def account_anomaly_scores(spark: SparkSession, root: str, trees: int = 100, samples: int = 256) -> DataFrame:
    """Isolation-forest anomaly score of every loan row, flagging scores strictly above the nearest-rank
    99th percentile of all scores."""
    sides = {"simulated_parameters": ["CollateralPct", "AdvancePct", "CashbackPct", "DebtServiceRatio"],
             "ftp_inputs": ["BaseRate", "AddonRate"]}
    # Stored, as the forest reads the rows three times: to count, to sample and to score them.
    loans = _stored(core.loan_core(spark, root, sides).select(*KEYS, *ANOMALY_FEATURES),
                    output_dir(spark, "anomaly_features"))
    scores = ml.isolation_forest(loans, ANOMALY_FEATURES, KEYS, trees, samples, SEED)
    path = output_dir(spark, "anomaly_scores")
    scores.write.mode("overwrite").parquet(path)
    scores = spark.read.parquet(path)
    score = F.col("anomaly_score")
    found = kth_keys(scores, [], [F.floor(score * 4096)], [score, *[F.col(k) for k in KEYS]],
                     lambda n: F.ceil(n * 99 / 100)).first()
    threshold = found["cut"][0] if found else float("inf")
    return scores.select(*KEYS, "anomaly_score", (F.col("anomaly_score") > F.lit(threshold)).alias("is_anomaly"))


SEGMENT_FEATURES = ["AccountPrincipal", "CapitalCharge", "ExposureAtDefault", "LGD", "PD", "RAROC", "RiskWeight",
                    "TotalBusinessGroupExposure", "TotalGroupExposure"]


def account_segmentation(spark: SparkSession, root: str, k: int = 6, out: str | None = None) -> DataFrame:
    """k-means segments of loans on nine scaled exposure and risk features; each loan's segment and distance to
    its centre. The centres are written in original units beside the result."""
    sides = {"simulated_parameters": ["CollateralPct", "AdvancePct", "CashbackPct"],
             "ftp_inputs": ["BaseRate", "AddonRate"], "fees_costs": ["FeesCharged", "FundingCost", "OperationalCost"]}
    out = out or output_dir(spark, "segments")
    # Stored, as every start of k-means reads the rows anew.
    loans = _stored(customer_exposure(core.loan_core(spark, root, sides)).select(*KEYS, *SEGMENT_FEATURES),
                    os.path.join(out, "_rows"))
    model, scaled, scale = ml.kmeans_segments(loans, SEGMENT_FEATURES, k, 5, SEED)
    centres = [list(map(float, c)) for c in model.clusterCenters()]
    rows = [(i, *[c[j] * scale[f] for j, f in enumerate(SEGMENT_FEATURES)]) for i, c in enumerate(centres)]
    spark.createDataFrame(rows, ["segment", *SEGMENT_FEATURES]).write.mode("overwrite").parquet(
        os.path.join(out, "centres"))
    cdf = spark.createDataFrame([(i, c) for i, c in enumerate(centres)], "segment int, centre array<double>")
    scored = model.transform(scaled).select(*KEYS, F.col("segment").cast("int"),
                                            F.col("features"))
    scored = scored.join(F.broadcast(cdf), "segment")
    from pyspark.ml.functions import vector_to_array
    diff = F.zip_with(vector_to_array("features"), F.col("centre"), lambda a, b: (a - b) * (a - b))
    dist = F.sqrt(F.aggregate(diff, F.lit(0.0), lambda acc_, x: acc_ + x))
    return scored.select(*KEYS, "segment", dist.alias("distance"))


def train_model_suite(spark: SparkSession, root: str, advanced: bool = False, skip_heavy: bool = False,
                      out: str | None = None) -> DataFrame:
    """Train a suite of models on one shared training table and report them together.

    The basic suite holds the PD, LGD, EAD and RAROC regressors, the stage tree and, unless ``skip_heavy``, anomaly
    scores and segments. The advanced one holds both stage-3 classifiers (the network unless ``skip_heavy``), the
    twelve-month default model and the balance forecast. Rows have a metric's value, or, with metric 'gain', one of
    the up to 30 features of largest gain of a tree model. Each model's files are in a folder of its name in ``out``.
    """
    out = out or output_dir(spark, "model_suite")
    table = training_table(spark, root)
    regressors = {"pd_regressor": pd_regressor, "lgd_regressor": lgd_regressor, "ead_regressor": ead_regressor,
                  "raroc_regressor": raroc_regressor, "ecl_stage_classifier": ecl_stage_classifier}
    classifiers = {"stage3_boosted_classifier": stage3_boosted_classifier,
                   "default_12m_classifier": default_12m_classifier}
    trees = classifiers if advanced else regressors
    networks = {"stage3_network_classifier": stage3_network_classifier} if advanced and not skip_heavy else {}
    jobs = {name: partial(train, spark, root, table, os.path.join(out, name))
            for name, train in {**trees, **networks}.items()}
    if advanced:
        jobs["balance_forecast_model"] = partial(balance_forecast_model, spark, root,
                                                 os.path.join(out, "balance_forecast_model"))
    _at_once(spark, list(jobs.values()))
    rows = []
    for name in jobs:
        metrics = spark.read.parquet(os.path.join(out, name, "metrics")).first()
        per_fold = {"fold", "test_rows", "positives", "roc_auc", "rounds"} if name == "default_12m_classifier" else set()
        for metric, value in (metrics.asDict() if metrics else {}).items():
            if metric not in per_fold and isinstance(value, (int, float)):
                rows.append((name, metric, None, float(value)))
        if name not in networks:
            gains = tb.read_if_written(spark, os.path.join(out, name, "top_features"), "feature string, gain double")
            rows += [(name, "gain", r["feature"], r["gain"]) for r in (gains.collect() if gains else [])]
    if not advanced and not skip_heavy:
        flagged = account_anomaly_scores(spark, root).agg(F.avg(F.col("is_anomaly").cast("double"))).first()[0]
        segments = account_segmentation(spark, root).agg(F.count_distinct("segment")).first()[0]
        rows += [("account_anomaly_scores", "flagged_share", None, flagged),
                 ("account_segmentation", "segments", None, float(segments))]
    return spark.createDataFrame(rows, "model string, metric string, feature string, value double")
