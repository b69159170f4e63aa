"""Risk models on MLlib: feature selection and preparation, trainers, calibration, isolation-forest anomaly
scores and k-means segments.

Training reads a bounded, reproducible sample (capped sample, hash-ordered splits);
scoring runs as ordinary distributed transforms. Only model parameters and small
metric tables reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassifier,
    GBTClassifier,
    MultilayerPerceptronClassifier,
)
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import Imputer, OneHotEncoder, SQLTransformer, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import GBTRegressor, IsotonicRegression, RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

ID_COLUMNS = {"ACCOUNTID", "CUSTOMERID", "NUMBERID"}
BANNED = ["ARREAR", "STAGE", "ECL", "IMPAIR", "DEFAULT", "BUCKET", "LOSS", "PROVISION", "DELINQU", "PASTDUE", "DPD",
          "RESERVE"]
LEAKAGE = {
    "PD": ["PD", "EXPECTEDCREDITLOSS", "BASELEXPECTEDLOSS"],
    "LGD": ["LGD", "EXPECTEDCREDITLOSS", "BASELEXPECTEDLOSS"],
    "ExposureAtDefault": ["EXPOSUREATDEFAULT", "TOTALRWA", "ONBALRWA", "OFFBALRWA", "CAPITALCHARGE",
                          "CAPITALBUFFERIMPACT"],
    "RAROC": ["RAROC", "CAPITALCHARGE", "EXPECTEDCREDITLOSS", "FUNDINGCOST", "OPERATIONALCOST", "FEESCHARGED"],
    "StageOfECL": ["STAGE", "EXPECTEDCREDITLOSS"],
}
HIGH_CARDINALITY = 200


def exclusion_reason(column: str, target: str, is_string: bool, distinct: int | None) -> str | None:
    """Why a column may not be a feature for ``target``: the first of target, id, date, leakage, banned,
    high_cardinality that applies; None when it may be used."""
    name = column.upper()
    if name == target.upper():
        return "target"
    if name in ID_COLUMNS:
        return "id"
    if name.startswith("DATEOF"):
        return "date"
    if any(tok in name for tok in LEAKAGE.get(target, [])):
        return "leakage"
    if target != "StageOfECL" and any(tok in name for tok in BANNED):
        return "banned"
    if is_string and distinct is not None and distinct >= HIGH_CARDINALITY:
        return "high_cardinality"
    return None


def string_cardinalities(df: DataFrame) -> dict[str, int]:
    """Exact distinct non-NULL counts of the string columns, in one aggregation."""
    cols = [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]
    if not cols:
        return {}
    row = df.agg(*[F.count_distinct(F.col(f"`{c}`")).alias(c) for c in cols]).first()
    return {c: int(row[c]) for c in cols}


def select_features(df: DataFrame, target: str, cardinalities: dict[str, int] | None = None) -> list[tuple[str, str | None]]:
    """(column, reason) for every column of ``df`` and the target; reason None means selected."""
    card = cardinalities if cardinalities is not None else string_cardinalities(df)
    types = {f.name: f.dataType for f in df.schema.fields}
    cols = list(df.columns) + ([target] if target not in df.columns else [])
    return [(c, exclusion_reason(c, target, isinstance(types.get(c), T.StringType), card.get(c))) for c in cols]


def usable_features(df: DataFrame, selected: Sequence[str]) -> tuple[list[str], list[str]]:
    """Split selected columns into numeric and string features; other types are dropped, so pass dates through
    ``dates_as_days`` first."""
    types = {f.name: f.dataType for f in df.schema.fields}
    num = [c for c in selected if isinstance(types.get(c), (T.DoubleType, T.IntegerType, T.LongType, T.FloatType))]
    txt = [c for c in selected if isinstance(types.get(c), T.StringType)]
    return num, txt


def dates_as_days(df: DataFrame, origin: str = "DateOfPortfolio") -> DataFrame:
    """Dates as days since ``origin`` (negative before it), so that models can use them and still fit later months. Columns
    named DateOf... are never features and stay as they are."""
    dates = [f.name for f in df.schema.fields
             if isinstance(f.dataType, T.DateType) and not f.name.upper().startswith("DATEOF")]
    return df.withColumns({c: F.datediff(c, origin) for c in dates}) if dates else df


def class_weights(train: DataFrame, label: str = "label", out: str = "weight") -> DataFrame:
    """Add ``out``: (1 - p)/p for positives when their share p is under a half, else 1. One class alone is an error."""
    n, positives = train.agg(F.count(F.lit(1)), F.sum(label)).first()
    if not positives or positives == n:
        raise ValueError("the training rows hold a single class")
    weight = max((n - positives) / positives, 1.0)
    return train.withColumn(out, F.when(F.col(label) == 1, F.lit(weight)).otherwise(F.lit(1.0)))


def prepare_features(num: Sequence[str], txt: Sequence[str], encoding: str = "onehot", scale: bool = True,
                     out: str = "features") -> Pipeline:
    """Median-filled (and optionally scaled, not centred) numbers plus strings with NULL as the most
    frequent value of the training rows, encoded one-hot or as ordinal codes; unseen categories are tolerated."""
    stages = []
    num_out = [f"__n_{c}" for c in num]
    if num:
        stages.append(Imputer(inputCols=list(num), outputCols=num_out, strategy="median"))
    idx_out = [f"__i_{c}" for c in txt]
    if txt:  # code 0 is the most frequent value
        stages.append(StringIndexer(inputCols=list(txt), outputCols=[f"__j_{c}" for c in txt], handleInvalid="keep",
                                    stringOrderType="frequencyDesc"))
        filled = ", ".join(f"IF(`{c}` IS NULL, 0D, `__j_{c}`) AS `__i_{c}`" for c in txt)
        stages.append(SQLTransformer(statement=f"SELECT *, {filled} FROM __THIS__"))
    parts = []
    if num:
        stages.append(VectorAssembler(inputCols=num_out, outputCol="__num", handleInvalid="keep"))
        if scale:
            stages.append(StandardScaler(inputCol="__num", outputCol="__nums", withMean=False, withStd=True))
            parts.append("__nums")
        else:
            parts.append("__num")
    if txt:
        if encoding == "onehot":
            oh = [f"__o_{c}" for c in txt]
            stages.append(OneHotEncoder(inputCols=idx_out, outputCols=oh, handleInvalid="keep"))
            parts += oh
        else:
            parts += idx_out
    stages.append(VectorAssembler(inputCols=parts, outputCol=out, handleInvalid="keep"))
    return Pipeline(stages=stages)


def bucket_strings(df: DataFrame, columns: Sequence[str], buckets: int = 32) -> DataFrame:
    """Strings of many different values as the number of a hash bucket, so that encoders stay bounded; NULL stays."""
    codes = {c: F.when(F.col(c).isNotNull(), F.pmod(F.xxhash64(c), F.lit(buckets)).cast("string")) for c in columns}
    return df.withColumns(codes) if codes else df


def fit_regressor(train: DataFrame, num, txt, label: str, kind: str = "gbt", seed: int = 7, **params) -> PipelineModel:
    prep = prepare_features(num, txt, encoding="ordinal", scale=False)
    if kind == "forest":
        est = RandomForestRegressor(labelCol=label, featuresCol="features", seed=seed,
                                    numTrees=params.get("numTrees", 200), maxDepth=params.get("maxDepth", 8),
                                    maxBins=params.get("maxBins", 64))
    else:
        est = GBTRegressor(labelCol=label, featuresCol="features", seed=seed, maxIter=params.get("maxIter", 40),
                           maxDepth=params.get("maxDepth", 5), stepSize=params.get("stepSize", 0.1),
                           maxBins=params.get("maxBins", 64))
    return Pipeline(stages=[*prep.getStages(), est]).fit(train)


def fit_tree_classifier(train: DataFrame, num, txt, label: str, max_depth: int = 6, seed: int = 7) -> PipelineModel:
    prep = prepare_features(num, txt, encoding="ordinal", scale=False)
    est = DecisionTreeClassifier(labelCol=label, featuresCol="features", maxDepth=max_depth, seed=seed, maxBins=64)
    return Pipeline(stages=[*prep.getStages(), est]).fit(train)


def fit_boosted_classifier(train: DataFrame, num, txt, label: str, seed: int = 7, max_iter: int = 60,
                           validation: str | None = None, weight: str | None = None) -> PipelineModel:
    """Boosted trees (rate 0.05, depth 5, 50 rows per leaf, 0.8 row and feature sampling), optional class weights.

    With ``validation``, a first model is boosted for ``max_iter`` rounds without the rows that it flags. The round after
    which their loss is lowest is where the final model, fitted on all rows, stops (``rounds``). Stopping at the first
    round that doesn't help would end too early, as single rounds on sampled rows are noisy."""
    prep = prepare_features(num, txt, encoding="ordinal", scale=False).fit(train)
    ready = prep.transform(train)
    est = GBTClassifier(labelCol=label, featuresCol="features", seed=seed, maxIter=max_iter, stepSize=0.05,
                        maxDepth=5, minInstancesPerNode=50, subsamplingRate=0.8, featureSubsetStrategy="0.8",
                        maxBins=64)
    if weight:
        est = est.setWeightCol(weight)
    if validation:
        losses = est.fit(ready.where(~F.col(validation))).evaluateEachIteration(ready.where(validation))
        est = est.setMaxIter(int(np.argmin(losses)) + 1)
    return PipelineModel(stages=[*prep.stages, est.fit(ready)])


def rounds(model: PipelineModel) -> int:
    """How many trees a boosted model kept."""
    return model.stages[-1].getNumTrees


def fit_network(train: DataFrame, num, txt, label: str, seed: int = 7, max_iter: int = 100) -> PipelineModel:
    """Feed-forward network with hidden layers of 128 and 64 units and a two-class output."""
    prep = prepare_features(num, txt, encoding="onehot", scale=True).fit(train)
    width = len(prep.transform(train.limit(1)).first()["features"])
    est = MultilayerPerceptronClassifier(labelCol=label, featuresCol="features", layers=[width, 128, 64, 2],
                                         seed=seed, maxIter=max_iter, blockSize=128)
    model = est.fit(prep.transform(train))
    return PipelineModel(stages=[*prep.stages, model])


def positive_probability(scored: DataFrame, out: str = "probability_1") -> DataFrame:
    return scored.withColumn(out, vector_to_array("probability")[1])


def feature_importance(model: PipelineModel, num, txt, top: int = 30) -> list[tuple[str, float]]:
    """The largest feature importances of the final tree model, by feature name (ordinal encoding)."""
    names = list(num) + list(txt)
    imp = model.stages[-1].featureImportances.toArray()
    pairs = sorted(zip(names, imp[: len(names)]), key=lambda p: -p[1])
    return [(n, float(v)) for n, v in pairs[:top]]


def isotonic_calibration(scored: DataFrame, fold: Column, label: str = "label", score: str = "probability",
                         folds: int = 3) -> DataFrame:
    """Calibrated probability: the mean of isotonic maps, each fitted on all folds but one, applied to every
    row; non-decreasing in the score."""
    df = scored.withColumn("__fold", fold)
    maps = []
    for k in range(folds):
        iso = IsotonicRegression(labelCol=label, featuresCol=score, isotonic=True)
        m = iso.fit(df.where(F.col("__fold") != k).select(F.col(label).cast("double").alias(label), score))
        maps.append(m.transform(df.select(score).distinct()).select(score, F.col("prediction").alias(f"__c{k}")))
    cal = maps[0]
    for m in maps[1:]:
        cal = cal.join(m, score)
    cal = cal.select(score, (sum(F.col(f"__c{k}") for k in range(folds)) / folds).alias("calibrated"))
    return df.join(cal, score, "left").drop("__fold")


def kmeans_segments(df: DataFrame, features: Sequence[str], k: int = 6, starts: int = 5, seed: int = 7):
    """k-means on features, NULLs read as 0, scaled by their sample standard deviation (no centring; zero deviation left
    unscaled), best within-cluster sum of squares of ``starts`` runs. Returns (model, scaled rows, std)."""
    df = df.withColumns({c: F.coalesce(F.col(c).cast("double"), F.lit(0.0)) for c in features})
    std = df.agg(*[F.stddev_samp(c).alias(c) for c in features]).first()
    scale = {c: (float(std[c]) if std[c] and std[c] > 0 else 1.0) for c in features}
    scaled = df.withColumns({f"__s_{c}": F.col(c) / F.lit(scale[c]) for c in features})
    scaled = VectorAssembler(inputCols=[f"__s_{c}" for c in features], outputCol="features").transform(scaled)
    best, best_cost = None, None
    for s in range(starts):
        m = KMeans(k=k, seed=seed + s, featuresCol="features", predictionCol="segment", maxIter=50).fit(scaled)
        cost = m.summary.trainingCost
        if best is None or cost < best_cost:
            best, best_cost = m, cost
    return best, scaled, scale


# Isolation forest (Liu, Ting and Zhou, ICDM 2008): trees grown on bounded random subsamples inside
# grouped pandas tasks, then every row scored by a vectorised walk of the broadcast trees.


def forest_kernels():
    """The tree-growing and path-length functions, built as closures so they travel to the Python workers
    by value with the tasks that use them."""

    def c_factor(n: float) -> float:
        """Average path length of an unsuccessful binary-search-tree search among n points."""
        if n <= 1:
            return 0.0
        if n == 2:
            return 1.0
        return 2.0 * (np.log(n - 1.0) + np.euler_gamma) - 2.0 * (n - 1.0) / n

    def grow_tree(x, rng, height_limit):
        """One isolation tree as flat arrays (feature, threshold, left, right, leaf adjustment)."""
        feat, thr, left, right, adj = [], [], [], [], []
        stack = [(np.arange(len(x)), 0, -1, False)]
        while stack:
            idx, depth, parent, is_right = stack.pop()
            node = len(feat)
            if parent >= 0:
                (right if is_right else left)[parent] = node
            feat.append(-1)
            thr.append(0.0)
            left.append(-1)
            right.append(-1)
            adj.append(0.0)
            if depth >= height_limit or len(idx) <= 1:
                adj[node] = c_factor(len(idx))
                continue
            sub = x[idx]
            lo, hi = sub.min(axis=0), sub.max(axis=0)
            cand = np.flatnonzero(hi > lo)
            if len(cand) == 0:
                adj[node] = c_factor(len(idx))
                continue
            f = int(rng.choice(cand))
            t = float(rng.uniform(lo[f], hi[f]))
            feat[node], thr[node] = f, t
            go_left = sub[:, f] < t
            stack.append((idx[~go_left], depth + 1, node, True))
            stack.append((idx[go_left], depth + 1, node, False))
        return (np.array(feat, np.int32), np.array(thr), np.array(left, np.int32), np.array(right, np.int32),
                np.array(adj))

    def path_lengths(x, tree):
        """Path length of every row of x through one tree, leaf adjustment included."""
        feat, thr, left, right, adj = tree
        node = np.zeros(len(x), np.int32)
        depth = np.zeros(len(x))
        active = feat[node] >= 0
        while active.any():
            n = node[active]
            go_left = x[active, feat[n]] < thr[n]
            node[active] = np.where(go_left, left[n], right[n])
            depth[active] += 1
            active = feat[node] >= 0
        return depth + adj[node]

    return c_factor, grow_tree, path_lengths


def isolation_forest(df: DataFrame, features: Sequence[str], key: Sequence[str], trees: int = 100,
                     samples: int = 256, seed: int = 7) -> DataFrame:
    """anomaly_score = 2^(-E[h(x)] / c(psi)) in (0, 1], higher meaning more isolated; NULL features read as 0.

    Each tree grows on about ``samples`` rows, drawn by hashing the row key with the tree
    number and all used, so results do not depend on partitioning; psi is the mean size of
    the samples drawn. Each tree is grown in its own pandas task, and rows with identical
    features get identical scores.
    """
    feats = list(features)
    vals = df.select(*key, *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in feats])
    n = vals.count()
    rate = min(1.0, samples / max(n, 1))
    h = F.xxhash64(*[F.col(k) for k in key], F.lit(seed))
    picks = F.filter(F.sequence(F.lit(0), F.lit(trees - 1)),
                     lambda t: (F.pmod(F.xxhash64(h, t), F.lit(1 << 40)) < F.lit(int(rate * (1 << 40)))))
    sample = vals.select(F.explode(picks).alias("tree"), *feats)
    c_factor, grow_tree, path_lengths = forest_kernels()

    def fit(pdf: pd.DataFrame) -> pd.DataFrame:
        t = int(pdf["tree"].iloc[0])
        x = pdf.sort_values(feats)[feats].to_numpy(dtype=float)
        height = int(np.ceil(np.log2(max(len(x), 2))))
        f, th, le, ri, ad = grow_tree(x, np.random.default_rng(seed * 1000 + t), height)
        return pd.DataFrame({"tree": [t], "n": [len(x)], "feat": [f.tolist()], "thr": [th.tolist()], "left": [le.tolist()],
                             "right": [ri.tolist()], "adj": [ad.tolist()]})

    schema = "tree int, n long, feat array<int>, thr array<double>, left array<int>, right array<int>, adj array<double>"
    forest = sample.groupBy("tree").applyInPandas(fit, schema).orderBy("tree").collect()
    model = [(np.array(r["feat"], np.int32), np.array(r["thr"]), np.array(r["left"], np.int32),
              np.array(r["right"], np.int32), np.array(r["adj"])) for r in forest]
    norm = c_factor(float(np.mean([r["n"] for r in forest]))) if forest else 0.0
    bmodel = df.sparkSession.sparkContext.broadcast(model)

    def score(batches):
        trees_ = bmodel.value
        for pdf in batches:
            x = pdf[feats].to_numpy(dtype=float)
            mean_h = np.mean([path_lengths(x, t) for t in trees_], axis=0) if trees_ else np.zeros(len(x))
            out = pdf[list(key)].copy()
            out["anomaly_score"] = np.power(2.0, -mean_h / norm) if norm > 0 else 1.0
            yield out

    key_fields = [f for f in vals.schema.fields if f.name in key]
    out_schema = T.StructType(key_fields + [T.StructField("anomaly_score", T.DoubleType())])
    return vals.mapInPandas(score, out_schema)

