"""Model jobs: fit the candidates on pooled training rows, score the holdout, compare.

Fitted models are expensive, so each candidate is fitted once per input and
target: its ``PipelineModel`` and its test predictions are saved under the
shared folder (``CandidateStore``), and every job that needs them — the
comparison, per-station scores, importances, the forecast — loads them.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skycast import presets as P
from skycast import tables as TB
from skycast import workspace
from skycast.operators import ageing
from skycast.operators import aggregates as A
from skycast.operators import local_models as LM
from skycast.operators import models as M
from skycast.operators import selection as S
from skycast.operators import windows as W

CANDIDATES = {P.TEMPERATURE: P.TEMPERATURE_CANDIDATES, P.RAIN: P.RAIN_CANDIDATES}
KEYS = [P.KEY, P.TIME]


#: Trees aren't fitted on rows with a value under this: stations send -9999 for a reading
#: they lack, and a few such rows would outweigh all others. They are still predicted.
PLAUSIBLE_FROM = -900.0


def plausible(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Rows without a stand-in for a missing reading in any of the columns."""
    return rows.where(F.least(*[F.col(c).cast("double") for c in columns]) > PLAUSIBLE_FROM)


class CandidateStore:
    """Fitted candidates of one target over one input, saved under the shared folder."""

    def __init__(self, spark: SparkSession, root: str, target: str = P.TEMPERATURE, candidates=None,
                 daily: DataFrame | None = None, folder: str | None = None):
        self.spark = spark
        self.root = root
        self.target = target
        self.spec = W.FeatureSpec(target)
        self.features = self.spec.feature_names()
        self.candidates = list(candidates or CANDIDATES[target])
        self.folder = folder or workspace.job_folder(spark, f"models/{target}", f"{root}/observations.parquet")
        self._daily = daily
        self._rows = None

    def rows(self) -> DataFrame:
        """The supervised table with its split, built once and saved."""
        if self._rows is None:
            daily = self._daily if self._daily is not None else TB.load_daily(self.spark, self.root)
            self._rows = workspace.save_or_load(
                self.spark, f"{self.folder}/features",
                lambda: S.chronological_split(W.build_features(daily, self.spec)))
        return self._rows

    def train(self) -> DataFrame:
        return self.rows().where(F.col("split") == "train")

    def test(self) -> DataFrame:
        return self.rows().where(F.col("split") == "test")

    def params(self, name: str) -> dict:
        return dict(dict(self.candidates)[name])

    def position(self, name: str) -> int:
        return [n for n, _ in self.candidates].index(name)

    def fitted(self, name: str) -> tuple[PipelineModel, DataFrame]:
        """(model, test predictions) of a candidate, fitting and saving it on first use."""
        done = self.fitted_folder(name)
        return PipelineModel.load(f"{done}/model"), self.spark.read.parquet(f"{done}/predictions")

    def fitted_folder(self, name: str) -> str:
        """Folder of the saved fit of a candidate, fitting it first if needed."""
        settings = workspace.settings_key(sorted(self.params(name).items()), self.features, PLAUSIBLE_FROM)
        folder = f"{self.folder}/{name}-{settings}"
        done = workspace.committed_attempt(self.spark, folder, marker="_DONE")
        if done is None:
            done = workspace.new_attempt(folder)
            train = self.train()
            if name != "ridge":
                train = plausible(train, ["label", *self.features])
            ev = M.evaluate_model(name, M.FITTERS[name], train, self.test(), self.features, keys=KEYS, **self.params(name))
            ev.model.write().save(f"{done}/model")
            ev.predictions.write.parquet(f"{done}/predictions")
            workspace.write_text(self.spark, f"{done}/_DONE", name)
        return done

    def metrics(self) -> DataFrame:
        """Pooled holdout scores of every candidate, with the best marked; saved once."""
        def build():
            fit_side_by_side(self)
            n_train = self.train().count()
            frames = []
            for name, _ in self.candidates:
                _, preds = self.fitted(name)
                m = A.regression_metrics(preds, "label", "prediction", by=[])
                frames.append(m.select(
                    F.lit(name).alias("model"), F.lit(self.position(name)).alias("position"),
                    F.lit(n_train).cast("long").alias("n_train"), F.col("n").alias("n_test"), "mae", "rmse", "r2"))
            out = frames[0]
            for f in frames[1:]:
                out = out.unionByName(f)
            return M.mark_best(out.coalesce(1))

        settings = workspace.settings_key([(n, sorted(dict(p).items())) for n, p in self.candidates], self.features, PLAUSIBLE_FROM)
        return workspace.save_or_load(self.spark, f"{self.folder}/metrics-{settings}", build)

    def best_name(self) -> str:
        """The winner's name (chosen on the holdout, not refitted)."""
        row = self.metrics().where("best").select("model").first()
        return row["model"] if row else self.candidates[0][0]


def fit_side_by_side(*stores: CandidateStore) -> None:
    """Fit all candidates of some targets at the same time. Boosting runs many short jobs one after
    the other, which leave most of a cluster idle; fits are independent, so each has a thread
    of the driver and their jobs share the executors."""
    for store in stores:
        store.rows()
    fits = [(store, name) for store in stores for name, _ in store.candidates]
    with ThreadPoolExecutor(len(fits)) as pool:
        for done in [pool.submit(inheritable_thread_target(store.spark)(store.fitted_folder), name) for store, name in fits]:
            done.result()


def _predictions(spark: SparkSession, root: str, name: str) -> DataFrame:
    _, preds = CandidateStore(spark, root).fitted(name)
    return preds.select(P.KEY, P.TIME, "label", "prediction")


def fit_random_forest(spark: SparkSession, root: str) -> DataFrame:
    """Holdout predictions of the temperature forest."""
    return _predictions(spark, root, "random_forest")


def fit_gradient_boosting(spark: SparkSession, root: str) -> DataFrame:
    """Holdout predictions of the temperature boosted trees."""
    return _predictions(spark, root, "gradient_boosting")


def fit_ridge(spark: SparkSession, root: str) -> DataFrame:
    """Holdout predictions of the standardised ridge baseline."""
    return _predictions(spark, root, "ridge")


def evaluate_model(spark: SparkSession, root: str, name: str = "ridge") -> DataFrame:
    """Holdout scores of one candidate (the ridge baseline by default)."""
    store = CandidateStore(spark, root)
    _, preds = store.fitted(name)
    n_train = store.train().count()
    m = A.regression_metrics(preds, "label", "prediction", by=[])
    return m.select(F.lit(name).alias("model"), F.lit(n_train).cast("long").alias("n_train"),
                    F.col("n").alias("n_test"), "mae", "rmse", "r2")


def feature_importance(spark: SparkSession, root: str, name: str = "random_forest") -> DataFrame:
    """Impurity importance of the 18 features in the temperature forest."""
    store = CandidateStore(spark, root)
    model, _ = store.fitted(name)
    return M.feature_importance(spark, model, store.features)


def compare_temperature_models(spark: SparkSession, root: str) -> DataFrame:
    """Forest, boosting and ridge on pooled temperature rows, scored on the holdout."""
    return CandidateStore(spark, root, P.TEMPERATURE).metrics()


def compare_precipitation_models(spark: SparkSession, root: str) -> DataFrame:
    """Forest and boosting on pooled rain rows, scored on the holdout without clamping."""
    return CandidateStore(spark, root, P.RAIN).metrics()


def local_models(store: CandidateStore) -> DataFrame:
    """The ridge model of every station, fitted on its own training rows and saved once."""
    alpha = dict(CANDIDATES[P.TEMPERATURE])["ridge"]["alpha"]
    folder = f"{store.folder}/local-ridge-{workspace.settings_key(alpha, store.features)}"
    return workspace.save_or_load(store.spark, folder, lambda: LM.fit_local_ridge(store.train(), store.features, alpha=alpha))


def local_vs_pooled_models(spark: SparkSession, root: str) -> DataFrame:
    """Holdout errors per station of its own ridge model and of the one pooled over all stations."""
    store = CandidateStore(spark, root, P.TEMPERATURE)
    _, pooled = store.fitted("ridge")
    test = LM.predict_local(store.test(), local_models(store), store.features)
    both = test.select(*KEYS, "n_train", "local").join(pooled, KEYS)
    return LM.compare_local(both)


def metrics_by_station(spark: SparkSession, root: str) -> DataFrame:
    """Holdout scores of each pooled temperature model per station, plus the pooled row."""
    store = CandidateStore(spark, root, P.TEMPERATURE)
    fit_side_by_side(store)
    frames = []
    for name, _ in store.candidates:
        _, preds = store.fitted(name)
        per = A.regression_metrics(preds, "label", "prediction")
        pooled = A.regression_metrics(preds, "label", "prediction", by=[]).withColumn(P.KEY, F.lit(None).cast("long"))
        both = per.unionByName(pooled)
        frames.append(both.select(F.lit(name).alias("model"), P.KEY, F.col("n").alias("n_test"), "mae", "rmse", "r2"))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out



def model_ageing(spark: SparkSession, root: str) -> DataFrame:
    """Scores of the ridge temperature model in each year after its last training year, to decide
    how often to train again. The -9999 of a missing reading counts as NULL."""
    spec = W.FeatureSpec(P.TEMPERATURE)

    def build() -> DataFrame:
        daily = TB.load_daily(spark, root)
        missing = F.lit(-9999.0)
        return W.build_features(daily.withColumns({c: F.nullif(F.col(c), missing) for c in P.MEASURES}), spec).where(TB.in_span())

    folder = workspace.job_folder(spark, "model_ageing", f"{root}/observations.parquet")
    rows = workspace.save_or_load(spark, f"{folder}/features", build)
    return ageing.model_ageing(rows, spec.feature_names(), dict(CANDIDATES[P.TEMPERATURE])["ridge"]["alpha"])
