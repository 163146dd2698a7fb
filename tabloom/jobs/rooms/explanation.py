"""Feature importance for a random forest on interpretable offer features, and the impact of feature selection."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloom.jobs import job
from tabloom.jobs.rooms.features import (
    AMENITY_FEATURES,
    HOTEL_COUNT,
    HOTEL_RATE,
    LENGTH_FEATURES,
    with_amenities,
    with_lengths,
)
from tabloom.jobs.rooms.records import (
    LABEL,
    VALIDATION,
    load_phrases,
    load_rooms,
    split_labelled,
    tidy,
)
from tabloom.ml.explain import (
    IMPORTANCE_SCHEMA,
    feature_importance,
    select_by_shap,
    shap_values,
)
from tabloom.ml.learners import Predictor, forest_classifier, training_set
from tabloom.ml.metrics import ranking_metrics
from tabloom.ml.preparation import Assembler
from tabloom.ml.splitting import TRAIN, filter_split
from tabloom.ml.steps import Step, save_pipeline
from tabloom.ml.target_encoding import (
    GroupEncoder,
    fit_group_encoder,
    with_out_of_fold_mean,
)
from tabloom.ml.tuning import Candidate
from tabloom.plans.concurrency import run_concurrently
from tabloom.plans.lineage import materialize, make_run_path
from tabloom.plans.sizing import create_local_df, ensure_parallelism
from tabloom.text.phrases import PhraseBook

INTERPRETABLE_FEATURES = (*LENGTH_FEATURES, *AMENITY_FEATURES, HOTEL_RATE, HOTEL_COUNT)

# With bootstrapping disabled, every tree is trained on all rows, so node sample counts are exact row counts.
FOREST_CANDIDATE = Candidate(
    "forest",
    forest_classifier,
    {"trees": 30, "max_depth": 6, "min_leaf": 5, "bootstrap": False},
)


@dataclass
class InterpretableFeatureTransformer(Step):
    """Adds interpretable room name and hotel features."""

    phrases: PhraseBook
    hotels: GroupEncoder

    def of_training_rows(self, train_df: DataFrame) -> DataFrame:
        """Transform the rows that ``hotels`` was fitted on, using out-of-fold target encoding for the hotel rate."""
        return with_out_of_fold_mean(
            self._describe_names(train_df), "hotel", LABEL, HOTEL_RATE, HOTEL_COUNT
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.hotels.transform(self._describe_names(dataset)).fillna(
            0, [HOTEL_COUNT]
        )

    def _describe_names(self, rooms_df: DataFrame) -> DataFrame:
        return with_amenities(
            with_lengths(ensure_parallelism(tidy(rooms_df))), self.phrases
        )


@dataclass(frozen=True)
class FeatureSubsetTrial:
    """An ensemble fitted on a feature subset."""

    assembler: Assembler
    predictor: Predictor


@dataclass(frozen=True)
class FeatureStudy:
    """Training and validation sets with interpretable features, and the ensemble to fit."""

    features: InterpretableFeatureTransformer
    train: DataFrame
    validation: DataFrame
    ensemble: Candidate

    @classmethod
    def load(
        cls, spark: SparkSession, data_dir: str, ensemble: Candidate
    ) -> FeatureStudy:
        """Split the labelled offers and fit the hotel target encoder on the training split."""
        split_df, phrases = run_concurrently(
            spark,
            lambda: split_labelled(load_rooms(spark, data_dir)),
            lambda: load_phrases(spark, data_dir),
        )
        train_df = filter_split(split_df, TRAIN)
        validation_df = filter_split(split_df, VALIDATION)
        transformer = InterpretableFeatureTransformer(
            phrases,
            fit_group_encoder(train_df, "hotel", HOTEL_COUNT, {HOTEL_RATE: LABEL}),
        )

        def materialize_features(features_df: DataFrame) -> DataFrame:
            return materialize(
                features_df.select(
                    "row_id", F.col(LABEL).alias("label"), *INTERPRETABLE_FEATURES
                )
            )

        feature_dfs = run_concurrently(
            spark,
            lambda: materialize_features(transformer.of_training_rows(train_df)),
            lambda: materialize_features(transformer.transform(validation_df)),
        )
        return cls(transformer, *feature_dfs, ensemble)

    def fit(
        self, feature_names: Sequence[str] = INTERPRETABLE_FEATURES
    ) -> FeatureSubsetTrial:
        """Fit the ensemble on the given features."""
        assembler = Assembler(
            [name for name in INTERPRETABLE_FEATURES if name in feature_names]
        )
        with training_set(
            assembler.transform(self.train).select("row_id", "features", "label"),
            classes=2,
        ) as train_data:
            return FeatureSubsetTrial(
                assembler, self.ensemble.learner(train_data, **self.ensemble.settings)
            )

    def average_precision(self, trial: FeatureSubsetTrial) -> float | None:
        """Return the trial's average precision on the validation set."""
        scored_df = trial.predictor.transform(
            trial.assembler.transform(self.validation)
        )
        return ranking_metrics(scored_df, "label", "score").first().average_precision

    def explain(self, trial: FeatureSubsetTrial) -> DataFrame:
        """Compute SHAP values for the validation set."""
        return shap_values(
            trial.predictor,
            trial.assembler.transform(self.validation),
            "row_id",
            trial.assembler.names,
        )


@job
def rooms_importance_refit(
    spark: SparkSession,
    data_dir: str,
    top: int = 10,
    ensemble: Candidate = FOREST_CANDIDATE,
) -> DataFrame:
    """Rank the features by tree importance, refit on the ``top`` features, and compare average precision."""
    study = FeatureStudy.load(spark, data_dir, ensemble)
    full_trial = study.fit()
    importances = feature_importance(full_trial.predictor, INTERPRETABLE_FEATURES)
    ap_scores = run_concurrently(
        spark,
        lambda: study.average_precision(full_trial),
        lambda: study.average_precision(
            study.fit([entry.feature for entry in importances[:top]])
        ),
    )
    report_df = create_local_df(spark, importances, IMPORTANCE_SCHEMA)
    return report_df.withColumns(
        {
            "kept": F.col("feature_rank") <= top,
            **_build_ap_comparison_columns(*ap_scores),
        }
    )


@job
def rooms_shap_values(
    spark: SparkSession, data_dir: str, ensemble: Candidate = FOREST_CANDIDATE
) -> DataFrame:
    """Decompose each validation offer's score into a base value plus one SHAP value per feature."""
    study = FeatureStudy.load(spark, data_dir, ensemble)
    return study.explain(study.fit())


@job
def rooms_shap_refit(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    ensemble: Candidate = FOREST_CANDIDATE,
) -> DataFrame:
    """Drop features with a zero or negative SHAP contribution, refit, and save the better ``model``."""
    study = FeatureStudy.load(spark, data_dir, ensemble)
    full_trial = study.fit()
    selection_df, ap_full = run_concurrently(
        spark,
        lambda: materialize(select_by_shap(study.explain(full_trial))),
        lambda: study.average_precision(full_trial),
    )
    selected_features = [
        row.feature for row in selection_df.filter(F.col("verdict") == "kept").collect()
    ]
    refit_trial = study.fit(selected_features) if selected_features else None
    ap_refit = study.average_precision(refit_trial) if refit_trial else None

    best_trial = refit_trial if (ap_refit or 0) > (ap_full or 0) else full_trial
    model = PipelineModel([study.features, best_trial.assembler, best_trial.predictor])
    save_pipeline(spark, model, f"{out_dir or make_run_path(spark, 'room-shap')}/model")
    return selection_df.withColumns(_build_ap_comparison_columns(ap_full, ap_refit))


def _build_ap_comparison_columns(
    ap_full: float | None, ap_refit: float | None
) -> dict[str, Column]:
    return {
        "ap_full": F.lit(ap_full).cast("double"),
        "ap_refit": F.lit(ap_refit).cast("double"),
    }
