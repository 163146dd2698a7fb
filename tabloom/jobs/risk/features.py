"""Feature preprocessing for the heart risk model."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabloom.jobs import job
from tabloom.jobs.risk.records import (
    FEATURES,
    GENDER_CODES,
    INTERACTION_INPUTS,
    INTERACTIONS,
    LABEL,
    filter_labelled,
    load_patients,
    parse_features,
)
from tabloom.ml.preparation import (
    Assembler,
    Imputer,
    Scaler,
    fit_imputer,
    add_interaction_features,
)
from tabloom.ml.selection import (
    VERDICT_SCHEMA,
    Correlations,
    drop_collinear,
    kept_features,
)
from tabloom.ml.steps import Step, save_pipeline
from tabloom.operators.cleaning import get_columns_by_kind, drop_duplicates
from tabloom.plans.lineage import materialize, make_run_path
from tabloom.plans.sizing import create_local_df
from tabloom.sources.snapshots import write_tables


@dataclass
class RiskFeatureTransformer(Step):
    """Imputes training medians, adds interactions, then scales and assembles the selected ``features``.

    Accepts either raw patient records or the output of ``parse_features``.
    """

    imputer: Imputer
    scaler: Scaler

    @property
    def names(self) -> list[str]:
        """The selected feature names, in vector order."""
        return list(self.scaler.centers)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        numeric_df = (
            parse_features(dataset)
            if "gender" in get_columns_by_kind(dataset, "text")
            else dataset
        )
        return Assembler(self.names).transform(
            self.scaler.transform(
                _add_interaction_features(self.imputer.transform(numeric_df))
            )
        )


@dataclass(frozen=True)
class FittedFeatures:
    """The fitted ``step``, its imputed and deduplicated training ``records``, and a feature selection ``report``."""

    step: RiskFeatureTransformer
    records: DataFrame
    report: DataFrame


def split_usable_records(patients: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split labelled records into parsed numeric records and those rejected for a missing or unknown gender."""
    records = filter_labelled(patients)
    has_valid_gender = F.coalesce(F.col("gender").isin(*GENDER_CODES), F.lit(False))
    return parse_features(records.filter(has_valid_gender)).select(
        "row_id", *FEATURES, LABEL
    ), records.filter(~has_valid_gender)


def fit_risk_features(train_df: DataFrame) -> FittedFeatures:
    """Fit a median imputer, then select features and fit the scaler on the imputed, deduplicated records."""
    imputer = fit_imputer(train_df, "median", FEATURES, default=0.0)
    imputed_df = imputer.transform(train_df.select("row_id", *FEATURES, LABEL))
    records = materialize(
        drop_duplicates(imputed_df, [*FEATURES, LABEL], order_by="row_id")
    )
    correlations = Correlations.measure(
        _add_interaction_features(records), [*FEATURES, *INTERACTIONS], LABEL
    )
    selection_results = drop_collinear(correlations)
    transformer = RiskFeatureTransformer(
        imputer, correlations.standard_scaler(kept_features(selection_results))
    )
    return FittedFeatures(
        transformer,
        records,
        create_local_df(train_df.sparkSession, selection_results, VERDICT_SCHEMA),
    )


@job
def risk_prepare_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Clean, derive, select and scale patient features, returning one row per distinct record and selected feature.

    Writes the ``unknown_gender`` records, the ``feature_report`` and the fitted ``preparation`` pipeline.
    """
    out_dir = out_dir or make_run_path(spark, "risk-features")
    valid_df, unknown_gender_df = split_usable_records(load_patients(spark, data_dir))
    fitted = fit_risk_features(valid_df)
    write_tables(
        out_dir, {"unknown_gender": unknown_gender_df, "feature_report": fitted.report}
    )
    save_pipeline(spark, fitted.step, f"{out_dir}/preparation")
    scaled_df = fitted.step.scaler.transform(_add_interaction_features(fitted.records))
    return scaled_df.unpivot("row_id", fitted.step.names, "feature", "scaled")


def _add_interaction_features(imputed_df: DataFrame) -> DataFrame:
    return add_interaction_features(
        imputed_df, INTERACTIONS, INTERACTION_INPUTS
    ).fillna(0.0, list(INTERACTIONS))
