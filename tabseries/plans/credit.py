"""Credit card application jobs: ingestion, profiling, feature engineering and approval modeling."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from decimal import Decimal

from pyspark.ml import PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

from tabseries.concurrency import run_concurrently
from tabseries.frames import literal_frame
from tabseries.functions.categories import level_index, remove_levels
from tabseries.functions.numbers import parse_plain_decimal
from tabseries.ml.classification import (
    StoppingCriteria,
    compute_accuracy,
    select_best_params,
    cross_validate,
    fit_logistic,
)
from tabseries.ml.encoding import Vocabulary
from tabseries.ml.metrics import confusion_matrix
from tabseries.ml.preprocessing import Imputer, Scaler, with_log_features
from tabseries.ml.serving import ServedModel
from tabseries.ml.splits import SPLIT, Split, random_split, with_stratified_folds
from tabseries.ml.stages import EncoderStage, ImputerStage, ScalerStage
from tabseries.ml.training import FEATURES, LABEL
from tabseries.operators.profiling import skewness_report, text_profile
from tabseries.operators.quantiles import describe_columns
from tabseries.sources.csv_files import through_csv
from tabseries.sources.tables import read_table
from tabseries.workspace import RunFolder, materialize, reuse

KEY = "application_id"
NUMBERS = ("age", "debt", "years_employed", "credit_score", "income")
# Driver's license and zip code have little predictive value and are excluded from the features.
CODES = (
    "gender",
    "married",
    "bank_customer",
    "education",
    "ethnicity",
    "prior_default",
    "employed",
    "citizen",
)
GAP_MARKERS = ("", "?")
DECISIONS = DENIED, APPROVED = "-", "+"
TEST_SHARE = 0.33
SEED = 42


def _fields(applications: DataFrame) -> list[str]:
    return [name for name in applications.columns if name != KEY]


def nullify_missing_markers(raw_df: DataFrame) -> DataFrame:
    return raw_df.withColumns(
        {name: remove_levels(name, GAP_MARKERS) for name in _fields(raw_df)}
    )


def cast_applications(raw_df: DataFrame) -> DataFrame:
    """Cast numeric columns to double, and set missing markers and unparseable numbers to null."""
    return raw_df.withColumns(
        {
            name: (
                parse_plain_decimal(name)
                if name in NUMBERS
                else remove_levels(name, GAP_MARKERS)
            )
            for name in _fields(raw_df)
        }
    )


def split_labeled_applications(applications: DataFrame) -> Split:
    """Split the labeled applications into training and test sets."""
    labeled_df = applications.filter(col("approved").isin(*DECISIONS))
    selected_df = labeled_df.select(KEY, *NUMBERS, *CODES, "approved")
    return random_split(materialize(selected_df, "decided"), KEY, TEST_SHARE, SEED)


def fit_preprocessing_pipeline(train_df: DataFrame) -> PipelineModel:
    """Fit the imputation, scaling and encoding stages that build the `features` vector.

    The label is never encoded with the other columns, which prevents target leakage.
    """
    # Mean/mode imputation preserves ranges and category levels, so these can fit on unimputed data.
    scaler, vocabulary = run_concurrently(
        train_df.sparkSession,
        lambda: Scaler.fit(train_df, NUMBERS, "minmax"),
        lambda: Vocabulary.fit(train_df, CODES),
    )
    fallback_imputer = Imputer(dict.fromkeys(NUMBERS, 0.0), {})
    return PipelineModel(
        [
            ImputerStage.of(Imputer.from_fitted(scaler, vocabulary)),
            ScalerStage.of(scaler),
            ImputerStage.of(fallback_imputer),
            EncoderStage.of(vocabulary),
            VectorAssembler(inputCols=[*NUMBERS, *CODES], outputCol=FEATURES),
        ]
    )


def prepare_model_inputs(applications: DataFrame) -> Split:
    """Build `features` and `label` for labeled applications, fitting on the training set only."""
    split = split_labeled_applications(applications)
    return _preprocess_split(split, fit_preprocessing_pipeline(split.train))


def predict_test_decisions(applications: DataFrame) -> DataFrame:
    """Fit the approval model and return its `probability` and prediction for each test row."""
    split = prepare_model_inputs(applications)
    model = fit_logistic(
        split.train, split.train_rows, StoppingCriteria.at_optimum(split.train_rows)
    )
    return _extract_decisions(model.transform(split.test))


def save_approval_model(applications: DataFrame, model_dir: str) -> None:
    """Fit the approval model and save it with its preprocessing stages."""
    labeled_split = split_labeled_applications(applications)
    preprocessor = fit_preprocessing_pipeline(labeled_split.train)
    split = _preprocess_split(labeled_split, preprocessor)
    model = fit_logistic(
        split.train, split.train_rows, StoppingCriteria.at_optimum(split.train_rows)
    )
    ServedModel.of(
        [*preprocessor.stages, model],
        [*NUMBERS, *CODES],
        train_rows=split.train_rows,
        test_accuracy=compute_accuracy(model, split.test),
    ).save(applications.sparkSession, model_dir)


def _preprocess_split(split: Split, preprocessor: PipelineModel) -> Split:
    label = level_index("approved", DECISIONS).alias(LABEL)
    features_df = preprocessor.transform(split.rows).select(
        KEY, SPLIT, "approved", label, FEATURES
    )
    return replace(split, rows=materialize(features_df, "features"))


def _extract_decisions(scored_df: DataFrame) -> DataFrame:
    probability = vector_to_array(col("probability"))[DECISIONS.index(APPROVED)]
    probabilities_df = scored_df.select(
        KEY, "approved", probability.alias("probability")
    )
    decision = when(col("probability") > 0.5, APPROVED).otherwise(DENIED)
    return probabilities_df.withColumn("predicted", decision)


def _read_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "credit_applications")


def _read_typed(spark: SparkSession, data_dir: str, *fields: str) -> DataFrame:
    return cast_applications(_read_raw(spark, data_dir).select(KEY, *fields))


def _read_split(spark: SparkSession, data_dir: str, *fields: str) -> Split:
    split = random_split(_read_typed(spark, data_dir, *fields), KEY, TEST_SHARE, SEED)
    return split.transform(lambda df: df.select(KEY, SPLIT, *fields))


def credit_file_load(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Read the applications by column position from a headerless CSV export and cast each field."""
    path = RunFolder(spark, "credit-file", output_dir).path("credit_applications.data")
    return cast_applications(
        through_csv(_read_raw(spark, data_dir), path, header=False)
    )


def credit_missing_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the raw string columns by descending missing count and infer their types."""
    raw_df = _read_raw(spark, data_dir)
    return text_profile(nullify_missing_markers(raw_df), _fields(raw_df)).select(
        "column_name",
        "present",
        "missing",
        "missing_rank",
        "numeric_values",
        "inferred_type",
    )


def credit_numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics with exact quartiles for each numeric column."""
    return describe_columns(_read_typed(spark, data_dir, *NUMBERS), NUMBERS)


def credit_skewness_report(
    spark: SparkSession, data_dir: str, *, threshold: float = 1.0
) -> DataFrame:
    """Compute the skewness of each numeric column and flag candidates for a log transform."""
    return skewness_report(_read_typed(spark, data_dir, *NUMBERS), NUMBERS, threshold)


def credit_log_transform(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Log-transform the numeric columns, skipping any that contain a negative value.

    Side output: `skipped_fields`.
    """
    transformed_df, skipped = with_log_features(
        _read_typed(spark, data_dir, *NUMBERS), NUMBERS
    )
    RunFolder(spark, "credit-logs", output_dir).save(
        skipped_fields=literal_frame(spark, zip(skipped), "field string")
    )
    return transformed_df.drop(*NUMBERS)


def credit_train_test_split(
    spark: SparkSession,
    data_dir: str,
    *,
    test_share: float = TEST_SHARE,
    seed: int = SEED,
) -> DataFrame:
    """Create a reproducible random train/test split of the applications with exact set sizes."""
    return random_split(
        _read_raw(spark, data_dir).select(KEY), KEY, test_share, seed
    ).rows


def credit_impute_missing(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Impute missing training and test values with the training set's means and modes.

    Side output: `fill_values`.
    """
    split = _read_split(spark, data_dir, *NUMBERS, *CODES)
    imputer = Imputer.fit(split.train, NUMBERS, CODES)
    RunFolder(spark, "credit-fills", output_dir).save(fill_values=imputer.table(spark))
    return imputer.apply(split.rows)


def credit_one_hot_aligned(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """One-hot encode the categorical columns of both sets using the training set's vocabulary.

    Side output: `indicators`, which maps each vector index to its column and level.
    """
    split = _read_split(spark, data_dir, *CODES)
    vocabulary = Vocabulary.fit(split.train, CODES)
    RunFolder(spark, "credit-indicators", output_dir).save(
        indicators=vocabulary.indicators()
    )
    return vocabulary.with_positions(split.rows).drop(*CODES)


def credit_minmax_scale(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Min-max scale the numeric columns so that the training set spans [0, 1].

    Side output: `scaling`, the fitted scaler parameters for each column.
    """
    split = _read_split(spark, data_dir, *NUMBERS)
    scaler = Scaler.fit(split.train, NUMBERS, "minmax")
    RunFolder(spark, "credit-scaling", output_dir).save(scaling=scaler.table(spark))
    return scaler.apply(split.rows)


def credit_approval_model(
    spark: SparkSession, data_dir: str, *, output_dir: str | None = None
) -> DataFrame:
    """Fit a logistic regression model from the raw file and predict approvals for the test set.

    Side outputs: `confusion_matrix` (with test accuracy) and `undecided` (excluded unlabeled rows).
    """
    run = RunFolder(spark, "credit-model", output_dir)
    applications = reuse(
        credit_file_load(spark, data_dir, output_dir=run.root), "applications"
    )
    predictions = materialize(predict_test_decisions(applications), "decisions")
    run.save(
        confusion_matrix=confusion_matrix(
            predictions, "approved", "predicted", DECISIONS
        ),
        undecided=applications.filter(level_index("approved", DECISIONS).isNull()),
    )
    return predictions


def credit_saved_model_scoring(
    spark: SparkSession,
    data_dir: str,
    *,
    model_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Load a saved approval model and score every application from its raw fields.

    If `model_dir` is not set, the model is first trained and saved as the side output `model`.
    """
    applications = cast_applications(_read_raw(spark, data_dir))
    if model_dir is None:
        model_dir = RunFolder(spark, "credit-model", output_dir).path("model")
        save_approval_model(applications, model_dir)
    return _extract_decisions(
        ServedModel.load(spark, model_dir).predict(applications, ["probability"])
    )


def credit_grid_search(
    spark: SparkSession,
    data_dir: str,
    *,
    tolerances: Sequence[float] = (0.01, 0.001, 0.0001),
    iteration_limits: Sequence[int] = (100, 150, 200),
    folds: int = 5,
) -> DataFrame:
    """Tune the stopping criteria by cross-validation, then score the best model on the test set."""
    split = prepare_model_inputs(cast_applications(_read_raw(spark, data_dir)))
    folds_df = with_stratified_folds(split.train, KEY, LABEL, folds, SEED)
    cv_scores = cross_validate(folds_df, tolerances, iteration_limits)
    best_params = select_best_params(cv_scores)
    model = fit_logistic(split.train, split.train_rows, best_params)
    rows = [
        (Decimal(str(params.tol)), params.max_iter, score, params == best_params)
        for params, score in cv_scores.items()
    ]
    scale = max(4, *(-tol.as_tuple().exponent for tol, *_ in rows))
    ddl = f"tol decimal({scale + 1},{scale}), max_iter int, cv_accuracy double, is_best boolean"
    test_accuracy = when(
        col("is_best"), lit(compute_accuracy(model, split.test)).cast("double")
    )
    return literal_frame(spark, rows, ddl).select(
        "tol",
        "max_iter",
        *split.size_columns(),
        "cv_accuracy",
        "is_best",
        test_accuracy.alias("test_accuracy"),
    )


def credit_confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix of a baseline that approves applicants with no prior default."""
    policy = when(col("prior_default") == "f", APPROVED).otherwise(DENIED)
    predictions = _read_raw(spark, data_dir).withColumn("policy", policy)
    return confusion_matrix(predictions, "approved", "policy", DECISIONS)


JOBS = (
    credit_file_load,
    credit_missing_profile,
    credit_numeric_summary,
    credit_skewness_report,
    credit_log_transform,
    credit_train_test_split,
    credit_impute_missing,
    credit_one_hot_aligned,
    credit_minmax_scale,
    credit_approval_model,
    credit_saved_model_scoring,
    credit_grid_search,
    credit_confusion_matrix,
)
