"""Crop classification from four soil measurements."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, greatest, isnull

from tabseries.concurrency import map_concurrently, run_concurrently
from tabseries.frames import literal_frame
from tabseries.functions.numbers import finite_or_null
from tabseries.ml.baselines import predict_nearest_mean
from tabseries.ml.classification import StoppingCriteria, fit_logistic
from tabseries.ml.encoding import Vocabulary
from tabseries.ml.metrics import class_scores, f1_report, weighted_f1
from tabseries.ml.splits import Split, random_split
from tabseries.ml.training import LABEL, weighted_examples, with_feature_vector
from tabseries.operators.correlation import collinear_features, correlation_matrix
from tabseries.operators.frequencies import value_counts
from tabseries.operators.joins import lookup_join
from tabseries.operators.profiling import null_profile
from tabseries.operators.quantiles import describe
from tabseries.sources.csv_files import through_csv
from tabseries.sources.tables import read_table
from tabseries.workspace import RunFolder, materialize, reuse

KEY = "sample_id"
MEASURES = ("nitrogen", "phosphorus", "potassium", "ph")
# Phosphorus is excluded because it is collinear with potassium.
MODEL_MEASURES = ("nitrogen", "potassium", "ph")
TEST_SHARE = 0.2
SEED = 42
STOPPING = StoppingCriteria(tol=1e-4, max_iter=2000)

Measures = tuple[str, ...]


def with_finite_measures(samples: DataFrame) -> DataFrame:
    return samples.withColumns({name: finite_or_null(name) for name in MEASURES})


def predict_test_crops(
    split: Split, feature_sets: Sequence[Measures]
) -> dict[Measures, DataFrame]:
    """Fit one multinomial model per feature set and return each model's test set predictions."""
    split = split.transform(reuse)
    vocabulary = Vocabulary.fit(split.train, ["crop"])
    crop_lookup = vocabulary.levels.select(
        col("level_index").alias("choice"), col("level").alias("predicted_crop")
    )
    train_df = vocabulary.with_codes(split.train).withColumnRenamed(
        "crop_encoded", LABEL
    )

    def fit_and_predict(measures: Measures) -> DataFrame:
        examples = weighted_examples(train_df, measures)
        model = fit_logistic(examples, split.train_rows, STOPPING, "multinomial")
        scored_df = model.transform(with_feature_vector(split.test, measures))
        predictions = scored_df.select(
            KEY, "crop", col("prediction").cast("int").alias("choice")
        )
        return lookup_join(predictions, crop_lookup, ["choice"], "left").drop("choice")

    return map_concurrently(train_df.sparkSession, fit_and_predict, feature_sets)


def _weighted_f1(choices: DataFrame) -> DataFrame:
    return weighted_f1(class_scores(choices, "crop", "predicted_crop"))


def _read_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_finite_measures(read_table(spark, data_dir, "soil_measures"))


def crop_choice_model(
    spark: SparkSession,
    data_dir: str,
    *,
    measures: Sequence[str] = MODEL_MEASURES,
    output_dir: str | None = None,
) -> DataFrame:
    """Fit a crop classifier on a CSV export of the samples and predict crops for the test set.

    Side outputs: `columns` (missing values), `crops` (row count per crop), `incomplete` (samples
    dropped for null values), `correlations` and `test_f1`.
    """
    run = RunFolder(spark, "crop-model", output_dir)
    source_df = read_table(spark, data_dir, "soil_measures")
    csv_df = through_csv(source_df, run.path("soil_measures.csv"))
    samples = materialize(with_finite_measures(csv_df), "samples")

    def train_and_evaluate() -> DataFrame:
        split = random_split(samples.dropna(), KEY, TEST_SHARE, SEED)
        (predictions,) = predict_test_crops(split, [tuple(measures)]).values()
        predictions = materialize(predictions, "choices")
        run.save(test_f1=_weighted_f1(predictions))
        return predictions

    def save_profiles() -> None:
        run.save(
            columns=null_profile(samples),
            crops=value_counts(samples, ["crop"]),
            incomplete=samples.filter(greatest(*map(isnull, samples.columns))),
            correlations=correlation_matrix(samples, MEASURES),
        )

    predictions, _ = run_concurrently(spark, train_and_evaluate, save_profiles)
    return predictions


def crop_feature_screening(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the single feature that best predicts the crop by fitting one model per feature."""
    split = random_split(_read_samples(spark, data_dir).dropna(), KEY, TEST_SHARE, SEED)
    predictions = predict_test_crops(split, list(zip(MEASURES)))
    scores = map_concurrently(
        spark, lambda name: _weighted_f1(predictions[(name,)]).first()[0], MEASURES
    )
    best_feature = min(scores, key=lambda name: (-scores[name], name))
    rows = [(name, score, name == best_feature) for name, score in scores.items()]
    scores_df = literal_frame(
        spark, rows, "feature string, weighted_f1 double, is_best boolean"
    )
    return scores_df.select("feature", *split.size_columns(), "weighted_f1", "is_best")


def crop_f1_report(
    spark: SparkSession, data_dir: str, *, measure: str = "potassium"
) -> DataFrame:
    """Report per-class F1 scores for a nearest-mean baseline classifier on a single feature."""
    counts = value_counts(_read_samples(spark, data_dir), ["crop", measure], "samples")
    predictions = predict_nearest_mean(counts, "crop", measure, weight="samples")
    report = f1_report(predictions, "crop", "predicted", weight="samples")
    return report.withColumnRenamed("label", "crop")


def soil_collinear_features(
    spark: SparkSession, data_dir: str, *, threshold: float = 0.7
) -> DataFrame:
    """Compute pairwise correlations of the soil features and flag collinear ones to drop."""
    return collinear_features(
        read_table(spark, data_dir, "soil_measures"), MEASURES, threshold
    )


def soil_profile_by_crop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics with exact quartiles for each soil measurement by crop."""
    long_df = _read_samples(spark, data_dir).unpivot(
        "crop", list(MEASURES), "measure", "value"
    )
    return describe(long_df, "value", ["crop", "measure"])


JOBS = (
    crop_choice_model,
    crop_feature_screening,
    crop_f1_report,
    soil_collinear_features,
    soil_profile_by_crop,
)
