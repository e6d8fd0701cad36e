"""Queries for the title relevance model."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from postings_mart.functions.titles import passes_title_filter
from postings_mart.operators.admission import TITLE_FIELDS, posting_title
from postings_mart.operators.pages import fetched_postings
from postings_mart.operators.title_model import cross_validate, labelled_titles
from postings_mart.plans.title_model import load_or_train, model_if_any, train_model
from postings_mart.queries.context import (
    EARLIER_TIMESTAMP,
    FIXED_SETTINGS,
    create_scratch_warehouse,
)
from postings_mart.schemas import (
    POSTING_KEY,
    RAW_JOBS,
    REJECTED_TITLES,
    SEARCH_PAGES,
    STAGED_JOBS,
)
from postings_mart.settings import Settings
from postings_mart.sources.inputs import Inputs
from postings_mart.sources.warehouse import Warehouse


def _read_training_examples(inputs: Inputs) -> tuple[DataFrame, DataFrame]:
    return inputs.read(STAGED_JOBS), inputs.read(REJECTED_TITLES)


def title_model_train(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the model, returning one row per term with its weight and per-class log probabilities."""
    inputs = Inputs(spark, data_dir)
    return train_model(
        create_scratch_warehouse(inputs), *_read_training_examples(inputs)
    )


def title_model_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the confidence score and predicted relevance for each title in the landing table."""
    inputs = Inputs(spark, data_dir)
    model = load_or_train(
        create_scratch_warehouse(inputs), *_read_training_examples(inputs)
    )
    titles = (
        inputs.read_spread(RAW_JOBS).select("row_id", "title").filter("title != ''")
    )
    scored = titles.withColumn("confidence", model.confidence("title"))
    return scored.withColumn("is_relevant", F.col("confidence") >= 0.5)


def title_model_retrain(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = FIXED_SETTINGS,
    trained_at: datetime = EARLIER_TIMESTAMP,
) -> DataFrame:
    """Compare each landed title's scores from a previously saved model and a retrained model."""
    inputs = Inputs(spark, data_dir)
    jobs, rejected_titles = _read_training_examples(inputs)
    initial_warehouse = create_scratch_warehouse(inputs)
    load_or_train(
        initial_warehouse,
        jobs.filter(F.col("ingested_at") < trained_at),
        rejected_titles,
    )

    reopened_warehouse = Warehouse(spark, initial_warehouse.root)
    models = {
        "reused_confidence": load_or_train(reopened_warehouse, jobs, rejected_titles),
        "retrained_confidence": load_or_train(
            reopened_warehouse, jobs, rejected_titles, retrain=True
        ),
    }
    titles = inputs.read(RAW_JOBS).select("title").filter("title != ''").distinct()
    old_decision, new_decision = (
        F.col(name) >= settings.title_threshold for name in models
    )
    scored = titles.withColumns(
        {name: model.confidence("title") for name, model in models.items()}
    )
    return scored.withColumn("decision_changed", old_decision != new_decision)


def classifier_admission(
    spark: SparkSession, data_dir: str, settings: Settings = FIXED_SETTINGS
) -> DataFrame:
    """Flag fetched titles accepted by the model, the rules and both. Fall back to the rules if there is no model."""
    inputs = Inputs(spark, data_dir)
    model = model_if_any(create_scratch_warehouse(inputs, STAGED_JOBS), inputs)
    confidence = model.confidence("title") if model else F.lit(None).cast("double")
    return (
        fetched_postings(
            inputs.read_spread(SEARCH_PAGES), settings.fields, *TITLE_FIELDS
        )
        .withColumn("title", posting_title())
        .filter("title != ''")
        .withColumns(
            {
                "confidence": confidence,
                "rules_keep": passes_title_filter("title", settings.titles),
            }
        )
        .withColumn(
            "model_keeps",
            F.coalesce(F.col("confidence") >= settings.title_threshold, "rules_keep"),
        )
        .withColumn("both_keep", F.col("model_keeps") & F.col("rules_keep"))
        .select(
            *POSTING_KEY,
            "job_id",
            "confidence",
            "model_keeps",
            "rules_keep",
            "both_keep"
        )
    )


def title_model_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute precision and recall at both thresholds using five-fold cross-validation."""
    return cross_validate(
        labelled_titles(*_read_training_examples(Inputs(spark, data_dir)))
    )
