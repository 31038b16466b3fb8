"""Learned models over job history, trained and scored with Spark ML.

Runs are split into training and held-out sets by a seeded hash of the run
id, so the split never depends on partitioning and a run stays on the same
side across retrains.  Features are hashed (no vocabulary pass), and each
job returns the held-out runs with their scores; the fitted pipeline is
saved for scoring new submissions.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IDF, RegexTokenizer, StringIndexer, IndexToString
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from runlens.functions.conf import settings
from runlens.functions.states import FAILED
from runlens.operators.run_status import run_status, submitted_run_status
from runlens.plans.log_reports import exception_signature
from runlens.session import new_job_dir
from runlens.sources.objects import readable_driver_logs
from runlens.sources.tables import read_table


def held_out(run_id: Column, fraction: float, seed: int) -> Column:
    """True for the runs kept out of training (a seeded hash of the id)."""
    return F.pmod(F.xxhash64(F.lit(seed), run_id), F.lit(10_000)) < F.lit(int(fraction * 10_000))


def submission_tokens() -> Column:
    """What is known when a run is submitted: job name, kind, application, options."""
    opts = F.transform(
        settings(F.col("spark_conf")), lambda s: F.concat_ws("=", F.concat(F.lit("opt:"), s["conf_key"]), s["conf_value"])
    )
    return F.concat(
        F.array(
            F.concat(F.lit("name:"), F.col("job_name")),
            F.concat(F.lit("kind:"), F.col("job_kind")),
            F.concat(F.lit("app:"), F.col("application_id")),
        ),
        opts,
    )


def train_failure_risk(runs: DataFrame, test_fraction: float = 0.2, seed: int = 42):
    """Fit the failure-risk pipeline on finished runs.

    ``runs`` needs job_run_id, job_name, job_kind, application_id,
    spark_conf and a double ``label`` (1.0 for failed).  Returns the fitted
    pipeline and the held-out runs scored: job_run_id, failed, risk.
    """
    data = runs.select(
        "job_run_id",
        submission_tokens().alias("tokens"),
        "label",
        held_out(F.col("job_run_id"), test_fraction, seed).alias("_test"),
    )
    pipeline = Pipeline(
        stages=[
            HashingTF(inputCol="tokens", outputCol="features", numFeatures=1 << 18, binary=True),
            LogisticRegression(maxIter=50, regParam=0.01),
        ]
    )
    model = pipeline.fit(data.where(~F.col("_test")))
    scored = model.transform(data.where(F.col("_test"))).select(
        "job_run_id",
        F.col("label").cast("boolean").alias("failed"),
        vector_to_array("probability")[1].alias("risk"),
    )
    return model, scored


def failure_risk_model(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    test_fraction: float = 0.2,
    seed: int = 42,
) -> DataFrame:
    """Logistic regression predicting from job name, kind, application and
    options whether a submitted run will fail.

    Trained on finished runs; returns the held-out runs with ``failed`` (the
    truth) and ``risk`` (the predicted probability of failure).
    """
    runs = submitted_run_status(
        read_table(spark, data_dir, "job_runs"),
        read_table(spark, data_dir, "run_polls"),
        "job_name",
        "job_kind",
        "application_id",
        "spark_conf",
    ).where(F.col("is_terminal"))
    labelled = runs.withColumn("label", (F.col("status") == FAILED).cast("double"))
    model, scored = train_failure_risk(labelled, test_fraction, seed)
    model.write().overwrite().save(out_dir or new_job_dir(spark, "failure_risk_model"))
    return scored


# Failure causes by the exception that ended the run.
DATA_MISSING = "(?i)FileNotFound|TABLE_OR_VIEW_NOT_FOUND|PATH_NOT_FOUND|NoSuchKey|NoSuchTable"
RESOURCES = "(?i)OutOfMemory|ExecutorLost|container|Job aborted"
CODE_ERROR = "(?i)ParseException|UNRESOLVED_|CAST_INVALID|ModuleNotFound|NameError|TypeError|AnalysisException|SyntaxError"


def failure_cause(signature: Column) -> Column:
    """``data_missing``, ``resources``, ``code_error`` or null from a signature."""
    return (
        F.when(signature.rlike(DATA_MISSING), "data_missing")
        .when(signature.rlike(RESOURCES), "resources")
        .when(signature.rlike(CODE_ERROR), "code_error")
    )


def log_failure_classifier(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    test_fraction: float = 0.3,
    seed: int = 7,
) -> DataFrame:
    """Text model assigning every failed run's driver stderr a failure cause.

    Logs whose exception signature names a known cause (missing data,
    resources, code error) are the labelled examples; a TF-IDF logistic
    regression learns the causes from the whole log text and then labels
    every failed run, including those whose signature no rule knows.
    Returns job_run_id, cause (the rule's label, null if none),
    predicted_cause, confidence and held_out (true for labelled runs kept out
    of training, on which accuracy is measured).

    The text includes the exception line that a label comes from.  Held-out
    accuracy therefore tells how well the rules are reproduced, not how well
    causes are recognised without them.
    """
    failed = run_status(read_table(spark, data_dir, "run_polls")).where(F.col("status") == FAILED)
    logs = readable_driver_logs(read_table(spark, data_dir, "store_objects"), ["stderr"])
    runs = logs.join(failed.select("application_id", "job_run_id"), ["application_id", "job_run_id"])
    data = runs.select(
        "job_run_id",
        failure_cause(exception_signature(F.col("content"))).alias("cause"),
        F.col("content").alias("text"),
        held_out(F.col("job_run_id"), test_fraction, seed).alias("held_out"),
    )
    train = data.where(F.col("cause").isNotNull() & ~F.col("held_out"))
    labels = StringIndexer(inputCol="cause", outputCol="label").fit(train)
    pipeline = Pipeline(
        stages=[
            labels,
            RegexTokenizer(inputCol="text", outputCol="words", pattern="[^A-Za-z_]+", minTokenLength=3),
            HashingTF(inputCol="words", outputCol="tf", numFeatures=1 << 16),
            IDF(inputCol="tf", outputCol="features"),
            LogisticRegression(maxIter=100, regParam=0.01, family="multinomial"),
        ]
    )
    model = pipeline.fit(train)
    model.write().overwrite().save(out_dir or new_job_dir(spark, "log_failure_classifier"))
    # Score every failed run; the label indexer (stage 0) is for training only.
    scored = data
    for stage in model.stages[1:]:
        scored = stage.transform(scored)
    predicted = IndexToString(inputCol="prediction", outputCol="predicted_cause", labels=labels.labels)
    return predicted.transform(scored).select(
        "job_run_id",
        "cause",
        "predicted_cause",
        F.array_max(vector_to_array("probability")).alias("confidence"),
        (F.col("held_out") & F.col("cause").isNotNull()).alias("held_out"),
    )
