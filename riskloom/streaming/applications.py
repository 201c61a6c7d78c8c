"""Streaming ingestion and scoring of applications. Both jobs are stateless and need no shuffle."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.sql import columns
from riskloom.operators.scoring import with_mean_probability
from riskloom.plans.intake import parse_forms, union_forms, split_forms
from riskloom.runtime import prepare_output_folder
from riskloom.sources.models import load_models
from riskloom.sources.schemas import APPLICANT
from riskloom.sources.tables import stream_table
from riskloom.streaming.sinks import run, split_append_writer


def stream_csv_ingest(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Stream CSV lines into ``forms/accepted`` and ``forms/rejected``; count by file and status."""
    forms_dir = f"{prepare_output_folder(spark, out_dir)}/forms"
    forms = parse_forms(stream_table(spark, data_dir, "application_csv"))
    run(spark, split_append_writer(forms, split_forms, forms_dir), [forms_dir], every)
    output_dfs = {
        name: spark.read.schema(split_df.schema).parquet(f"{forms_dir}/{name}")
        for name, split_df in split_forms(forms).items()
    }
    agg_exprs = columns(
        n_records="count(1)",
        first_line="min(line_no)",
        last_line="max(line_no)",
        amt_credit_sum="coalesce(sum(amt_credit), 0)",
    )
    return union_forms(**output_dfs).groupBy("file_name", "status").agg(*agg_exprs)


def stream_score_applications(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Append each incoming application's mean probability of default to ``live_scores``."""
    out_dir = prepare_output_folder(spark, out_dir)
    applications = stream_table(spark, data_dir, "application_train")
    scored = with_mean_probability(applications, load_models(spark, data_dir, "basic"))
    scores = scored.select(APPLICANT, "probability")
    path = f"{out_dir}/live_scores"
    run(spark, scores.writeStream.format("parquet").option("path", path), [path], every)
    return spark.read.schema(scores.schema).parquet(path)


JOBS = (stream_csv_ingest, stream_score_applications)
