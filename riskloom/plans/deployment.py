"""Score new applicants using the artifacts saved by a training run."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.sql import columns, alias_exprs
from riskloom.functions.trees import used_features
from riskloom.operators.encoding import ordinal_code, find_unseen_levels
from riskloom.operators.reshaping import union_all
from riskloom.operators.scoring import with_mean_probability
from riskloom.plans.applications import EMPLOYER, EMPLOYER_INCOME, filter_eligible
from riskloom.plans.evaluation import FULL_SET
from riskloom.plans.matrix import build_blocks, features_of, join_blocks
from riskloom.runtime import prepare_output_folder, run_concurrently, store
from riskloom.sources.encodings import Encodings, load_encodings
from riskloom.sources.models import load_features, load_models
from riskloom.sources.schemas import APPLICANT, APPLICATIONS, CREDIT, SCHEMAS
from riskloom.sources.tables import MissingColumnsError, Tables, read_tables


def score_with_saved_encodings(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Write ``scores`` for every eligible applicant in ``data_dir`` without refitting.

    ``model_dir`` holds the models, feature list and encodings saved by a training job, and
    defaults to the output directory. Features are built exactly as in training, so each score is
    independent of other applicants. ``n_unseen`` counts an applicant's category levels that were
    not seen in training, which can indicate data drift.
    """
    out_dir = prepare_output_folder(spark, out_dir)
    model_dir = model_dir or out_dir
    encodings, models, features = run_concurrently(
        spark,
        lambda: load_encodings(spark, model_dir),
        lambda: load_models(spark, model_dir, FULL_SET),
        lambda: load_features(spark, model_dir),
    )
    if encodings is None:
        raise FileNotFoundError(f"{model_dir} holds no encodings")
    tables = _align_to_training_schema(spark, data_dir, encodings, features)
    blocks = build_blocks(spark, tables, encodings)
    if missing := set(features).difference(*map(features_of, blocks.values())):
        raise MissingColumnsError(
            f"{data_dir} lacks the sources of {', '.join(sorted(missing))}"
        )

    predictions_df = with_mean_probability(
        join_blocks(blocks, used_features(*models.values())), models
    )
    encoder = encodings[APPLICATIONS]
    exprs = {name: ordinal_code(name, levels) for name, levels in encoder.codes.items()}
    exprs |= {
        EMPLOYER_INCOME: encoder.median(EMPLOYER),
        "n_features": str(len(features)),
    }
    scores_df = (
        filter_eligible(tables[APPLICATIONS])
        .selectExpr(APPLICANT, *alias_exprs(exprs))
        .join(_count_unseen(tables, encodings), APPLICANT, "left")
        .fillna(0, ["n_unseen"])
        .join(predictions_df.select(APPLICANT, "probability"), APPLICANT)
    )
    return store(scores_df, f"{out_dir}/scores")


def _align_to_training_schema(
    spark: SparkSession, data_dir: str, encodings: Encodings, features: list[str]
) -> Tables:
    """Read the input tables, requiring every categorical column in the saved vocabularies.

    Unknown application columns are dropped so new flags cannot affect row-wise statistics.
    """
    required_columns = {
        table: list(encoding.vocabulary) for table, encoding in encodings.items()
    }
    tables = read_tables(spark, data_dir, needs=required_columns)
    known_columns = {
        *SCHEMAS[APPLICATIONS].required_columns(),
        *required_columns[APPLICATIONS],
        *features,
    }
    applications = tables[APPLICATIONS]
    return tables | {
        APPLICATIONS: applications.drop(*set(applications.columns) - known_columns)
    }


def _count_unseen(tables: Tables, encodings: Encodings) -> DataFrame:
    def find_unseen_in_table(name: str) -> DataFrame:
        known_levels = encodings[name].codes | encodings[name].vocabulary
        if name != "bureau_balance":
            return find_unseen_levels(tables[name], known_levels, APPLICANT)
        holders_df = tables["bureau"].select(CREDIT, APPLICANT).distinct()
        return (
            find_unseen_levels(tables[name], known_levels, CREDIT)
            .join(holders_df, CREDIT)
            .drop(CREDIT)
        )

    unseen_df = union_all(
        find_unseen_in_table(name) for name in tables if encodings[name].vocabulary
    )
    return (
        unseen_df.distinct().groupBy(APPLICANT).agg(*columns(n_unseen="int(count(1))"))
    )


JOBS = (score_with_saved_encodings,)
