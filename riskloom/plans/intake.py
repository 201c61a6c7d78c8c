"""Data ingestion: raw CSV parsing, lossless CSV round trips and sample extracts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from riskloom.functions.names import string_columns
from riskloom.functions.sql import columns
from riskloom.operators.cleaning import nan_to_null
from riskloom.operators.ordering import top_n_rows, prefilter_top_n
from riskloom.operators.profiling import column_totals
from riskloom.operators.reshaping import union_all
from riskloom.plans.bureau import credit_holders
from riskloom.plans.histories import with_application_credit_ratio
from riskloom.runtime import (
    map_concurrently,
    materialize,
    prepare_output_folder,
    spread,
    store,
)
from riskloom.sources.csv_files import materialize_csv
from riskloom.sources.csv_lines import ACCEPTED, infer_line_types, parse_lines
from riskloom.sources.schemas import (
    APPLICANT,
    APPLICATIONS,
    CREDIT,
    HISTORY_TABLES,
    INPUT_TABLES,
    LOAN,
    SCHEMAS,
)
from riskloom.sources.tables import Tables, parse_csv_table, read_table, read_tables

# The fields of a branch's application file, in order.
FORM_FIELDS = """
    sk_id_curr target code_gender organization_type cnt_children days_birth days_employed
    amt_income_total amt_credit amt_annuity ext_source_2
""".split()

# Row count column for each history table in the extract report.
EXTRACT_COUNTS = {
    "bureau": "n_bureau",
    "bureau_balance": "n_bureau_balance",
    "previous_application": "n_previous",
    "pos_cash_balance": "n_pos_cash",
    "installments_payments": "n_installments",
    "credit_card_balance": "n_credit_card",
}


def _read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "application_csv"), "line_id")


def parse_forms(lines: DataFrame) -> DataFrame:
    """Parse each line of the branch files into a status and, if it is ``ok``, typed fields."""
    types = SCHEMAS[APPLICATIONS].types()
    return parse_lines(
        lines, {name: types[name] for name in FORM_FIELDS}, key=APPLICANT
    )


def split_forms(parsed: DataFrame) -> dict[str, DataFrame]:
    """Split into ``accepted`` records and ``rejected`` lines, keeping the source file and line."""
    lineage_cols = ["line_id", "file_name", "line_no"]
    invalid_df = parsed.filter(f"NOT {ACCEPTED}")
    return {
        "accepted": parsed.filter(ACCEPTED).select(*lineage_cols, *FORM_FIELDS),
        "rejected": invalid_df.selectExpr(
            *lineage_cols, "raw_line", "status AS reason"
        ),
    }


def union_forms(accepted: DataFrame, rejected: DataFrame) -> DataFrame:
    """Union the outputs of :func:`split_forms`, with a ``status`` for each line."""
    return accepted.selectExpr("*", "'ok' AS status").unionByName(
        rejected.withColumnRenamed("reason", "status"), allowMissingColumns=True
    )


def csv_ingest(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load branch CSV lines into ``accepted`` and ``rejected``; return each with its status."""
    out_dir = prepare_output_folder(spark, out_dir)
    parsed = materialize(parse_forms(_read_lines(spark, data_dir)), "forms")
    splits = split_forms(parsed)
    written = map_concurrently(
        spark, lambda name: store(splits[name], f"{out_dir}/{name}"), splits
    )
    return union_forms(**written).select("line_id", "status", *FORM_FIELDS)


def csv_infer_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each branch file's column types from all its values, and report missing data."""
    return infer_line_types(_read_lines(spark, data_dir))


def csv_roundtrip(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write previous applications to CSV, and read back their string columns and main amounts.

    The derived ``app_credit_perc`` column contains infinities, which the round trip also preserves.
    """
    out_dir = prepare_output_folder(spark, out_dir)
    previous = with_application_credit_ratio(
        read_table(spark, data_dir, "previous_application")
    )
    amount_cols = ["amt_annuity", "amt_application", "amt_credit", "rate_down_payment"]
    return materialize_csv(previous, f"{out_dir}/previous_application.csv").select(
        LOAN,
        APPLICANT,
        *string_columns(previous),
        *amount_cols,
        "days_decision",
        "app_credit_perc",
    )


def import_csv_inputs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Load the seven CSV inputs into typed Parquet tables, and return the written column totals.

    All declared columns are required, and any malformed record or value fails the job. Other jobs
    can then use ``out_dir`` as their input folder.
    """
    out_dir = prepare_output_folder(spark, out_dir)

    def import_table(table: str) -> DataFrame:
        parsed = parse_csv_table(
            spark, data_dir, table, needs=list(SCHEMAS[table].types())
        )
        written = store(parsed, f"{out_dir}/{table}.parquet")
        return column_totals(written).selectExpr(f"'{table}' AS table_name", "*")

    return union_all(map_concurrently(spark, import_table, INPUT_TABLES).values())


def scan_head(spark: SparkSession, data_dir: str, n_rows: int = 20_000) -> DataFrame:
    """Return the earliest received repayments for a trial run, regardless of storage order."""
    payments = read_table(
        spark, data_dir, "installments_payments", needs=["received_at"]
    )
    sort_cols = ["received_at", *SCHEMAS["installments_payments"].required_columns()]
    earliest = prefilter_top_n(payments, "received_at", n_rows)
    return top_n_rows(nan_to_null(earliest.select(*sort_cols)), sort_cols, n_rows)


def write_extract(tables: Tables, n_applicants: int, out_dir: str) -> Tables:
    """Write the applicants with the smallest ids, and their full history, as an input folder.

    Join keys are read from written tables, so Spark broadcasts them only if they are small and can
    split skewed partitions otherwise. The id range filter is also pushed down to the scans.
    """
    spark = tables[APPLICATIONS].sparkSession
    ids = top_n_rows(tables[APPLICATIONS].select(APPLICANT), [APPLICANT], n_applicants)
    in_range = col(APPLICANT) <= lit(ids.agg(F.max(APPLICANT)).first()[0])

    def write_table(table: str, df: DataFrame) -> DataFrame:
        return store(df.select(tables[table].columns), f"{out_dir}/{table}.parquet")

    applications = write_table(APPLICATIONS, tables[APPLICATIONS].filter(in_range))
    extract = map_concurrently(
        spark,
        lambda table: write_table(
            table, tables[table].filter(in_range).join(applications, APPLICANT, "semi")
        ),
        [table for table in HISTORY_TABLES if table != "bureau_balance"],
    )
    credit_ids = materialize(extract["bureau"].select(CREDIT).distinct(), "credits")
    balance = write_table(
        "bureau_balance", tables["bureau_balance"].join(credit_ids, CREDIT, "semi")
    )
    return {APPLICATIONS: applications, "bureau_balance": balance, **extract}


def capped_extract(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    n_applicants: int = 10_000,
) -> DataFrame:
    """Write a small, consistent extract of the seven inputs; return its row counts per applicant.

    Only the number of applicants is capped, so their histories stay complete. Other jobs can use
    ``out_dir`` as their input folder.
    """
    out_dir = prepare_output_folder(spark, out_dir)
    extract = write_extract(read_tables(spark, data_dir), n_applicants, out_dir)
    month_counts = extract.pop("bureau_balance").groupBy(CREDIT).count()
    row_counts = [
        df.selectExpr(APPLICANT, f"'{table}' AS source", "1L AS n")
        for table, df in extract.items()
    ]
    with_months = credit_holders(extract["bureau"]).join(month_counts, CREDIT)
    row_counts.append(
        with_months.selectExpr(APPLICANT, "'bureau_balance' AS source", "count AS n")
    )
    count_exprs = {
        name: f"sum(IF(source = '{table}', n, 0))"
        for table, name in EXTRACT_COUNTS.items()
    }
    return union_all(row_counts).groupBy(APPLICANT).agg(*columns(**count_exprs))


JOBS = (
    csv_ingest,
    csv_infer_types,
    csv_roundtrip,
    import_csv_inputs,
    scan_head,
    capped_extract,
)
