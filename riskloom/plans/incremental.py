"""Incremental updates of stored feature blocks as batches arrive, without reprocessing old rows."""

from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, expr, unix_micros

from riskloom.functions.names import as_features, feature_columns, string_columns
from riskloom.functions.numeric import null_if_nan, utc_year
from riskloom.functions.sql import columns, alias_exprs, quoted
from riskloom.operators import moments, rollup
from riskloom.operators.encoding import (
    MISSING_LEVEL,
    CategoricalEncoding,
    fit_vocabulary,
    level_expr,
)
from riskloom.plans.bureau import (
    CREDIT_SPEC,
    SEGMENTS,
    SPAN_SPEC,
    MONTH_COUNT_AGGREGATES,
    build_block_from_summaries,
    credit_summaries,
    select_affected_bureau_rows,
    to_month_counts,
    status_feature_names,
)
from riskloom.plans.histories import (
    INSTALLMENT_SPEC,
    SCHEDULE_VERSION,
    with_payment_measures,
)
from riskloom.runtime import (
    collect_bounded,
    local_table,
    materialize,
    prepare_output_folder,
    run_concurrently,
    scratch_path,
)
from riskloom.sources.encodings import Encodings, load_encodings, save_encodings
from riskloom.sources.keyed_table import LOOKUP_BUCKETS, KeyedTable
from riskloom.sources.schemas import APPLICANT, CREDIT
from riskloom.sources.tables import read_table

_MAX_YEARS = 1_000

# Distinct counts are not mergeable, so the schedule versions are stored in a separate table.
_MERGEABLE_SPEC = {
    name: stats for name, stats in INSTALLMENT_SPEC.items() if name != SCHEDULE_VERSION
}
_N_VERSIONS = rollup.feature_name("instal", SCHEDULE_VERSION, "nunique")
_N_ROWS = "instal_count"
_N_MONTHS = "buro_months_balance_size_sum"


class RepaymentStore:
    """Per-applicant repayment features, updated by idempotent merges of yearly batches.

    Only merge complete years: resubmitting a year with a different row count raises an error.
    Each row also stores the aggregation state (counts and sums) needed to merge the next year.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.table = KeyedTable(spark, f"{path}/features", [APPLICANT])

    def merged_years(self) -> dict[int, int]:
        """Return the row count of each fully merged year, in merge order."""
        return dict(map(int, label.split("_")) for label in self.table.labels())

    def merge(self, payments: DataFrame) -> list[int]:
        """Merge the unprocessed UTC years of ``received_at``, earliest first.

        Payments are aggregated once for all pending years. Each year is then upserted separately,
        so an interrupted run resumes after the last completed year. Returns the newly merged years.
        """
        merged_counts = self.merged_years()
        with_year = payments.selectExpr("*", f"{utc_year('received_at')} AS year")
        with_year = with_year.filter(f"{APPLICANT} IS NOT NULL")
        input_counts = dict(
            collect_bounded(with_year.groupBy("year").count(), _MAX_YEARS, "years")
        )
        for year, n_rows in input_counts.items():
            if merged_counts.get(year, n_rows) != n_rows:
                raise ValueError(
                    f"{year} was merged with {merged_counts[year]:,} rows and now has {n_rows:,}; "
                    "merge into a new folder, and only complete years"
                )
        new_years = sorted(input_counts.keys() - merged_counts.keys())
        if not new_years:
            return []
        pending = with_year.filter(col("year").isin(new_years))
        version_counts = self._new_versions(pending, list(merged_counts), new_years)
        summary = _yearly_states(pending).join(
            version_counts, [APPLICANT, "year"], "left"
        )
        states = self._store_by_year(summary, scratch_path(self.spark, "states"))
        for year in new_years:
            updated = self._updated_rows(states.filter(f"year = {year}"))
            self.table.upsert(updated, f"{year}_{input_counts[year]}")
        return new_years

    def features(self) -> DataFrame:
        """Return each applicant's current features and latest year with data (``last_year``)."""
        feature_names = rollup.spec_features(_MERGEABLE_SPEC, "instal")
        feature_ddl = ", ".join(f"{name} double" for name in feature_names)
        schema = f"{APPLICANT} long, {_N_VERSIONS} long, {feature_ddl}, {_N_ROWS} long, last_year int"
        return self.table.read(like=local_table(self.spark, [], schema))

    def _new_versions(
        self, pending: DataFrame, merged_years: list[int], new_years: list[int]
    ) -> DataFrame:
        """Store the pending schedule versions; count first-seen versions per applicant and year."""
        versions = pending.selectExpr(
            APPLICANT, f"{null_if_nan(SCHEDULE_VERSION)} AS version", "year"
        )
        stored_versions = self._store_by_year(
            versions.distinct(), f"{self.path}/versions"
        )
        return (
            stored_versions.filter(col("year").isin(*merged_years, *new_years))
            .groupBy(APPLICANT, "version")
            .agg(
                F.min("year").alias("year"),
                bool_or(col("year").isin(merged_years)).alias("old"),
            )
            .groupBy(APPLICANT, "year")
            .agg(expr(f"count(version) FILTER (WHERE NOT old) AS {_N_VERSIONS}"))
        )

    def _store_by_year(self, df: DataFrame, path: str) -> DataFrame:
        writer = df.write.partitionBy("year").mode("overwrite")
        writer.option("partitionOverwriteMode", "dynamic").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def _updated_rows(self, states: DataFrame) -> DataFrame:
        incoming = states.withColumnRenamed("year", "last_year")
        merge_exprs = moments.state_merge_expressions(_MERGEABLE_SPEC, "new", "old")
        for count_col in (_N_VERSIONS, _N_ROWS):
            merge_exprs[count_col] = (
                f"coalesce(new.{count_col}, 0) + coalesce(old.{count_col}, 0)"
            )
        merge_exprs["last_year"] = "greatest(new.last_year, old.last_year)"
        return (
            incoming.alias("new")
            .join(self.table.read(like=incoming).alias("old"), APPLICANT, "left")
            .selectExpr(APPLICANT, *alias_exprs(merge_exprs))
            .selectExpr(
                "*",
                *alias_exprs(moments.statistics_from_state(_MERGEABLE_SPEC, "instal")),
            )
        )


def _yearly_states(payments: DataFrame) -> DataFrame:
    agg_exprs = moments.state_aggregates(_MERGEABLE_SPEC) | {_N_ROWS: "count(1)"}
    return (
        with_payment_measures(payments)
        .groupBy(APPLICANT, "year")
        .agg(*columns(**agg_exprs))
    )


class _IngestionWatermark(NamedTuple):
    """The latest batch's timestamp (microseconds) and row count, plus the count of earlier rows."""

    latest: int = 0
    n_latest: int = 0
    n_earlier: int = 0


class BureauStore:
    """The bureau feature block, updated only for applicants affected by new monthly balances.

    Balances are stored as one aggregate per credit and status. The latest batch may be incomplete,
    so the next update reaggregates it; earlier batches only have their row count checked.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.table = KeyedTable(spark, f"{path}/block", [APPLICANT])

    def catch_up(
        self, bureau: DataFrame, balance: DataFrame, cutoff: datetime | None = None
    ) -> None:
        """Ingest new rows from the full balance table, limited to those before ``cutoff`` if set.

        The initial load writes every applicant; later updates write those with changed credits.
        Late rows dated before the latest batch trigger a full reaggregation, and deleted rows raise
        an error. An update is committed only once complete, so an interrupted run can be retried.
        """
        status_cols = string_columns(balance)
        months = to_month_counts(balance).withColumn(
            "received", unix_micros("received_at")
        )
        months = months.withColumns(
            {name: expr(level_expr(name)) for name in status_cols}
        )
        if cutoff:
            months = months.filter(col("received_at") < cutoff)
        key_cols = [CREDIT, *status_cols]
        counts_table = KeyedTable(
            self.spark, f"{self.path}/tallies", key_cols, n_buckets=LOOKUP_BUCKETS
        )
        _upsert_month_counts(counts_table, months)
        template_df = _aggregate_month_counts(months, key_cols)
        for label in counts_table.labels()[len(self.table.labels()) :]:
            self._update_block(
                bureau, counts_table, counts_table.rows_of(label, template_df), label
            )

    def block(self) -> DataFrame:
        """Return the current block. Rows written before a status appeared get a 0 share for it."""
        df = self.table.read()
        statuses = {
            name: sorted(levels, key=lambda level: (level == MISSING_LEVEL, level))
            for name, levels in self._saved_levels()["statuses"].vocabulary.items()
        }
        features = {
            name: quoted(column) for name, column in feature_columns(df).items()
        }
        for name in status_feature_names(statuses):
            share = features.pop(name)
            features[name] = f"IF({_N_MONTHS} > 0, coalesce({share}, 0), NULL)"
        return df.select(as_features(features))

    def _update_block(
        self,
        bureau: DataFrame,
        counts_table: KeyedTable,
        changed_counts: DataFrame,
        label: str,
    ) -> None:
        statuses, saved_encodings = run_concurrently(
            self.spark, lambda: fit_vocabulary(changed_counts), self._saved_levels
        )
        if saved_encodings is None:
            levels = fit_vocabulary(bureau)
            months = changed_counts
        else:
            # Append new statuses last so one differing only in case cannot reuse a stored column.
            saved_statuses = saved_encodings["statuses"].vocabulary
            levels = saved_encodings["bureau"].vocabulary
            statuses = {
                name: list(dict.fromkeys(saved_statuses[name] + statuses[name]))
                for name in saved_statuses
            }
            bureau = select_affected_bureau_rows(
                bureau, changed_counts, scratch_path(self.spark, "touched")
            )
            months = counts_table.look_up(bureau, like=changed_counts)
        encodings = {
            "bureau": CategoricalEncoding(levels),
            "statuses": CategoricalEncoding(statuses),
        }
        save_encodings(self.spark, f"{self.path}/levels/{label}", encodings)
        summaries = credit_summaries(months, statuses)
        self.table.upsert(build_block_from_summaries(bureau, summaries, levels), label)

    def _saved_levels(self) -> Encodings | None:
        labels = self.table.labels()
        return (
            load_encodings(self.spark, f"{self.path}/levels/{labels[-1]}")
            if labels
            else None
        )


def _aggregate_month_counts(months: DataFrame, key_cols: list[str]) -> DataFrame:
    """Aggregate month counts per key, with the timestamp and row count of its latest batch."""
    per_batch = months.groupBy(*map(quoted, key_cols), "received").agg(
        *columns(**MONTH_COUNT_AGGREGATES)
    )
    latest_exprs = {
        "latest": "max(received)",
        "n_latest": "max_by(months_balance_size, received)",
    }
    return per_batch.groupBy(*map(quoted, key_cols)).agg(
        *columns(**MONTH_COUNT_AGGREGATES, **latest_exprs)
    )


def _upsert_month_counts(counts_table: KeyedTable, months: DataFrame) -> None:
    """Upsert the changed month counts, using the new ingestion watermark as the commit label."""
    labels = counts_table.labels()
    watermark = (
        _IngestionWatermark(*map(int, labels[-1].split("_")))
        if labels
        else _IngestionWatermark()
    )
    batch_stats = (
        months.groupBy("received")
        .agg(*columns(n="count(1)"))
        .selectExpr(
            "max(received)",
            "max_by(n, received)",
            "sum(n) - max_by(n, received)",
            f"sum(n) FILTER (WHERE received = {watermark.latest})",
            f"sum(n) FILTER (WHERE received < {watermark.latest})",
        )
    )
    *new_watermark, n_boundary, n_earlier = (
        value or 0 for value in batch_stats.first()
    )
    if n_boundary < watermark.n_latest or n_earlier < watermark.n_earlier:
        raise ValueError(
            f"{counts_table.path} holds balance rows that the input no longer has"
        )
    if labels and _IngestionWatermark(*new_watermark) == watermark:
        return

    updates = _aggregate_month_counts(months, counts_table.key)
    if labels:
        size_expr = "new.months_balance_size"
        if n_earlier == watermark.n_earlier:
            recent = months.filter(
                f"received_at >= timestamp_micros({watermark.latest})"
            )
            updates = _aggregate_month_counts(recent, counts_table.key)
            overlap_expr = f"IF(old.latest = {watermark.latest}, old.n_latest, 0)"
            size_expr += f" + coalesce(old.months_balance_size - {overlap_expr}, 0)"
        incoming = materialize(updates, "tallies")
        updates = (
            incoming.alias("new")
            .join(
                counts_table.look_up(incoming, like=incoming).alias("old"),
                counts_table.key,
                "left",
            )
            .filter(f"{size_expr} IS DISTINCT FROM old.months_balance_size")
            .selectExpr(
                *map(quoted, counts_table.key),
                "least(new.months_balance_min, old.months_balance_min) AS months_balance_min",
                "greatest(new.months_balance_max, old.months_balance_max) AS months_balance_max",
                f"{size_expr} AS months_balance_size",
                "new.latest",
                "new.n_latest",
            )
        )
    counts_table.upsert(updates, "_".join(map(str, new_watermark)))


def merge_installment_deliveries(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Merge repayments into the ``repayments`` table year by year, and return its features.

    The last year is then resubmitted to simulate a scheduler retry, which is a no-op.
    """
    out_dir = prepare_output_folder(spark, out_dir)
    payments = read_table(
        spark, data_dir, "installments_payments", needs=["received_at"]
    )
    repayment_store = RepaymentStore(spark, f"{out_dir}/repayments")
    if new_years := repayment_store.merge(payments):
        repayment_store.merge(
            payments.filter(f"{utc_year('received_at')} = {new_years[-1]}")
        )
    return repayment_store.features()


def refresh_bureau_features(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    cutoff: str = "2024-12-01",
) -> DataFrame:
    """Store the bureau block as of a UTC cutoff date, apply later balances, and return it.

    Subsequent runs with the same output folder apply only new rows.
    ``months_before`` is the applicant's month count at the initial load, and ``refreshed``
    indicates whether any months have been added since.
    """
    out_dir = prepare_output_folder(spark, out_dir)
    bureau = read_table(spark, data_dir, "bureau")
    balance = read_table(spark, data_dir, "bureau_balance", needs=["received_at"])
    bureau_store = BureauStore(spark, f"{out_dir}/bureau_store")
    if not bureau_store.table.labels():
        bureau_store.catch_up(
            bureau, balance, datetime.fromisoformat(cutoff).replace(tzinfo=UTC)
        )
    bureau_store.catch_up(bureau, balance)
    initial_block = bureau_store.table.rows_of(bureau_store.table.labels()[0])
    initial_counts = initial_block.selectExpr(
        APPLICANT, f"bigint({_N_MONTHS}) AS months_before"
    )
    block = rollup.left_join_blocks(bureau_store.block(), [initial_counts], APPLICANT)
    passthrough_exprs = [
        APPLICANT,
        f"{_N_MONTHS} > months_before AS refreshed",
        "months_before",
    ]
    segments = rollup.unpivot_segments(
        block, passthrough_exprs, CREDIT_SPEC | SPAN_SPEC, SEGMENTS
    )
    return segments.selectExpr(APPLICANT, "segment", f"* EXCEPT ({APPLICANT}, segment)")


JOBS = (merge_installment_deliveries, refresh_bureau_features)
