"""Schemas of the input tables.

Required columns are those the jobs reference by name. Optional columns get their declared type
when present. Extra columns are kept: numbers are treated as numeric and strings as categorical.
"""

from typing import NamedTuple

APPLICATIONS = "application_train"

APPLICANT = "sk_id_curr"
CREDIT = "sk_id_bureau"
LOAN = "sk_id_prev"
LABEL = "target"

# Identifier and label columns, which are never used as model features.
NON_FEATURE_COLUMNS = (APPLICANT, CREDIT, LOAN, LABEL, "index")

# Sentinel day offset that represents a missing date.
MISSING_DATE_SENTINEL = 365243


class TableSchema(NamedTuple):
    """Required and optional columns, each given as comma-separated ``name type`` pairs."""

    required: str
    optional: str = ""

    def required_columns(self) -> list[str]:
        return [pair.split()[0] for pair in self.required.split(",")]

    def types(self) -> dict[str, str]:
        pairs = f"{self.required},{self.optional}".split(",")
        return dict(pair.split() for pair in pairs if pair.strip())


_DOCUMENT_FLAGS = ", ".join(f"flag_document_{number} int" for number in range(2, 22))

SCHEMAS = {
    "application_train": TableSchema(
        f"""sk_id_curr bigint, target int, code_gender string, flag_own_car string,
        flag_own_realty string, organization_type string, amt_income_total double,
        amt_credit double, amt_annuity double, amt_goods_price double, cnt_children int,
        cnt_fam_members double, days_birth int, days_employed int, days_last_phone_change double,
        own_car_age double, ext_source_1 double, ext_source_2 double, ext_source_3 double,
        {_DOCUMENT_FLAGS}""",
        """contract_kind string, education_level string, occupation_group string, flag_mobile int,
        flag_landline int, flag_email int, flag_guarantor int, addr_flag_mismatch int,
        days_at_address int, region_rating int, region_density double, cnt_enquiries int,
        cnt_references int, hour_applied int, home_area double, amt_rent double,
        amt_savings double""",
    ),
    "bureau": TableSchema(
        """sk_id_bureau bigint, sk_id_curr bigint, credit_active string, days_credit int,
        days_credit_enddate double, days_credit_update int, credit_day_overdue int,
        amt_credit_max_overdue double, amt_credit_sum double, amt_credit_sum_debt double,
        amt_credit_sum_overdue double, amt_credit_sum_limit double, amt_annuity double,
        cnt_credit_prolong int""",
        "credit_currency string, credit_kind string",
    ),
    "bureau_balance": TableSchema(
        "sk_id_bureau bigint, months_balance int",
        "month_status string, received_at timestamp",
    ),
    "previous_application": TableSchema(
        """sk_id_prev bigint, sk_id_curr bigint, name_contract_status string, amt_annuity double,
        amt_application double, amt_credit double, amt_down_payment double,
        amt_goods_price double, hour_appr_process_start int, rate_down_payment double,
        days_decision int, cnt_payment double, days_first_drawing double, days_first_due double,
        days_last_due_1st_version double, days_last_due double, days_termination double""",
        "product_kind string, sales_channel string, loan_purpose string, refusal_reason string",
    ),
    "pos_cash_balance": TableSchema(
        "sk_id_prev bigint, sk_id_curr bigint, months_balance int, sk_dpd int, sk_dpd_def int",
        "loan_status string",
    ),
    "installments_payments": TableSchema(
        """sk_id_prev bigint, sk_id_curr bigint, num_instalment_version double,
        num_instalment_number int, days_instalment double, days_entry_payment double,
        amt_instalment double, amt_payment double""",
        "received_at timestamp",
    ),
    "credit_card_balance": TableSchema(
        "sk_id_prev bigint, sk_id_curr bigint",
        """months_balance int, amt_balance double, amt_limit double, amt_drawings double,
        cnt_drawings int, amt_paid double, sk_dpd int, card_status string""",
    ),
    "application_csv": TableSchema(
        "line_id bigint, file_name string, line_no int, raw_line string"
    ),
    "model_params": TableSchema(
        """param_set string, n_estimators int, max_depth int, num_leaves int, nthread int,
        learning_rate double, colsample_bytree double, subsample double, min_child_weight double,
        min_split_gain double, reg_alpha double, reg_lambda double"""
    ),
    "model_nodes": TableSchema(
        """model_set string, fold int, tree int, node int, feature string, threshold double,
        missing_left boolean, left_child int, right_child int, leaf_value double, cover double"""
    ),
}

HISTORY_TABLES = (
    "bureau",
    "bureau_balance",
    "previous_application",
    "pos_cash_balance",
    "installments_payments",
    "credit_card_balance",
)
INPUT_TABLES = (APPLICATIONS, *HISTORY_TABLES)
