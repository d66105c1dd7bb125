"""Reference SQL for the mart's queries, written independently of the Spark code.

Each constant states, in plain SQL over the raw feeds (``loan_ledger``,
``feature_clickstream``, ``feature_attributes``, ``feature_financials`` registered as
views), what one query returns. The tests run them on DuckDB and compare with the Spark
results, so the SQL follows DuckDB's dialect: ``regexp_replace`` needs the 'g' flag,
``trim`` is told to strip spaces only, and float money is cast to DOUBLE before dividing.
"""

from __future__ import annotations

from creditmart.plans.layers import FIRST_MONTH, LAST_MONTH

_YMD = "'[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}'"


def _ymd(expr: str) -> str:
    """Strict yyyy-M-d text to DATE, NULL otherwise."""
    return f"CASE WHEN regexp_full_match({expr}, {_YMD}) THEN CAST(try_strptime({expr}, '%Y-%m-%d') AS DATE) END"


def _bronze_date(col: str) -> str:
    return _ymd(f"translate({col}, './', '--')")


def _in_calendar(col: str, first=FIRST_MONTH, last=LAST_MONTH) -> str:
    return (
        f"({col} IS NOT NULL AND day({col}) = 1 AND {col} >= DATE '{first.isoformat()}' "
        f"AND {col} <= DATE '{last.isoformat()}')"
    )


_LEDGER_COLS = (
    "loan_id, Customer_ID, loan_start_date, tenure, installment_num, loan_amt, due_amt, "
    "paid_amt, overdue_amt, balance"
)
_MONEY = ["loan_amt", "due_amt", "paid_amt", "overdue_amt", "balance"]

def _typed(table: str, extras: str = "") -> str:
    return f"""
  SELECT loan_id, Customer_ID, {_ymd('loan_start_date')} AS loan_start_date, tenure, installment_num,
         {', '.join(f'CAST({m} AS FLOAT) AS {m}' for m in _MONEY)}, sd AS snapshot_date{extras}
  FROM (SELECT *, {_bronze_date('snapshot_date')} AS sd FROM {table}) WHERE sd IS NOT NULL
"""


_TYPED_LEDGER = _typed("loan_ledger")

_SILVER_TAIL = """
  SELECT *, CASE WHEN overdue_amt > 0 THEN CAST(snapshot_date - first_missed_date AS INTEGER) ELSE 0 END AS dpd
  FROM (
    SELECT *, CASE WHEN installments_missed > 0
                   THEN CAST(snapshot_date - to_months(installments_missed) AS DATE) END AS first_missed_date
    FROM ({inner})
  )
"""

SILVER_LOANS_CTE = "silver_loans AS (" + _SILVER_TAIL.format(
    inner=f"""
      SELECT *, installment_num AS mob,
             CASE WHEN due_amt IS NULL OR due_amt = 0 THEN 0
                  ELSE TRY_CAST(ceil(CAST(overdue_amt AS DOUBLE) / CAST(due_amt AS DOUBLE)) AS INTEGER)
             END AS installments_missed
      FROM ({_TYPED_LEDGER})"""
) + ")"


def _fill(c: str) -> str:
    return f"CASE WHEN {c} IS NULL OR isnan({c}) THEN 0 ELSE {c} END"


SILVER_LOANS_ZERO_FILLED_CTE = "silver_loans AS (" + _SILVER_TAIL.format(
    inner=f"""
      SELECT loan_id, Customer_ID, loan_start_date, coalesce(tenure, 0) AS tenure,
             coalesce(installment_num, 0) AS installment_num,
             {', '.join(f'CAST({_fill(m)} AS FLOAT) AS {m}' for m in _MONEY)},
             snapshot_date, coalesce(installment_num, 0) AS mob,
             coalesce(TRY_CAST(ceil(CAST(overdue_amt AS DOUBLE) / CAST(NULLIF(due_amt, 0) AS DOUBLE)) AS INTEGER), 0)
               AS installments_missed
      FROM ({_TYPED_LEDGER})"""
) + ")"

_SILVER_COLS = _LEDGER_COLS + ", snapshot_date, mob, installments_missed, first_missed_date, dpd"

SILVER_LOANS_SQL = f"WITH {SILVER_LOANS_CTE} SELECT {_SILVER_COLS} FROM silver_loans"
SILVER_LOANS_ZERO_FILLED_SQL = f"WITH {SILVER_LOANS_ZERO_FILLED_CTE} SELECT {_SILVER_COLS} FROM silver_loans"

LABEL_STORE_CTE = """label_store AS (
  SELECT loan_id, Customer_ID, CASE WHEN dpd >= 30 THEN 1 ELSE 0 END AS label,
         '30dpd_6mob' AS label_def, snapshot_date
  FROM silver_loans WHERE mob = 6)"""

LABEL_STORE_SQL = f"WITH {SILVER_LOANS_CTE}, {LABEL_STORE_CTE} SELECT * FROM label_store"

LABEL_GRID_SQL = f"""WITH {SILVER_LOANS_CTE}
SELECT loan_id, Customer_ID, CASE WHEN dpd >= t THEN 1 ELSE 0 END AS label,
       CAST(t AS VARCHAR) || 'dpd_' || CAST(mob AS VARCHAR) || 'mob' AS label_def, snapshot_date
FROM silver_loans CROSS JOIN (VALUES (30), (60), (90)) AS th(t)
WHERE mob IN (3, 6, 12)"""


def _bronze_sql(table: str, date_col: str, renames: dict[str, str] | None = None) -> str:
    renames = renames or {}
    return f"""SELECT * EXCLUDE ({date_col}, _d) {''.join(f' RENAME ({a} AS {b})' for a, b in renames.items())},
       _d AS snapshot_date
FROM (SELECT *, {_bronze_date(date_col)} AS _d FROM {table})
WHERE {_in_calendar('_d')}"""


BRONZE_LEDGER_SQL = _bronze_sql("loan_ledger", "snapshot_date")
BRONZE_CLICKSTREAM_SQL = _bronze_sql("feature_clickstream", "snapshot_date")
BRONZE_ATTRIBUTES_SQL = _bronze_sql("feature_attributes", "snapshot_date")
BRONZE_FINANCIALS_SQL = _bronze_sql(
    "feature_financials", "Snapshot_Date", {"CustomerId": "Customer_ID"}
)

# Debris replaced by a space: mis-decoded no-break-space prefix, mis-decoded byte-order
# mark, no-break space.
_DEBRIS = "\u00c2|\u00ef\u00bb\u00bf|\u00a0"


def _scrub(x: str) -> str:
    inner = f"regexp_replace(regexp_replace({x}, '\\p{{C}}', '', 'g'), '(?:{_DEBRIS}|\\s)+', ' ', 'g')"
    return f"NULLIF(trim({inner}, ' '), '')"


def _underscores(x: str) -> str:
    y = f"regexp_replace(regexp_replace(regexp_replace({x}, '_+', '_', 'g'), '^_+|_+$', '', 'g'), '_p$', '')"
    return f"NULLIF({y}, '')"


def _clean(x: str) -> str:
    return _underscores(_scrub(x))


def _number(x: str) -> str:
    return f"TRY_CAST(NULLIF(regexp_replace({x}, '[%$,\\s]+', '', 'g'), '') AS DOUBLE)"


CLICK_COLS = [f"fe_{i}" for i in range(1, 21)]
ATTR_TEXT = ["Name", "Tax_Ref", "Occupation"]
ATTR_NUM = ["Age", "Preferred_Language", "Dependents_Count", "Bureau_Score"]
ATTR_COLS = ["Name", "Age", "Tax_Ref", "Occupation", "Preferred_Language", "Dependents_Count", "Bureau_Score"]
FIN_COLS = [
    "Annual_Income", "Net_Monthly_Pay", "Num_Bank_Accounts", "Credit_Card_Count", "Interest_Rate",
    "Credit_Limit", "Outstanding_Balance", "Utilization_Ratio", "Monthly_Spend", "Days_Late_Avg",
    "Credit_Mix", "Payment_Behaviour",
]
FIN_NUM = [
    "Annual_Income", "Credit_Card_Count", "Interest_Rate", "Credit_Limit", "Outstanding_Balance",
    "Utilization_Ratio", "Monthly_Spend",
]


def _clean_feed(bronze_sql: str, cols: list[str], numeric: list[str]) -> str:
    exprs = [f"{_clean('Customer_ID')} AS Customer_ID"]
    for c in cols:
        e = _clean(c)
        exprs.append(f"{_number(e) if c in numeric else e} AS {c}")
    return f"SELECT {', '.join(exprs)}, snapshot_date FROM ({bronze_sql})"


def _dedup(cleaned: str, cols: list[str]) -> str:
    order = ", ".join(f"{c} ASC NULLS LAST" for c in cols)
    return f"""SELECT Customer_ID, {', '.join(cols)}, snapshot_date FROM (
  SELECT *, row_number() OVER (PARTITION BY Customer_ID, snapshot_date ORDER BY {order}) AS _rn
  FROM ({cleaned})) WHERE _rn = 1"""


SILVER_CLICKSTREAM_SQL = _dedup(_clean_feed(BRONZE_CLICKSTREAM_SQL, CLICK_COLS, CLICK_COLS), CLICK_COLS)
SILVER_ATTRIBUTES_SQL = _dedup(_clean_feed(BRONZE_ATTRIBUTES_SQL, ATTR_COLS, ATTR_NUM), ATTR_COLS)
SILVER_FINANCIALS_SQL = _dedup(_clean_feed(BRONZE_FINANCIALS_SQL, FIN_COLS, FIN_NUM), FIN_COLS)

_FEEDS_CTE = (
    f"silver_clickstream AS ({SILVER_CLICKSTREAM_SQL}), "
    f"silver_attributes AS ({SILVER_ATTRIBUTES_SQL}), "
    f"silver_financials AS ({SILVER_FINANCIALS_SQL})"
)

_CLICK_SUM = " + ".join(f"c.{c}" for c in CLICK_COLS)

FEATURE_STORE_CTE = f"""feature_store AS (
  SELECT k.Customer_ID, k.snapshot_date, k.label, k.label_def,
         {', '.join(f'c.{c}' for c in CLICK_COLS)}, {_CLICK_SUM} AS click_sum,
         {', '.join(f'a.{c}' for c in ATTR_COLS)}, {', '.join(f'f.{c}' for c in FIN_COLS)},
         f.Annual_Income / NULLIF({_CLICK_SUM}, 0) AS income_per_click
  FROM (SELECT Customer_ID, snapshot_date, max(label) AS label, max(label_def) AS label_def
        FROM label_store GROUP BY Customer_ID, snapshot_date) k
  LEFT JOIN silver_clickstream c ON c.Customer_ID = k.Customer_ID AND c.snapshot_date = k.snapshot_date
  LEFT JOIN silver_attributes a ON a.Customer_ID = k.Customer_ID AND a.snapshot_date = k.snapshot_date
  LEFT JOIN silver_financials f ON f.Customer_ID = k.Customer_ID AND f.snapshot_date = k.snapshot_date)"""

FEATURE_STORE_SQL = (
    f"WITH {SILVER_LOANS_CTE}, {LABEL_STORE_CTE}, {_FEEDS_CTE}, {FEATURE_STORE_CTE} "
    "SELECT * FROM feature_store"
)

LABEL_BACKFILL_SQL = (
    f"WITH {SILVER_LOANS_CTE}, {LABEL_STORE_CTE} SELECT * FROM label_store "
    "WHERE day(snapshot_date) = 1 AND snapshot_date BETWEEN DATE '2023-01-01' AND DATE '2024-12-01'"
)

FEATURE_BACKFILL_SQL = (
    f"WITH {SILVER_LOANS_CTE}, {LABEL_STORE_CTE}, {_FEEDS_CTE}, {FEATURE_STORE_CTE} "
    "SELECT * FROM feature_store "
    "WHERE day(snapshot_date) = 1 AND snapshot_date BETWEEN DATE '2023-01-01' AND DATE '2023-12-01'"
)

MONTH_REFRESH_SQL = (
    f"WITH {SILVER_LOANS_CTE}, {LABEL_STORE_CTE} SELECT * FROM label_store "
    "WHERE snapshot_date = DATE '2024-03-01'"
)

LEDGER_CSV_SNAPSHOT_SQL = "SELECT * FROM loan_ledger WHERE snapshot_date = '2023-01-01'"

LABELLED_MONTHS_SQL = f"""WITH {SILVER_LOANS_CTE}, {LABEL_STORE_CTE},
spine AS (SELECT CAST(d AS DATE) AS snapshot_date
          FROM range(DATE '{FIRST_MONTH.isoformat()}', DATE '{LAST_MONTH.isoformat()}' + INTERVAL 1 DAY, INTERVAL 1 MONTH) t(d))
SELECT s.snapshot_date, count(l.snapshot_date) > 0 AS has_labels, CAST(count(l.snapshot_date) AS BIGINT) AS label_rows
FROM spine s LEFT JOIN label_store l ON l.snapshot_date = s.snapshot_date
GROUP BY s.snapshot_date"""

LABEL_STORE_PREVIEW_SQL = f"""WITH {SILVER_LOANS_CTE}, {LABEL_STORE_CTE}
SELECT *, (SELECT count(*) FROM label_store) AS total_rows FROM label_store
ORDER BY snapshot_date ASC NULLS LAST, loan_id ASC NULLS LAST, label ASC NULLS LAST, Customer_ID ASC NULLS LAST
LIMIT 20"""

BAD_RATE_CURVE_SQL = f"""WITH {SILVER_LOANS_CTE}
SELECT mob, count(*) AS rows, avg(CASE WHEN dpd >= 30 THEN 1.0 ELSE 0.0 END) AS bad_rate
FROM silver_loans WHERE loan_start_date < DATE '2024-01-01' AND mob IS NOT NULL
GROUP BY mob ORDER BY mob"""

FINAL_INSTALLMENT_OUTCOMES_SQL = f"""WITH {SILVER_LOANS_CTE}
SELECT loan_id, Customer_ID, snapshot_date, tenure, dpd, CASE WHEN dpd >= 30 THEN 1 ELSE 0 END AS dpd_flag
FROM silver_loans WHERE loan_start_date < DATE '2024-01-01' AND installment_num = 10"""

LOAN_MONTH_STATUS_CTE = """loan_month_status AS (
  SELECT loan_id, snapshot_date, Customer_ID, mob, due_amt, paid_amt, balance, overdue_amt, dpd,
         CASE WHEN dpd IS NULL THEN 'unknown' WHEN dpd >= 90 THEN '90+' WHEN dpd >= 60 THEN '60-89'
              WHEN dpd >= 30 THEN '30-59' WHEN dpd >= 1 THEN '1-29' WHEN dpd >= 0 THEN 'current'
              ELSE 'unknown' END AS dpd_bucket
  FROM (
    SELECT *, row_number() OVER (
      PARTITION BY loan_id, snapshot_date
      ORDER BY dpd DESC NULLS LAST, overdue_amt DESC NULLS LAST, paid_amt ASC NULLS LAST,
               Customer_ID ASC NULLS LAST, mob ASC NULLS LAST, due_amt ASC NULLS LAST,
               balance ASC NULLS LAST) AS _rn
    FROM silver_loans WHERE day(snapshot_date) = 1)
  WHERE _rn = 1)"""

_STATUS = f"WITH {SILVER_LOANS_CTE}, {LOAN_MONTH_STATUS_CTE}"

LOAN_MONTH_STATUS_SQL = f"{_STATUS} SELECT * FROM loan_month_status"

DPD_BUCKET_DISTRIBUTION_SQL = f"""{_STATUS}
SELECT snapshot_date, dpd_bucket, count(*) AS loans, sum(CAST(balance AS DOUBLE)) AS total_balance,
       sum(CAST(overdue_amt AS DOUBLE)) AS total_overdue
FROM loan_month_status GROUP BY snapshot_date, dpd_bucket"""

PORTFOLIO_MONTHLY_SUMMARY_SQL = f"""{_STATUS}
SELECT snapshot_date, count(*) AS loans, count(DISTINCT Customer_ID) AS customers,
       sum(CAST(balance AS DOUBLE)) AS total_balance, sum(CAST(overdue_amt AS DOUBLE)) AS total_overdue,
       count(*) FILTER (WHERE dpd > 0) AS delinquent_loans,
       count(*) FILTER (WHERE dpd >= 30) / count(*) AS share_30plus
FROM loan_month_status GROUP BY snapshot_date"""

CUSTOMER_EXPOSURE_SQL = f"""{_STATUS}
SELECT Customer_ID, snapshot_date, count(*) AS loans, sum(CAST(balance AS DOUBLE)) AS total_balance,
       sum(CAST(overdue_amt AS DOUBLE)) AS total_overdue, max(dpd) AS max_dpd
FROM loan_month_status GROUP BY Customer_ID, snapshot_date"""

TOP_EXPOSURES_SQL = f"""{_STATUS}, exposure AS ({CUSTOMER_EXPOSURE_SQL.split(_STATUS, 1)[1]})
SELECT snapshot_date, CAST(rank AS INTEGER) AS rank, Customer_ID, loans, total_balance, max_dpd FROM (
  SELECT *, row_number() OVER (PARTITION BY snapshot_date ORDER BY total_balance DESC, Customer_ID ASC) AS rank
  FROM exposure WHERE Customer_ID IS NOT NULL AND total_balance IS NOT NULL)
WHERE rank <= 20"""

LOAN_LIFETIME_SUMMARY_SQL = f"""{_STATUS}
SELECT loan_id, min(snapshot_date) AS first_snapshot, max(snapshot_date) AS last_snapshot,
       count(*) AS months_observed, max(dpd) AS max_dpd,
       coalesce(bool_or(dpd >= 30), false) AS ever_30, coalesce(bool_or(dpd >= 90), false) AS ever_90,
       arg_max_null(balance, snapshot_date) AS last_balance,
       CASE WHEN arg_max_null(balance, snapshot_date) IS NULL THEN NULL
            ELSE arg_max_null(balance, snapshot_date) = 0 END AS paid_off
FROM loan_month_status GROUP BY loan_id"""

CURE_EVENTS_SQL = f"""{_STATUS}
SELECT cur.loan_id, cur.snapshot_date, prev.dpd AS previous_dpd, prev.overdue_amt AS previous_overdue
FROM loan_month_status cur JOIN loan_month_status prev
  ON prev.loan_id = cur.loan_id AND prev.snapshot_date = CAST(cur.snapshot_date - INTERVAL 1 MONTH AS DATE)
WHERE prev.dpd >= 30 AND cur.dpd = 0"""

ROLL_RATE_MATRIX_SQL = f"""{_STATUS}, t AS (
  SELECT cur.snapshot_date, prev.dpd_bucket AS from_bucket, cur.dpd_bucket AS to_bucket
  FROM loan_month_status cur JOIN loan_month_status prev
    ON prev.loan_id = cur.loan_id AND prev.snapshot_date = CAST(cur.snapshot_date - INTERVAL 1 MONTH AS DATE))
SELECT snapshot_date, from_bucket, to_bucket, count(*) AS loans,
       count(*) / sum(count(*)) OVER (PARTITION BY snapshot_date, from_bucket) AS share
FROM t GROUP BY snapshot_date, from_bucket, to_bucket"""

COLLECTION_RATE_SQL = f"""{_STATUS}
SELECT snapshot_date, sum(CAST(due_amt AS DOUBLE)) AS total_due, sum(CAST(paid_amt AS DOUBLE)) AS total_paid,
       sum(CAST(paid_amt AS DOUBLE)) / NULLIF(sum(CAST(due_amt AS DOUBLE)), 0) AS collection_rate
FROM loan_month_status GROUP BY snapshot_date"""

NEW_AND_ENDED_LOANS_SQL = f"""{_STATUS}, span AS (
  SELECT loan_id, min(snapshot_date) AS f, max(snapshot_date) AS l FROM loan_month_status GROUP BY loan_id)
SELECT s.snapshot_date, count(*) AS loans,
       count(*) FILTER (WHERE s.snapshot_date = span.f) AS new_loans,
       count(*) FILTER (WHERE s.snapshot_date = span.l) AS last_seen_loans
FROM loan_month_status s JOIN span USING (loan_id) GROUP BY s.snapshot_date"""

LEDGER_MONTH_GAPS_SQL = f"""{_STATUS}, span AS (
  SELECT loan_id, min(snapshot_date) AS f, max(snapshot_date) AS l FROM loan_month_status GROUP BY loan_id),
cand AS (
  SELECT loan_id, CAST(unnest(generate_series(f + INTERVAL 1 MONTH, l - INTERVAL 1 MONTH, INTERVAL 1 MONTH)) AS DATE)
         AS snapshot_date
  FROM span WHERE f + INTERVAL 1 MONTH <= l - INTERVAL 1 MONTH)
SELECT loan_id, snapshot_date FROM cand
WHERE NOT EXISTS (SELECT 1 FROM loan_month_status s WHERE s.loan_id = cand.loan_id AND s.snapshot_date = cand.snapshot_date)"""

LABEL_RATE_BY_MONTH_SQL = f"""WITH {SILVER_LOANS_CTE}, {LABEL_STORE_CTE}
SELECT snapshot_date, count(*) AS rows, count(DISTINCT loan_id) AS distinct_loans,
       CAST(sum(label) AS BIGINT) AS bads, sum(label) / count(*) AS bad_rate
FROM label_store GROUP BY snapshot_date"""

EVER_BAD_LABEL_SQL = f"""{_STATUS}, first6 AS (
  SELECT loan_id, min(snapshot_date) AS at FROM loan_month_status WHERE mob = 6 GROUP BY loan_id)
SELECT f.loan_id, (SELECT s.Customer_ID FROM loan_month_status s WHERE s.loan_id = f.loan_id AND s.snapshot_date = f.at) AS Customer_ID,
       CASE WHEN EXISTS (SELECT 1 FROM loan_month_status s WHERE s.loan_id = f.loan_id AND s.mob BETWEEN 1 AND 6
                         AND s.snapshot_date <= f.at AND s.dpd >= 30) THEN 1 ELSE 0 END AS label,
       '30dpd_ever6mob' AS label_def, f.at AS snapshot_date
FROM first6 f"""

VINTAGE_BAD_RATE_SQL = f"""{_STATUS}, starts AS (
  SELECT loan_id, arg_min(loan_start_date, snapshot_date) AS loan_start_date FROM (
    SELECT loan_id, snapshot_date, min(loan_start_date) AS loan_start_date FROM silver_loans
    WHERE loan_start_date IS NOT NULL GROUP BY loan_id, snapshot_date) GROUP BY loan_id)
SELECT CAST(date_trunc('month', st.loan_start_date) AS DATE) AS start_month, s.mob,
       count(DISTINCT s.loan_id) AS loans,
       count(DISTINCT CASE WHEN s.dpd >= 30 THEN s.loan_id END) AS bad_loans,
       count(DISTINCT CASE WHEN s.dpd >= 30 THEN s.loan_id END) / count(DISTINCT s.loan_id) AS bad_rate
FROM loan_month_status s JOIN starts st USING (loan_id)
WHERE s.mob IS NOT NULL
GROUP BY 1, 2"""

ARREARS_RECONCILIATION_SQL = f"""WITH {SILVER_LOANS_CTE}, single AS (
  SELECT loan_id, snapshot_date, any_value(overdue_amt) AS overdue_amt, any_value(due_amt) AS due_amt,
         any_value(paid_amt) AS paid_amt
  FROM silver_loans WHERE day(snapshot_date) = 1 GROUP BY loan_id, snapshot_date HAVING count(*) = 1),
pairs AS (
  SELECT cur.loan_id, cur.snapshot_date, cur.overdue_amt, cur.due_amt, cur.paid_amt, prev.overdue_amt AS prev_overdue,
         (prev.overdue_amt IS NULL OR cur.due_amt IS NULL OR cur.paid_amt IS NULL OR cur.overdue_amt IS NULL) AS incomplete
  FROM single cur JOIN single prev
    ON prev.loan_id = cur.loan_id AND prev.snapshot_date = CAST(cur.snapshot_date - INTERVAL 1 MONTH AS DATE))
SELECT loan_id, snapshot_date, overdue_amt,
       CASE WHEN NOT incomplete THEN CAST(prev_overdue AS DOUBLE) + CAST(due_amt AS DOUBLE) - CAST(paid_amt AS DOUBLE) END
         AS expected_overdue,
       CASE WHEN incomplete THEN 'incomplete' ELSE 'mismatch' END AS status
FROM pairs
WHERE incomplete OR abs(CAST(overdue_amt AS DOUBLE)
      - (CAST(prev_overdue AS DOUBLE) + CAST(due_amt AS DOUBLE) - CAST(paid_amt AS DOUBLE))) > 0.01"""


# Corrections typed and derived by the silver rules, keeping arrival time and batch.
RESTATED_CTE = "restated AS (" + _SILVER_TAIL.format(
    inner=f"""
      SELECT *, installment_num AS mob,
             CASE WHEN due_amt IS NULL OR due_amt = 0 THEN 0
                  ELSE TRY_CAST(ceil(CAST(overdue_amt AS DOUBLE) / CAST(due_amt AS DOUBLE)) AS INTEGER)
             END AS installments_missed
      FROM ({_typed("ledger_restatements", ", received_at, batch_id")})"""
) + ")"

_TIE_BREAK = ", ".join(
    f"{c} ASC NULLS LAST"
    for c in [
        "Customer_ID", "loan_start_date", "tenure", "installment_num", *_MONEY, "mob",
        "installments_missed", "first_missed_date", "dpd", "batch_id",
    ]
)

LATEST_CTE = f"""latest AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY loan_id, snapshot_date
                                 ORDER BY received_at DESC NULLS LAST, {_TIE_BREAK}) AS _rn
    FROM restated) WHERE _rn = 1)"""

MERGED_CTE = f"""merged AS (
  SELECT {_SILVER_COLS} FROM silver_loans s
  WHERE NOT EXISTS (SELECT 1 FROM latest l WHERE l.loan_id = s.loan_id AND l.snapshot_date = s.snapshot_date)
  UNION ALL
  SELECT {_SILVER_COLS} FROM latest)"""

RESTATEMENT_MERGE_SQL = f"WITH {SILVER_LOANS_CTE}, {RESTATED_CTE}, {LATEST_CTE}, {MERGED_CTE} SELECT * FROM merged"

RESTATED_LABEL_REFRESH_SQL = f"""WITH {SILVER_LOANS_CTE}, {RESTATED_CTE}, {LATEST_CTE}, {MERGED_CTE}
SELECT loan_id, Customer_ID, CASE WHEN dpd >= 30 THEN 1 ELSE 0 END AS label, '30dpd_6mob' AS label_def, snapshot_date
FROM merged WHERE mob = 6"""

LABEL_CHANGES_SQL = f"""WITH {SILVER_LOANS_CTE}, {LABEL_STORE_CTE}, {RESTATED_CTE}, {LATEST_CTE}, {MERGED_CTE},
old AS (SELECT loan_id, snapshot_date, max(label) AS old_label FROM label_store GROUP BY ALL),
new AS (SELECT loan_id, snapshot_date, max(CASE WHEN dpd >= 30 THEN 1 ELSE 0 END) AS new_label
        FROM merged WHERE mob = 6 GROUP BY ALL)
SELECT coalesce(o.loan_id, n.loan_id) AS loan_id, coalesce(o.snapshot_date, n.snapshot_date) AS snapshot_date,
       '30dpd_6mob' AS label_def, o.old_label, n.new_label
FROM old o FULL OUTER JOIN new n ON o.loan_id = n.loan_id AND o.snapshot_date = n.snapshot_date
WHERE o.old_label IS DISTINCT FROM n.new_label"""

RESTATEMENT_LAG_PROFILE_SQL = f"""WITH r AS (
  SELECT {_bronze_date('snapshot_date')} AS snapshot_date,
         CAST(CAST(received_at AT TIME ZONE 'UTC' AS DATE) - {_bronze_date('snapshot_date')} AS INTEGER) AS lag_days
  FROM ledger_restatements)
SELECT snapshot_date, count(*) AS rows, min(lag_days) AS min_lag,
       CAST(quantile_disc(lag_days, 0.5) AS INTEGER) AS median_lag, max(lag_days) AS max_lag,
       count(*) FILTER (WHERE lag_days > 90) AS over_90
FROM r WHERE snapshot_date IS NOT NULL GROUP BY snapshot_date"""
