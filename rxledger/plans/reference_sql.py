"""Reference SQL for the claim, unfilled, infusion and remittance jobs.

Each constant is a standalone DuckDB statement over the landed tables,
registered as views under their own names. They restate what each job
returns in plain SQL so tests can compare the Spark jobs against an
independent engine. Shared steps are kept as CTE constants and composed.
"""

from __future__ import annotations

_STRIP = "regexp_replace({x}, '^\\s+|\\s+$', '', 'g')"


def _strip(x: str) -> str:
    return _STRIP.format(x=x)


def _money(x: str, default: str = "0") -> str:
    return f"COALESCE(TRY_CAST(regexp_replace({x}, '[$,]', '', 'g') AS DECIMAL(18,4)), {default})"


def _title(x: str) -> str:
    return (f"array_to_string(list_transform(regexp_extract_all({x}, '(\\p{{L}}+|\\P{{L}}+)'), "
            "lambda r: upper(r[1]) || lower(r[2:])), '')")


def _claim_date(x: str) -> str:
    t = _strip(x)
    return f"""CASE
      WHEN regexp_matches({t}, '^[0-9]{{1,2}}-[0-9]{{1,2}}-[0-9]{{4}}$') THEN try_strptime({t}, '%m-%d-%Y')
      WHEN regexp_matches({t}, '^[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}$') THEN try_strptime({t}, '%m/%d/%Y')
      WHEN regexp_matches({t}, '^[0-9]{{4}}-[0-9]{{1,2}}-[0-9]{{1,2}}$') THEN try_strptime({t}, '%Y-%m-%d')
      WHEN regexp_matches({t}, '^[0-9]{{1,2}}-[0-9]{{1,2}}-[0-9]{{4}} [0-9]{{2}}:[0-9]{{2}}$')
        THEN try_strptime({t}, '%m-%d-%Y %H:%M')
    END"""


# Prepared claims: distinct extract lines on or after 2025-01-01, typed and cleaned.
PREPARED_CLAIMS_CTE = f"""
lines AS (
  SELECT DISTINCT ON (feed_file, feed_row) * FROM rx_claims ORDER BY feed_file, feed_row
),
typed AS (
  SELECT feed_file, feed_row, extracted_at, {_claim_date('created_on')} AS claim_date, rx_number, patient_full_name,
    COALESCE(NULLIF({_title(_strip('dispensed_drug'))}, ''), 'Unknown') AS drug,
    COALESCE(NULLIF({_strip('marketer_name')}, ''), NULLIF({_strip('biz_dev_name')}, ''), 'Unknown') AS rep,
    prescriber_full_name,
    CAST(TRY_CAST(NULLIF(regexp_extract({_strip('prescriber_npi')}, '^([0-9]+)(\\.0*)?$', 1), '') AS BIGINT) AS VARCHAR)
      AS npi,
    substr(prescriber_zip_code, 1, 5) AS zip, prescriber_city, prescriber_state,
    CASE WHEN COALESCE(inventory_group LIKE '%340%', false) THEN '340B' ELSE 'Rx' END AS inventory_type,
    {_money('total_price_paid')} AS paid, {_money('wac_price')} AS wac_price, {_money('wac_value')} AS wac_value,
    {_money('program_value')} AS program_cost, {_money('infusions', '1')} AS infusions,
    rx_priority, primary_claim_message
  FROM lines
),
prepared AS (
  SELECT feed_file, feed_row, extracted_at, claim_date, strftime(claim_date, '%Y-%m') AS month, rx_number,
    patient_full_name, drug, rep, prescriber_full_name, npi, zip, prescriber_city, prescriber_state, inventory_type,
    paid, wac_price, wac_value, program_cost, infusions,
    CASE WHEN paid = 0 THEN wac_price ELSE 0 END AS potential_raw, rx_priority, primary_claim_message
  FROM typed WHERE claim_date >= TIMESTAMP '2025-01-01 00:00:00'
)"""

# Claims in the default window (as_of 2026-06-30, 12 months, 30-day horizon).
WINDOWED_CTE = PREPARED_CLAIMS_CTE + """,
windowed AS (
  SELECT * EXCLUDE (extracted_at),
    CASE WHEN paid = 0 AND wac_price > 0 AND claim_date >= TIMESTAMP '2026-05-31' THEN wac_price ELSE 0 END
      AS recoverable,
    CASE WHEN paid = 0 AND wac_price > 0 AND claim_date < TIMESTAMP '2026-05-31' THEN wac_price ELSE 0 END AS lost
  FROM prepared
  WHERE claim_date BETWEEN TIMESTAMP '2025-06-30' AND TIMESTAMP '2026-06-30'
)"""

CLAIMS_PREPARE = f"WITH {PREPARED_CLAIMS_CTE} SELECT * FROM prepared"

CLAIMS_IN_WINDOW = f"WITH {WINDOWED_CTE} SELECT * FROM windowed"

REP_SCORECARD = f"""WITH {WINDOWED_CTE}
SELECT rep, COUNT(rx_number) AS scripts, COUNT(*) FILTER (WHERE paid > 0) AS filled,
  COUNT(rx_number) - COUNT(*) FILTER (WHERE paid > 0) AS unfilled,
  100.0 * (COUNT(*) FILTER (WHERE paid > 0)) / GREATEST(COUNT(rx_number), 1) AS fill_rate,
  CAST(SUM(paid) AS DECIMAL(38,4)) AS revenue, CAST(SUM(recoverable) AS DECIMAL(38,4)) AS recoverable
FROM windowed GROUP BY rep ORDER BY revenue DESC, rep"""

REVENUE_KPIS = f"""WITH {WINDOWED_CTE}, k AS (
  SELECT COALESCE(SUM(paid) FILTER (WHERE inventory_type = '340B'), 0) AS actual_program,
    COALESCE(SUM(recoverable) FILTER (WHERE inventory_type = '340B'), 0) AS rec_program,
    COALESCE(SUM(lost), 0) AS lost_value, CAST(trunc(COALESCE(SUM(infusions), 0)) AS BIGINT) AS scripts,
    COUNT(*) AS rows, COUNT(*) FILTER (WHERE paid > 0) AS filled,
    COUNT(*) FILTER (WHERE paid = 0 AND claim_date < TIMESTAMP '2026-05-31') AS lost_count
  FROM windowed)
SELECT CAST(actual_program AS DECIMAL(38,4)) AS actual_program,
  CAST(actual_program + rec_program AS DECIMAL(38,4)) AS potential_program,
  CAST(lost_value AS DECIMAL(38,4)) AS lost_value, scripts, rows, filled,
  100.0 * filled / GREATEST(rows, 1) AS fill_rate, rows - filled AS unfilled, lost_count,
  CAST(actual_program AS DOUBLE) / GREATEST(scripts, 1) AS per_script
FROM k"""


def _revenue_by(key: str, alias: str, limit: str = "") -> str:
    return f"""WITH {WINDOWED_CTE}
SELECT {key} AS {alias}, CAST(SUM(paid) AS DECIMAL(38,4)) AS actual,
  CAST(SUM(recoverable) AS DECIMAL(38,4)) AS recoverable, CAST(SUM(paid) + SUM(recoverable) AS DECIMAL(38,4)) AS total
FROM windowed GROUP BY {key} ORDER BY total DESC, {alias} {limit}"""


REVENUE_BY_REP = _revenue_by("rep", "rep")
REVENUE_BY_DRUG = _revenue_by("drug", "drug", "LIMIT 20")

REVENUE_BY_PRESCRIBER = f"""WITH {WINDOWED_CTE}
SELECT prescriber_full_name AS prescriber, CAST(SUM(paid) AS DECIMAL(38,4)) AS actual,
  CAST(SUM(recoverable) AS DECIMAL(38,4)) AS recoverable, CAST(SUM(paid) + SUM(recoverable) AS DECIMAL(38,4)) AS total,
  COUNT(rx_number) AS scripts, COUNT(*) FILTER (WHERE paid > 0) AS filled,
  100.0 * (COUNT(*) FILTER (WHERE paid > 0)) / GREATEST(COUNT(rx_number), 1) AS fill_rate
FROM windowed WHERE prescriber_full_name IS NOT NULL
GROUP BY prescriber_full_name ORDER BY total DESC, prescriber LIMIT 20"""

MONTHLY_PROGRAM_CASH = f"""WITH {WINDOWED_CTE}
SELECT month, CAST(SUM(paid) AS DECIMAL(38,4)) AS cash FROM windowed WHERE inventory_type = '340B'
GROUP BY month ORDER BY month"""

MONTHLY_FINANCIALS = f"""WITH {WINDOWED_CTE}, m AS (
  SELECT month, CAST(COALESCE(SUM(paid) FILTER (WHERE paid > 0), 0) AS DECIMAL(38,4)) AS paid_total,
    CAST(COALESCE(SUM(program_cost) FILTER (WHERE paid > 0), 0) AS DECIMAL(38,4)) AS program_cost,
    CAST(COALESCE(SUM(wac_value) FILTER (WHERE paid = 0), 0) AS DECIMAL(38,4)) AS unfilled_wac
  FROM windowed GROUP BY month)
SELECT month, paid_total, program_cost, paid_total - program_cost AS spread, unfilled_wac FROM (
  SELECT 0 AS o, * FROM m
  UNION ALL
  SELECT 1, 'TOTAL', SUM(paid_total), SUM(program_cost), SUM(unfilled_wac) FROM m HAVING COUNT(*) > 0
) ORDER BY o, month"""

FINANCIAL_KPIS = f"""WITH {WINDOWED_CTE}, k AS (
  SELECT COALESCE(SUM(paid) FILTER (WHERE paid > 0), 0) AS cash,
    COALESCE(SUM(paid) FILTER (WHERE paid > 0 AND inventory_type = '340B'), 0) AS program_revenue,
    COALESCE(SUM(program_cost) FILTER (WHERE paid > 0), 0) AS program_cost,
    COALESCE(SUM(wac_value) FILTER (WHERE paid = 0), 0) AS unfilled_wac
  FROM windowed)
SELECT CAST(cash AS DECIMAL(38,4)) AS cash, CAST(program_revenue AS DECIMAL(38,4)) AS program_revenue,
  CAST(cash - program_revenue AS DECIMAL(38,4)) AS other_revenue, CAST(program_cost AS DECIMAL(38,4)) AS program_cost,
  CAST(cash - program_cost AS DECIMAL(38,4)) AS spread, CAST(unfilled_wac AS DECIMAL(38,4)) AS unfilled_wac
FROM k"""

# Open unpaid scripts since as_of minus 30 days (no upper bound), triaged.
OPEN_CTE = PREPARED_CLAIMS_CTE + """,
open_rows AS (
  SELECT *, CAST(floor(epoch_us(TIMESTAMP '2026-06-30' - claim_date) / 86400000000.0) AS BIGINT) AS days_open,
    COALESCE(rx_priority, 'Unknown') AS priority
  FROM prepared WHERE paid = 0 AND claim_date >= TIMESTAMP '2026-05-31'
),
triaged AS (
  SELECT o.*, CASE WHEN COALESCE(upper(o.primary_claim_message) LIKE '%M/I PHARMACY NUMBER%', false)
      THEN 'transfer-out' ELSE COALESCE(r.bucket, 'other') END AS bucket, r.guidance
  FROM open_rows o LEFT JOIN priority_rules r ON o.priority = r.priority
)"""

OPEN_UNFILLED = f"""WITH {OPEN_CTE}
SELECT feed_file, feed_row, claim_date, days_open, rx_number, patient_full_name, drug, prescriber_full_name, npi, rep,
  priority, primary_claim_message, wac_price, wac_value FROM open_rows"""

TRIAGE_UNFILLED = f"""WITH {OPEN_CTE}
SELECT feed_file, feed_row, claim_date, days_open, rx_number, priority, bucket, wac_price FROM triaged"""

UNFILLED_KPIS = f"""WITH {OPEN_CTE}
SELECT COUNT(*) AS total, COUNT(*) FILTER (WHERE bucket = 'actionable') AS actionable,
  CAST(COALESCE(SUM(wac_price) FILTER (WHERE bucket = 'actionable'), 0) AS DECIMAL(38,4)) AS actionable_wac,
  COUNT(DISTINCT patient_full_name) AS patients, COUNT(DISTINCT prescriber_full_name) AS prescribers
FROM triaged"""

BUCKET_SUMMARY = f"""WITH {OPEN_CTE}
SELECT bucket, COUNT(rx_number) AS scripts, CAST(SUM(wac_price) AS DECIMAL(38,4)) AS wac FROM triaged GROUP BY bucket
ORDER BY CASE bucket WHEN 'actionable' THEN 0 WHEN 'transfer-out' THEN 1 WHEN 'waiting' THEN 2
  WHEN 'likely lost' THEN 3 WHEN 'other' THEN 4 ELSE 99 END, bucket"""

NETWORK_REJECTIONS = f"""WITH {OPEN_CTE}
SELECT COUNT(*) FILTER (WHERE upper(primary_claim_message) LIKE '%M/I PHARMACY NUMBER%') AS scripts,
  CAST(COALESCE(SUM(wac_price) FILTER (WHERE upper(primary_claim_message) LIKE '%M/I PHARMACY NUMBER%'), 0)
    AS DECIMAL(38,4)) AS wac
FROM open_rows"""

# One unpaid script per patient, drug and month (nulls equal): greatest WAC value.
DEDUP_CTE = PREPARED_CLAIMS_CTE + """,
dedup AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY patient_full_name, drug, month
                                 ORDER BY wac_value DESC, feed_file, feed_row) AS rn
    FROM prepared WHERE paid = 0) WHERE rn = 1
),
kept AS (
  SELECT *, COALESCE(rx_priority, 'Unknown') AS priority FROM dedup WHERE claim_date >= TIMESTAMP '2026-03-30'
)"""

DEDUP_UNFILLED = f"""WITH {DEDUP_CTE}
SELECT feed_file, feed_row, patient_full_name, drug, month, claim_date, rx_priority, wac_value FROM dedup"""

TOP_UNFILLED_REASONS = f"""WITH {DEDUP_CTE}
SELECT priority, COUNT(*) AS total_scripts, CAST(SUM(wac_value) AS DECIMAL(38,4)) AS total_wac
FROM kept GROUP BY priority ORDER BY total_wac DESC, priority LIMIT 15"""

AT_RISK_KPIS = f"""WITH {DEDUP_CTE}
SELECT COUNT(*) AS scripts, CAST(COALESCE(SUM(wac_value), 0) AS DECIMAL(38,4)) AS wac,
  COUNT(*) FILTER (WHERE priority IN ('Transfer', 'Approved - Transfer')) AS transfer_scripts,
  CAST(COALESCE(SUM(wac_value) FILTER (WHERE priority IN ('Transfer', 'Approved - Transfer')), 0) AS DECIMAL(38,4))
    AS transfer_wac,
  COUNT(*) FILTER (WHERE regexp_matches(priority, 'PA( |$)')) AS pa_scripts,
  CAST(COALESCE(SUM(wac_value) FILTER (WHERE regexp_matches(priority, 'PA( |$)')), 0) AS DECIMAL(38,4)) AS pa_wac
FROM kept"""

REASON_MONTH_MATRIX = f"""WITH {PREPARED_CLAIMS_CTE}, c AS (
  SELECT COALESCE(rx_priority, 'Unknown') AS priority, month, COUNT(*) AS scripts,
    CAST(SUM(wac_value) AS DECIMAL(38,4)) AS wac
  FROM prepared WHERE paid = 0 GROUP BY 1, 2)
SELECT priority, month, scripts, wac,
  CASE WHEN SUM(wac) OVER (PARTITION BY month) > 0
       THEN 100.0 * CAST(wac AS DOUBLE) / CAST(SUM(wac) OVER (PARTITION BY month) AS DOUBLE) ELSE 0.0 END AS share
FROM c ORDER BY month, wac DESC, priority"""

# Infusion ledger rows with a patient, dated by the repair rules.
LEDGER_CTE = """
l AS (
  SELECT *, regexp_replace(service_date, '^\\s+|\\s+$', '', 'g') AS t FROM infusion_ledger WHERE patient IS NOT NULL
),
d AS (
  SELECT *,
    CASE WHEN regexp_matches(t, '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$') THEN CAST(try_strptime(t, '%m/%d/%Y') AS DATE)
         WHEN regexp_matches(t, '^[0-9]{4}-[0-9]{2}-[0-9]{2}( [0-9]{2}:[0-9]{2}:[0-9]{2})?$')
           THEN CAST(TRY_CAST(t AS TIMESTAMP) AS DATE) END AS whole,
    CASE WHEN t LIKE '%/%' AND t LIKE '%-%' THEN
      CASE WHEN regexp_matches(split_part(t, '-', -1), '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$')
           THEN CAST(try_strptime(split_part(t, '-', -1), '%m/%d/%Y') AS DATE) END END AS after_dash,
    CASE WHEN regexp_matches(t, '\\s') AND regexp_matches(regexp_split_to_array(t, '\\s+')[1], '^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$')
      AND try_strptime(regexp_split_to_array(t, '\\s+')[1], '%m/%d/%Y') IS NOT NULL
      AND regexp_matches(regexp_split_to_array(t, '\\s+')[-1], '^[0-9]{1,2}/[0-9]{1,2}$')
      THEN CAST(try_strptime(regexp_split_to_array(t, '\\s+')[-1] || '/' ||
                 CAST(year(try_strptime(regexp_split_to_array(t, '\\s+')[1], '%m/%d/%Y')) AS VARCHAR), '%m/%d/%Y') AS DATE)
    END AS listed
  FROM l
),
ledger AS (
  SELECT source_workbook, sheet_row, patient, COALESCE(whole, after_dash, listed, CAST(paid_date AS DATE)) AS service_day,
    COALESCE(TRY_CAST(regexp_replace(reimbursement, '[$,]', '', 'g') AS DECIMAL(18,4)), 0) AS paid,
    COALESCE(TRY_CAST(regexp_replace(sprx_paid, '[$,]', '', 'g') AS DECIMAL(18,4)), 0) AS partner_paid,
    COALESCE(TRY_CAST(number_of_infusions AS DECIMAL(18,4)), 0) AS infusions
  FROM d
),
daily AS (
  SELECT service_day, CAST(SUM(paid) AS DECIMAL(38,4)) AS paid, CAST(SUM(partner_paid) AS DECIMAL(38,4)) AS partner_paid,
    CAST(SUM(infusions) AS DECIMAL(38,4)) AS infusions
  FROM ledger WHERE service_day IS NOT NULL GROUP BY service_day
)"""

INFUSIONS_PREPARE = f"WITH {LEDGER_CTE} SELECT * FROM ledger"

DAILY_INFUSIONS = f"WITH {LEDGER_CTE} SELECT * FROM daily ORDER BY service_day"

INFUSION_KPIS = f"""WITH {LEDGER_CTE}, w AS (
  SELECT * FROM daily WHERE service_day BETWEEN DATE '2025-06-30' AND DATE '2026-06-30'), k AS (
  SELECT COALESCE(SUM(paid), 0) AS cash, COALESCE(SUM(infusions) FILTER (WHERE paid = 0), 0) AS unpaid,
    COALESCE(SUM(infusions), 0) AS infusions FROM w)
SELECT CAST(cash AS DECIMAL(38,4)) AS cash, CAST(unpaid AS DECIMAL(38,4)) AS unpaid,
  CAST(cash + unpaid * 37500 AS DECIMAL(38,4)) AS projected, CAST(infusions AS DECIMAL(38,4)) AS infusions,
  CAST(cash AS DOUBLE) / CAST(GREATEST(infusions - unpaid, 1) AS DOUBLE) AS per_paid_infusion
FROM k"""

# Remittance rows: spacer and caption rows dropped, canonical doctor names.
REMITTANCES_CTE = f"""
r AS (
  SELECT *, string_split(replace(prescriber_full_name_last_then_first, chr(10), ' '), ',') AS parts
  FROM remittances
  WHERE prescriber_full_name_last_then_first IS NOT NULL
    AND prescriber_full_name_last_then_first NOT IN ('Prescriber Full Name Last then First',
                                                      'Dispensed Item Inventory Group')
),
remits AS (
  SELECT source_workbook, sheet_row,
    CASE WHEN COALESCE({_strip('parts[2]')}, '') = '' THEN {_title(_strip('parts[1]'))}
         ELSE {_title(_strip('parts[1]'))} || ', ' || {_title(_strip('parts[2]'))} END AS doctor,
    date_filled, COALESCE(strftime(date_filled, '%Y-%m'), 'Unknown') AS month,
    dispensed_item_name AS drug, dispensed_item_inventory_group AS inventory,
    COALESCE(TRY_CAST(dispensed_quantity AS DECIMAL(18,4)), 0) AS qty,
    COALESCE(TRY_CAST(acquisition_cost AS DECIMAL(18,4)), 0) AS drug_cost,
    COALESCE(TRY_CAST(primary_remit_amount AS DECIMAL(18,4)), 0) AS "primary",
    COALESCE(TRY_CAST(secondary_remit_amount AS DECIMAL(18,4)), 0) AS secondary,
    COALESCE(TRY_CAST(patient_paid_amount AS DECIMAL(18,4)), 0) AS patient_paid,
    COALESCE(TRY_CAST(net_profit AS DECIMAL(18,4)), 0) AS net_profit
  FROM r
),
summary AS (
  SELECT doctor, month, COUNT(*) AS scripts, CAST(SUM("primary" + secondary + patient_paid) AS DECIMAL(38,4)) AS revenue,
    CAST(SUM(drug_cost) AS DECIMAL(38,4)) AS cost
  FROM remits GROUP BY doctor, month
)"""

REMITTANCE_SUMMARY = f"""WITH {REMITTANCES_CTE}
SELECT doctor, month, scripts, revenue, cost, CAST(revenue - cost AS DECIMAL(38,4)) AS profit FROM summary
ORDER BY doctor, month"""

REMITTANCE_BY_PRESCRIBER = f"""WITH {REMITTANCES_CTE}
SELECT doctor, CAST(SUM(scripts) AS BIGINT) AS scripts, CAST(SUM(revenue) AS DECIMAL(38,4)) AS revenue,
  CAST(SUM(cost) AS DECIMAL(38,4)) AS cost, CAST(SUM(revenue - cost) AS DECIMAL(38,4)) AS profit
FROM summary GROUP BY doctor ORDER BY revenue DESC, doctor"""

DRUG_SPEND_CONVERT = """
SELECT spend_row_id, prscrbr_npi, brnd_name, gnrc_name, year,
  TRY_CAST(tot_clms AS DECIMAL(18,4)) AS tot_clms, TRY_CAST(tot_benes AS DECIMAL(18,4)) AS tot_benes,
  TRY_CAST(tot_drug_cst AS DECIMAL(18,4)) AS tot_drug_cst, TRY_CAST(tot_30day_fills AS DECIMAL(18,4)) AS tot_30day_fills,
  CASE WHEN TRY_CAST(tot_clms AS DECIMAL(18,4)) > 0
       THEN CAST(TRY_CAST(tot_drug_cst AS DECIMAL(18,4)) AS DOUBLE) / CAST(TRY_CAST(tot_clms AS DECIMAL(18,4)) AS DOUBLE)
  END AS cost_per_claim,
  CASE WHEN TRY_CAST(tot_benes AS DECIMAL(18,4)) > 0
       THEN CAST(TRY_CAST(tot_drug_cst AS DECIMAL(18,4)) AS DOUBLE) / CAST(TRY_CAST(tot_benes AS DECIMAL(18,4)) AS DOUBLE)
  END AS cost_per_bene
FROM drug_spend"""

ROSTER_PREPARE = f"""
SELECT doctor_name,
  CAST(TRY_CAST(NULLIF(regexp_extract({_strip('npi')}, '^([0-9]+)(\\.0*)?$', 1), '') AS BIGINT) AS VARCHAR) AS npi,
  bizdev, pcc, specialty
FROM prescriber_roster"""

CLAIMS_QUARANTINE = f"""WITH lines AS (
  SELECT DISTINCT ON (feed_file, feed_row) feed_file, feed_row, created_on FROM rx_claims ORDER BY feed_file, feed_row
), d AS (SELECT *, {_claim_date('created_on')} AS claim_date FROM lines)
SELECT feed_file, feed_row, created_on,
  CASE WHEN claim_date IS NULL THEN 'bad_date' ELSE 'before_floor' END AS reason
FROM d WHERE claim_date IS NULL OR claim_date < TIMESTAMP '2025-01-01'"""

EXTRACT_DELIVERY_AUDIT = f"""WITH per_line AS (
  SELECT feed_file, feed_row, COUNT(*) AS n, MIN(extracted_at) AS extracted_at,
    MIN({_claim_date('created_on')}) AS claim_date
  FROM rx_claims GROUP BY feed_file, feed_row)
SELECT feed_file, COUNT(*) AS lines, CAST(SUM(n) // COUNT(*) AS BIGINT) AS copies, MIN(extracted_at) AS extracted_at,
  COUNT(*) FILTER (WHERE claim_date < CAST(CAST(extracted_at AS DATE) - INTERVAL 7 DAY AS TIMESTAMP)) AS late_lines
FROM per_line GROUP BY feed_file ORDER BY feed_file"""

CUMULATIVE_REVENUE = f"""WITH {WINDOWED_CTE}, d AS (
  SELECT CAST(claim_date AS DATE) AS day, CAST(SUM(paid) AS DECIMAL(38,4)) AS actual,
    CAST(SUM(recoverable) AS DECIMAL(38,4)) AS recoverable FROM windowed GROUP BY 1)
SELECT day, actual, recoverable,
  CAST(SUM(actual) OVER (ORDER BY day) AS DECIMAL(38,4)) AS running_actual,
  CAST(SUM(recoverable) OVER (ORDER BY day) AS DECIMAL(38,4)) AS running_recoverable,
  CAST(SUM(actual) OVER (ORDER BY day) + SUM(recoverable) OVER (ORDER BY day) AS DECIMAL(38,4)) AS running_total
FROM d ORDER BY day"""

REVENUE_BY_CREDITED_REP = f"""WITH {WINDOWED_CTE}, c AS (
  SELECT w.*, COALESCE(o.rep, w.rep) AS credited FROM windowed w
  LEFT JOIN credit_overrides o ON {_strip('w.prescriber_full_name')} = o.prescriber)
SELECT credited AS rep, CAST(SUM(paid) AS DECIMAL(38,4)) AS actual, CAST(SUM(recoverable) AS DECIMAL(38,4)) AS recoverable,
  CAST(SUM(paid) + SUM(recoverable) AS DECIMAL(38,4)) AS total, COUNT(*) AS claims
FROM c GROUP BY credited ORDER BY total DESC, rep"""

PRIORITY_BREAKDOWN = f"""WITH {OPEN_CTE}
SELECT bucket, priority, COUNT(rx_number) AS scripts, CAST(SUM(wac_price) AS DECIMAL(38,4)) AS wac
FROM triaged GROUP BY bucket, priority ORDER BY bucket, scripts DESC, priority"""

ACTION_QUEUE = f"""WITH {OPEN_CTE}, a AS (SELECT * FROM triaged WHERE bucket = 'actionable'), g AS (
  SELECT priority, COUNT(*) AS group_scripts, CAST(SUM(wac_price) AS DECIMAL(38,4)) AS group_wac,
    CAST(row_number() OVER (ORDER BY MAX(days_open) DESC, priority) AS INTEGER) AS group_rank
  FROM a GROUP BY priority)
SELECT g.group_rank, a.priority, COALESCE(a.guidance, 'Follow up with pharmacy or prescriber''s office.') AS guidance,
  g.group_scripts, g.group_wac, a.feed_file, a.feed_row, a.days_open, a.drug, a.prescriber_full_name, a.rep, a.wac_price
FROM a JOIN g USING (priority) ORDER BY g.group_rank, a.days_open DESC, a.feed_file, a.feed_row"""

UNFILLED_BY_REASON = f"""WITH {DEDUP_CTE}, m AS (SELECT DISTINCT month FROM kept), p AS (
  SELECT priority, COUNT(*) AS total_scripts, CAST(SUM(wac_value) AS DECIMAL(38,4)) AS total_wac
  FROM kept GROUP BY priority), c AS (
  SELECT priority, month, COUNT(*) AS scripts, CAST(SUM(wac_value) AS DECIMAL(38,4)) AS wac FROM kept GROUP BY 1, 2)
SELECT p.priority, m.month, COALESCE(c.scripts, 0) AS scripts, COALESCE(c.wac, 0) AS wac, p.total_scripts, p.total_wac
FROM p CROSS JOIN m LEFT JOIN c ON c.priority = p.priority AND c.month = m.month
ORDER BY p.total_wac DESC, p.priority, m.month"""

REASON_SHARES = f"""WITH {DEDUP_CTE}, p AS (
  SELECT priority, COUNT(*) AS total_scripts, CAST(SUM(wac_value) AS DECIMAL(38,4)) AS total_wac
  FROM kept GROUP BY priority), r AS (
  SELECT *, 100.0 * total_scripts / SUM(total_scripts) OVER () AS pct_scripts,
    CASE WHEN SUM(total_wac) OVER () > 0
         THEN 100.0 * CAST(total_wac AS DOUBLE) / CAST(SUM(total_wac) OVER () AS DOUBLE) ELSE 0.0 END AS pct_wac,
    CAST(row_number() OVER (ORDER BY total_wac DESC, priority) AS INTEGER) AS rank
  FROM p)
SELECT rank, priority, total_scripts, total_wac, pct_scripts, pct_wac FROM r WHERE rank <= 5 ORDER BY rank"""

_STRICT_LINES = """lines AS (
  SELECT DISTINCT ON (feed_file, feed_row) * FROM rx_claims ORDER BY feed_file, feed_row
), strict AS (
  SELECT *, CASE WHEN regexp_matches(created_on, '^[0-9]{2}-[0-9]{2}-[0-9]{4}$')
                 THEN try_strptime(created_on, '%m-%d-%Y') END AS claim_date
  FROM lines
)"""

CONSOLE_MONTHLY_SUMMARY = f"""WITH {_STRICT_LINES}, v AS (
  SELECT strftime(claim_date, '%Y-%m') AS month, {_money('total_price_paid')} AS paid,
    {_money('wac_value')} AS wac_value, {_money('program_value')} AS program_cost
  FROM strict WHERE claim_date IS NOT NULL), m AS (
  SELECT month, CAST(COALESCE(SUM(paid) FILTER (WHERE paid > 0), 0) AS DECIMAL(38,4)) AS paid_total,
    CAST(COALESCE(SUM(program_cost) FILTER (WHERE paid > 0), 0) AS DECIMAL(38,4)) AS program_cost,
    CAST(COALESCE(SUM(wac_value) FILTER (WHERE paid = 0), 0) AS DECIMAL(38,4)) AS unfilled_wac
  FROM v GROUP BY month), t AS (
  SELECT 0 AS o, month, paid_total, program_cost, paid_total - program_cost AS spread, unfilled_wac FROM m
  UNION ALL
  SELECT 1, 'TOTAL', SUM(paid_total), SUM(program_cost), SUM(paid_total - program_cost), SUM(unfilled_wac) FROM m)
SELECT month, paid_total, program_cost, spread, unfilled_wac,
  (SELECT COUNT(*) FROM strict WHERE claim_date IS NULL) AS rejected_lines
FROM t ORDER BY o, month"""

CONSOLE_UNFILLED_BY_REASON = f"""WITH {_STRICT_LINES}, v AS (
  SELECT feed_file, feed_row, patient_full_name, dispensed_drug, rx_priority, claim_date,
    strftime(claim_date, '%Y-%m') AS month, {_money('total_price_paid')} AS paid,
    {_money('wac_value')} AS wac_value FROM strict WHERE claim_date IS NOT NULL), best AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY patient_full_name, dispensed_drug, month
                                               ORDER BY wac_value DESC, feed_file, feed_row) AS rn
                 FROM v WHERE paid = 0) WHERE rn = 1)
SELECT COALESCE(rx_priority, 'Unknown') AS priority, COUNT(*) AS total_scripts,
  CAST(SUM(wac_value) AS DECIMAL(38,4)) AS total_wac
FROM best WHERE claim_date >= (SELECT CAST(CAST(MAX(claim_date) AS DATE) - INTERVAL 3 MONTH AS TIMESTAMP) FROM v)
GROUP BY 1 ORDER BY total_wac DESC, priority"""

REJECTION_TREND = f"""WITH {PREPARED_CLAIMS_CTE}, k AS (
  SELECT CAST(date_trunc('week', claim_date) AS DATE) AS week,
    CASE WHEN upper({_strip('primary_claim_message')}) LIKE '%M/I PHARMACY NUMBER%' THEN 'M/I PHARMACY NUMBER'
         ELSE upper({_strip('primary_claim_message')}) END AS message_key, wac_price
  FROM prepared WHERE paid = 0 AND primary_claim_message IS NOT NULL)
SELECT week, message_key, COUNT(*) AS scripts, CAST(SUM(wac_price) AS DECIMAL(38,4)) AS wac
FROM k GROUP BY 1, 2 ORDER BY week, scripts DESC, message_key"""

INFUSION_RUNNING_TOTALS = f"""WITH {LEDGER_CTE}
SELECT service_day, paid, infusions,
  CAST(SUM(paid) OVER (ORDER BY service_day) AS DECIMAL(38,4)) AS running_cash,
  CAST(SUM(partner_paid) OVER (ORDER BY service_day) AS DECIMAL(38,4)) AS running_partner_paid,
  CAST(SUM(infusions) OVER (ORDER BY service_day) AS DECIMAL(38,4)) AS running_infusions,
  CAST(SUM(paid) OVER (ORDER BY service_day) * 0.30 AS DECIMAL(38,4)) AS partner_earned
FROM daily ORDER BY service_day"""

INFUSION_MONTHLY_CASH = f"""WITH {LEDGER_CTE}, r AS (
  SELECT service_day, paid, SUM(paid) OVER (ORDER BY service_day) AS running_cash FROM daily), m AS (
  SELECT strftime(service_day, '%Y-%m') AS month, MAX(running_cash) AS max_running, SUM(paid) AS paid_sum
  FROM r WHERE service_day BETWEEN DATE '2025-06-30' AND DATE '2026-06-30' GROUP BY 1)
SELECT month, CAST(max_running AS DECIMAL(38,4)) AS max_running,
  CAST(COALESCE(max_running - LAG(max_running) OVER (ORDER BY month), max_running) AS DECIMAL(38,4)) AS monthly_cash,
  CAST(paid_sum AS DECIMAL(38,4)) AS paid_sum
FROM m ORDER BY month"""

INFUSION_PROJECTION = f"""WITH {LEDGER_CTE}, r AS (
  SELECT service_day, paid, infusions, SUM(paid) OVER (ORDER BY service_day) AS running_cash FROM daily), w AS (
  SELECT *, CASE WHEN paid = 0 THEN infusions * 37500 ELSE 0 END AS projected_daily FROM r
  WHERE service_day BETWEEN DATE '2025-06-30' AND DATE '2026-06-30')
SELECT service_day, CAST(running_cash AS DECIMAL(38,4)) AS running_cash,
  CAST(projected_daily AS DECIMAL(38,4)) AS projected_daily,
  CAST(CASE WHEN paid = 0 THEN LAST_VALUE(running_cash) OVER (ORDER BY service_day ROWS BETWEEN UNBOUNDED PRECEDING
       AND UNBOUNDED FOLLOWING) + SUM(projected_daily) OVER (ORDER BY service_day) END AS DECIMAL(38,4)) AS curve
FROM w ORDER BY service_day"""

REMITTANCES_PREPARE = f"""WITH {REMITTANCES_CTE}
SELECT source_workbook, sheet_row, doctor, date_filled, month, drug, inventory, qty, drug_cost, "primary", secondary,
  patient_paid, CAST("primary" + secondary + patient_paid AS DECIMAL(18,4)) AS revenue, net_profit
FROM remits"""

REMITTANCE_PIVOT = f"""WITH {REMITTANCES_CTE}, m AS (SELECT DISTINCT month FROM summary), d AS (
  SELECT doctor, CAST(SUM(scripts) AS BIGINT) AS total_scripts, CAST(SUM(revenue) AS DECIMAL(38,4)) AS total_revenue
  FROM summary GROUP BY doctor)
SELECT d.doctor, m.month, CAST(COALESCE(s.scripts, 0) AS BIGINT) AS scripts,
  CAST(COALESCE(s.revenue, 0) AS DECIMAL(38,4)) AS revenue, d.total_scripts, d.total_revenue
FROM d CROSS JOIN m LEFT JOIN summary s ON s.doctor = d.doctor AND s.month = m.month
ORDER BY d.total_revenue DESC, d.doctor, m.month"""

REMITTANCE_PROFIT_VARIANCE = f"""WITH {REMITTANCES_CTE}, v AS (
  SELECT doctor, month, CAST(SUM(net_profit) AS DECIMAL(38,4)) AS reported,
    CAST(SUM("primary" + secondary + patient_paid) - SUM(drug_cost) AS DECIMAL(38,4)) AS recomputed,
    COUNT(*) FILTER (WHERE net_profit <> "primary" + secondary + patient_paid - drug_cost) AS rows_off
  FROM remits GROUP BY doctor, month)
SELECT doctor, month, reported, recomputed, CAST(reported - recomputed AS DECIMAL(38,4)) AS variance, rows_off
FROM v WHERE reported <> recomputed ORDER BY abs(reported - recomputed) DESC, doctor, month"""

SCRIPTS_BY_NPI = f"""WITH {WINDOWED_CTE}
SELECT npi, COUNT(rx_number) AS scripts, CAST(SUM(paid) AS DECIMAL(38,4)) AS revenue
FROM windowed WHERE npi IS NOT NULL GROUP BY npi"""

ROSTER_ACTIVITY = f"""WITH {WINDOWED_CTE}, s AS (
  SELECT npi, COUNT(rx_number) AS scripts, SUM(paid) AS revenue FROM windowed WHERE npi IS NOT NULL GROUP BY npi),
r AS ({ROSTER_PREPARE})
SELECT r.doctor_name, r.npi, r.bizdev, r.pcc, r.specialty, COALESCE(s.scripts, 0) AS scripts,
  CAST(COALESCE(s.revenue, 0) AS DECIMAL(38,4)) AS revenue,
  CASE WHEN COALESCE(s.scripts, 0) > 0 THEN 'Active' ELSE 'No Scripts' END AS status
FROM r LEFT JOIN s ON r.npi = s.npi"""

LOCATE_PROVIDERS = f"""WITH r AS ({ROSTER_PREPARE})
SELECT g.npi, g.name, g.address, g.city, g.state, g.zip, z.latitude, z.longitude
FROM provider_registry g JOIN zip_centroids z ON substr(g.zip, 1, 5) = z.postal_code
WHERE g.npi IN (SELECT npi FROM r WHERE npi IS NOT NULL)"""

PATIENTS_BY_ZIP = f"""WITH {WINDOWED_CTE}, a AS (
  SELECT zip, COUNT(DISTINCT patient_full_name) AS patients, COUNT(rx_number) AS claims,
    arg_min(prescriber_city, (feed_file, feed_row)) FILTER (WHERE prescriber_city IS NOT NULL) AS city,
    arg_min(prescriber_state, (feed_file, feed_row)) FILTER (WHERE prescriber_state IS NOT NULL) AS state
  FROM windowed WHERE zip IS NOT NULL GROUP BY zip)
SELECT a.zip, a.patients, a.claims, a.city, a.state, z.latitude, z.longitude
FROM a JOIN zip_centroids z ON a.zip = z.postal_code ORDER BY a.zip"""

GEOCODE_CLAIMS = f"""WITH {WINDOWED_CTE}
SELECT w.feed_file, w.feed_row, w.zip, z.latitude, z.longitude
FROM windowed w LEFT JOIN zip_centroids z ON w.zip = z.postal_code WHERE w.zip IS NOT NULL"""

PRESCRIBERS_PER_REP = """
SELECT pcc, COUNT(DISTINCT doctor_name) AS doctors FROM prescriber_roster WHERE pcc IS NOT NULL
GROUP BY pcc ORDER BY doctors DESC, pcc"""


# Masked onboarding tracker: initials, flattened notes, nameless rows dropped.
TRACKER_CTE = f"""
masked AS (
  SELECT source_workbook, sheet_row, entry_date,
    array_to_string(list_transform(list_filter(regexp_split_to_array({_strip('patient_name')}, '\\s+'),
      lambda w: w <> ''), lambda w: upper(w[1]) || '.'), '') AS initials,
    {_strip("regexp_replace(medication, '\\r?\\n', ' | ', 'g')")} AS medication, telehealth_date,
    {_strip("regexp_replace(insurance_type, '\\r?\\n', ' | ', 'g')")} AS insurance_type, provider, pharmacy,
    {_strip("regexp_replace(status, '\\r?\\n', ' | ', 'g')")} AS status, tracking_number, pa_key, pa_dates,
    {_strip("regexp_replace(team_notes, '\\r?\\n', ' | ', 'g')")} AS team_notes, copay_card
  FROM onboarding_tracker WHERE regexp_matches(patient_name, '\\S')
),
tracker AS (
  SELECT source_workbook, sheet_row, entry_date, COALESCE({_strip('initials')}, '') AS initials,
    COALESCE({_strip('medication')}, '') AS medication, COALESCE({_strip('telehealth_date')}, '') AS telehealth_date,
    COALESCE({_strip('insurance_type')}, '') AS insurance_type, COALESCE({_strip('provider')}, '') AS provider,
    COALESCE({_strip('pharmacy')}, '') AS pharmacy, COALESCE({_strip('status')}, '') AS status,
    tracking_number, pa_key, pa_dates, COALESCE({_strip('team_notes')}, '') AS team_notes, copay_card
  FROM masked WHERE COALESCE({_strip('initials')}, '') <> ''
)"""

TRACKER_DEIDENTIFY = f"WITH {TRACKER_CTE} SELECT * FROM masked"

TRACKER_PREPARE = f"WITH {TRACKER_CTE} SELECT * FROM tracker"

TRACKER_SEARCH = f"""WITH {TRACKER_CTE}
SELECT entry_date, initials, medication, status, provider, insurance_type, tracking_number, team_notes,
  source_workbook, sheet_row
FROM tracker
WHERE regexp_matches(initials, '(?i)pa') OR regexp_matches(medication, '(?i)pa') OR regexp_matches(team_notes, '(?i)pa')
ORDER BY entry_date DESC NULLS LAST, source_workbook, sheet_row"""

REMITTANCE_KPIS = f"""WITH {REMITTANCES_CTE}
SELECT COUNT(DISTINCT doctor) AS doctors, CAST(COALESCE(SUM(scripts), 0) AS BIGINT) AS scripts,
  CAST(COALESCE(SUM(revenue), 0) AS DECIMAL(38,4)) AS revenue, CAST(COALESCE(SUM(cost), 0) AS DECIMAL(38,4)) AS cost,
  CAST(COALESCE(SUM(revenue - cost), 0) AS DECIMAL(38,4)) AS profit
FROM summary"""

REMITTANCE_DETAIL = f"""WITH {REMITTANCES_CTE}
SELECT date_filled, doctor, drug, inventory, qty, CAST("primary" + secondary + patient_paid AS DECIMAL(18,4)) AS revenue,
  drug_cost, net_profit, "primary", secondary, patient_paid, source_workbook, sheet_row
FROM remits ORDER BY date_filled DESC NULLS LAST, source_workbook, sheet_row"""

CLAIM_DATE_BOUNDS = f"""WITH {PREPARED_CLAIMS_CTE}
SELECT MIN(claim_date) AS min_date, MAX(claim_date) AS max_date, MAX(claim_date) - INTERVAL 360 DAY AS default_start,
  COUNT(*) AS rows
FROM prepared"""

DEDUPLICATED_CLAIMS = f"""WITH {DEDUP_CTE}
SELECT feed_file, feed_row, claim_date, month, patient_full_name, drug, paid, wac_value, program_cost
FROM prepared WHERE paid > 0
UNION ALL
SELECT feed_file, feed_row, claim_date, month, patient_full_name, drug, paid, wac_value, program_cost FROM dedup"""

UNFILLED_DETAIL = f"""WITH {OPEN_CTE}
SELECT days_open, claim_date, bucket, rx_number, drug, prescriber_full_name, npi, rep, priority,
  primary_claim_message, wac_price, feed_file, feed_row
FROM triaged ORDER BY days_open DESC, feed_file, feed_row"""

INFUSION_UNDATED_ROWS = f"""WITH {LEDGER_CTE}
SELECT g.source_workbook, g.sheet_row, g.patient, i.service_date, i.paid_date, g.paid, g.infusions
FROM ledger g JOIN infusion_ledger i USING (source_workbook, sheet_row)
WHERE g.service_day IS NULL ORDER BY g.source_workbook, g.sheet_row"""

ONBOARDING_KPIS = f"""WITH {WINDOWED_CTE}, s AS (
  SELECT npi, COUNT(rx_number) AS scripts FROM windowed WHERE npi IS NOT NULL GROUP BY npi),
r AS ({ROSTER_PREPARE}), a AS (SELECT r.doctor_name, COALESCE(s.scripts, 0) AS scripts FROM r LEFT JOIN s USING (npi))
SELECT COUNT(DISTINCT doctor_name) AS doctors, COUNT(*) FILTER (WHERE scripts > 0) AS active,
  COUNT(*) FILTER (WHERE scripts = 0) AS inactive
FROM a"""

# Located roster providers and their window scripts.
LOCATED_CTE = WINDOWED_CTE + f""",
roster AS ({ROSTER_PREPARE}),
by_npi AS (
  SELECT npi, COUNT(rx_number) AS scripts, SUM(paid) AS revenue FROM windowed WHERE npi IS NOT NULL GROUP BY npi),
located AS (
  SELECT g.npi, g.name, g.address, g.city, g.state, g.zip, z.latitude, z.longitude
  FROM provider_registry g JOIN zip_centroids z ON substr(g.zip, 1, 5) = z.postal_code
  WHERE g.npi IN (SELECT npi FROM roster WHERE npi IS NOT NULL)
)"""

ROSTER_DETAIL = f"""WITH {LOCATED_CTE}
SELECT r.doctor_name, r.npi,
  CASE WHEN l.npi IS NULL THEN '' ELSE trim(COALESCE(l.city, '') || ', ' || COALESCE(l.state, ''), ', ') END
    AS npi_location, r.specialty, r.pcc,
  COALESCE(b.scripts, 0) AS scripts, CAST(COALESCE(b.revenue, 0) AS DECIMAL(38,4)) AS revenue,
  CASE WHEN COALESCE(b.scripts, 0) > 0 THEN 'Active' ELSE 'No Scripts' END AS status
FROM roster r LEFT JOIN by_npi b ON r.npi = b.npi LEFT JOIN located l ON r.npi = l.npi
WHERE r.doctor_name IS NOT NULL ORDER BY scripts DESC, r.doctor_name, r.npi"""

PROVIDERS_BY_ZIP = f"""WITH {LOCATED_CTE}, p AS (
  SELECT l.*, COALESCE(b.scripts, 0) AS scripts, COALESCE(b.revenue, 0) AS revenue
  FROM located l LEFT JOIN by_npi b ON l.npi = b.npi)
SELECT zip, COUNT(*) AS providers, CAST(SUM(scripts) AS BIGINT) AS scripts, CAST(SUM(revenue) AS DECIMAL(38,4)) AS revenue,
  arg_min(city, npi) AS city, arg_min(state, npi) AS state, arg_min(latitude, npi) AS latitude,
  arg_min(longitude, npi) AS longitude, list_slice(list(name ORDER BY npi), 1, 5) AS names, COUNT(*) > 5 AS more,
  SUM(scripts) > 0 AS active, CAST(COUNT(*) + SUM(scripts) AS BIGINT) AS weight
FROM p GROUP BY zip ORDER BY zip"""

REGISTRY_FLATTEN = f"""WITH r AS (
  SELECT CAST(TRY_CAST(NULLIF(regexp_extract({_strip('npi')}, '^([0-9]+)(\\.0*)?$', 1), '') AS BIGINT) AS VARCHAR) AS npi,
    fetched_at, body, CASE WHEN json_valid(body) THEN CAST(body AS JSON) END AS j
  FROM registry_responses
), c AS (
  SELECT npi, fetched_at, body, json_extract(j, '$.results[0].basic') AS basic,
    json_extract(j, '$.results[0].addresses[0]') AS addr
  FROM r
  WHERE TRY_CAST(json_extract_string(j, '$.result_count') AS BIGINT) > 0 AND npi IS NOT NULL
), f AS (
  SELECT npi, fetched_at,
    trim(CASE WHEN COALESCE(json_extract_string(basic, '$.name'), '') <> '' THEN json_extract_string(basic, '$.name')
              ELSE COALESCE(json_extract_string(basic, '$.last_name'), '') || ', '
                   || COALESCE(json_extract_string(basic, '$.first_name'), '') END, ', ') AS name,
    COALESCE(json_extract_string(addr, '$.address_1'), '') AS address,
    COALESCE(json_extract_string(addr, '$.city'), '') AS city,
    COALESCE(json_extract_string(addr, '$.state'), '') AS state,
    COALESCE(substr(json_extract_string(addr, '$.postal_code'), 1, 5), '') AS zip,
    row_number() OVER (PARTITION BY npi ORDER BY fetched_at DESC, body) AS rn
  FROM c WHERE addr IS NOT NULL AND json_type(addr) = 'OBJECT'
)
SELECT npi, name, address, city, state, zip, fetched_at FROM f WHERE rn = 1"""


CLAIMS_CURRENT_STATE = f"""WITH {PREPARED_CLAIMS_CTE}, c AS (
  SELECT *, CAST(claim_date AS DATE) AS claim_day,
    row_number() OVER (PARTITION BY rx_number, CAST(claim_date AS DATE)
                       ORDER BY extracted_at DESC, feed_file DESC, feed_row DESC) AS rn,
    COUNT(*) OVER (PARTITION BY rx_number, CAST(claim_date AS DATE)) AS versions,
    MIN(extracted_at) OVER (PARTITION BY rx_number, CAST(claim_date AS DATE)) AS first_extracted_at
  FROM prepared WHERE rx_number IS NOT NULL)
SELECT rx_number, claim_day, feed_file, feed_row, extracted_at, first_extracted_at, versions, paid, wac_price, rep,
  drug, npi, rx_priority
FROM c WHERE rn = 1"""

REGISTRY_REFRESH = REGISTRY_FLATTEN.replace("SELECT npi, name, address, city, state, zip, fetched_at FROM f WHERE rn = 1",
  f"""SELECT npi, name, address, city, state, zip FROM provider_registry
UNION ALL
SELECT npi, name, address, city, state, zip FROM f
WHERE rn = 1 AND npi IN (SELECT npi FROM ({ROSTER_PREPARE}) WHERE npi IS NOT NULL)
  AND npi NOT IN (SELECT npi FROM provider_registry)""")

COVERAGE_TOTALS = f"""WITH {LOCATED_CTE}, p AS (
  SELECT l.zip, COALESCE(b.scripts, 0) AS scripts, COALESCE(b.revenue, 0) AS revenue
  FROM located l LEFT JOIN by_npi b ON l.npi = b.npi), z AS (
  SELECT w.zip, COUNT(DISTINCT patient_full_name) AS patients,
    arg_min(prescriber_state, (feed_file, feed_row)) FILTER (WHERE prescriber_state IS NOT NULL) AS state
  FROM windowed w JOIN zip_centroids c ON w.zip = c.postal_code GROUP BY w.zip)
SELECT (SELECT COUNT(*) FROM p) AS providers, (SELECT CAST(COALESCE(SUM(scripts), 0) AS BIGINT) FROM p) AS scripts,
  (SELECT CAST(COALESCE(SUM(revenue), 0) AS DECIMAL(38,4)) FROM p) AS revenue,
  (SELECT CAST(COALESCE(SUM(patients), 0) AS BIGINT) FROM z) AS patients, (SELECT COUNT(*) FROM z) AS zips,
  (SELECT COUNT(DISTINCT state) FROM z) AS states"""

FACET_VALUES = f"""WITH {WINDOWED_CTE}, {REMITTANCES_CTE.strip()}, {TRACKER_CTE.strip()}, v AS (
  SELECT DISTINCT 'rep' AS facet, rep AS value FROM windowed WHERE rep IS NOT NULL
  UNION SELECT DISTINCT 'doctor', doctor FROM remits WHERE doctor IS NOT NULL
  UNION SELECT DISTINCT 'month', month FROM remits WHERE month IS NOT NULL
  UNION SELECT DISTINCT 'drug', drug FROM remits WHERE drug IS NOT NULL
  UNION SELECT DISTINCT 'status', status FROM tracker WHERE status IS NOT NULL AND status <> '')
SELECT facet, value, COUNT(*) OVER (PARTITION BY facet) AS n_values FROM v ORDER BY facet, value"""

PREPARE_DROP_COUNTS = f"""WITH lines AS (
  SELECT DISTINCT ON (feed_file, feed_row) feed_file, feed_row, created_on FROM rx_claims ORDER BY feed_file, feed_row
), d AS (SELECT {_claim_date('created_on')} AS d FROM lines)
SELECT COUNT(*) AS lines, COUNT(*) FILTER (WHERE d >= TIMESTAMP '2025-01-01') AS kept,
  COUNT(*) FILTER (WHERE d IS NULL) AS bad_date, COUNT(*) FILTER (WHERE d < TIMESTAMP '2025-01-01') AS before_floor
FROM d"""

CONSOLE_QUARANTINE = f"""WITH {_STRICT_LINES}
SELECT feed_file, feed_row, created_on FROM strict WHERE claim_date IS NULL"""


def _words(x: str) -> str:
    t = f"lower({_strip(x)})"
    swapped = (f"CASE WHEN strpos({t}, ',') > 0 THEN {_strip(f'substr({t}, strpos({t}, chr(44)) + 1)')} || ' ' || "
               f"{_strip(f'split_part({t}, chr(44), 1)')} ELSE {t} END")
    return (f"list_distinct(list_filter(list_transform(regexp_split_to_array({_strip(swapped)}, '\\s+'), "
            "lambda w: regexp_replace(w, '^[.,]+|[.,]+$', '', 'g')), "
            "lambda w: NOT list_contains(['md', 'dpm', 'pa', 'np', 'do', 'phd', 'rn', 'dds', 'dmd'], w)))")


# Users with their role and lists, then remittance rows matched to their lists.
ENTITLEMENTS_CTE = f"""
keyed AS (
  SELECT lower({_strip('email')}) AS email,
    CASE role WHEN 'admin' THEN 1 WHEN 'rep' THEN 2 WHEN 'viewer' THEN 3 ELSE 99 END AS rank, name, bizdev_name,
    COALESCE(doctors, []) AS doctors, COALESCE(remittance_doctors, []) AS rd,
    COALESCE(remittance_admin, false) AS ra
  FROM principals
),
users AS (
  SELECT email, CASE rank WHEN 1 THEN 'admin' WHEN 2 THEN 'rep' WHEN 3 THEN 'viewer' END AS role, name, bizdev_name,
    doctors, CASE rank WHEN 2 THEN rd WHEN 3 THEN doctors ELSE [] END AS remit_list, ra
  FROM (SELECT *, row_number() OVER (PARTITION BY email ORDER BY rank, name NULLS FIRST) AS rn FROM keyed) WHERE rn = 1
),
listed AS (SELECT DISTINCT email, unnest(remit_list) AS listed FROM users),
names AS (SELECT DISTINCT doctor FROM remits WHERE doctor IS NOT NULL),
pairs AS (
  SELECT DISTINCT l.email, n.doctor FROM listed l, names n
  WHERE l.listed IS NOT NULL AND len(list_intersect({_words('l.listed')}, {_words('n.doctor')})) >= 2
),
matches AS (SELECT p.email, r.source_workbook, r.sheet_row, r.doctor FROM remits r JOIN pairs p USING (doctor))"""

MATCH_PRESCRIBERS = f"""WITH {REMITTANCES_CTE.strip()}, {ENTITLEMENTS_CTE.strip()}
SELECT email, source_workbook, sheet_row, doctor FROM matches"""

RESOLVE_ENTITLEMENTS = f"""WITH {REMITTANCES_CTE.strip()}, {ENTITLEMENTS_CTE.strip()}
SELECT email, role, name, bizdev_name, doctors, remit_list,
  CASE WHEN role = 'admin' THEN ra
       WHEN role IN ('rep', 'viewer') THEN len(remit_list) > 0 AND email IN (SELECT email FROM matches)
       ELSE false END AS remit_access
FROM users"""


# Roles only (no remittance test): who sees which claim, by rep name or listed prescriber.
ROLES_CTE = f"""
keyed AS (
  SELECT lower({_strip('email')}) AS email,
    CASE role WHEN 'admin' THEN 1 WHEN 'rep' THEN 2 WHEN 'viewer' THEN 3 ELSE 99 END AS rank, name, bizdev_name,
    COALESCE(doctors, []) AS doctors
  FROM principals
),
users AS (
  SELECT email, CASE rank WHEN 1 THEN 'admin' WHEN 2 THEN 'rep' WHEN 3 THEN 'viewer' END AS role, bizdev_name, doctors
  FROM (SELECT *, row_number() OVER (PARTITION BY email ORDER BY rank, name NULLS FIRST) AS rn FROM keyed) WHERE rn = 1
)"""


def _visible(claims: str) -> str:
    return f"""SELECT u.email, c.* FROM users u JOIN {claims} c ON
  u.role = 'admin'
  OR (u.role = 'rep' AND lower(c.rep) = lower(u.bizdev_name))
  OR (u.role IN ('rep', 'viewer') AND list_contains(list_transform(u.doctors, lambda d: lower(d)),
                                                    lower(c.prescriber_full_name)))"""


SCOPE_CLAIMS = f"""WITH {PREPARED_CLAIMS_CTE}, {ROLES_CTE.strip()}, v AS ({_visible('prepared')})
SELECT email, feed_file, feed_row FROM v"""

PRINCIPAL_SCORECARDS = f"""WITH {WINDOWED_CTE}, {ROLES_CTE.strip()}, v AS ({_visible('windowed')})
SELECT email, rep, COUNT(rx_number) AS scripts, COUNT(*) FILTER (WHERE paid > 0) AS filled,
  COUNT(rx_number) - COUNT(*) FILTER (WHERE paid > 0) AS unfilled,
  100.0 * (COUNT(*) FILTER (WHERE paid > 0)) / GREATEST(COUNT(rx_number), 1) AS fill_rate,
  CAST(SUM(paid) AS DECIMAL(38,4)) AS revenue, CAST(SUM(recoverable) AS DECIMAL(38,4)) AS recoverable
FROM v GROUP BY email, rep"""

PRINCIPAL_REVENUE_KPIS = f"""WITH {WINDOWED_CTE}, {ROLES_CTE.strip()}, v AS ({_visible('windowed')}), k AS (
  SELECT u.email,
    COALESCE(SUM(v.paid) FILTER (WHERE v.inventory_type = '340B'), 0) AS actual_program,
    COALESCE(SUM(v.recoverable) FILTER (WHERE v.inventory_type = '340B'), 0) AS rec_program,
    COALESCE(SUM(v.lost), 0) AS lost_value, CAST(trunc(COALESCE(SUM(v.infusions), 0)) AS BIGINT) AS scripts,
    COUNT(v.feed_file) AS rows, COUNT(v.feed_file) FILTER (WHERE v.paid > 0) AS filled,
    COUNT(v.feed_file) FILTER (WHERE v.paid = 0 AND v.claim_date < TIMESTAMP '2026-05-31') AS lost_count
  FROM users u LEFT JOIN v ON u.email = v.email WHERE u.role IS NOT NULL GROUP BY u.email)
SELECT email, CAST(actual_program AS DECIMAL(38,4)) AS actual_program,
  CAST(actual_program + rec_program AS DECIMAL(38,4)) AS potential_program,
  CAST(lost_value AS DECIMAL(38,4)) AS lost_value, scripts, rows, filled,
  100.0 * filled / GREATEST(rows, 1) AS fill_rate, rows - filled AS unfilled, lost_count,
  CAST(actual_program AS DOUBLE) / GREATEST(scripts, 1) AS per_script
FROM k"""

SCOPE_ROSTER = f"""WITH r AS ({ROSTER_PREPARE}), p AS (
  SELECT lower({_strip('email')}) AS email, role, bizdev_name, COALESCE(doctors, []) AS doctors FROM principals)
SELECT email, doctor_name, npi, bizdev, CAST(NULL AS BIGINT) AS doctors FROM (
SELECT DISTINCT p.email, r.place, r.doctor_name, r.npi, r.bizdev FROM p JOIN (SELECT *, row_number() OVER () AS place FROM r) r ON
  p.role = 'admin' OR (p.role = 'rep' AND lower(r.bizdev) = lower(p.bizdev_name))
  OR (p.role = 'viewer' AND list_contains(list_transform(list_distinct(p.doctors), lambda d: lower(d)), lower(r.doctor_name))))
UNION ALL
SELECT p.email, NULL, NULL, c.bizdev, c.doctors FROM (SELECT DISTINCT email FROM p WHERE role = 'investor') p JOIN (
  SELECT bizdev, COUNT(DISTINCT doctor_name) AS doctors FROM r WHERE bizdev IS NOT NULL GROUP BY bizdev) c
  ON true"""


def _loose_words(x: str) -> str:
    return (f"list_distinct(list_transform(list_filter(regexp_split_to_array({_strip(x)}, '\\s+'), "
            "lambda w: length(w) > 2), lambda w: regexp_replace(lower(w), '^[.,]+|[.,]+$', '', 'g')))")


MATCH_PROVIDERS = f"""WITH {REMITTANCES_CTE.strip()}, {ENTITLEMENTS_CTE.strip()}, {TRACKER_CTE.strip()},
provs AS (SELECT DISTINCT provider FROM tracker WHERE provider <> ''),
lp AS (
  SELECT DISTINCT l.email, p.provider FROM listed l JOIN users u USING (email), provs p
  WHERE u.role IN ('rep', 'viewer') AND l.listed IS NOT NULL
    AND len(list_intersect({_loose_words('l.listed')}, {_loose_words('p.provider')})) >= 1)
SELECT lp.email, t.source_workbook, t.sheet_row, t.provider FROM tracker t JOIN lp USING (provider)"""

PRINCIPAL_REMITTANCE_REPORT = f"""WITH {REMITTANCES_CTE.strip()}, {ENTITLEMENTS_CTE.strip()},
access AS (
  SELECT email, role FROM users
  WHERE CASE WHEN role = 'admin' THEN ra
             WHEN role IN ('rep', 'viewer') THEN len(remit_list) > 0 AND email IN (SELECT email FROM matches)
             ELSE false END),
seen AS (
  SELECT a.email, r.* FROM access a JOIN remits r ON a.role = 'admin'
  UNION ALL
  SELECT a.email, r.* FROM access a JOIN matches m ON a.email = m.email AND a.role <> 'admin'
    JOIN remits r ON r.source_workbook = m.source_workbook AND r.sheet_row = m.sheet_row)
SELECT email, doctor, COUNT(*) AS scripts, CAST(SUM("primary" + secondary + patient_paid) AS DECIMAL(38,4)) AS revenue,
  CAST(SUM(drug_cost) AS DECIMAL(38,4)) AS cost,
  CAST(SUM("primary" + secondary + patient_paid) - SUM(drug_cost) AS DECIMAL(38,4)) AS profit
FROM seen GROUP BY email, doctor"""


STATEMENTS = {
    "claims_in_window": CLAIMS_IN_WINDOW,
    "rep_scorecard": REP_SCORECARD,
    "revenue_kpis": REVENUE_KPIS,
    "revenue_by_rep": REVENUE_BY_REP,
    "revenue_by_drug": REVENUE_BY_DRUG,
    "revenue_by_prescriber": REVENUE_BY_PRESCRIBER,
    "monthly_program_cash": MONTHLY_PROGRAM_CASH,
    "monthly_financials": MONTHLY_FINANCIALS,
    "financial_kpis": FINANCIAL_KPIS,
    "open_unfilled": OPEN_UNFILLED,
    "triage_unfilled": TRIAGE_UNFILLED,
    "unfilled_kpis": UNFILLED_KPIS,
    "bucket_summary": BUCKET_SUMMARY,
    "network_rejections": NETWORK_REJECTIONS,
    "dedup_unfilled": DEDUP_UNFILLED,
    "top_unfilled_reasons": TOP_UNFILLED_REASONS,
    "at_risk_kpis": AT_RISK_KPIS,
    "reason_month_matrix": REASON_MONTH_MATRIX,
    "daily_infusions": DAILY_INFUSIONS,
    "infusion_kpis": INFUSION_KPIS,
    "remittance_summary": REMITTANCE_SUMMARY,
    "remittance_by_prescriber": REMITTANCE_BY_PRESCRIBER,
    "extract_delivery_audit": EXTRACT_DELIVERY_AUDIT,
    "cumulative_revenue": CUMULATIVE_REVENUE,
    "revenue_by_credited_rep": REVENUE_BY_CREDITED_REP,
    "priority_breakdown": PRIORITY_BREAKDOWN,
    "action_queue": ACTION_QUEUE,
    "unfilled_by_reason": UNFILLED_BY_REASON,
    "reason_shares": REASON_SHARES,
    "console_unfilled_by_reason": CONSOLE_UNFILLED_BY_REASON,
    "rejection_trend": REJECTION_TREND,
    "infusion_running_totals": INFUSION_RUNNING_TOTALS,
    "infusion_monthly_cash": INFUSION_MONTHLY_CASH,
    "infusion_projection": INFUSION_PROJECTION,
    "remittance_pivot": REMITTANCE_PIVOT,
    "remittance_profit_variance": REMITTANCE_PROFIT_VARIANCE,
    "scripts_by_npi": SCRIPTS_BY_NPI,
    "roster_activity": ROSTER_ACTIVITY,
    "locate_providers": LOCATE_PROVIDERS,
    "patients_by_zip": PATIENTS_BY_ZIP,
    "geocode_claims": GEOCODE_CLAIMS,
    "prescribers_per_rep": PRESCRIBERS_PER_REP,
    "tracker_search": TRACKER_SEARCH,
    "remittance_kpis": REMITTANCE_KPIS,
    "remittance_detail": REMITTANCE_DETAIL,
    "claim_date_bounds": CLAIM_DATE_BOUNDS,
    "deduplicated_claims": DEDUPLICATED_CLAIMS,
    "unfilled_detail": UNFILLED_DETAIL,
    "onboarding_kpis": ONBOARDING_KPIS,
    "roster_detail": ROSTER_DETAIL,
    "providers_by_zip": PROVIDERS_BY_ZIP,
    "registry_flatten": REGISTRY_FLATTEN,
    "coverage_totals": COVERAGE_TOTALS,
    "facet_values": FACET_VALUES,
    "prepare_drop_counts": PREPARE_DROP_COUNTS,
    "console_quarantine": CONSOLE_QUARANTINE,
}
