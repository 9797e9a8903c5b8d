"""DuckDB SQL fragments shared across queries."""

from __future__ import annotations

# Sum as DECIMAL because means of monetary amounts often fall exactly on a rounding tie.
MEAN = "round(sum(amount::DECIMAL(28, 9) * 1000000)::DOUBLE / count(amount)) / 1e6"
STDDEV = "if(min(amount) = max(amount), 0, round(stddev_pop(amount), 6))"
STATISTICS = f"{MEAN} AS mean, {STDDEV} AS stddev"

LABEL = """if(stddev = 0, 0, (amount - mean) / stddev) AS z_score,
    stddev = 0 OR (NOT isnan(z_score) AND abs(z_score) >= 2) AS is_anomaly"""

_DECIMAL_PATTERN = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
_WHITESPACE_PATTERN = r"[\pZ\x09-\x0d\x1c-\x1f\x{85}]"
_CASED_LETTERS = r"\p{Lu}\p{Ll}\p{Lt}"


def _split_fields(table: str) -> str:
    """Build a subquery that splits each line into a list ``f`` of unquoted, trimmed fields."""
    return rf"""(
    SELECT *, list_transform(
        regexp_extract_all(',' || line, ',((?:"(?:[^"]|"")*"?)?[^,]*)', 1),
        lambda x: regexp_replace(if(x[1] = '"', regexp_replace(x[2:], '"("?)', '\1', 'g'), x),
                                 '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')) AS f
    FROM {table})"""


def _parse_number(expr: str) -> str:
    value = f"try_cast({expr} AS DOUBLE)"
    return f"if(regexp_full_match({expr}, '{_DECIMAL_PATTERN}') AND isfinite({value}), {value}, NULL)"


def strip_whitespace(expr: str) -> str:
    """Build an expression that strips leading and trailing Unicode whitespace."""
    return f"regexp_replace({expr}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def checked_lines(table: str) -> str:
    """Build a subquery that adds region, month, amount and rejection reason to enriched lines."""
    return f"""(
    SELECT * EXCLUDE (f), f[17] AS region, left(f[6], 7) AS year_month,
           {_parse_number("f[10]")} AS amount,
           CASE WHEN len(f) < 17 THEN 'MALFORMED_LINE'
                WHEN region = '' OR length(f[6]) < 7 THEN 'INVALID_FIELDS'
                WHEN amount IS NULL THEN 'INVALID_BILLING_AMOUNT' END AS reason
    FROM {_split_fields(table)})"""


def valid_lines(table: str) -> str:
    """Build a subquery that selects the enriched lines that pass validation."""
    return f"(FROM {checked_lines(table)} WHERE reason IS NULL)"


def baseline(relation: str) -> str:
    """Build a subquery that computes ``n, mean, stddev`` of amounts per region and month."""
    return f"(SELECT region, year_month, count(*) AS n, {STATISTICS} FROM {relation} GROUP BY ALL)"


def labelled_rows(relation: str, baseline_relation: str) -> str:
    """Build a subquery that inner joins rows to a baseline and adds a z-score and anomaly flag."""
    return f"(SELECT *, {LABEL} FROM {relation} JOIN {baseline_relation} USING (region, year_month))"


def usable(bills: str) -> str:
    """Build a subquery that selects typed bills that can be scored and adds month and year."""
    return f"""(
    SELECT *, strftime(admission_date, '%Y-%m') AS year_month,
           year(admission_date)::INT AS admission_year,
           year(admission_date) * 12 + month(admission_date) AS month_no
    FROM {bills} WHERE region <> '' AND admission_date IS NOT NULL AND isfinite(amount))"""


def scored_bills(bills: str) -> str:
    """Build a subquery that labels usable bills against their own baseline."""
    return labelled_rows(usable(bills), baseline(usable(bills)))


def with_peer_statistics(join_condition: str, at_least: int) -> str:
    """Build a subquery that computes statistics over each usable bill's peers in the same region.

    ``join_condition`` matches a bill (aliased ``own``) to its peers (aliased ``peer``).
    ``stddev`` is NULL for bills with fewer than ``at_least`` peers.
    """
    return f"""(
    SELECT row_id, own_amount AS amount, n, mean, if(n >= {at_least}, stddev, NULL) AS stddev
    FROM (
        SELECT row_id, own_amount, count(amount) AS n, {STATISTICS}
        FROM (SELECT own.row_id, own.amount AS own_amount, peer.amount
              FROM {usable("billings")} AS own LEFT JOIN {usable("billings")} AS peer
                ON peer.region = own.region AND {join_condition})
        GROUP BY ALL))"""


HISTORY_BASELINE = baseline(valid_lines("history_lines"))

STORED_BASELINE = f"""(
    SELECT f[1] AS region, f[2] AS year_month, f[3]::DOUBLE AS mean, f[4]::DOUBLE AS stddev
    FROM {_split_fields("baseline_lines")} WHERE len(f) >= 4
    QUALIFY row_number() OVER (PARTITION BY f[1], f[2] ORDER BY line_no DESC) = 1)"""

SHORT_LABEL_LINES = f"(FROM {_split_fields('label_lines')} WHERE len(f) < 5)"

STORED_LABELS = f"""(
    SELECT line_no, f[1] AS region, f[2] AS year_month,
           if(regexp_full_match(f[2], '[0-9]{{4}}-(0[1-9]|1[0-2])'),
              try_cast(f[2] || '-01' AS DATE), NULL) AS month_start,
           {_parse_number("f[3]")} AS amount, {_parse_number("f[4]")} AS z_score,
           lower(f[5]) = 'true' AS is_anomaly
    FROM {_split_fields("label_lines")} WHERE len(f) >= 5)"""

HOSPITAL_NAME_VARIANTS = f"""(
    SELECT hospital, n_rows, CASE WHEN hospital IS NULL THEN NULL
                                  WHEN respelt = 'St Pierre Hospital' THEN 'St. Pierre Hospital'
                                  ELSE coalesce(respelt, '') END AS hospital_cleaned
    FROM (
        SELECT *, {strip_whitespace("hospital")} AS stripped,
               list_aggregate(list_transform(
                   regexp_extract_all(stripped, '[{_CASED_LETTERS}]+|[^{_CASED_LETTERS}]+'),
                   lambda run: upper(run[1]) || lower(run[2:])), 'string_agg', '') AS titled,
               titled.replace('Hôpital', 'Hospital').replace('Clinique', 'Clinic')
                     .replace('Health Center', 'Health Centre') AS respelt
        FROM (SELECT hospital, count(*) AS n_rows FROM admissions GROUP BY ALL)))"""

HOSPITALS = f"""(
    SELECT hospital_cleaned, count(*) AS n_spellings, sum(n_rows)::BIGINT AS n_rows
    FROM {HOSPITAL_NAME_VARIANTS} WHERE hospital IS NOT NULL GROUP BY ALL)"""

USABLE_BILLS = usable("billings")
SCORED_BILLS = scored_bills("billings")

LATEST_DELIVERIES = """(
    FROM billings WHERE bill_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY bill_id ORDER BY received_at DESC, row_id DESC) = 1)"""

LATEST_CORRECTIONS = """(
    FROM billing_corrections WHERE bill_id IS NOT NULL AND change_type IN ('upsert', 'delete')
    QUALIFY row_number() OVER (
        PARTITION BY bill_id ORDER BY issued_at DESC, correction_id DESC) = 1)"""

CORRECTED_BILLS = f"""(
    SELECT bill_id, hospital, region, admission_date, amount, 'unchanged' AS status
    FROM {LATEST_DELIVERIES} ANTI JOIN {LATEST_CORRECTIONS} USING (bill_id)
    UNION ALL
    SELECT bill_id, hospital, region, admission_date, amount,
           if(bill_id IN (SELECT bill_id FROM billings), 'updated', 'inserted')
    FROM {LATEST_CORRECTIONS} WHERE change_type = 'upsert')"""
