"""Plain SQL statements of what the transaction queries return, for DuckDB over
the input tables registered as views under their own names."""

from __future__ import annotations

from tessera.plans.articles_sql import strip_ws


def _text(field: str) -> str:
    return (f"CASE WHEN json_type(j, '$.{field}') IN ('VARCHAR', 'BIGINT', 'UBIGINT') "
            f"THEN json_extract_string(j, '$.{field}') END")


def _int(field: str) -> str:
    return (f"CASE WHEN json_type(j, '$.{field}') IN ('BIGINT', 'UBIGINT') "
            f"THEN TRY_CAST(json_extract(j, '$.{field}') AS INTEGER) END")


_UID = strip_ws("user_id")

TRANSACTION_CTES = f"""
WITH raw AS (
  SELECT *, CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN value END AS j FROM transactions),
decoded AS (
  SELECT kafka_partition, msg_offset, kafka_ts, value,
         {_text('id')} AS transaction_id, {_text('user_id')} AS user_id, {_text('agence')} AS agence,
         {_int('operation_value')} AS operation_value, {_text('operation_type')} AS operation_type,
         {_text('date')} AS date, {_int('account_balance')} AS account_balance
  FROM raw),
keyed AS (
  SELECT *, CASE WHEN regexp_full_match({_UID}, '[+-]?[0-9]+') THEN TRY_CAST({_UID} AS BIGINT) END AS uid,
         CASE WHEN operation_type = 'Saque'
                   AND CAST(account_balance AS BIGINT) - CAST(operation_value AS BIGINT) <= 0
              THEN 'blocked' ELSE 'active' END AS status
  FROM decoded),
flagged AS (
  SELECT k.kafka_partition, k.msg_offset, k.transaction_id, k.user_id, k.agence, k.operation_value,
         k.operation_type, k.date, k.account_balance, c.name, c.age, c.account_manager, c.account_number,
         c.account_type, c.score, k.status, c.id AS _cust_id
  FROM keyed k LEFT JOIN bank_customers c ON c.id = k.uid)
"""

FLAG_TRANSACTIONS_SQL = TRANSACTION_CTES + """
SELECT * EXCLUDE (_cust_id) FROM flagged"""

CUSTOMER_ACTIVITY_SQL = TRANSACTION_CTES + """
SELECT _cust_id AS id, count(*) AS messages,
       count(*) FILTER (WHERE operation_type = 'Saque') AS withdrawals,
       count(*) FILTER (WHERE status = 'blocked') AS blocked,
       CAST(coalesce(sum(operation_value) FILTER (WHERE operation_type = 'Saque'), 0) AS BIGINT) AS withdrawn
FROM flagged WHERE account_number IS NOT NULL GROUP BY _cust_id"""

BLOCKED_BY_DAY_SQL = TRANSACTION_CTES + """
SELECT CASE WHEN regexp_full_match(substr(date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}')
            THEN TRY_CAST(substr(date, 1, 10) AS DATE) END AS day,
       status, count(*) AS messages
FROM keyed GROUP BY 1, 2"""

REPEATED_TRANSACTIONS_SQL = TRANSACTION_CTES + """
SELECT transaction_id, count(*) AS messages, count(DISTINCT value) AS bodies
FROM decoded WHERE transaction_id IS NOT NULL GROUP BY 1 HAVING count(*) >= 2"""

LATE_TRANSACTIONS_SQL = TRANSACTION_CTES + """
SELECT kafka_partition, msg_offset, transaction_id, event_ts, kafka_ts,
       CAST((epoch_us(kafka_ts) - epoch_us(event_ts)) // 1000000 AS BIGINT) AS lag_seconds
FROM (SELECT *, CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                     THEN try_strptime(date, '%Y-%m-%d %H:%M:%S') END AS event_ts FROM decoded)
WHERE event_ts IS NOT NULL AND epoch_us(kafka_ts) - epoch_us(event_ts) > 3600000000"""

UNKNOWN_TRANSACTION_USERS_SQL = TRANSACTION_CTES + """
SELECT user_id,
       CASE WHEN user_id IS NULL THEN 'missing' WHEN uid IS NULL THEN 'not_integer' ELSE 'unknown' END AS reason,
       count(*) AS messages
FROM keyed k WHERE NOT EXISTS (SELECT 1 FROM bank_customers c WHERE c.id = k.uid)
GROUP BY 1, 2"""

_DAY = """CASE WHEN regexp_full_match(substr(date, 1, 10), '[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN TRY_CAST(substr(date, 1, 10) AS DATE) END"""

TRANSACTION_LEDGER_SQL = TRANSACTION_CTES + f"""
SELECT transaction_id, user_id, agence, operation_value, operation_type, date, account_balance, {_DAY} AS day,
       kafka_partition, msg_offset, kafka_ts
FROM keyed WHERE coalesce({strip_ws('transaction_id')}, '') <> ''
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY kafka_ts, kafka_partition, msg_offset) = 1"""

_TIME = """CASE WHEN regexp_full_match(date, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN TRY_CAST(date AS TIMESTAMP) END"""

ACCOUNT_BALANCES_SQL = TRANSACTION_CTES + f"""
SELECT uid AS id, account_balance, transaction_id, {_TIME} AS balance_at
FROM keyed WHERE uid IS NOT NULL AND account_balance IS NOT NULL AND {_TIME} IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY uid ORDER BY {_TIME} DESC, kafka_ts DESC, kafka_partition DESC, msg_offset DESC) = 1"""
