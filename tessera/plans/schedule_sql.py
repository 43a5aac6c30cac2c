"""Plain SQL statements of what the schedule queries return, for DuckDB over
the input tables registered as views under their own names (as of 2024-06-30).

DuckDB divides decimals as doubles, so the instalment share is computed in
integer units of 1e-13 with half-up rounding and rebuilt as DECIMAL(29,13).
"""

from __future__ import annotations

AS_OF = "DATE '2024-06-30'"

_SHARE = """
  CASE WHEN valor_total IS NULL THEN NULL ELSE CAST(
    (CASE WHEN valor_total < 0 THEN '-' ELSE '' END)
    || CAST(_q // 10000000000000 AS VARCHAR) || '.'
    || lpad(CAST(_q % 10000000000000 AS VARCHAR), 13, '0') AS DECIMAL(29,13)) END"""

SCHEDULE_CTES = f"""
WITH inv AS (
  SELECT i.id_nf_entrada, i.data_emissao, i.valor_total, t.qtd_parcelas AS n
  FROM invoices i JOIN payment_terms t ON i.id_condicao = t.id_condicao
  WHERE t.qtd_parcelas >= 1),
expanded AS (
  SELECT *, (abs(CAST(valor_total * 100 AS HUGEINT)) * 200000000000 + n) // (2 * n) AS _q
  FROM (SELECT *, unnest(generate_series(1, n)) AS k FROM inv)),
regen AS (
  SELECT id_nf_entrada, CAST(data_emissao + to_months(CAST(k - 1 AS INTEGER)) AS DATE) AS data_vencimento,
         CAST(k AS INTEGER) AS num_parcela, {_SHARE} AS valor_parcela
  FROM expanded),
src AS (
  SELECT id_nf_entrada, data_vencimento, num_parcela, valor_parcela,
         CASE WHEN data_vencimento <= {AS_OF} THEN 'PAGO' ELSE 'PENDENTE' END AS status_pagamento
  FROM (SELECT * FROM regen
        UNION ALL
        SELECT s.id_nf_entrada, s.data_vencimento, s.num_parcela, s.valor_parcela FROM instalments s
        WHERE s.status_pagamento = 'PENDENTE' AND NOT EXISTS (
          SELECT 1 FROM regen r WHERE r.id_nf_entrada = s.id_nf_entrada AND r.num_parcela = s.num_parcela))),
merged AS (
  SELECT * FROM src
  UNION ALL
  SELECT id_nf_entrada, data_vencimento, num_parcela, valor_parcela, status_pagamento FROM instalments t
  WHERE NOT EXISTS (SELECT 1 FROM src s WHERE s.id_nf_entrada = t.id_nf_entrada AND s.num_parcela = t.num_parcela))
"""

PAYMENT_SCHEDULE_SQL = SCHEDULE_CTES + "SELECT * FROM merged"

SCHEDULE_UPSERT_COUNTS_SQL = SCHEDULE_CTES + """
SELECT 'UPDATE' AS action, count(*) FILTER (WHERE _hit) AS rows FROM (
  SELECT EXISTS (SELECT 1 FROM instalments t WHERE t.id_nf_entrada = s.id_nf_entrada
                 AND t.num_parcela = s.num_parcela) AS _hit FROM src s)
UNION ALL
SELECT 'INSERT', count(*) FILTER (WHERE NOT _hit) FROM (
  SELECT EXISTS (SELECT 1 FROM instalments t WHERE t.id_nf_entrada = s.id_nf_entrada
                 AND t.num_parcela = s.num_parcela) AS _hit FROM src s)"""

SCHEDULE_AUDIT_SQL = SCHEDULE_CTES + """
SELECT coalesce(t.id_nf_entrada, r.id_nf_entrada) AS id_nf_entrada,
       coalesce(t.num_parcela, r.num_parcela) AS num_parcela,
       t.id_nf_entrada IS NOT NULL AS stored, r.id_nf_entrada IS NOT NULL AS regenerated,
       coalesce(t.id_nf_entrada, r.id_nf_entrada) IN (SELECT id_nf_entrada FROM invoices) AS invoice_exists,
       (t.id_nf_entrada IS NOT NULL AND r.id_nf_entrada IS NOT NULL
        AND t.valor_parcela IS DISTINCT FROM r.valor_parcela) AS amount_differs,
       (t.id_nf_entrada IS NOT NULL AND r.id_nf_entrada IS NOT NULL
        AND t.data_vencimento IS DISTINCT FROM r.data_vencimento) AS due_differs
FROM instalments t FULL OUTER JOIN regen r
  ON t.id_nf_entrada = r.id_nf_entrada AND t.num_parcela = r.num_parcela"""

CASH_DUE_BY_MONTH_SQL = SCHEDULE_CTES + """
SELECT CAST(date_trunc('month', data_vencimento) AS DATE) AS due_month, status_pagamento,
       count(*) AS instalments, CAST(sum(valor_parcela) AS DECIMAL(38,13)) AS amount
FROM merged GROUP BY 1, 2"""

INVOICES_WITHOUT_SCHEDULE_SQL = """
SELECT i.id_nf_entrada,
       CASE WHEN t.id_condicao IS NULL THEN 'no_terms' WHEN t.qtd_parcelas IS NULL THEN 'no_count'
            ELSE 'bad_count' END AS reason
FROM invoices i LEFT JOIN payment_terms t ON i.id_condicao = t.id_condicao
WHERE t.id_condicao IS NULL OR t.qtd_parcelas IS NULL OR t.qtd_parcelas < 1"""
