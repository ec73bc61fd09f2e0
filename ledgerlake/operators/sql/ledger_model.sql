-- Reference statement prefix (DuckDB dialect) that rebuilds the ledger model from the five
-- extracts, registered as views under their table names, with fiscal year 2020 excluded.
-- Each reference query appends its final SELECT to this chain of CTEs. It is written
-- independently of the Spark operators, as a row-by-row statement of the same rules,
-- and is only used to test them on small data.
WITH
raw_lines AS (
    SELECT 0 AS origin, seq, exported_at,
           coalesce(HYEAR, '') AS y, coalesce(HMONTH, '') AS m, coalesce(HDBK, '') AS j,
           coalesce(HDOCNO, '') AS n, coalesce(HDOCDATE, '') AS d, coalesce(HREM, '') AS remark,
           coalesce(HID, '') AS ref, coalesce(HCUSSUP, '') AS party_ref, coalesce(HAMOUNT, '') AS a,
           coalesce(HSTATUS, '') AS st, coalesce(HMATCHNO, '') AS mn
    FROM ledger_extract
    UNION ALL
    SELECT 1, seq, exported_at,
           coalesce(HYEAR, ''), coalesce(HMONTH, ''), coalesce(HDBK, ''),
           coalesce(HDOCNO, ''), coalesce(HDOCDATE, ''), coalesce(HREMINT, ''),
           coalesce(HID, ''), NULL, coalesce(HAMOUNT, ''),
           coalesce(HSTATUS, ''), coalesce(HMATCHNO, '')
    FROM party_line_extract
),
tested AS (
    SELECT *,
        coalesce(regexp_full_match(y, '-?[0-9]+')
                 AND try_cast(y AS HUGEINT) BETWEEN -2147483648 AND 2147483647, false) AS ok_year,
        coalesce(regexp_full_match(a, '-?[0-9]+(\.[0-9]+)?')
                 AND length(ltrim(split_part(ltrim(a, '-'), '.', 1), '0')) <= 13, false) AS ok_amount,
        coalesce(mn = '' OR (regexp_full_match(mn, '-?[0-9]+')
                 AND try_cast(mn AS HUGEINT) BETWEEN -2147483648 AND 2147483647), false) AS ok_match,
        coalesce(regexp_full_match(m, '-?[0-9]+')
                 AND try_cast(m AS HUGEINT) BETWEEN -2147483648 AND 2147483647
                 AND regexp_full_match(n, '-?[0-9]+')
                 AND try_cast(n AS HUGEINT) BETWEEN -2147483648 AND 2147483647
                 AND regexp_full_match(d, '[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}')
                 AND try_strptime(d, '%Y-%m-%d') IS NOT NULL, false) AS ok_header
    FROM raw_lines
),
checked AS (
    SELECT *,
        ok_year AND ok_amount AND ok_match AS p3,
        ok_year AND ok_amount AND ok_match AND ok_header AS p4,
        CASE WHEN NOT ok_year THEN 'year' WHEN NOT ok_amount THEN 'amount'
             WHEN NOT ok_match THEN 'match' WHEN NOT ok_header THEN 'header' END AS reason
    FROM tested
    WHERE NOT (ok_year AND try_cast(y AS HUGEINT) = 2020)
),
opener_rows AS (
    SELECT *, row_number() OVER (PARTITION BY y, j, n ORDER BY seq) AS rn
    FROM checked WHERE origin = 0 AND p4
),
ldocs AS (
    SELECT y, j, n, seq AS opener_seq, exported_at AS opener_at,
           CAST(CAST(y AS HUGEINT) * 100 + least(greatest(CAST(m AS HUGEINT), 1), 12) AS INTEGER) AS period_id,
           CAST(CAST(n AS HUGEINT) AS INTEGER) AS number,
           CAST(try_strptime(d, '%Y-%m-%d') AS DATE) AS dt,
           remark AS description,
           row_number() OVER (ORDER BY seq) AS doc_id
    FROM opener_rows WHERE rn = 1
),
decided AS (
    SELECT c.*, o.opener_seq, o.opener_at, o.period_id AS o_period, o.number AS o_number, o.dt AS o_dt,
           o.description AS o_description, o.doc_id AS o_doc_id,
           CASE WHEN c.origin = 0 THEN c.p4 OR (c.p3 AND coalesce(o.opener_seq < c.seq, false))
                ELSE c.p4 OR (c.p3 AND o.opener_seq IS NOT NULL) END AS kept
    FROM checked c LEFT JOIN ldocs o ON c.y = o.y AND c.j = o.j AND c.n = o.n
),
quarantine AS (
    SELECT CASE WHEN origin = 0 THEN 'ledger' ELSE 'party' END AS extract, seq, reason
    FROM decided WHERE NOT kept
),
own_docs AS (
    SELECT seq,
           (SELECT count(*) FROM ldocs) + row_number() OVER (ORDER BY seq) AS doc_id,
           CAST(CAST(y AS HUGEINT) * 100 + least(greatest(CAST(m AS HUGEINT), 1), 12) AS INTEGER) AS period_id,
           j AS journal_id,
           CAST(CAST(n AS HUGEINT) AS INTEGER) AS number,
           CAST(try_strptime(d, '%Y-%m-%d') AS DATE) AS dt,
           remark AS description
    FROM decided WHERE kept AND origin = 1 AND opener_seq IS NULL
),
documents AS (
    SELECT CAST(doc_id AS BIGINT) AS id, period_id, j AS journal_id, number, dt,
           CAST(NULL AS DATE) AS duedt, description
    FROM ldocs
    UNION ALL
    SELECT CAST(doc_id AS BIGINT), period_id, journal_id, number, dt, CAST(NULL AS DATE), description
    FROM own_docs
),
lines AS (
    SELECT CAST(row_number() OVER (ORDER BY k.origin, k.seq) AS BIGINT) AS id,
           CAST(coalesce(k.o_doc_id, od.doc_id) AS BIGINT) AS document_id,
           k.origin, k.seq, k.exported_at, k.opener_seq, k.opener_at,
           CASE WHEN k.origin = 0 THEN k.ref END AS account_id,
           CASE WHEN k.origin = 0 THEN nullif(k.party_ref, '') ELSE k.ref END AS party_id,
           CAST(CASE WHEN CAST(k.a AS DECIMAL(15,2)) > 0 THEN CAST(k.a AS DECIMAL(15,2)) ELSE 0 END AS DECIMAL(15,2)) AS debit,
           CAST(CASE WHEN CAST(k.a AS DECIMAL(15,2)) < 0 THEN -CAST(k.a AS DECIMAL(15,2)) ELSE 0 END AS DECIMAL(15,2)) AS credit,
           k.st = 'T' AS tallied,
           CAST(CASE WHEN k.mn = '' THEN NULL ELSE CAST(k.mn AS HUGEINT) END AS INTEGER) AS tally_number
    FROM decided k LEFT JOIN own_docs od ON k.origin = 1 AND k.opener_seq IS NULL AND od.seq = k.seq
    WHERE k.kept
),
journal_rows AS (SELECT *, row_number() OVER () AS pos FROM journal_extract),
journal AS (
    SELECT coalesce(DBID, '') AS id, coalesce(HEADING1, '') AS name, coalesce(DBTYPE, '') AS category
    FROM (SELECT *, row_number() OVER (PARTITION BY coalesce(DBID, '') ORDER BY pos DESC) AS r FROM journal_rows)
    WHERE r = 1
),
account_rows AS (SELECT *, row_number() OVER () AS pos FROM account_extract),
account AS (
    SELECT coalesce(AID, '') AS id,
           coalesce(AISTITLE, '') IN ('true', 'True', '1') AS header,
           CAST(NULL AS SMALLINT) AS level,
           coalesce(LONGHEADING1, '') AS name, coalesce(ABALANCE, '') AS category
    FROM (SELECT *, row_number() OVER (PARTITION BY coalesce(AID, '') ORDER BY pos DESC) AS r FROM account_rows)
    WHERE r = 1
),
party_rows AS (SELECT *, row_number() OVER () AS pos FROM party_extract),
party AS (
    SELECT coalesce(CID, '') AS id, coalesce(CNAME1, '') AS name,
           coalesce(CCUSTYPE, '') = 'C' AS customer, coalesce(CSUPTYPE, '') = 'S' AS supplier,
           coalesce(CCUSCAT, '') AS category
    FROM (SELECT *, row_number() OVER (PARTITION BY coalesce(CID, '') ORDER BY pos DESC) AS r FROM party_rows)
    WHERE r = 1
),
hist AS (
    SELECT CAST(dc.period_id // 100 AS INTEGER) AS period_year,
           CAST(dc.period_id % 100 AS INTEGER) AS period_month,
           CAST((dc.period_id // 100) * 10 + (dc.period_id % 100) // 4 + 1 AS INTEGER) AS period_quarter,
           dc.period_id,
           dc.journal_id, dc.number, jr.category AS journal_category, jr.name AS journal_name,
           dc.dt, dc.description,
           l.account_id, ac.name AS account_name, l.account_id || ' - ' || ac.name AS account_label,
           ac.category AS account_category,
           left(l.account_id, 1) AS account_class1,
           coalesce(c1.name, '') AS account_class1_name,
           CASE WHEN c1.id IS NULL THEN '' ELSE c1.id || ' - ' || c1.name END AS account_class1_label,
           left(l.account_id, 2) AS account_class2,
           coalesce(c2.name, '') AS account_class2_name,
           CASE WHEN c2.id IS NULL THEN '' ELSE c2.id || ' - ' || c2.name END AS account_class2_label,
           left(l.account_id, 3) AS account_class3,
           coalesce(c3.name, '') AS account_class3_name,
           CASE WHEN c3.id IS NULL THEN '' ELSE c3.id || ' - ' || c3.name END AS account_class3_label,
           l.party_id, pa.name AS party_name, l.party_id || ' - ' || pa.name AS party_label,
           pa.category AS party_category, pa.customer AS party_customer, pa.supplier AS party_supplier,
           l.debit, l.credit,
           CAST(l.credit - l.debit AS DECIMAL(16,2)) AS credit_debit,
           CAST(l.debit - l.credit AS DECIMAL(16,2)) AS debit_credit,
           CAST(l.debit + l.credit AS DECIMAL(16,2)) AS balance,
           l.tallied, l.tally_number,
           l.id AS line_id, l.document_id
    FROM lines l
    JOIN documents dc ON dc.id = l.document_id
    LEFT JOIN journal jr ON jr.id = dc.journal_id
    LEFT JOIN account ac ON ac.id = l.account_id
    LEFT JOIN account c1 ON c1.id = left(l.account_id, 1)
    LEFT JOIN account c2 ON c2.id = left(l.account_id, 2)
    LEFT JOIN account c3 ON c3.id = left(l.account_id, 3)
    LEFT JOIN party pa ON pa.id = l.party_id
),
cost AS (
    SELECT *, CAST(debit_credit AS DECIMAL(16,2)) AS amount_cost, CAST(0 AS DECIMAL(16,2)) AS amount_revenue
    FROM hist WHERE account_id LIKE '6%'
),
revenue AS (
    SELECT *, CAST(0 AS DECIMAL(16,2)) AS amount_cost, CAST(credit_debit AS DECIMAL(16,2)) AS amount_revenue
    FROM hist WHERE account_id LIKE '7%'
),
pl AS (SELECT * FROM cost UNION ALL SELECT * FROM revenue),
totals AS (
    SELECT dc.period_id, l.account_id,
           CAST(sum(l.debit) AS DECIMAL(26,2)) AS debit,
           CAST(sum(l.credit) AS DECIMAL(26,2)) AS credit,
           CAST(sum(l.credit) - sum(l.debit) AS DECIMAL(26,2)) AS credit_debit,
           CAST(sum(l.debit) - sum(l.credit) AS DECIMAL(26,2)) AS debit_credit,
           CAST(sum(l.debit) + sum(l.credit) AS DECIMAL(26,2)) AS balance
    FROM lines l JOIN documents dc ON dc.id = l.document_id
    WHERE l.account_id IS NOT NULL
    GROUP BY dc.period_id, l.account_id
),
periods AS (SELECT DISTINCT period_id FROM documents),
kpi_base AS (
    SELECT p.period_id,
        (SELECT sum(debit_credit) FROM cost x WHERE x.period_id = p.period_id AND x.account_id LIKE '6%') AS cost_total,
        (SELECT sum(debit_credit) FROM cost x WHERE x.period_id = p.period_id AND x.account_id LIKE '60%') AS cost_sales,
        (SELECT sum(debit_credit) FROM cost x WHERE x.period_id = p.period_id AND x.account_id LIKE '61%') AS cost_overhead,
        (SELECT sum(debit_credit) FROM cost x WHERE x.period_id = p.period_id AND x.account_id LIKE '62%') AS cost_staff,
        (SELECT sum(credit_debit) FROM hist x WHERE x.period_id = p.period_id
             AND (x.account_id LIKE '70%' OR x.account_id LIKE '60%')) AS profit_gross,
        (SELECT sum(credit_debit) FROM pl x WHERE x.period_id = p.period_id) AS profit_net,
        (SELECT sum(credit_debit) FROM hist x WHERE x.period_id = p.period_id
             AND (x.account_id LIKE '7%' OR x.account_id LIKE '60%' OR x.account_id LIKE '61%')) AS profit_addedvalue,
        (SELECT sum(credit_debit) FROM revenue x WHERE x.period_id = p.period_id) AS revenue_total,
        (SELECT sum(credit_debit) FROM revenue x WHERE x.period_id = p.period_id AND x.account_id LIKE '70%') AS revenue_sales,
        (SELECT sum(credit_debit) FROM revenue x WHERE x.period_id = p.period_id AND x.account_id LIKE '74%') AS revenue_other,
        (SELECT sum(credit_debit) FROM hist x WHERE x.period_id = p.period_id AND x.account_id LIKE '40%') AS assets,
        (SELECT sum(debit_credit) FROM hist x WHERE x.period_id = p.period_id AND x.account_id LIKE '44%') AS liabilities
    FROM periods p
),
-- Ratios rounded half away from zero to 4 decimals, exactly, on integer cents.
kpi_cents AS (
    SELECT period_id, *,
        CAST(round(profit_gross * 100) AS HUGEINT) AS g_c,
        CAST(round(profit_net * 100) AS HUGEINT) AS n_c,
        CAST(round(revenue_sales * 100) AS HUGEINT) AS s_c,
        CAST(round(assets * 100) AS HUGEINT) AS a_c,
        CAST(round(liabilities * 100) AS HUGEINT) AS l_c
    FROM kpi_base
),
kpi_long AS (
    SELECT 1 AS k, 'financial.cost.total' AS kpi_id, period_id, CAST(cost_total AS DECIMAL(22,4)) AS value FROM kpi_base WHERE cost_total IS NOT NULL
    UNION ALL SELECT 2, 'financial.cost.sales', period_id, CAST(cost_sales AS DECIMAL(22,4)) FROM kpi_base WHERE cost_sales IS NOT NULL
    UNION ALL SELECT 3, 'financial.cost.overhead', period_id, CAST(cost_overhead AS DECIMAL(22,4)) FROM kpi_base WHERE cost_overhead IS NOT NULL
    UNION ALL SELECT 4, 'financial.cost.staff', period_id, CAST(cost_staff AS DECIMAL(22,4)) FROM kpi_base WHERE cost_staff IS NOT NULL
    UNION ALL SELECT 5, 'financial.profit.gross', period_id, CAST(profit_gross AS DECIMAL(22,4)) FROM kpi_base WHERE profit_gross IS NOT NULL
    UNION ALL SELECT 6, 'financial.profit.net', period_id, CAST(profit_net AS DECIMAL(22,4)) FROM kpi_base WHERE profit_net IS NOT NULL
    UNION ALL SELECT 7, 'financial.profit.addedvalue', period_id, CAST(profit_addedvalue AS DECIMAL(22,4)) FROM kpi_base WHERE profit_addedvalue IS NOT NULL
    UNION ALL SELECT 8, 'financial.revenue.total', period_id, CAST(revenue_total AS DECIMAL(22,4)) FROM kpi_base WHERE revenue_total IS NOT NULL
    UNION ALL SELECT 9, 'financial.revenue.sales', period_id, CAST(revenue_sales AS DECIMAL(22,4)) FROM kpi_base WHERE revenue_sales IS NOT NULL
    UNION ALL SELECT 10, 'financial.revenue.other', period_id, CAST(revenue_other AS DECIMAL(22,4)) FROM kpi_base WHERE revenue_other IS NOT NULL
    UNION ALL SELECT 11, 'financial.solvency', period_id,
        CASE WHEN a_c IS NULL OR l_c IS NULL OR l_c = 0 THEN NULL ELSE
        CAST(sign(a_c) * sign(l_c) * ((2 * abs(a_c) * 10000 + abs(l_c)) // (2 * abs(l_c))) AS DECIMAL(30,0)) * CAST(0.0001 AS DECIMAL(5,4)) END
        FROM kpi_cents
    UNION ALL SELECT 12, 'financial.liquidity', period_id, CAST(1 AS DECIMAL(22,4)) FROM kpi_base
    UNION ALL SELECT 13, 'financial.margin.gross', period_id,
        CASE WHEN g_c IS NULL OR s_c IS NULL OR s_c = 0 THEN NULL ELSE
        CAST(sign(g_c) * sign(s_c) * ((2 * abs(g_c) * 1000000 + abs(s_c)) // (2 * abs(s_c))) AS DECIMAL(30,0)) * CAST(0.0001 AS DECIMAL(5,4)) END
        FROM kpi_cents
    UNION ALL SELECT 14, 'financial.margin.net', period_id,
        CASE WHEN n_c IS NULL OR s_c IS NULL OR s_c = 0 THEN NULL ELSE
        CAST(sign(n_c) * sign(s_c) * ((2 * abs(n_c) * 1000000 + abs(s_c)) // (2 * abs(s_c))) AS DECIMAL(30,0)) * CAST(0.0001 AS DECIMAL(5,4)) END
        FROM kpi_cents
),
kpidata AS (
    SELECT CAST(row_number() OVER (ORDER BY k, period_id) AS BIGINT) AS id, kpi_id,
           CAST(period_id AS INTEGER) AS period_id, CAST(value AS DECIMAL(22,4)) AS value, k
    FROM kpi_long
)
