-- The views that the plain SQL statements share, for the business date 2026-11-17.
WITH
known_branch AS (SELECT n::INT AS position, printf('%02d', n) AS branch FROM range(1, 14) t(n)),

staff AS (
    SELECT *, CASE WHEN branch_id IN (SELECT branch FROM known_branch) THEN branch_id
                   ELSE 'Otra Agencia' END AS branch,
           coalesce(flag = 'A', false) AS active,
           coalesce(flag = 'A' AND upper(trim(group_name, ' ')) = 'CREDITOS'
                    AND user_id NOT IN ('U3', 'U20'), false) AS credit_officer,
           coalesce(flag = 'A' AND upper(title) LIKE '%ANALISTA DE CREDITOS%'
                    AND user_id NOT IN ('U3', 'U20', 'U41'), false) AS analyst
    FROM (
        SELECT *, CASE WHEN raw_branch = '98' AND user_id[-2:] IN ('10', '11', '12', '13')
                           THEN user_id[-2:]
                       WHEN raw_branch = '98' AND user_id[-1:] IN ('6', '7')
                           THEN '0' || user_id[-1:]
                       WHEN raw_branch = '01' AND user_id[-1:] = '9' THEN '09'
                       ELSE raw_branch END AS branch_id
        FROM (SELECT * REPLACE (trim(user_id, ' ') AS user_id) FROM officers)
    )
),

person AS (
    SELECT *, nullif(array_to_string(phone_list, ' - '), '') AS phones,
           CASE WHEN len(words) > 1 THEN words[1] || ' ' || words[-1]
                ELSE coalesce(words[1], '') END AS short_name
    FROM (
        SELECT *, regexp_extract_all(member, '[^\t-\r\x{85}\pZ]+') AS words,
               list_filter(cleaned, lambda p, i: lower(p) NOT IN ('', 'nan', 'none', 'null')
                                                 AND list_position(cleaned, p) = i) AS phone_list
        FROM (
            SELECT *, coalesce(company, trim(surname1, ' ') || ' ' || trim(surname2, ' ') || ', '
                                        || trim(given, ' ')) AS member,
                   [regexp_replace(replace(replace(p, ' ', ''), '.0', ''),
                                   '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g')
                    FOR p IN [mobile1, mobile2, phone1, phone2]] AS cleaned
            FROM members
        )
    )
),

loan AS (
    SELECT * REPLACE (trim(note_id, ' ') AS note_id),
           granted_at::DATE AS granted_on, strftime(granted_at, '%Y%m') AS grant_period,
           coalesce(n_rescheduled > 0 OR refinanced = '1', false) AS restructured
    FROM loans
),
granted_application AS (
    SELECT trim(note_id, ' ') AS note_id, income, surplus FROM applications WHERE status = '3'
),

month_row AS (
    SELECT *, year(closing_day) * 12 + month(closing_day) AS month_no,
           CASE WHEN overdue > 0 AND dpd >= day(closing_day) THEN '3. Mora Potencial'
                WHEN overdue > 0 AND dpd > 0 THEN '2. Mora Temprana'
                ELSE '1. Al Día' END AS status
    FROM (
        SELECT * REPLACE (trim(note_id, ' ') AS note_id),
               CASE WHEN period = '202611' THEN DATE '2026-11-17'
                    ELSE last_day(strptime(period, '%Y%m')::DATE) END AS closing_day
        FROM loan_months
    )
),
main_row AS (
    SELECT * FROM month_row
    QUALIFY row_number() OVER (
        PARTITION BY note_id, period
        ORDER BY balance DESC NULLS LAST, dpd DESC NULLS LAST, overdue DESC NULLS LAST,
                 officer_id DESC NULLS LAST, account_id DESC, product_code DESC NULLS LAST,
                 granted_at DESC) = 1
),
labelled_main_row AS (
    SELECT r.*, coalesce(s.branch, 'Otra Agencia') AS branch
    FROM main_row r LEFT JOIN staff s USING (officer_id)
),
placement AS (
    SELECT l.*, r.officer_id
    FROM loan l JOIN month_row r USING (note_id, account_id, granted_at)
    WHERE r.period = l.grant_period
),
board_loan AS (
    SELECT p.*, s.branch FROM placement p JOIN staff s USING (officer_id)
    WHERE p.product_code <> '52' AND s.credit_officer AND s.branch <> 'Otra Agencia'
),
board_line AS (SELECT * FROM known_branch UNION ALL SELECT 14, 'TOTAL GENERAL'),

live_row AS (
    SELECT r.* EXCLUDE (granted_at), s.user_id, s.name AS officer, s.branch, s.branch_id,
           s.credit_officer, m.member, m.mobile1, m.mobile2, m.phone1, m.phone2, m.phones, m.joined,
           m.activity, l.granted_at, l.amount, l.instalment, l.term, l.rate, l.frequency, l.kind,
           l.restructured, p.name AS product,
           round(100 / (1 + exp(5 - 0.08 * coalesce(l.rate, 0) - 0.1 * coalesce(r.dpd, 0)
                                - 2 * coalesce(r.overdue, 0) - 2 * l.restructured::INT)), 2)
                                    AS score
    FROM month_row r
    JOIN staff s ON s.officer_id = r.officer_id AND s.analyst
    JOIN person m ON m.account_id = r.account_id
    JOIN loan l ON l.note_id = r.note_id AND l.balance > 0
    LEFT JOIN products p ON p.product_code = r.product_code
    WHERE r.balance > 0
),
worklist_row AS (
    SELECT * FROM live_row WHERE period = '202611' AND credit_officer AND overdue > 0 AND dpd >= 17
),
feature_row AS (
    SELECT r.* REPLACE (coalesce(r.term, 0) AS term,
                        coalesce(r.instalment, 0)::DECIMAL(18,2) AS instalment,
                        CASE WHEN r.restructured THEN 'SI' ELSE 'NO' END AS restructured),
           (r.overdue * coalesce(r.instalment, 0)::DECIMAL(28,2))::DECIMAL(28,2) AS overdue_amount,
           coalesce(a.income, 0)::DECIMAL(18,2) AS income,
           coalesce(a.surplus, 0)::DECIMAL(18,2) AS surplus,
           CASE WHEN date_trunc('month', r.granted_at)
                     <= date_trunc('month', r.joined) + INTERVAL 1 MONTH
                THEN 'NUEVO' ELSE 'RECURRENTE' END AS member_type,
           CASE r.kind WHEN 'A' THEN 'AMPLIACION' WHEN 'R' THEN 'REFINANCIADO'
                       WHEN 'P' THEN 'PARALELO' ELSE 'NUEVO' END AS loan_type
    FROM live_row r LEFT JOIN granted_application a USING (note_id)
    WHERE r.dpd < day(r.closing_day)
),
alert AS (SELECT * FROM live_row WHERE dpd < day(closing_day) AND score >= 75),
alerted_note AS (
    SELECT note_id, first(score ORDER BY period DESC, score DESC) AS probability,
           min(closing_day) AS first_alert
    FROM alert GROUP BY note_id
),
example AS (
    SELECT r.period, r.note_id, coalesce(n.overdue > 0, false)::INT AS label,
           round(100 / (1 + exp(5 - 0.08 * coalesce(l.rate, 0) - 0.1 * r.dpd
                                - 2 * coalesce(r.overdue, 0) - 2 * l.restructured::INT)), 2)
                                    AS score
    FROM main_row r
    JOIN loan l USING (note_id, account_id, granted_at)
    JOIN main_row n ON n.note_id = r.note_id AND n.month_no = r.month_no + 1
    WHERE r.balance > 0 AND r.dpd < day(r.closing_day)
),

poll_row AS (
    SELECT r.*, coalesce(s.branch, 'Otra Agencia') AS branch,
           coalesce(r.overdue > 0 AND r.dpd >= day(r.polled_at), false) AS potential,
           coalesce(r.balance > 0 AND potential AND s.credit_officer AND s.analyst, false) AS listed
    FROM (SELECT * REPLACE (trim(note_id, ' ') AS note_id) FROM arrears_polls) r
    LEFT JOIN staff s USING (officer_id)
    QUALIFY row_number() OVER (
        PARTITION BY note_id, polled_at
        ORDER BY balance DESC NULLS LAST, dpd DESC NULLS LAST, overdue DESC NULLS LAST,
                 officer_id DESC NULLS LAST, account_id DESC) = 1
),
listed_note AS (SELECT * FROM poll_row WHERE listed),
poll AS (
    SELECT polled_at, lead(polled_at) OVER (ORDER BY polled_at) AS next_poll,
           row_number() OVER (ORDER BY polled_at) AS poll_no
    FROM (SELECT DISTINCT polled_at FROM listed_note)
),
payment AS (
    SELECT p.next_poll AS polled_at, p.next_poll::DATE AS detected, a.note_id, a.account_id,
           a.officer_id, a.branch, CASE WHEN b.note_id IS NULL THEN 'full' ELSE 'partial' END
               AS kind,
           a.balance AS previous_balance, (a.balance - b.balance)::DECIMAL(18,2) AS paid,
           b.balance AS remaining,
           coalesce('paid S/ ' || format('{:,.2f}', paid) || ' and still owes S/ '
                    || format('{:,.2f}', remaining), 'cleared the arrears') AS wording
    FROM listed_note a
    JOIN poll p ON p.polled_at = a.polled_at AND p.next_poll IS NOT NULL
    LEFT JOIN listed_note b ON b.note_id = a.note_id AND b.polled_at = p.next_poll
    WHERE b.note_id IS NULL OR b.balance < a.balance
),

active_deposit AS (
    SELECT *, coalesce(renewed, opened) + term_days AS maturity FROM deposits
    WHERE type = '03' AND subtype IN ('102', '103') AND status = 1 AND branch_id <> '98'
      AND balance > 0 AND maturity >= DATE '2026-11-17'
),
interest_line AS (SELECT * FROM deposit_schedule WHERE interest > 0),

-- SQL lists count from 1, so cell i of a row is stored[i + 1] as typed and cell[i + 1] trimmed.
sheet_row AS (
    SELECT *, [coalesce(cells[i], '') FOR i IN range(1, 17)] AS stored,
           [regexp_replace(c, '^[\t-\r\x{85}\pZ]+|[\t-\r\x{85}\pZ]+$', '', 'g')
            FOR c IN stored] AS cell
    FROM sheet_rows
),
typed_row AS (
    SELECT *,
           [coalesce(CASE WHEN regexp_full_match(n, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                          THEN try_cast(n AS DECIMAL(18,2)) END, 0)::DECIMAL(18,2)
            FOR n IN [replace(translate(c, ', ', ''), 'S/', '') FOR c IN cell]] AS number,
           [CASE WHEN regexp_full_match(c, '\d\d?/\d\d?/\d{4}') THEN try_strptime(c, '%d/%m/%Y')
                 WHEN regexp_full_match(c, '\d\d?-\d\d?-\d{4}') THEN try_strptime(c, '%d-%m-%Y')
                 WHEN regexp_full_match(c, '\d{4}-\d\d-\d\d') THEN try_strptime(c, '%Y-%m-%d')
                 WHEN regexp_full_match(c, '\d\d?/\d\d?/\d\d')
                     THEN try_strptime(c[:-3] || '20' || c[-2:], '%d/%m/%Y') END::DATE
            FOR c IN cell] AS dated
    FROM sheet_row
),
goals_total AS (
    SELECT read_at, min(row_no) AS total_row FROM sheet_row
    WHERE book = 'monthly_goals' AND upper(cell[3]) LIKE '%TOTAL%' GROUP BY read_at
),
daily_data AS (
    SELECT * FROM typed_row
    WHERE book = 'daily_goals' AND NOT list_contains(cell[1:6], '')
      AND upper(cell[1]) NOT LIKE '%TOTAL%'
),
monthly_data AS (
    SELECT r.* FROM typed_row r LEFT JOIN goals_total USING (read_at)
    WHERE book = 'monthly_goals' AND cell[2] <> '' AND coalesce(row_no < total_row, true)
),
manager_data AS (
    SELECT * FROM sheet_row
    WHERE book = 'managers' AND cell[1] <> '' AND upper(cell[1]) NOT LIKE '%JEFE%'
),
promise_row AS (
    SELECT read_at, tab, row_no, cell[2] AS note_id, cell[15] AS promise, cell[16] AS promise_date,
           dated[16] AS promised_for
    FROM typed_row
    WHERE book = 'collections' AND row_no > 1 AND tab IN (SELECT branch FROM known_branch)
      AND cell[2] NOT IN ('', 'None') AND (cell[15] <> '' OR cell[16] <> '')
),
current_promise AS (
    SELECT * FROM promise_row
    QUALIFY row_number() OVER (PARTITION BY note_id
               ORDER BY read_at DESC, tab DESC, row_no DESC) = 1
),

insurance_row AS (
    SELECT *, upper(regexp_replace(CASE WHEN tab = 'ASESORES' THEN cell[2] ELSE cell[1] END,
                                   '[\t-\r\x{85}\pZ]+', ' ', 'g')) AS name
    FROM sheet_row WHERE book = 'insurance' AND row_no > 1 AND name <> ''
),
directory_entry AS (
    SELECT read_at, name, nullif(cell[1], '') AS user_id FROM insurance_row WHERE tab = 'ASESORES'
    QUALIFY row_number() OVER (PARTITION BY read_at, name ORDER BY row_no DESC) = 1
),
sale AS (
    SELECT read_at, name, user_id
    FROM insurance_row LEFT JOIN directory_entry USING (read_at, name) WHERE tab <> 'ASESORES'
),
commercial_officer AS (
    SELECT trim(user_id, ' ') AS user_id, max(name) AS officer, max(branch_id) AS branch_id
    FROM officer_months
    WHERE period IN ('202609', '202610', '202611') AND upper(title) NOT LIKE '%RECUPERADOR%'
    GROUP BY 1
),
campaign_fact AS (
    SELECT trim(user_id, ' ') AS user_id, loaded_on,
           CASE WHEN fact = 'flow' THEN coalesce(operations, 0) ELSE 0 END AS operations,
           CASE fact WHEN 'flow' THEN coalesce(disbursed, 0) - coalesce(repaid, 0)
                     WHEN 'stock' THEN -coalesce(arrears_150, 0) ELSE 0 END AS growth
    FROM officer_facts WHERE period IN ('202609', '202610', '202611')
),
ranking_day AS (
    SELECT ranked_on, max(read_at) AS read_at
    FROM (SELECT read_at::DATE AS ranked_on, read_at FROM sheet_rows WHERE book = 'insurance'
          UNION ALL VALUES (DATE '2026-11-16', NULL), (DATE '2026-11-17', NULL))
    GROUP BY ranked_on
),
day_result AS (
    SELECT d.*, o.*, sum(f.operations)::BIGINT AS operations,
           sum(f.growth)::DECIMAL(28,2) AS net_growth,
           (SELECT count(*) FROM sale s WHERE s.read_at = d.read_at AND s.user_id = o.user_id)
               AS insurance_sales
    FROM commercial_officer o
    JOIN campaign_fact f USING (user_id)
    JOIN ranking_day d ON f.loaded_on <= d.ranked_on
    GROUP BY d.ranked_on, d.read_at, o.user_id, o.officer, o.branch_id
    HAVING sum(f.operations) > 0 OR sum(f.growth) <> 0
),
standing AS (
    SELECT *, rank() OVER (PARTITION BY ranked_on ORDER BY score DESC) AS rank
    FROM (
        SELECT *, round_even((points[1] + points[2] + points[3]) * 100, 0) / 100 AS score
        FROM (
            SELECT *, [CASE WHEN c[1] > 0 THEN round_even(c[1] / c[2] * c[3] * 100, 0) / 100
                            ELSE 0 END FOR c IN categories] AS points
            FROM (
                SELECT *, [[operations::DOUBLE, max(operations) OVER d, 40],
                           [net_growth::DOUBLE, max(net_growth) OVER d, 40],
                           [insurance_sales::DOUBLE, max(insurance_sales) OVER d, 20]] AS categories
                FROM day_result WINDOW d AS (PARTITION BY ranked_on)
            )
        )
    )
)
