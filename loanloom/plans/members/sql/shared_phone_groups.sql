WITH RECURSIVE holder AS (
    SELECT * FROM (SELECT account_id, unnest(phone_list) AS phone FROM person)
    WHERE NOT regexp_full_match(phone, '0+')
), link AS (
    SELECT DISTINCT a.account_id AS a, b.account_id AS b FROM holder a JOIN holder b USING (phone)
), reach(account_id, other) AS (
    SELECT account_id, account_id FROM members
    UNION
    SELECT link.b, reach.other FROM reach JOIN link ON link.a = reach.account_id
    WHERE reach.other < link.b
), grouped AS (
    SELECT account_id, min(other) AS group_id FROM reach GROUP BY ALL
), debt AS (SELECT account_id, sum(balance) AS total FROM loan WHERE balance > 0 GROUP BY ALL)
SELECT account_id, group_id, count(*) OVER g AS group_size,
       coalesce(sum(total) OVER g, 0)::DECIMAL(28,2) AS group_balance
FROM grouped LEFT JOIN debt USING (account_id) WINDOW g AS (PARTITION BY group_id)
