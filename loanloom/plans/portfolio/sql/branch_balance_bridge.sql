WITH held AS (SELECT * FROM labelled_main_row WHERE balance > 0),
compared AS (
    SELECT coalesce(n.period, strftime(o.closing_day + INTERVAL 1 MONTH, '%Y%m')) AS period,
           o.branch AS old_branch, n.branch AS new_branch, o.balance AS was, n.balance AS now,
           unnest(list_distinct([o.branch, n.branch])) AS branch
    FROM held o FULL JOIN held n ON n.note_id = o.note_id AND n.month_no = o.month_no + 1
)
SELECT period, branch,
       sum(if(branch = old_branch, was, 0))::DECIMAL(28,2) AS opening,
       sum(if(was IS NULL, now, 0))::DECIMAL(28,2) AS entered,
       sum(if(now IS NULL, was, 0))::DECIMAL(28,2) AS exited,
       sum(if(branch <> old_branch, was, 0))::DECIMAL(28,2) AS moved_in,
       sum(if(branch <> new_branch, was, 0))::DECIMAL(28,2) AS moved_out,
       sum(if(branch = new_branch AND now > was, now - was, 0))::DECIMAL(28,2) AS increased,
       sum(if(branch = new_branch AND now < was, was - now, 0))::DECIMAL(28,2) AS repaid,
       sum(if(branch = new_branch, now, 0))::DECIMAL(28,2) AS closing
FROM compared WHERE period BETWEEN '202601' AND '202611' GROUP BY period, branch
