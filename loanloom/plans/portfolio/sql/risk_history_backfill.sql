SELECT closing_day AS snapshot_date, note_id, branch_id, user_id, balance, coalesce(dpd, 0) AS dpd,
       status
FROM main_row JOIN staff USING (officer_id) WHERE balance > 0 AND analyst
