SELECT rank() OVER (ORDER BY balance DESC, note_id) AS position, branch, note_id, account_id,
       member, product, officer, balance, overdue, dpd, instalment,
       coalesce(trim(mobile1, ' '), '') AS mobile1, coalesce(trim(mobile2, ' '), '') AS mobile2,
       coalesce(trim(phone1, ' '), '') AS phone1, coalesce(trim(phone2, ' '), '') AS phone2
FROM worklist_row
