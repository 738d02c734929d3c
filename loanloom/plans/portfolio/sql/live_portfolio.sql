SELECT period, branch_id, user_id, note_id, member, product, amount, balance, rate,
       coalesce(instalment, 0)::DECIMAL(18,2) AS instalment, dpd, overdue,
       mobile1, mobile2, phone1, phone2
FROM live_row WHERE period = '202611'
