SELECT branch, note_id, account_id, member, officer, balance, overdue, dpd, branch_id, product,
       member_type, activity, amount, term, rate, frequency, instalment, overdue_amount, income,
       surplus, loan_type, restructured
FROM feature_row WHERE period = '202611'
