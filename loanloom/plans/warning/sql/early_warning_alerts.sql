SELECT branch, note_id, account_id, member, officer, balance, score AS probability,
       'High risk (' || score || '%)' AS risk_label
FROM feature_row WHERE period = '202611' AND score >= 75
