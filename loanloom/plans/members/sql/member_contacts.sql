SELECT account_id, member AS borrower_name, short_name, phones, len(phone_list)::INT AS phone_count
FROM person
