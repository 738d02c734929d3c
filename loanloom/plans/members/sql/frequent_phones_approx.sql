SELECT phone, count(*) AS holders FROM (SELECT unnest(phone_list) AS phone FROM person)
GROUP BY phone HAVING holders >= (SELECT greatest(count(*) // 1000, 3) FROM members)
