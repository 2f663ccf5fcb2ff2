SELECT offer_type, count(*) AS count FROM offers GROUP BY offer_type
