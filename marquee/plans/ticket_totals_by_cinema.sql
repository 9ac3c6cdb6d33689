SELECT cinema_id, city, count(*) AS lines, coalesce(sum(number_of_tickets), 0)::BIGINT AS tickets
FROM c_tickets GROUP BY cinema_id, city
