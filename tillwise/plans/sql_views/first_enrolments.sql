-- Every member with a dated enrolment, at the earliest.
SELECT customer_id, min(join_date) AS join_date
FROM members
WHERE customer_id IS NOT NULL AND join_date IS NOT NULL
GROUP BY customer_id
