-- The fragments' accounts after the review of user limits, with the statement that deleted each.
WITH routed AS (
    SELECT *, IF(email LIKE '%.ru', 'ru', 'com') AS fragment,
        coalesce(users_count_limit < 2 OR create_date IS NULL, false) AS gone
    FROM account WHERE email LIKE '%.ru' OR email LIKE '%.com'
),
raised AS (
    SELECT *, NOT gone AND create_date < DATE '2022-01-01' AS early,
        users_count_limit::INT
            + IF(NOT gone AND users_count_limit < 20 AND create_date < DATE '2024-01-01', 5, 0) AS n
    FROM routed
),
doubled AS (
    SELECT *, IF(early AND NOT EXISTS (FROM raised WHERE early AND n * 2 > 255), n * 2, n) AS last
    FROM raised
)
SELECT account_id, fragment, last::SMALLINT AS users_count_limit,
    CASE WHEN gone THEN 1 WHEN fragment = 'ru' AND last > 10 THEN 5 END AS deleted_by
FROM doubled
