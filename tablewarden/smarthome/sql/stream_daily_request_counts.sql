-- Distinct requests per UTC day and fragment.
SELECT
    make_timestamp(epoch_us(sent_at))::DATE AS sent_date,
    CASE WHEN email LIKE '%.ru' THEN 'ru' WHEN email LIKE '%.com' THEN 'com'
        ELSE 'unrouted' END AS fragment,
    count(DISTINCT seq) AS request_count
FROM device_request GROUP BY ALL
