-- Rows and nulls of every column of the eight model tables.
SELECT 'account' AS table_name, name AS column_name, n AS row_count, n - value AS null_count
FROM (UNPIVOT (SELECT count(*) AS n, count(COLUMNS(*)) FROM account) ON COLUMNS(* EXCLUDE n))
UNION ALL
SELECT 'device' AS table_name, name AS column_name, n AS row_count, n - value AS null_count
FROM (UNPIVOT (SELECT count(*) AS n, count(COLUMNS(*)) FROM device) ON COLUMNS(* EXCLUDE n))
UNION ALL
SELECT 'app_user' AS table_name, name AS column_name, n AS row_count, n - value AS null_count
FROM (UNPIVOT (SELECT count(*) AS n, count(COLUMNS(*)) FROM app_user) ON COLUMNS(* EXCLUDE n))
UNION ALL
SELECT 'account_user' AS table_name, name AS column_name, n AS row_count, n - value AS null_count
FROM (UNPIVOT (SELECT count(*) AS n, count(COLUMNS(*)) FROM account_user) ON COLUMNS(* EXCLUDE n))
UNION ALL
SELECT 'favourite' AS table_name, name AS column_name, n AS row_count, n - value AS null_count
FROM (UNPIVOT (SELECT count(*) AS n, count(COLUMNS(*)) FROM favourite) ON COLUMNS(* EXCLUDE n))
UNION ALL
SELECT 'device_group' AS table_name, name AS column_name, n AS row_count, n - value AS null_count
FROM (UNPIVOT (SELECT count(*) AS n, count(COLUMNS(*)) FROM device_group) ON COLUMNS(* EXCLUDE n))
UNION ALL
SELECT 'group_device' AS table_name, name AS column_name, n AS row_count, n - value AS null_count
FROM (UNPIVOT (SELECT count(*) AS n, count(COLUMNS(*)) FROM group_device) ON COLUMNS(* EXCLUDE n))
UNION ALL
SELECT 'plus_upgrade' AS table_name, name AS column_name, n AS row_count, n - value AS null_count
FROM (UNPIVOT (SELECT count(*) AS n, count(COLUMNS(*)) FROM plus_upgrade) ON COLUMNS(* EXCLUDE n))
