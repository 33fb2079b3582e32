-- Each table's rows and last key, with the column rules that keep it from being published.
WITH broken (table_name, rules) AS (
    SELECT 'account', [
        IF(account_id IS NULL, 'account_id_null', NULL),
        IF(email IS NULL, 'email_null', NULL),
        IF(length(email) > 100, 'email_length', NULL),
        IF(users_count_limit NOT BETWEEN 0 AND 255, 'users_count_limit_range', NULL),
        IF(devices_limit NOT BETWEEN 0 AND 255, 'devices_limit_range', NULL)
    ] FROM account
    UNION ALL
    SELECT 'device', [
        IF(device_id IS NULL, 'device_id_null', NULL),
        IF(chip_id IS NULL, 'chip_id_null', NULL),
        IF(device_type IS NULL, 'device_type_null', NULL),
        IF(length(chip_id) > 16, 'chip_id_length', NULL),
        IF(length(device_name) > 20, 'device_name_length', NULL),
        IF(length(description) > 100, 'description_length', NULL),
        IF(device_type NOT BETWEEN 0 AND 255, 'device_type_range', NULL),
        IF(chip_id <> upper(chip_id), 'chip_id_case', NULL),
        IF(device_type NOT IN (1, 2, 3), 'device_type_check', NULL)
    ] FROM device
    UNION ALL
    SELECT 'app_user', [
        IF(user_id IS NULL, 'user_id_null', NULL),
        IF(phone_number IS NULL, 'phone_number_null', NULL),
        IF(first_name IS NULL, 'first_name_null', NULL),
        IF(surname IS NULL, 'surname_null', NULL),
        IF(length(phone_number) > 20, 'phone_number_length', NULL),
        IF(length(first_name) > 20, 'first_name_length', NULL),
        IF(length(surname) > 20, 'surname_length', NULL)
    ] FROM app_user
    UNION ALL
    SELECT 'account_user', [
        IF(user_id IS NULL, 'user_id_null', NULL),
        IF(account_id IS NULL, 'account_id_null', NULL)
    ] FROM account_user
    UNION ALL
    SELECT 'favourite', [
        IF(user_id IS NULL, 'user_id_null', NULL),
        IF(device_id IS NULL, 'device_id_null', NULL)
    ] FROM favourite
    UNION ALL
    SELECT 'group_device', [
        IF(group_id IS NULL, 'group_id_null', NULL),
        IF(device_id IS NULL, 'device_id_null', NULL)
    ] FROM group_device
    UNION ALL
    SELECT 'device_group', [
        IF(group_id IS NULL, 'group_id_null', NULL),
        IF(email IS NULL, 'email_null', NULL),
        IF(group_name IS NULL, 'group_name_null', NULL),
        IF(account_id IS NULL, 'account_id_null', NULL),
        IF(priority IS NULL, 'priority_null', NULL),
        IF(length(email) > 100, 'email_length', NULL),
        IF(length(group_name) > 20, 'group_name_length', NULL)
    ] FROM device_group
    UNION ALL
    SELECT 'plus_upgrade', [
        IF(account_id IS NULL, 'account_id_null', NULL),
        IF(create_date IS NULL, 'create_date_null', NULL),
        IF(price IS NULL, 'price_null', NULL),
        IF(expiration_date IS NULL, 'expiration_date_null', NULL),
        IF(new_users_count_limit IS NULL, 'new_users_count_limit_null', NULL),
        IF(new_users_count_limit NOT BETWEEN 0 AND 255, 'new_users_count_limit_range', NULL)
    ] FROM plus_upgrade
),
violations AS (
    SELECT table_name, rule, count(*) AS violation_count
    FROM (SELECT table_name, unnest(rules) AS rule FROM broken) WHERE rule IS NOT NULL GROUP BY ALL
),
sizes (table_name, row_count, last_key) AS (
    SELECT 'account', count(*), max(account_id) FROM account
    UNION ALL SELECT 'device', count(*), max(device_id) FROM device
    UNION ALL SELECT 'app_user', count(*), max(user_id) FROM app_user
    UNION ALL SELECT 'device_group', count(*), max(group_id) FROM device_group
    UNION ALL SELECT 'plus_upgrade', count(*), max(account_id) FROM plus_upgrade
    UNION ALL SELECT 'account_user', count(*), NULL FROM account_user
    UNION ALL SELECT 'favourite', count(*), NULL FROM favourite
    UNION ALL SELECT 'group_device', count(*), NULL FROM group_device
)
SELECT table_name, row_count, last_key, rule IS NULL AS published, rule,
    coalesce(violation_count, 0) AS violation_count
FROM sizes LEFT JOIN violations USING (table_name)
