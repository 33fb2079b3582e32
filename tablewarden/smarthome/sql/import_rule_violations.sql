-- One row per imported line and rule that it breaks.
SELECT * FROM (
    SELECT line_id, batch_id, unnest([
        CASE WHEN chip_id IS NULL THEN 'chip_id_null' END,
        CASE WHEN device_type IS NULL THEN 'device_type_null' END,
        CASE WHEN length(chip_id) > 16 THEN 'chip_id_length' END,
        CASE WHEN length(device_name) > 20 THEN 'device_name_length' END,
        CASE WHEN length(description) > 100 THEN 'description_length' END,
        CASE WHEN device_type NOT BETWEEN 0 AND 255 THEN 'device_type_range' END,
        CASE WHEN device_type NOT IN (1, 2, 3) THEN 'device_type_check' END,
        CASE WHEN chip_id <> upper(chip_id) THEN 'chip_id_case' END
    ]) AS rule
    FROM device_import
)
WHERE rule IS NOT NULL
