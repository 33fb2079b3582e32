-- Imported lines with the defaults of their omitted columns.
SELECT
    line_id,
    CASE WHEN 'chip_id' IN omitted THEN NULL ELSE chip_id END AS chip_id,
    CASE WHEN 'device_name' IN omitted THEN 'Device' ELSE device_name END AS device_name,
    CASE WHEN 'description' IN omitted THEN '' ELSE description END AS description,
    CASE WHEN 'device_type' IN omitted THEN NULL ELSE device_type END AS device_type,
    CASE WHEN 'powered_by' IN omitted THEN false ELSE powered_by END AS powered_by,
    CASE WHEN 'account_id' IN omitted THEN 1 ELSE account_id END AS account_id
FROM device_import
