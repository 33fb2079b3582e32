-- Upgrades that have not ended by the business day.
SELECT * FROM plus_upgrade WHERE (expiration_date < DATE '2025-04-01') IS NOT TRUE
