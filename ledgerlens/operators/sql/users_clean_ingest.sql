-- Clean user table: one row per user with the normalised country code.
WITH u AS (SELECT DISTINCT * FROM shop_users),
s AS (SELECT *, regexp_replace(country, '^[ \t\x{200B}]+|[ \t\x{200B}]+$', '', 'g') AS c FROM u)
SELECT user_id, country, registration_date, platform, user_type, traffic_source, email_hash,
       CASE WHEN c = '' THEN NULL ELSE upper(c) END AS country_clean
FROM s
