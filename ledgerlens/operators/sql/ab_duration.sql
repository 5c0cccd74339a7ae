-- Calendar days covered by each variant's counted exposures.
WITH x AS (
    SELECT DISTINCT a.*
    FROM ab_exposures a JOIN experiments e USING (experiment_id)
    WHERE a.exposed_at >= e.started_at AND (e.ended_at IS NULL OR a.exposed_at < e.ended_at)
)
SELECT experiment_id, variant, min(exposed_at) AS first_exposure, max(exposed_at) AS last_exposure,
       CAST(CAST(max(exposed_at) AS DATE) - CAST(min(exposed_at) AS DATE) + 1 AS INTEGER) AS days_covered,
       CAST(max(exposed_at) AS DATE) - CAST(min(exposed_at) AS DATE) + 1 >= 7 AS long_enough
FROM x GROUP BY 1, 2
