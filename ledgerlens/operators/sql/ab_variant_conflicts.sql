-- Users shown more than one variant of an experiment inside its window.
WITH x AS (
    SELECT DISTINCT a.*
    FROM ab_exposures a JOIN experiments e USING (experiment_id)
    WHERE a.exposed_at >= e.started_at AND (e.ended_at IS NULL OR a.exposed_at < e.ended_at)
)
SELECT experiment_id, user_id, list_sort(list(DISTINCT variant)) AS variants,
       CAST(COUNT(*) AS BIGINT) AS n_exposures, min(exposed_at) AS first_exposed_at
FROM x GROUP BY 1, 2
HAVING COUNT(DISTINCT variant) > 1
