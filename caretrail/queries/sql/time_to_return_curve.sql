-- uses: sequenced_encounters
WITH observations AS (
    SELECT encounter_type, gap IS NOT NULL AS came_back,
           greatest(0, ifnull(gap, (SELECT max(admit_date) FROM sequenced_encounters) - discharge_date)) AS days
    FROM sequenced_encounters
    WHERE discharge_disposition <> 'death'
), steps AS (
    SELECT encounter_type, days::INTEGER AS days,
           (sum(count()) OVER (PARTITION BY encounter_type ORDER BY days DESC))::BIGINT AS at_risk,
           count() FILTER (came_back) AS returned
    FROM observations
    GROUP BY encounter_type, days
)
SELECT *, product(1 - returned / at_risk) OVER (PARTITION BY encounter_type ORDER BY days) AS survival
FROM steps
WHERE returned > 0
