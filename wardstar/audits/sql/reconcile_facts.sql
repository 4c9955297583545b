-- How far a fact loaded from the source has drifted by the later extract.
-- uses: fact_encounters_load, facts_after_feeds
WITH held AS (
    SELECT * EXCLUDE (encounter_key), strftime(encounter_date, '%Y-%m') AS filed
    FROM fact_encounters_load
), due AS (
    SELECT * EXCLUDE (diagnosis_ids, procedure_ids), strftime(encounter_date, '%Y-%m') AS filed
    FROM facts_after_feeds
)
SELECT
    coalesce(held.filed, due.filed) AS month,
    count(held.encounter_id) AS stored_facts,
    count(*) FILTER (held.encounter_id IS NULL) AS missing_facts,
    count(*) FILTER (due.encounter_id IS NULL) AS surplus_facts,
    count(*) FILTER (held.encounter_id = due.encounter_id AND held IS DISTINCT FROM due)
        AS changed_facts
FROM held FULL JOIN due
    ON held.encounter_id = due.encounter_id AND held.filed IS NOT DISTINCT FROM due.filed
GROUP BY month
