WITH rows AS (
    SELECT experiment_id, user_pseudo_id, lower(trim(variant)) AS variant, assigned_timestamp FROM experiment_assignments
)
SELECT experiment_id, user_pseudo_id,
       arg_min(variant, (assigned_timestamp, variant)) AS variant,
       min(assigned_timestamp) AS first_assigned_timestamp,
       count(DISTINCT variant) AS variant_count,
       count(DISTINCT variant) > 1 AS switched
FROM rows GROUP BY experiment_id, user_pseudo_id
