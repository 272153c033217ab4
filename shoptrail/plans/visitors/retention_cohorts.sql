WITH cohorts AS (
    SELECT user_id, min(ts)::DATE AS cohort_day,
           count(*) OVER (PARTITION BY min(ts)::DATE) AS cohort_users
    FROM user_requests
    GROUP BY user_id
)
SELECT cohort_day, (ts::DATE - cohort_day)::INTEGER AS day_offset,
       count(DISTINCT user_id) AS active_users, cohort_users,
       active_users / cohort_users AS retention
FROM user_requests JOIN cohorts USING (user_id)
GROUP BY cohort_day, day_offset, cohort_users
