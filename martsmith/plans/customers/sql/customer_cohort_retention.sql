WITH
-- include: ../../restaurant/sql/_lines.sql
, dated AS (
    SELECT cust_id, amount, date_trunc('week', created_at)::date AS week,
           date_trunc('week', min(created_at) OVER (PARTITION BY cust_id))::date AS cohort_week
    FROM lines
    WHERE cust_id IS NOT NULL
)
SELECT cohort_week, ((week - cohort_week) // 7)::int AS weeks_since, cohort_size,
       count(DISTINCT cust_id) AS active_customers, active_customers / cohort_size AS retention,
       sum(amount)::decimal(28, 2) AS total_sales
FROM dated JOIN (SELECT cohort_week, count(DISTINCT cust_id) AS cohort_size FROM dated GROUP BY ALL) USING (cohort_week)
GROUP BY cohort_week, week, cohort_size
