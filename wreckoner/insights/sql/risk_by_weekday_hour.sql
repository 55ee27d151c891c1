SELECT
    isodow(crash_time)::INT AS weekday,
    hour(crash_time)::INT AS hour_of_day,
    count(*) AS n_crashes,
    count(*) FILTER (alcohol) AS n_alcohol,
    count(*) FILTER (speeding) AS n_speeding,
    count(*) FILTER (hit_and_run) AS n_hit_and_run
FROM ({{crash_summary_table}}) JOIN ({{crash_times}}) USING (crash_id)
GROUP BY ALL
