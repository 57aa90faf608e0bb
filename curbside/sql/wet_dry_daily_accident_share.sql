WITH kinds AS (
  SELECT CAST(date_time AS DATE) AS day,
         CASE WHEN bool_or(coalesce(rain > 0, false)) THEN 'wet' ELSE 'dry' END AS day_kind
  FROM weather_readings GROUP BY 1
), daily AS (
  SELECT issue_date AS day, count(*) AS tickets, count(*) FILTER (WHERE accident) AS accidents
  FROM violations WHERE issue_date IS NOT NULL GROUP BY 1
)
SELECT day_kind, count(*) AS days, sum(tickets)::BIGINT AS tickets, sum(accidents)::BIGINT AS accidents,
       sum(tickets) / count(*) AS tickets_per_day, sum(accidents) / sum(tickets) AS accident_share
FROM daily JOIN kinds USING (day)
GROUP BY day_kind
ORDER BY day_kind
