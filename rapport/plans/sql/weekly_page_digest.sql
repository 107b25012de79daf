WITH visits AS (
  SELECT DISTINCT access_id, by_who, what_page, CAST(date_trunc('week', access_time) AS DATE) AS week
  FROM access_logs WHERE access_time IS NOT NULL
), per_visitor AS (
  SELECT what_page, week, by_who, count(*) AS n,
         min(week) OVER (PARTITION BY what_page, by_who) AS first_week,
         row_number() OVER (PARTITION BY what_page, week ORDER BY count(*) DESC, by_who) AS place
  FROM visits GROUP BY what_page, week, by_who
), weeks AS (
  SELECT what_page, week, CAST(sum(n) AS BIGINT) AS visits, count(*) AS visitors,
         count(*) FILTER (week = first_week) AS new_visitors,
         max(by_who) FILTER (place = 1) AS top_visitor, max(n) FILTER (place = 1) AS top_visits
  FROM per_visitor GROUP BY what_page, week
)
SELECT w.what_page, w.week, w.visits, w.visitors, w.new_visitors, coalesce(b.visits, 0) AS previous_visits,
       w.top_visitor, w.top_visits
FROM weeks w LEFT JOIN weeks b ON b.what_page = w.what_page AND b.week = w.week - 7
