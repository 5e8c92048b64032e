WITH bad_days AS (
    SELECT origin, fl_date, count(*) AS n, count(*) FILTER (cancelled = 1) AS called_off,
           sum(if(isfinite(weather_delay), weather_delay, 0)) AS delay
    FROM silver_flights
    WHERE fl_date IS NOT NULL AND origin IS NOT NULL
    GROUP BY ALL
    HAVING delay / n >= 5
),
starts AS (
    SELECT *, lag(fl_date) OVER (PARTITION BY origin ORDER BY fl_date) IS DISTINCT FROM fl_date - 1
        AS is_first
    FROM bad_days
),
spells AS (
    SELECT *,
        max(fl_date) FILTER (is_first) OVER (PARTITION BY origin ORDER BY fl_date) AS first_day
    FROM starts
)
SELECT origin, first_day, max(fl_date) AS last_day, count(*)::INT AS spell_days,
       sum(n)::BIGINT AS flights, sum(called_off)::BIGINT AS cancelled_flights,
       sum(delay) AS weather_minutes
FROM spells
GROUP BY ALL
