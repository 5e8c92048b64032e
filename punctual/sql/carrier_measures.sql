count(*) AS total_flights,
sum(cancelled) AS cancelled_flights,
avg(dep_delay) AS avg_departure_delay,
sum(weather_delay) AS total_weather_delay_mins
