SELECT (floor(latitude / 10) * 10)::INTEGER AS area_lat, (floor(longitude / 10) * 10)::INTEGER AS area_lon, period,
       count(DISTINCT (latitude, longitude)) AS locations, count(*) AS location_days,
       avg(mean_c) AS mean_c, min(min_c) AS min_c, max(max_c) AS max_c
FROM (SELECT *, unnest([strftime(obs_date, '%Y-%m-%d'), strftime(obs_date, '%Y-%m'), strftime(obs_date, '%Y'), 'all'])
                AS period
      FROM ${daily_temperatures})
GROUP BY ALL
