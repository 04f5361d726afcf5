WITH daily AS ${daily_temperatures}
SELECT a.latitude, a.longitude, obs_date, count(*) AS neighbours, a.mean_c,
       median(b.mean_c) AS neighbour_median_c, a.mean_c - median(b.mean_c) AS deviation_c
FROM daily AS a JOIN daily AS b USING (obs_date)
WHERE (a.latitude <> b.latitude OR a.longitude <> b.longitude) AND ${distance_a_to_b} <= 25
GROUP BY a.latitude, a.longitude, obs_date, a.mean_c
HAVING count(*) >= 2
