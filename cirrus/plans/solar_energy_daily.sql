WITH obs AS (SELECT * FROM landed_obs QUALIFY row_number() OVER (PARTITION BY payload_id) = 1),
daily AS (
    SELECT station_id, timestamp_utc::DATE AS day,
           sum(cs320_irradiance * 10e0) FILTER (WHERE NOT isnan(cs320_irradiance)) / 1e6 AS integrated_mj,
           sum(cs320_energy_mj) FILTER (WHERE NOT isnan(cs320_energy_mj)) AS reported_mj,
           count(*) FILTER (WHERE isfinite(cs320_irradiance) OR isfinite(cs320_energy_mj)) AS n_finite
    FROM obs GROUP BY 1, 2)
SELECT station_id, day, integrated_mj, reported_mj,
       CASE WHEN reported_mj <> 0 THEN integrated_mj / reported_mj END AS ratio
FROM daily WHERE n_finite > 0
