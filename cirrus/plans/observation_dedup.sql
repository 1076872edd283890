WITH obs AS (SELECT * FROM landed_obs QUALIFY row_number() OVER (PARTITION BY payload_id) = 1),
p AS (
    SELECT *, lag(timestamp_utc) OVER (
        PARTITION BY station_id, batt_v, logger_temp, solar_flux_density_wm2, precipitation, strikes, dist, wind_speed,
                     wind_direction, windspdmax, temperature, vp, atmospheric_pressure, humidity, rhtemp, tiltns, tiltwe,
                     precipdrop, preciptip, precipec, tiltxy, airtempmin, airtempmax, cs320_total_energy_mj,
                     cs320_irradiance, cs320_vout, cs320_temp, cs320_tilt, cs320_energy_mj
        ORDER BY timestamp_utc, payload_id) AS prev
    FROM obs)
SELECT * EXCLUDE (prev) FROM p WHERE prev IS NULL OR epoch_us(timestamp_utc) - epoch_us(prev) > 60000000
