WITH obs AS (SELECT * FROM landed_obs QUALIFY row_number() OVER (PARTITION BY payload_id) = 1)
SELECT payload_id, station_id, timestamp_utc, 'temperature' AS column_name, temperature AS value FROM obs
WHERE temperature IS NOT NULL AND NOT isnan(temperature) AND (temperature < -50 OR temperature > 60)
UNION ALL
SELECT payload_id, station_id, timestamp_utc, 'airtempmin' AS column_name, airtempmin AS value FROM obs
WHERE airtempmin IS NOT NULL AND NOT isnan(airtempmin) AND (airtempmin < -50 OR airtempmin > 60)
UNION ALL
SELECT payload_id, station_id, timestamp_utc, 'airtempmax' AS column_name, airtempmax AS value FROM obs
WHERE airtempmax IS NOT NULL AND NOT isnan(airtempmax) AND (airtempmax < -50 OR airtempmax > 60)
UNION ALL
SELECT payload_id, station_id, timestamp_utc, 'rhtemp' AS column_name, rhtemp AS value FROM obs
WHERE rhtemp IS NOT NULL AND NOT isnan(rhtemp) AND (rhtemp < -50 OR rhtemp > 60)
UNION ALL
SELECT payload_id, station_id, timestamp_utc, 'logger_temp' AS column_name, logger_temp AS value FROM obs
WHERE logger_temp IS NOT NULL AND NOT isnan(logger_temp) AND (logger_temp < -50 OR logger_temp > 60)
UNION ALL
SELECT payload_id, station_id, timestamp_utc, 'humidity' AS column_name, humidity AS value FROM obs
WHERE humidity IS NOT NULL AND NOT isnan(humidity) AND (humidity < 0 OR humidity > 100)
UNION ALL
SELECT payload_id, station_id, timestamp_utc, 'atmospheric_pressure' AS column_name, atmospheric_pressure AS value FROM obs
WHERE atmospheric_pressure IS NOT NULL AND NOT isnan(atmospheric_pressure) AND (atmospheric_pressure < 500 OR atmospheric_pressure > 1100)
UNION ALL
SELECT payload_id, station_id, timestamp_utc, 'batt_v' AS column_name, batt_v AS value FROM obs
WHERE batt_v IS NOT NULL AND NOT isnan(batt_v) AND (batt_v < 9 OR batt_v > 16)
UNION ALL
SELECT payload_id, station_id, timestamp_utc, 'wind_speed' AS column_name, wind_speed AS value FROM obs
WHERE wind_speed IS NOT NULL AND NOT isnan(wind_speed) AND (wind_speed < 0 OR wind_speed > 75)
UNION ALL
SELECT payload_id, station_id, timestamp_utc, 'windspdmax' AS column_name, windspdmax AS value FROM obs
WHERE windspdmax IS NOT NULL AND NOT isnan(windspdmax) AND (windspdmax < 0 OR windspdmax > 75)
UNION ALL
SELECT payload_id, station_id, timestamp_utc, 'wind_direction' AS column_name, wind_direction AS value FROM obs
WHERE wind_direction IS NOT NULL AND NOT isnan(wind_direction) AND (wind_direction < 0 OR wind_direction > 360)
UNION ALL
SELECT payload_id, station_id, timestamp_utc, 'vp' AS column_name, vp AS value FROM obs
WHERE vp IS NOT NULL AND NOT isnan(vp) AND (vp < 0 OR vp > 100)
UNION ALL
SELECT payload_id, station_id, timestamp_utc, 'precipitation' AS column_name, precipitation AS value FROM obs
WHERE precipitation IS NOT NULL AND NOT isnan(precipitation) AND (precipitation < 0 OR precipitation > 500)
UNION ALL
SELECT payload_id, station_id, timestamp_utc, 'solar_flux_density_wm2' AS column_name, solar_flux_density_wm2 AS value FROM obs
WHERE solar_flux_density_wm2 IS NOT NULL AND NOT isnan(solar_flux_density_wm2) AND (solar_flux_density_wm2 < 0 OR solar_flux_density_wm2 > 1600)
UNION ALL
SELECT payload_id, station_id, timestamp_utc, 'cs320_irradiance' AS column_name, cs320_irradiance AS value FROM obs
WHERE cs320_irradiance IS NOT NULL AND NOT isnan(cs320_irradiance) AND (cs320_irradiance < 0 OR cs320_irradiance > 1600)
