WITH expected(column_name, expected_type) AS (
    VALUES
        ('payload_id', 'bigint'),
        ('station_id', 'bigint'),
        ('batt_v', 'double precision'),
        ('logger_temp', 'double precision'),
        ('solar_flux_density_wm2', 'double precision'),
        ('precipitation', 'double precision'),
        ('strikes', 'double precision'),
        ('dist', 'double precision'),
        ('wind_speed', 'double precision'),
        ('wind_direction', 'double precision'),
        ('windspdmax', 'double precision'),
        ('temperature', 'double precision'),
        ('vp', 'double precision'),
        ('atmospheric_pressure', 'double precision'),
        ('humidity', 'double precision'),
        ('rhtemp', 'double precision'),
        ('tiltns', 'double precision'),
        ('tiltwe', 'double precision'),
        ('precipdrop', 'double precision'),
        ('preciptip', 'double precision'),
        ('precipec', 'double precision'),
        ('tiltxy', 'double precision'),
        ('airtempmin', 'double precision'),
        ('airtempmax', 'double precision'),
        ('cs320_total_energy_mj', 'double precision'),
        ('cs320_irradiance', 'double precision'),
        ('cs320_vout', 'double precision'),
        ('cs320_temp', 'double precision'),
        ('cs320_tilt', 'double precision'),
        ('cs320_energy_mj', 'double precision'),
        ('dewpoint_temp', 'double precision'),
        ('timestamp_utc', 'timestamp with time zone')),
cat AS (SELECT DISTINCT table_name, column_name, data_type FROM sink_columns),
tables AS (SELECT DISTINCT table_name FROM sink_columns),
exp AS (SELECT t.table_name, e.column_name, e.expected_type FROM tables t, expected e)
SELECT coalesce(exp.table_name, cat.table_name) AS table_name, coalesce(exp.column_name, cat.column_name) AS column_name,
       exp.expected_type, cat.data_type AS target_type,
       CASE WHEN cat.data_type IS NULL THEN 'missing' WHEN exp.expected_type IS NULL THEN 'extra'
            WHEN exp.expected_type <> cat.data_type THEN 'type_mismatch' ELSE 'ok' END AS status
FROM exp FULL OUTER JOIN cat ON exp.table_name = cat.table_name AND exp.column_name = cat.column_name
