WITH obs AS (SELECT * FROM landed_obs QUALIFY row_number() OVER (PARTITION BY payload_id) = 1)
SELECT payload_id, vp,
       CASE WHEN vp IS NULL THEN NULL
            WHEN isnan(vp) OR vp <= 0 OR vp = 'inf'::DOUBLE THEN 'nan'::DOUBLE
            WHEN ln(vp / 6.112e0) = 17.67e0 THEN 'inf'::DOUBLE
            ELSE 243.5e0 * ln(vp / 6.112e0) / (17.67e0 - ln(vp / 6.112e0)) END AS dewpoint
FROM obs
