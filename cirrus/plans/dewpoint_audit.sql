WITH obs AS (SELECT * FROM landed_obs QUALIFY row_number() OVER (PARTITION BY payload_id) = 1),
pairs AS (
    SELECT payload_id, station_id, vp, dewpoint_temp AS stored,
           CASE WHEN vp IS NULL THEN NULL
                WHEN isnan(vp) OR vp <= 0 OR vp = 'inf'::DOUBLE THEN 'nan'::DOUBLE
                WHEN ln(vp / 6.112e0) = 17.67e0 THEN 'inf'::DOUBLE
                ELSE 243.5e0 * ln(vp / 6.112e0) / (17.67e0 - ln(vp / 6.112e0)) END AS recomputed
    FROM obs)
SELECT payload_id, station_id, vp, stored, recomputed,
       CASE WHEN isfinite(stored) AND isfinite(recomputed) THEN abs(stored - recomputed) END AS abs_diff
FROM pairs
WHERE (stored IS NULL) <> (recomputed IS NULL)
   OR (stored IS NOT NULL AND recomputed IS NOT NULL AND isnan(stored) <> isnan(recomputed))
   OR (stored IS NOT NULL AND recomputed IS NOT NULL AND NOT isnan(stored) AND NOT isnan(recomputed)
       AND NOT (isfinite(stored) AND isfinite(recomputed)) AND stored <> recomputed)
   OR (isfinite(stored) AND isfinite(recomputed) AND abs(stored - recomputed) > 1e-6)
