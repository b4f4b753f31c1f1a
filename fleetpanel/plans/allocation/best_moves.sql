-- Each giver's best destination, by searching all other spots of its type.
-- uses: marginal_curves
WITH best AS (
    SELECT vehicle_type, spot_id AS src_spot, delta AS loss, (
        SELECT {'spot': t.spot_id, 'gain': t.delta}
        FROM marginal_curves t
        WHERE t.vehicle_type = g.vehicle_type AND t.spot_id <> g.spot_id AND t.level = t.n_vehicles + 1
        ORDER BY t.delta DESC, t.spot_id
        LIMIT 1
    ) AS taker
    FROM marginal_curves g
    WHERE level = n_vehicles
)
SELECT
    vehicle_type, src_spot, taker.spot AS dst_spot, loss, taker.gain AS gain, taker.gain - loss AS net_gain,
    row_number() OVER (ORDER BY taker.gain - loss DESC, vehicle_type, src_spot) AS move_rank
FROM best
WHERE taker.gain - loss > 5000
