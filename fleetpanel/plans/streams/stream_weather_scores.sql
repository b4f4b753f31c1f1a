-- The newest observation of each station-day with its score.
-- uses: _newest_observations
SELECT
    *,
    CASE WHEN t + rh + p + w + s IS NOT NULL THEN least(1, greatest(0,
        0.05 * exp(-(t - 20) * (t - 20) / 50)
        + 0.45 * greatest(0, 1 - rh / 100)
        + 0.1 * (1 - tanh(p / 10))
        + 0.1 * greatest(0, 1 - w / 20)
        + 0.3 * least(1, s / 12)
    )) END AS weather_score
FROM _newest_observations
