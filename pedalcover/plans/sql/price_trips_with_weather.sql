-- Premiums with the weather as a fourth factor.
SELECT ride_id, started_at, is_wet, is_freezing, factor AS weather_multiplier, premium_usd,
       floor(100 * least(2e0, greatest(0.5e0, 0.5 + 1.5 * score)) + 0.5 + 1e-7) / 100
           AS weather_premium_usd
FROM (
    SELECT *, coalesce((risk - min(risk) OVER ()) / nullif(max(risk) OVER () - min(risk) OVER (), 0), 0)
               AS score
    FROM (
        SELECT t.*, h.is_wet, h.is_freezing, coalesce(m.weather_multiplier, 1) AS factor,
               trip_risk_raw * factor AS risk
        FROM priced_trips t
        LEFT JOIN hourly_weather h ON h.hour_start = date_trunc('hour', t.started_at)
        LEFT JOIN weather_multipliers m ON m.is_wet = h.is_wet AND m.is_freezing = h.is_freezing
    )
)
