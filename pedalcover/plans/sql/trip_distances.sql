-- Great-circle kilometres from start to end.
SELECT ride_id, start_station_id, end_station_id,
       CASE WHEN isfinite(start_lat + start_lng + end_lat + end_lng)
            THEN 2 * 6371000 * asin(sqrt(least(1, greatest(0,
                     pow(sin(radians(end_lat - start_lat) / 2), 2)
                     + cos(radians(start_lat)) * cos(radians(end_lat))
                       * pow(sin(radians(end_lng - start_lng) / 2), 2))))) / 1000
       END AS distance_km
FROM trips
