-- Every stored report with its derived columns. Rounding goes through the decimal form.
SELECT
    *,
    coalesce(round(try_cast((speed_mps * 3.6::DOUBLE)::VARCHAR AS DECIMAL(38, 20)), 2)::DOUBLE,
             speed_mps * 3.6::DOUBLE) AS speed_kmh,
    CASE WHEN isfinite(speed_kmh) THEN speed_kmh::DECIMAL(30, 2) END AS finite_kmh,
    coalesce(latitude = 0 OR longitude = 0, false) AS zero_coordinate,
    speed_kmh IS NULL OR speed_kmh < 0 AS bad_speed,
    bearing IS NULL AS no_bearing,
    (1 - 0.3 * zero_coordinate::INT - 0.2 * bad_speed::INT - 0.1 * no_bearing::INT)::DOUBLE
        AS trust_score,
    CASE WHEN vehicle_timestamp BETWEEN 0 AND 253402300799
         THEN (vehicle_timestamp // 3600 % 24)::INT END AS hour_of_day,
    coalesce(round(try_cast(latitude::VARCHAR AS DECIMAL(38, 20)), 3)::DOUBLE, latitude) AS cluster_lat,
    coalesce(round(try_cast(longitude::VARCHAR AS DECIMAL(38, 20)), 3)::DOUBLE, longitude) AS cluster_lon,
    round(try_cast(latitude::VARCHAR AS DECIMAL(38, 20)), 2)::DOUBLE AS area_lat,
    round(try_cast(longitude::VARCHAR AS DECIMAL(38, 20)), 2)::DOUBLE AS area_lon,
    coalesce(latitude <> 0 AND longitude <> 0 AND abs(latitude) <= 90 AND abs(longitude) <= 180,
             false) AS located,
    coalesce(vehicle_timestamp BETWEEN 946684800 AND 4102444799, false) AS timed,
    CASE WHEN timed THEN DATE '1970-01-01' + (vehicle_timestamp // 86400)::INT END AS report_date,
    CASE WHEN feed_timestamp BETWEEN 946684800 AND 4102444799
         THEN DATE '1970-01-01' + (feed_timestamp // 86400)::INT END AS feed_date
FROM vehicle_reports
