-- uses: rank_charging_sites
SELECT * EXCLUDE (distinct_vehicles) FROM rank_charging_sites
