-- uses: stop_demand, zone_points
SELECT stops_no, stops_nm, adstrd_cd, adstrd_nm, xcrd, ycrd,
       trunc(annual_tot_lvpop_co)::BIGINT AS total_living_pop,
       total_passengers AS daily_total_on,
       sqrt((111 * (ycrd - dong_lat))^2 + (88 * (xcrd - dong_lon))^2) AS zone_km
FROM stop_demand, zone_points
WHERE isfinite(xcrd) AND isfinite(ycrd)
QUALIFY row_number() OVER (
    PARTITION BY stops_no ORDER BY zone_km, adstrd_cd, xcrd, ycrd, stops_nm NULLS LAST
) = 1
