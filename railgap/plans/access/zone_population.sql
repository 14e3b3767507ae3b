-- uses: population_by_zone
SELECT adstrd_cd, adstrd_nm,
       if(xcnts_value::VARCHAR LIKE '%nan', NULL, xcnts_value) AS xcnts_value,
       if(ydnts_value::VARCHAR LIKE '%nan', NULL, ydnts_value) AS ydnts_value,
       if(relm_ar::VARCHAR LIKE '%nan', NULL, relm_ar) AS relm_ar,
       annual_tot_lvpop_co
FROM zone_areas JOIN population_by_zone USING (adstrd_cd)
