-- uses: zone_centres
SELECT adstrd_cd, dong_lon, dong_lat FROM zone_centres
