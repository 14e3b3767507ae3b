-- uses: zone_population, zone_centres
SELECT * FROM zone_population JOIN zone_centres USING (adstrd_cd)
