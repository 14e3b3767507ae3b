SELECT adstrd_code_se AS adstrd_cd, sum(tot_lvpop_co)::DECIMAL(28, 4) AS annual_tot_lvpop_co
FROM living_population
GROUP BY adstrd_code_se
