-- uses: demand_by_stop
-- NaN is recognised by its text, since Parquet statistics lead DuckDB to rule it out as a number.
SELECT stops_no, stops_nm,
       if(xcrd::VARCHAR LIKE '%nan', NULL, xcrd) AS xcrd,
       if(ycrd::VARCHAR LIKE '%nan', NULL, ycrd) AS ycrd,
       total_passengers
FROM bus_stops JOIN demand_by_stop USING (stops_no)
