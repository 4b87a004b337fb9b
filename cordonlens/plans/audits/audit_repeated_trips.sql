WITH trips AS (
    SELECT 'fhvhv' AS dataset, file_month, cbd_congestion_fee AS fee,
           to_json(row(*COLUMNS(* EXCLUDE (file_month)))) AS trip
    FROM rideshare_trips
    UNION ALL
    SELECT 'yellow', file_month, cbd_congestion_fee, to_json(row(*COLUMNS(* EXCLUDE (file_month)))) FROM taxi_trips
), marked AS (
    SELECT *, row_number() OVER copies > 1 AS is_copy, first_value(file_month) OVER copies AS first_file
    FROM trips
    WINDOW copies AS (PARTITION BY dataset, trip ORDER BY file_month)
)
SELECT dataset, file_month, count(*) AS raw_rows, count(*) FILTER (NOT is_copy) AS originals,
       count(*) FILTER (is_copy AND file_month = first_file) AS repeated_rows,
       count(*) FILTER (is_copy AND file_month > first_file) AS resent_rows,
       coalesce(sum(fee) FILTER (is_copy), 0) AS copied_toll
FROM marked
GROUP BY dataset, file_month
