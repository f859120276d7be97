SELECT max(COLUMNS(['q1', 'q3', 'iqr', 'lower_fence', 'upper_fence']))
FROM fact_box_stats WHERE measure_name = 'revenue'
