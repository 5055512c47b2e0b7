-- uses: overflow_counts, histogram, chart_catalog
SELECT parameter_name, y_min, y_max, count(*) AS n_serials, n_values,
       sum(n_below)::BIGINT AS n_below, sum(n_in)::BIGINT AS n_in, sum(n_above)::BIGINT AS n_above,
       coalesce(any_value(bins), 0)::INT AS n_bins
FROM overflow_counts
JOIN limit_windows USING (parameter_name)
JOIN chart_catalog USING (parameter_name)
LEFT JOIN (SELECT parameter_name, count(*) AS bins FROM histogram GROUP BY ALL) USING (parameter_name)
GROUP BY ALL
