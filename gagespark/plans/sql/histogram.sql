-- uses: histogram_bins
SELECT parameter_name, bin, bin_lo, bin_hi,
       count(*) FILTER (bin_lo <= value AND (value < bin_hi OR is_last AND value = bin_hi)) AS frequency
FROM (SELECT *, bin = max(bin) OVER (PARTITION BY parameter_name) AS is_last FROM histogram_bins)
JOIN study_rows USING (parameter_name)
WHERE value IS NOT NULL
GROUP BY parameter_name, bin, bin_lo, bin_hi
