-- uses: readmission_counts
SELECT service_line, encounters AS index_encounters, readmissions AS readmissions_30d,
       (20000 * readmissions + encounters) // (2 * encounters) / 10000 AS readmission_rate
FROM readmission_counts
