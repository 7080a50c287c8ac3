-- uses: readmission_counts
FROM readmission_counts
