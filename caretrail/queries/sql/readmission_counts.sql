-- uses: sequenced_facts
SELECT service_line, count() AS encounters, count() FILTER (readmitted_30d = 1) AS readmissions
FROM sequenced_facts
GROUP BY ALL
