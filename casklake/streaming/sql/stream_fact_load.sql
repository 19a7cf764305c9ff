-- uses: fact_of_files
SELECT * FROM fact_of_files
