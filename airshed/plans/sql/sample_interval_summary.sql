-- uses: clean_readings, sample_summary
SELECT * FROM sample_summary
