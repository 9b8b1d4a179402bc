-- uses: clean_readings
SELECT * FROM clean_readings
