-- uses: param_weather
SELECT * FROM param_weather
