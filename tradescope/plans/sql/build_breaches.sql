-- uses: breaches
SELECT * FROM breaches
