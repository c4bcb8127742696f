-- uses: offers
SELECT * FROM offers
