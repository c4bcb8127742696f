-- uses: rollup_seller
SELECT * FROM rollup_seller
