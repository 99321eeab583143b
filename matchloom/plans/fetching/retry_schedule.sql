-- uses: retries
SELECT * FROM retries
