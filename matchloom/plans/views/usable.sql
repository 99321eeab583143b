-- The envelopes that can be paired.
-- uses: screened
SELECT * EXCLUDE (document, reason) FROM screened WHERE reason IS NULL
