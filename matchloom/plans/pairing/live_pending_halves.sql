-- uses: waiting_halves
FROM waiting_halves
