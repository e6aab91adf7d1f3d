-- uses: points_allowed
SELECT * FROM points_allowed
