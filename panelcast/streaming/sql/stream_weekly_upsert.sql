-- uses: weekly_source
SELECT * FROM weekly_source
