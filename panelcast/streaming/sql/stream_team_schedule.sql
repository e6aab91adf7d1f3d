-- uses: team_schedule
SELECT * FROM team_schedule
