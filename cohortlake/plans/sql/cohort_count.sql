SELECT count(*) AS participant_count FROM who
