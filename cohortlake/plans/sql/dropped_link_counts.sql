SELECT 'null_participant' AS reason, count(*) AS link_count FROM links WHERE PARTICIPANT_ID IS NULL
UNION ALL
SELECT 'unknown_participant', count(*) FROM links l
WHERE l.PARTICIPANT_ID IS NOT NULL AND NOT EXISTS (SELECT 1 FROM crosswalk c WHERE c.participant_id = l.PARTICIPANT_ID)
