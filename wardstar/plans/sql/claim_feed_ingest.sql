-- uses: judged_messages
SELECT * EXCLUDE (changed_at) FROM judged_messages
