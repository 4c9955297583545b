-- uses: claim_feed_merge
SELECT * EXCLUDE (origin) FROM claim_feed_merge
