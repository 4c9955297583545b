-- uses: facts_with_codes on later as restated
SELECT * FROM restated
