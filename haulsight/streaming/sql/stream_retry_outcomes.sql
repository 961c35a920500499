-- uses: retry_outcomes
SELECT * FROM retry_outcomes
