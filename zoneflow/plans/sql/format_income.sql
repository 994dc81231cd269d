-- uses: reshape_hook
SELECT DISTINCT * FROM reshape_hook
