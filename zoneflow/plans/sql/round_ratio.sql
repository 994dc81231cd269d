-- uses: safe_ratio
SELECT *, floor(ratio * 10000 + 0.5) / 10000 AS kpi FROM safe_ratio
