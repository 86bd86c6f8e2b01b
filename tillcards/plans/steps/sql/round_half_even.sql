-- uses: safe_ratio
SELECT *, round_even(ratio * 100, 0) / 100 + 0.0 AS rounded FROM safe_ratio
