-- name_counts
SELECT * FROM name_counts
