-- duplicate_names
SELECT n.full_name_norm, n.name_count, list_sort(list(i.investor_id)) AS investor_ids
FROM name_counts n JOIN stg_investors i ON n.full_name_norm = i.full_name_norm
WHERE n.name_count > 1 GROUP BY n.full_name_norm, n.name_count
