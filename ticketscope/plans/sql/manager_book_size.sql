-- manager_book_size
SELECT count(*) AS managers, CAST(median(n) AS DOUBLE) AS median_book, max(n) AS max_book,
       (SELECT count(*) FROM stg_investors WHERE relationship_manager_id IS NULL) AS self_managed
FROM (SELECT relationship_manager_id, count(*) AS n FROM stg_investors WHERE relationship_manager_id IS NOT NULL GROUP BY 1)
