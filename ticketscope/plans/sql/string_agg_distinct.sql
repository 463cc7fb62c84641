-- string_agg_distinct
SELECT partner_id, string_agg(DISTINCT fund_name, ' | ' ORDER BY fund_name COLLATE "C") AS funds FROM stg_closes GROUP BY partner_id
