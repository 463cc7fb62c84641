-- group_sum
SELECT partner_id, CAST(sum(total_committed_aum) AS BIGINT) AS total_aum FROM stg_closes GROUP BY partner_id
