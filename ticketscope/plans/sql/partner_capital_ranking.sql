SELECT CAST(row_number() OVER (ORDER BY total_aum_gbp DESC, partner_id) AS INT) AS rank, c.partner_id, partner_name, partner_type,
       closes, total_aum_gbp, upcoming_aum_gbp, completed_aum_gbp, cancelled_aum_gbp
FROM (
    SELECT partner_id, count(*) AS closes,
           CAST(coalesce(sum(total_committed_aum), 0) AS BIGINT) AS total_aum_gbp,
           CAST(coalesce(sum(total_committed_aum) FILTER (close_status = 'upcoming'), 0) AS BIGINT) AS upcoming_aum_gbp,
           CAST(coalesce(sum(total_committed_aum) FILTER (close_status = 'completed'), 0) AS BIGINT) AS completed_aum_gbp,
           CAST(coalesce(sum(total_committed_aum) FILTER (close_status = 'cancelled'), 0) AS BIGINT) AS cancelled_aum_gbp
    FROM stg_closes WHERE partner_id IS NOT NULL GROUP BY partner_id
) c LEFT JOIN stg_partners USING (partner_id)
