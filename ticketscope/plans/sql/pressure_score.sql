-- pressure_score
WITH s AS (
    SELECT ticket_month, partner_id, is_pressure_month,
           coalesce(total_tickets / (SELECT avg(total_tickets) FROM volume WHERE total_tickets > 0), 0.0) AS vol,
           CAST(upcoming_closes AS DOUBLE) AS up, CAST(total_aum_closing_gbp AS DOUBLE) AS aum
    FROM volume),
mm AS (SELECT min(vol) AS v0, max(vol) AS v1, min(up) AS u0, max(up) AS u1, min(aum) AS a0, max(aum) AS a1 FROM s),
sc AS (
    SELECT s.ticket_month, s.partner_id, s.is_pressure_month,
           CASE WHEN v1 > v0 THEN (vol - v0) / (v1 - v0) ELSE 0.0 END AS volume_scaled,
           CASE WHEN u1 > u0 THEN (up - u0) / (u1 - u0) ELSE 0.0 END AS upcoming_scaled,
           CASE WHEN a1 > a0 THEN (aum - a0) / (a1 - a0) ELSE 0.0 END AS aum_scaled
    FROM s, mm)
SELECT ticket_month, partner_id, volume_scaled, upcoming_scaled, aum_scaled,
       0.4 * volume_scaled + 0.3 * upcoming_scaled + 0.3 * aum_scaled AS pressure_score, is_pressure_month
FROM sc
