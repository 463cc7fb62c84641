-- partner_volume_anomalies
SELECT v.ticket_month, v.partner_id, v.total_tickets, s.m AS partner_mean, s.sd AS partner_sd,
       (v.total_tickets - s.m) / s.sd AS z, v.closes_in_month
FROM volume v JOIN (SELECT partner_id, avg(total_tickets) AS m, stddev_pop(total_tickets) AS sd
                    FROM volume WHERE partner_id IS NOT NULL GROUP BY partner_id) s ON v.partner_id = s.partner_id
WHERE s.sd > 0 AND v.total_tickets > s.m + 2 * s.sd
