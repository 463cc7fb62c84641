-- column_profile: one SELECT per profiled column
SELECT 'helpdesk_tickets' AS table_name, 'ticket_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE ticket_id IS NULL) AS null_count, count(*) FILTER (WHERE ticket_id IS NULL) / count(*) AS null_share, count(DISTINCT ticket_id) AS distinct_values, CAST(NULL AS BIGINT) AS changed_by_norm FROM helpdesk_tickets
UNION ALL
SELECT 'helpdesk_tickets' AS table_name, 'requester_email' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE requester_email IS NULL) AS null_count, count(*) FILTER (WHERE requester_email IS NULL) / count(*) AS null_share, count(DISTINCT requester_email) AS distinct_values, count(*) FILTER (WHERE requester_email <> lower(replace(trim(requester_email), 'İ', 'i̇'))) AS changed_by_norm FROM helpdesk_tickets
UNION ALL
SELECT 'helpdesk_tickets' AS table_name, 'requester_name' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE requester_name IS NULL) AS null_count, count(*) FILTER (WHERE requester_name IS NULL) / count(*) AS null_share, count(DISTINCT requester_name) AS distinct_values, count(*) FILTER (WHERE requester_name <> lower(replace(trim(requester_name), 'İ', 'i̇'))) AS changed_by_norm FROM helpdesk_tickets
UNION ALL
SELECT 'helpdesk_tickets' AS table_name, 'subject' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE subject IS NULL) AS null_count, count(*) FILTER (WHERE subject IS NULL) / count(*) AS null_share, count(DISTINCT subject) AS distinct_values, count(*) FILTER (WHERE subject <> lower(replace(trim(subject), 'İ', 'i̇'))) AS changed_by_norm FROM helpdesk_tickets
UNION ALL
SELECT 'helpdesk_tickets' AS table_name, 'status' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE status IS NULL) AS null_count, count(*) FILTER (WHERE status IS NULL) / count(*) AS null_share, count(DISTINCT status) AS distinct_values, count(*) FILTER (WHERE status <> lower(replace(trim(status), 'İ', 'i̇'))) AS changed_by_norm FROM helpdesk_tickets
UNION ALL
SELECT 'helpdesk_tickets' AS table_name, 'priority' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE priority IS NULL) AS null_count, count(*) FILTER (WHERE priority IS NULL) / count(*) AS null_share, count(DISTINCT priority) AS distinct_values, count(*) FILTER (WHERE priority <> lower(replace(trim(priority), 'İ', 'i̇'))) AS changed_by_norm FROM helpdesk_tickets
UNION ALL
SELECT 'helpdesk_tickets' AS table_name, 'created_at' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE created_at IS NULL) AS null_count, count(*) FILTER (WHERE created_at IS NULL) / count(*) AS null_share, count(DISTINCT created_at) AS distinct_values, CAST(NULL AS BIGINT) AS changed_by_norm FROM helpdesk_tickets
UNION ALL
SELECT 'helpdesk_tickets' AS table_name, 'resolved_at' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE resolved_at IS NULL) AS null_count, count(*) FILTER (WHERE resolved_at IS NULL) / count(*) AS null_share, count(DISTINCT resolved_at) AS distinct_values, CAST(NULL AS BIGINT) AS changed_by_norm FROM helpdesk_tickets
UNION ALL
SELECT 'helpdesk_tickets' AS table_name, 'updated_at' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE updated_at IS NULL) AS null_count, count(*) FILTER (WHERE updated_at IS NULL) / count(*) AS null_share, count(DISTINCT updated_at) AS distinct_values, CAST(NULL AS BIGINT) AS changed_by_norm FROM helpdesk_tickets
UNION ALL
SELECT 'helpdesk_tickets' AS table_name, 'tags' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE tags IS NULL) AS null_count, count(*) FILTER (WHERE tags IS NULL) / count(*) AS null_share, count(DISTINCT tags) AS distinct_values, count(*) FILTER (WHERE tags <> lower(replace(trim(tags), 'İ', 'i̇'))) AS changed_by_norm FROM helpdesk_tickets
UNION ALL
SELECT 'helpdesk_tickets' AS table_name, 'partner_label' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE partner_label IS NULL) AS null_count, count(*) FILTER (WHERE partner_label IS NULL) / count(*) AS null_share, count(DISTINCT partner_label) AS distinct_values, count(*) FILTER (WHERE partner_label <> lower(replace(trim(partner_label), 'İ', 'i̇'))) AS changed_by_norm FROM helpdesk_tickets
UNION ALL
SELECT 'investors' AS table_name, 'investor_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE investor_id IS NULL) AS null_count, count(*) FILTER (WHERE investor_id IS NULL) / count(*) AS null_share, count(DISTINCT investor_id) AS distinct_values, count(*) FILTER (WHERE investor_id <> lower(replace(trim(investor_id), 'İ', 'i̇'))) AS changed_by_norm FROM investors
UNION ALL
SELECT 'investors' AS table_name, 'user_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE user_id IS NULL) AS null_count, count(*) FILTER (WHERE user_id IS NULL) / count(*) AS null_share, count(DISTINCT user_id) AS distinct_values, count(*) FILTER (WHERE user_id <> lower(replace(trim(user_id), 'İ', 'i̇'))) AS changed_by_norm FROM investors
UNION ALL
SELECT 'investors' AS table_name, 'email' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE email IS NULL) AS null_count, count(*) FILTER (WHERE email IS NULL) / count(*) AS null_share, count(DISTINCT email) AS distinct_values, count(*) FILTER (WHERE email <> lower(replace(trim(email), 'İ', 'i̇'))) AS changed_by_norm FROM investors
UNION ALL
SELECT 'investors' AS table_name, 'full_name' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE full_name IS NULL) AS null_count, count(*) FILTER (WHERE full_name IS NULL) / count(*) AS null_share, count(DISTINCT full_name) AS distinct_values, count(*) FILTER (WHERE full_name <> lower(replace(trim(full_name), 'İ', 'i̇'))) AS changed_by_norm FROM investors
UNION ALL
SELECT 'investors' AS table_name, 'entity_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE entity_id IS NULL) AS null_count, count(*) FILTER (WHERE entity_id IS NULL) / count(*) AS null_share, count(DISTINCT entity_id) AS distinct_values, count(*) FILTER (WHERE entity_id <> lower(replace(trim(entity_id), 'İ', 'i̇'))) AS changed_by_norm FROM investors
UNION ALL
SELECT 'investors' AS table_name, 'country' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE country IS NULL) AS null_count, count(*) FILTER (WHERE country IS NULL) / count(*) AS null_share, count(DISTINCT country) AS distinct_values, count(*) FILTER (WHERE country <> lower(replace(trim(country), 'İ', 'i̇'))) AS changed_by_norm FROM investors
UNION ALL
SELECT 'investors' AS table_name, 'created_at' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE created_at IS NULL) AS null_count, count(*) FILTER (WHERE created_at IS NULL) / count(*) AS null_share, count(DISTINCT created_at) AS distinct_values, CAST(NULL AS BIGINT) AS changed_by_norm FROM investors
UNION ALL
SELECT 'investors' AS table_name, 'relationship_manager_id' AS column_name, count(*) AS row_count, count(*) FILTER (WHERE relationship_manager_id IS NULL) AS null_count, count(*) FILTER (WHERE relationship_manager_id IS NULL) / count(*) AS null_share, count(DISTINCT relationship_manager_id) AS distinct_values, count(*) FILTER (WHERE relationship_manager_id <> lower(replace(trim(relationship_manager_id), 'İ', 'i̇'))) AS changed_by_norm FROM investors
