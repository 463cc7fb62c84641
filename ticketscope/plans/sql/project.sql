-- project
SELECT email AS requester_email, 'rm' AS requester_type, CAST(NULL AS VARCHAR) AS investor_id,
       CAST(NULL AS VARCHAR) AS relationship_manager_id, CAST(NULL AS VARCHAR) AS entity_id, partner_id, rm_id,
       FALSE AS investor_resolved, FALSE AS is_ambiguous_match FROM stg_managers
