-- join_left
SELECT i.investor_id, i.relationship_manager_id, rm.rm_name FROM stg_investors i LEFT JOIN stg_managers rm ON i.relationship_manager_id = rm.rm_id
