-- filter_compare
SELECT * FROM resolved WHERE (investor_resolved = TRUE AND resolution_hours > 72) OR priority = 'urgent'
