SELECT DISTINCT * EXCLUDE (position) FROM {{profile_rules}}
