-- Active users by role order, then name, then id.
SELECT user_id, name, email, role, site,
  CAST(row_number() OVER (ORDER BY coalesce(list_position(['TECHNICIAN', 'SUPERVISOR', 'SAFETY', 'PLANNER'], role), 5),
                          name COLLATE C, user_id) AS INTEGER) AS position
FROM (SELECT DISTINCT * FROM users) WHERE active
