-- deactivation_rows: one inactive student enrolment in the course per distinct platform login.
SELECT DISTINCT 'AW2026' AS course_id, login_id AS user_id, 'student' AS role, 'inactive' AS status
FROM platform_users WHERE login_id IS NOT NULL
