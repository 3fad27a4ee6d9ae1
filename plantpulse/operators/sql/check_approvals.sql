-- Decided current permits approved by their requester or by a non-approver.
WITH cp AS (SELECT * FROM permits QUALIFY row_number() OVER (PARTITION BY permit_id ORDER BY version DESC) = 1)
SELECT permit_id, 'self_approval' AS rule, approver_id, requester_id FROM cp
WHERE approver_id IS NOT NULL AND approver_id = requester_id
UNION ALL
SELECT permit_id, 'approver_role', approver_id, requester_id FROM cp LEFT JOIN users u ON u.user_id = cp.approver_id
WHERE approver_id IS NOT NULL AND coalesce(u.role IN ('SUPERVISOR', 'SAFETY'), false) = false
