WITH RECURSIVE new_tickets AS (
    SELECT * FROM ticket_snapshots c WHERE NOT EXISTS (
        SELECT 1 FROM ticket_snapshots p WHERE p.snap_date = c.snap_date - 1
            AND p.ticket_id IS NOT DISTINCT FROM c.ticket_id
            AND p.parent_id IS NOT DISTINCT FROM c.parent_id
            AND p.ticket_state IS NOT DISTINCT FROM c.ticket_state
            AND p.subject IS NOT DISTINCT FROM c.subject
            AND p.body_text IS NOT DISTINCT FROM c.body_text
            AND p.refund IS NOT DISTINCT FROM c.refund
            AND p.tags IS NOT DISTINCT FROM c.tags
            AND p.contact IS NOT DISTINCT FROM c.contact
            AND p.changed_at IS NOT DISTINCT FROM c.changed_at
    )
),
tickets AS (
    SELECT * FROM ticket_snapshots WHERE snap_date = DATE '2024-03-05'
),
changed AS (
    SELECT DISTINCT ticket_id FROM new_tickets WHERE snap_date = DATE '2024-03-05'
),
parents AS (
    SELECT ticket_id, min(parent_id) AS parent FROM tickets
    GROUP BY ticket_id HAVING min(parent_id) IN (SELECT ticket_id FROM tickets)
),
walk AS (
    SELECT ticket_id, ticket_id AS ancestor FROM tickets
    UNION
    SELECT w.ticket_id, p.parent FROM walk w JOIN parents p ON p.ticket_id = w.ancestor
)
SELECT ticket_id, ticket_id IN (FROM changed) AS in_delta,
       max(ancestor) FILTER (ancestor NOT IN (SELECT ticket_id FROM parents)) AS root_id,
       if(bool_and(ancestor IN (SELECT ticket_id FROM parents)), NULL, count(*) - 1)::INT AS load_level
FROM walk WHERE ticket_id IN (SELECT ancestor FROM walk SEMI JOIN changed USING (ticket_id))
GROUP BY ticket_id
