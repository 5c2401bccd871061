SELECT * FROM ticket_snapshots c WHERE snap_date - 1 IN (SELECT snap_date FROM ticket_snapshots) AND NOT EXISTS (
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
