WITH escaped AS (
    SELECT *, [
        coalesce(t.replace('\', '\\').replace('|', '\p').replace(',', '\c')
                  .replace(chr(10), '\n').replace(chr(13), '\r'), '\N')
        FOR t IN list_concat([ticket_state, subject, body_text, contact.email, contact.town], tags)
    ] AS texts
    FROM ticket_snapshots
)
SELECT strftime(snap_date, '%Y%m%d') AS snap_id,
       concat_ws('|', ticket_id, coalesce(parent_id::VARCHAR, '\N'), texts[1], texts[2], texts[3],
           coalesce(refund::VARCHAR, '\N'),
           if(tags IS NULL, '\N', concat('[', array_to_string([tag || ',' FOR tag IN texts[6:]], ''), ']')),
           if(contact IS NULL, '\N', '(' || texts[4] || ',' || texts[5] || ')'),
           coalesce(strftime(changed_at, '%Y-%m-%d %H:%M:%S.%f'), '\N')) AS line
FROM escaped
