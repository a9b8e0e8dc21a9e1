WITH accepted AS (
    SELECT * FROM now_member n
    WHERE NOT EXISTS (
        FROM old_member o
        WHERE o.table_name = n.table_name AND o.normal_name = n.normal_name
          AND o.member_id <> n.member_id
    )
)
SELECT table_name, member_id, coalesce(a.member_name, o.member_name) AS member_name,
       o.member_name AS previous_name
FROM accepted a FULL JOIN old_member o USING (table_name, member_id)
