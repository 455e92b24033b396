WITH RECURSIVE held AS (
    SELECT id, organization_id_fk AS org, place, field, lower(replace(value, ' ', '')) AS value
    FROM (SELECT id, organization_id_fk,
                 unnest([1, 2, 3, 4, 5, 6]) AS place,
                 unnest(['mobile', 'email', 'aadhaar_no', 'uan_no', 'esic_no', 'pan_no']) AS field,
                 unnest([mobile, email, aadhaar_no, uan_no, esic_no, pan_no]) AS value
          FROM employee)
    WHERE replace(value, ' ', '') <> ''
), links AS (
    SELECT DISTINCT a.id AS a, b.id AS b, a.place, a.field
    FROM held a JOIN held b ON a.org = b.org AND a.place = b.place AND a.value = b.value AND a.id <> b.id
), reached(id, other) AS (
    SELECT DISTINCT a, a FROM links
    UNION
    SELECT reached.id, links.b FROM reached JOIN links ON reached.other = links.a
), groups AS (
    SELECT id, min(other) AS group_id, count(*) AS group_size FROM reached GROUP BY id
), fields AS (
    SELECT a AS id, list(field ORDER BY place) AS linked_fields
    FROM (SELECT DISTINCT a, place, field FROM links) GROUP BY a
)
SELECT e.id, e.organization_id_fk, g.group_id, g.group_size, f.linked_fields
FROM groups g JOIN fields f USING (id) JOIN employee e USING (id)
