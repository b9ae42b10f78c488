-- Department lookup by exact trimmed name, with ids built from the names.
WITH v AS (SELECT DISTINCT departments, regexp_replace(departments, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS name FROM course_records)
SELECT v.departments,
       CASE WHEN coalesce(v.name, '') = '' THEN NULL ELSE 'dept_' || replace(replace(lower(v.name), ' ', '_'), '&', 'and') END AS dept_id,
       CASE WHEN coalesce(v.name, '') = '' THEN NULL ELSE v.name END AS name,
       CASE WHEN coalesce(v.name, '') = '' THEN NULL ELSE d.code END AS code,
       CASE WHEN coalesce(v.name, '') = '' OR d.parent_name IS NULL THEN NULL
            ELSE 'dept_' || replace(replace(lower(d.parent_name), ' ', '_'), '&', 'and') END AS parent_id
FROM v LEFT JOIN departments d ON d.name = v.name
