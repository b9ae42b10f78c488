-- Runs where a course first appears or its content differs from its previous appearance.
WITH c AS (
  SELECT source, run_id, ingested_at, regexp_replace(code, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS code, regexp_replace(name, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS name,
         coalesce(regexp_replace(credits, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS credits, coalesce(regexp_replace(description, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS description,
         coalesce(regexp_replace(offerings, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS offerings, coalesce(regexp_replace(restrictions, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS restrictions,
         coalesce(regexp_replace(departments, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS departments, coalesce(regexp_replace(requisites, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS requisites,
         coalesce(regexp_replace(location, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS location, coalesce(regexp_replace(offered, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS offered, to_json(sections) AS sections
  FROM course_records
), k AS (SELECT * FROM c WHERE coalesce(code, '') <> '' AND coalesce(name, '') <> ''),
r AS (
  SELECT source, code, run_id,
         arg_max(name, ingested_at) AS name, arg_max(credits, ingested_at) AS credits,
         arg_max(description, ingested_at) AS description, arg_max(offerings, ingested_at) AS offerings,
         arg_max(restrictions, ingested_at) AS restrictions, arg_max(departments, ingested_at) AS departments,
         arg_max(requisites, ingested_at) AS requisites, arg_max(location, ingested_at) AS location,
         arg_max(offered, ingested_at) AS offered, arg_max(sections, ingested_at) AS sections
  FROM k GROUP BY ALL
), l AS (
  SELECT r.*,
         lag(run_id) OVER w AS prev_run_id, lag(name) OVER w AS p_name, lag(credits) OVER w AS p_credits,
         lag(description) OVER w AS p_description, lag(offerings) OVER w AS p_offerings,
         lag(restrictions) OVER w AS p_restrictions, lag(departments) OVER w AS p_departments,
         lag(requisites) OVER w AS p_requisites, lag(location) OVER w AS p_location,
         lag(offered) OVER w AS p_offered, lag(sections) OVER w AS p_sections
  FROM r WINDOW w AS (PARTITION BY source, code ORDER BY run_id)
), d AS (
  SELECT source, code, run_id, prev_run_id,
         list_filter([
           CASE WHEN name IS DISTINCT FROM p_name THEN 'name' END,
           CASE WHEN credits IS DISTINCT FROM p_credits THEN 'credits' END,
           CASE WHEN description IS DISTINCT FROM p_description THEN 'description' END,
           CASE WHEN offerings IS DISTINCT FROM p_offerings THEN 'offerings' END,
           CASE WHEN restrictions IS DISTINCT FROM p_restrictions THEN 'restrictions' END,
           CASE WHEN departments IS DISTINCT FROM p_departments THEN 'departments' END,
           CASE WHEN requisites IS DISTINCT FROM p_requisites THEN 'requisites' END,
           CASE WHEN location IS DISTINCT FROM p_location THEN 'location' END,
           CASE WHEN offered IS DISTINCT FROM p_offered THEN 'offered' END,
           CASE WHEN sections IS DISTINCT FROM p_sections THEN 'sections' END
         ], lambda x: x IS NOT NULL) AS diff
  FROM l
)
SELECT source, code, run_id, prev_run_id,
       CASE WHEN prev_run_id IS NULL THEN 'added' ELSE 'changed' END AS change,
       CASE WHEN prev_run_id IS NULL THEN []::VARCHAR[] ELSE diff END AS changed_fields
FROM d WHERE prev_run_id IS NULL OR len(diff) > 0
