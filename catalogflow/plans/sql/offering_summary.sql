-- Courses, credits and courses with antirequisites per institution, college, level and season,
-- over each course's latest clean listing.
WITH c AS (
  SELECT source, scraped_at, ingested_at, regexp_replace(code, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS code, regexp_replace(name, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS name,
         coalesce(regexp_replace(credits, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS credits, coalesce(regexp_replace(offerings, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS offerings,
         coalesce(regexp_replace(restrictions, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS restrictions, coalesce(regexp_replace(departments, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS departments
  FROM course_records
), k AS (SELECT * FROM c WHERE coalesce(code, '') <> '' AND coalesce(name, '') <> ''),
latest AS (
  SELECT source, code,
         arg_max(credits, (scraped_at, ingested_at)) AS credits,
         arg_max(offerings, (scraped_at, ingested_at)) AS offerings,
         arg_max(restrictions, (scraped_at, ingested_at)) AS restrictions,
         arg_max(departments, (scraped_at, ingested_at)) AS departments
  FROM k GROUP BY source, code
), f AS (
  SELECT l.source, l.code,
         coalesce(d.parent_name, 'Unknown') AS college,
         CAST(TRY_CAST(nullif(regexp_extract(l.code, '\*(\d)', 1), '') AS INTEGER) * 1000 AS INTEGER) AS level,
         TRY_CAST(nullif(regexp_extract(l.credits, '\d+\.?\d*', 0), '') AS DECIMAL(20, 6)) AS credits_value,
         CASE WHEN l.offerings = '' OR lower(l.offerings) = 'n/a' THEN []::VARCHAR[]
              ELSE list_filter(['Winter', 'Spring', 'Summer', 'Fall'],
                               lambda s: regexp_matches(l.offerings, '(?i)\b' || s || '\b')) END AS terms,
         l.restrictions <> '' AND (
           contains(lower(l.restrictions), 'credit may be obtained for only one of')
           OR contains(lower(l.restrictions), 'credit will not be given for')
           OR contains(lower(l.restrictions), 'may not be taken for credit')
           OR contains(lower(l.restrictions), 'not available to students with credit in')
           OR contains(lower(l.restrictions), 'excluding')
           OR regexp_matches(l.restrictions, '^[A-Z]{2,5}\*\d{4}')
         ) AND len(list_filter(regexp_extract_all(l.restrictions, '[A-Z]{2,5}\*\d{4}'), lambda x: x <> l.code)) > 0 AS has_antireq
  FROM latest l LEFT JOIN departments d ON d.name = regexp_replace(l.departments, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g')
), e AS (SELECT f.*, unnest(terms) AS season FROM f WHERE level IS NOT NULL)
SELECT source, college, level, season, count(*) AS n_courses,
       CAST(round(sum(coalesce(credits_value, 0)), 2) AS DOUBLE) AS total_credits,
       count(*) FILTER (WHERE has_antireq) AS n_with_antireqs
FROM e GROUP BY ALL
