-- Universal course rule violations of each course's latest clean listing.
WITH c AS (
  SELECT source, scraped_at, ingested_at, regexp_replace(code, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS code, regexp_replace(name, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g') AS name,
         coalesce(regexp_replace(credits, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') AS credits, coalesce(sections, []) AS sections
  FROM course_records
), k AS (SELECT * FROM c WHERE coalesce(code, '') <> '' AND coalesce(name, '') <> ''),
latest AS (
  SELECT source, code, arg_max(name, (scraped_at, ingested_at)) AS name,
         arg_max(credits, (scraped_at, ingested_at)) AS credits, arg_max(sections, (scraped_at, ingested_at)) AS sections
  FROM k GROUP BY source, code
), f AS (
  SELECT source, code, name, credits, sections,
         flatten(list_transform(sections, lambda s: coalesce(s.meetings, []))) AS meetings
  FROM latest
)
SELECT source, code, 'required:title' AS rule FROM f WHERE name = ''
UNION ALL
SELECT source, code, 'required:credits' FROM f
WHERE TRY_CAST(nullif(regexp_extract(credits, '\d+\.?\d*', 0), '') AS DOUBLE) IS NULL
UNION ALL
SELECT source, code, 'required:section.courseCode' FROM f WHERE len(sections) > 0
UNION ALL
SELECT source, code, 'required:section.termId' FROM f WHERE len(sections) > 0
UNION ALL
SELECT source, code, 'format:section.seats' FROM f
WHERE len(list_filter(sections, lambda s: coalesce(regexp_replace(s.seats, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') <> ''
                               AND NOT regexp_full_match(coalesce(regexp_replace(s.seats, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), ''), '\d+ / \d+'))) > 0
UNION ALL
SELECT source, code, 'format:meeting.dates' FROM f
WHERE len(list_filter(meetings, lambda m: coalesce(regexp_replace(m.dates, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), '') <> 'N/A'
                               AND NOT regexp_full_match(coalesce(regexp_replace(m.dates, '^[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+|[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]+$', '', 'g'), ''), '\d{4}/\d{2}/\d{2} - \d{4}/\d{2}/\d{2}'))) > 0
